"""Compare batched prefix token counts with encoding each prefix separately, using synthetic words."""

import json
import random
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tractmark.llm.prefix_sweep import PrefixSweep
from tractmark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tractmark.llm.token_counts import PrefixCounter
from tractmark.llm.tokenizer import tokenizer_path

SYLLABLES = [
    "the",
    "ing",
    "tion",
    "inter",
    "sch",
    "aa",
    "ooo",
    "при",
    *"aelnrstAEéñßİΣж",
]
ALL_SHORT_WORDS = ["".join(letters) for letters in product("abc", repeat=6)]


def supports_prefix_sweep(tokenizer: Tokenizer) -> bool:
    return PrefixSweep.of_model(json.loads(tokenizer.to_str())["model"]) is not None


def assert_prefix_counts_match(tokenizer: Tokenizer, words: list[str]) -> None:
    for word, deltas in zip(
        words, PrefixCounter(tokenizer.to_str()).of_words(words), strict=True
    ):
        expected = [
            len(tokenizer.encode(prefix, add_special_tokens=False))
            for prefix in accumulate(word)
        ]
        assert np.frombuffer(deltas, np.int16).cumsum().tolist() == expected, word


def make_tokenizer_with_merges(merges: list[tuple[str, str]]) -> Tokenizer:
    vocabulary = dict.fromkeys(
        [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    )
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(vocabulary)}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_short_and_long_words_with_shared_prefixes(name):
    rng = random.Random(13)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 20))) for _ in range(2_000)
    ]
    assert supports_prefix_sweep(tokenizer)
    assert_prefix_counts_match(
        tokenizer, [rng.choice(["", " ", "\n"]) + word for word in [*words, "a" * 31]]
    )


@pytest.mark.parametrize("seed", range(20))
def test_overlapping_merges_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 2 * seed:
        left, right = rng.choices(tokens, k=2)
        if len(left + right) <= 5 and left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    assert supports_prefix_sweep(tokenizer := make_tokenizer_with_merges(merges))
    assert_prefix_counts_match(tokenizer, ALL_SHORT_WORDS)


def test_token_with_two_merge_rules_falls_back_to_per_word_counting():
    tokenizer = make_tokenizer_with_merges(
        [("b", "c"), ("a", "b"), ("ab", "c"), ("a", "bc")]
    )
    assert not supports_prefix_sweep(tokenizer)
    assert_prefix_counts_match(tokenizer, ALL_SHORT_WORDS)


def test_unreachable_token_is_not_matched_at_start_of_long_word():
    tokenizer = make_tokenizer_with_merges([("a", "b"), ("b", "c"), ("a", "bc")])
    assert_prefix_counts_match(tokenizer, ["abc" * 20])
