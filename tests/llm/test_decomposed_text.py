"""Tests for prefix token counts on long synthetic words in decomposed Unicode form (NFD)."""

import random
import unicodedata
from pathlib import Path

import numpy as np
import pytest

from tractmark.llm.queries import WORD_TOKENIZER
from tractmark.llm.token_counts import PrefixCounter
from tractmark.llm.tokenizer import tokenizer_path

SYLLABLES = [
    unicodedata.normalize("NFD", text)
    for text in ("é", "Ñ", "ệ", "한", "が", "inter", "caf", "a")
]
WORD_SEPARATORS = ["'s", "'re", "7", "=\u0338" * 40, "'" * 90, "\u0301", "\u3000"]


@pytest.fixture
def counter() -> PrefixCounter:
    return PrefixCounter(Path(tokenizer_path(WORD_TOKENIZER)).read_text("utf-8"))


def prefix_counts(counter: PrefixCounter, word: str) -> list[int]:
    return np.frombuffer(counter.of_words([word])[0], np.int16).cumsum().tolist()


def n_tokens(counter: PrefixCounter, text: str) -> int:
    return len(counter.tokenizer.encode(text, add_special_tokens=False))


def test_prefix_counts_match_tokenizer(counter):
    rng = random.Random(11)
    for _ in range(25):
        word = "".join(
            "".join(rng.choices(SYLLABLES, k=50)) + rng.choice(WORD_SEPARATORS)
            for _ in range(3)
        )
        expected = [n_tokens(counter, word[:end]) for end in range(1, len(word) + 1)]
        assert prefix_counts(counter, word) == expected


def test_prefix_counting_is_linear_in_word_length(counter):
    word = "".join(random.Random(12).choices(SYLLABLES, k=2_000))
    original_split, input_lengths = counter.split, []

    def split_spy(text: str) -> list:
        input_lengths.append(len(text))
        return original_split(text)

    counter.split = split_spy
    counts = prefix_counts(counter, word)
    assert sum(input_lengths) < 10 * len(word)
    assert counts[::97] == [
        n_tokens(counter, word[:end]) for end in range(1, len(word) + 1, 97)
    ]
