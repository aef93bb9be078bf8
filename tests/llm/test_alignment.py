import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.builders import collect_sorted_rows
from tests.llm.corpus import documents, random_prose
from tractmark.llm import queries
from tractmark.llm.alignment import AlignedCorpus
from tractmark.llm.batches import flatten
from tractmark.llm.token_windows import (
    ByteLevelSide,
    SentencePieceAdapter,
    SharedSentencePiece,
    WindowAligner,
    linked_ids,
)
from tractmark.llm.tokenizer import SharedTokenizer, tokenizer_path

# Synthetic text fragments covering tokenizer edge cases.
EDGE_CASE_FRAGMENTS = [
    *"ab .\n\té😀1'\x00 　",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "\r\n",
    "語",
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_TOKENIZER)
    )


@cache
def sides() -> tuple[ByteLevelSide, SentencePieceAdapter]:
    a_path, b_path = (
        Path(tokenizer_path(name))
        for name in (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
    )
    return ByteLevelSide(a_path.read_text()), SentencePieceAdapter(b_path.read_bytes())


def reference_alignment(
    text: str | None,
) -> tuple[list[tuple[list, list]], list[tuple[int, int]]]:
    """Compute a text's alignment groups and links by mapping each byte to its token in both tokenizers."""
    if not text or "▁" in text:
        return [], []
    a = libraries()[0].encode(f" {text}", add_special_tokens=False)
    b = libraries()[1]
    a_ids, b_ids = a.ids, b.encode(text)
    b_sizes = [
        1 if b.is_byte(n) else len(b.id_to_piece(n).replace("▁", " ").encode())
        for n in b_ids
    ]
    token_sizes = map(len, a.tokens), b_sizes
    byte_to_token = (
        [idx for idx, size in enumerate(sizes) for _ in range(size)]
        for sizes in token_sizes
    )
    links = [pair for pair, _ in groupby(zip(*byte_to_token, strict=True))]
    groups = []
    for (a_prev, b_prev), (a_idx, b_idx) in zip([(-1, -1), *links], links):
        if a_idx != a_prev and b_idx != b_prev:
            groups.append(([], []))
        groups[-1][0].extend(a_ids[a_prev + 1 : a_idx + 1])
        groups[-1][1].extend(b_ids[b_prev + 1 : b_idx + 1])
    return groups, [(a_ids[a_idx], b_ids[b_idx]) for a_idx, b_idx in links]


def written(groups: list[tuple[list, list]]) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def brute_force_alignment_stats(rows: list[tuple]) -> list[tuple]:
    alignments = [reference_alignment(text) for _, text in rows]
    counts = Counter(link for _, links in alignments for link in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            written(groups),
        )
        for (doc_id, _), (groups, links) in zip(rows, alignments)
    ]


def make_aligned_corpus(df) -> AlignedCorpus:
    spark = df.sparkSession
    a_path, b_path = map(
        tokenizer_path, (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
    )
    return AlignedCorpus(
        df,
        SharedTokenizer(spark, a_path),
        SharedSentencePiece(spark, f"file://{b_path}"),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_window_links_match_bytewise_reference(texts):
    aligner = WindowAligner(*sides(), np.dtype(np.uint32))
    for _ in range(2):
        a, b, steps = aligner.align(pa.array(texts))
        links = list(zip(*linked_ids(a.ids, b.ids, flatten(steps)[0])))
        assert links == [
            link for text in texts for link in reference_alignment(text)[1]
        ]


def test_window_alignments_are_cached():
    aligner = WindowAligner(*sides(), np.dtype(np.uint16))
    aligner.align(pa.array(["one unaligned tokenisation " * 50 + "one"]))
    aligner.align(pa.array(["tokenisation unaligned", "one more"]))
    assert aligner.n_worked_out == 4


@pytest.mark.parametrize("shard_pairs", [2**22, 4_000])
def test_edge_case_alignments_match_brute_force(spark, shard_pairs):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " ",
        "has ▁ a mark",
        "".join(EDGE_CASE_FRAGMENTS),
        random_prose(rng, 12_000),
        *[random_prose(rng, 2)] * 2,
        None,
    ]
    rows = [*enumerate(texts), (6, texts[6]), (None, "no id")]
    corpus = make_aligned_corpus(
        documents(spark, rows).withColumnRenamed("item", "serial")
    )
    columns = [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        corpus.groups_text(),
    ]
    actual = corpus.rows.join(corpus.link_support(shard_pairs), "serial").select(
        *columns
    )
    assert Counter(collect_sorted_rows(actual)) == Counter(
        brute_force_alignment_stats(rows)
    )
    groups = (
        corpus.rows.filter("doc_id <= 4")
        .orderBy("doc_id")
        .select(corpus.groups())
        .collect()
    )
    assert [list(map(tuple, row[0])) for row in groups] == [
        reference_alignment(text)[0] for text in texts[:5]
    ]


def test_corpus_without_tokens_has_zero_counts(spark):
    corpus = make_aligned_corpus(documents(spark, [(1, None), (2, "")]))
    assert corpus.pair_counts().isEmpty()
    assert collect_sorted_rows(corpus.link_support(), "n_best", "count_sum") == [
        (0, 0),
        (0, 0),
    ]
    assert collect_sorted_rows(corpus.rows.select(corpus.groups_text())) == [
        ("",),
        ("",),
    ]


def test_alignment_query_matches_brute_force(spark, data_dir, duck):
    stats = brute_force_alignment_stats(
        duck.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )
    expected = [
        (*counts, text and hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in stats
    ]
    assert collect_sorted_rows(queries.tokenizer_alignment(spark, data_dir)) == expected
