import hashlib
import json
import random
import zlib
from functools import cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, random_prose
from tractmark.llm import bpe, queries
from tractmark.llm.addressable_codes import decode_all, decode_at, encode_levels
from tractmark.llm.batches import flatten
from tractmark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tractmark.llm.token_counts import (
    PrefixCounter,
    prefix_token_count,
    truncate_to_tokens,
    with_prefix_counts,
)
from tractmark.llm.token_files import TokenFiles
from tractmark.llm.tokenizer import Encoder, SharedTokenizer, tokenizer_path
from tractmark.sources.scratch import stage

# Synthetic text fragments that trigger special cases in normalisation or pre-tokenization.
EDGE_CASE_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
        "'ll",
        "'s",
        "'RE",
        "the",
        "ing",
        "  ",
    ],
    *"'lrevsA1 \n\t\r.!<=|\0\x1c\x85\xa0\u2000\u3000éİßΣ日本🙂",
    *"\u0301\u0316\u0338\u0344\u1100\u1161\u11a8\u212b",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
)
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def tool(kind: type, name: str):
    return kind(library(name).to_str())


def encode_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def edge_case_rows() -> list[tuple]:
    rng = random.Random(6)
    passages = [
        random_prose(rng, 3),
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=400)),
        "".join(rng.choices("abc", k=900)),
    ]
    texts = [
        random_prose(rng, 1)[: 2 * size]
        + rng.choice(passages)
        + rng.choice(EDGE_CASE_FRAGMENTS)
        for size in range(20)
    ]
    texts += [None, "", " \n ", random_prose(rng, 50) * 200, "a" * 20_000]
    return [*enumerate(texts), (3, texts[3]), (None, texts[1])]


@parametrize_tokenizers
@settings(deadline=None, max_examples=400)
@given(st.lists(edge_case_texts | st.text(max_size=10), min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoder = tool(Encoder, name)
    ids, offsets = encoder.unpack(encoder.of_texts(pa.array(texts)))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [encode_ids(library(name), text) for text in texts]


@parametrize_tokenizers
@settings(deadline=None, max_examples=1_000)
@given(edge_case_texts | st.text(max_size=10))
def test_prefix_counts_match_reference_tokenizer(name, text):
    deltas, _ = flatten(tool(PrefixCounter, name).of_texts(pa.array([text])))
    expected = [
        len(encode_ids(library(name), text[: end + 1])) for end in range(len(text))
    ]
    assert np.cumsum(deltas.view(np.int16)).tolist() == expected


def test_stored_prefix_counts_support_token_counting_and_truncation(spark):
    tokenizer = library(WORD_TOKENIZER)
    rows = edge_case_rows()
    shared_tokenizer = SharedTokenizer(spark, tokenizer_path(WORD_TOKENIZER))
    staged_df = stage(with_prefix_counts(documents(spark, rows), shared_tokenizer))
    results = staged_df.select(
        "text",
        prefix_token_count(),
        prefix_token_count(0),
        prefix_token_count(25),
        truncate_to_tokens(7),
    ).collect()
    assert staged_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "prefix_tokens",
    ] and len(results) == len(rows)
    for text, total, count_at_0, count_at_25, truncated in results:
        counts = [len(encode_ids(tokenizer, (text or "")[:end])) for end in range(120)]
        max_length = max(end for end, count in enumerate(counts) if count <= 7)
        assert (total, count_at_0, count_at_25) == (
            len(encode_ids(tokenizer, text)),
            0,
            counts[25],
        )
        assert truncated == (text and text[:max_length])


@parametrize_tokenizers
def test_encode_and_decode_with_reused_chunks_match_reference_tokenizer(spark, name):
    tokenizer = library(name)
    shared_tokenizer = SharedTokenizer(spark, tokenizer_path(name))
    rows = edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows), shared_tokenizer, chunk_bytes=40)
    assert encoded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "token_ids",
        "reused_bytes",
    ]
    results = encoded_df.withColumn(
        "decoded", bpe.decode(F.col("token_ids"), shared_tokenizer)
    ).collect()
    assert (
        len(results) == len(rows) and sum(row.reused_bytes > 0 for row in results) >= 20
    )
    for row in results:
        assert row.token_ids == encode_ids(tokenizer, row.text)
        assert row.decoded == tokenizer.decode(row.token_ids, skip_special_tokens=False)


def test_chunk_boundaries_are_repaired_when_merges_span_words(spark, tmp_path):
    merges = [
        ("a", "Ġ"),
        ("aĠ", "aĠ"),
        ("b", "Ġ"),
        ("aĠaĠ", "aĠaĠ"),
        ("bĠ", "aĠ"),
        ("aĠ", "b"),
    ]
    vocabulary = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(vocabulary)}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(path := str(tmp_path / "phrases.json"))
    passage = " ".join(random.Random(7).choices("ab", [6, 1], k=4_000))
    rows = [(doc_id, "a " * doc_id + passage) for doc_id in range(5)]
    for row in bpe.encode(
        documents(spark, rows), SharedTokenizer(spark, path), chunk_bytes=40
    ).collect():
        assert row.reused_bytes > 0 and row.token_ids == encode_ids(tokenizer, row.text)


def test_rejects_tokenizer_with_add_prefix_space(spark, tmp_path):
    config = json.loads(library(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        SharedTokenizer(spark, path.as_uri())


@pytest.mark.parametrize("most_bits", [0, 1, 9, 16, 32])
def test_addressable_codes_round_trip_with_random_access(most_bits):
    rng = np.random.default_rng(most_bits)
    values = (2 ** (most_bits * rng.random(3_000) ** 3) - 1).astype(np.uint32)
    values[0] = 2**most_bits - 1
    levels = encode_levels(values)
    indices = rng.permutation(3_000)
    assert (decode_all(levels, 3_000) == values).all()
    assert (decode_at(levels, indices) == values[indices]).all()
    assert (len(levels) > 1) == (most_bits > 1)


def test_token_files_contain_all_documents_in_order(spark, output_dir):
    rows = edge_case_rows()
    token_files = TokenFiles(spark, output_dir)
    shared_tokenizer = SharedTokenizer(spark, tokenizer_path(BYTE_TOKENIZER))
    token_files.write(
        documents(spark, rows[::-1]), shared_tokenizer, end_id=2, segment_bytes=4_000
    )
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    sequences = [encode_ids(library(BYTE_TOKENIZER), text) + [2] for _, text in rows]
    starts = accumulate(map(len, sequences), initial=0)
    assert token_files.documents().orderBy("start").collect() == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, sequences)
    ]
    all_token_ids = [token_id for ids in sequences for token_id in ids]
    positions_df = spark.range(-37, len(all_token_ids) + 99, 37).toDF("position")
    assert dict(token_files.tokens_at(positions_df).collect()) == dict(
        list(enumerate(all_token_ids))[::37]
    )


def test_token_queries_match_reference_tokenizer(spark, data_dir, duck):
    texts = dict(
        duck.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )
    word_token_ids = {
        doc_id: encode_ids(library(WORD_TOKENIZER), text)
        for doc_id, text in texts.items()
    }
    counts_df = queries.document_token_counts(spark, data_dir).drop(
        "chars_within_limit"
    )
    assert sorted(counts_df.collect()) == [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in word_token_ids.items()
    ]

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    decode = partial(library(WORD_TOKENIZER).decode, skip_special_tokens=False)
    assert sorted(
        queries.encoding_digests(spark, data_dir).drop("reused_bytes").collect()
    ) == [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decode(ids)))
        for doc_id, ids in word_token_ids.items()
    ]
    byte_token_ids = [
        encode_ids(library(BYTE_TOKENIZER), text) + [2] for text in texts.values()
    ]
    assert sorted(queries.token_file_checksums(spark, data_dir).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(
            texts, accumulate(map(len, byte_token_ids), initial=0), byte_token_ids
        )
    ]
