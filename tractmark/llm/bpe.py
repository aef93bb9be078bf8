"""BPE encoding and decoding. Passages shared between documents are deduplicated and encoded once.

Texts are split by content-defined chunking: a rolling hash picks boundaries that depend only on the
preceding bytes, so identical passages produce identical chunks at any position. Chunks that occur
more than once in the corpus are encoded once and joined back to their documents. A boundary may fall
inside a word, so the text around each boundary is then re-encoded, in a window that grows until both
of its ends match the chunks' own tokens.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tractmark.functions.basics import aliased_columns
from tractmark.llm.batches import (
    as_bytes,
    split_at_offsets,
    fingerprints,
    flatten,
    odd_constants,
    apply_text_udf,
    reduce_rows,
    slice_batches,
)
from tractmark.llm.tables import (
    Workspace,
    left_join_prefiltered,
    might_contain,
    packed,
    unpacked,
)
from tractmark.llm.tokenizer import LOOKUP_BYTES, Encoder, SharedTokenizer
from tractmark.operators.joins import skew_join

# Rolling hash window in bytes, and the minimum chunk size. A shorter trailing chunk is not shared.
_HASH_WINDOW = 32
_INITIAL_REPAIR_RADIUS = 8


def encode(
    documents: DataFrame, tokenizer: SharedTokenizer, chunk_bytes: int = 512
) -> DataFrame:
    """Add ``token_ids``, identical to the tokenizer's output without added special tokens.

    ``reused_bytes`` is the number of text bytes that came from shared chunks of about ``chunk_bytes``.
    Null and empty texts have no ids, and long texts are not truncated. Every row is returned, including
    duplicates and rows with a null id. Other columns pass through, except that existing columns with
    these two names are replaced. Empty input produces empty output.
    """
    # The hash is only a join key. Documents look up chunks by fingerprint, so collisions are harmless.
    rows = packed(documents).withColumn("doc", F.xxhash64("doc"))
    texts = rows.select("doc", F.coalesce("row.text", F.lit("")).alias("text"))
    with Workspace(documents.sparkSession) as workspace:
        shared_chunks = workspace.keep(
            _find_shared_chunks(texts, tokenizer, chunk_bytes, workspace)
        )
    assemble = partial(_assemble_tokens, tokenizer=tokenizer, chunk_bytes=chunk_bytes)
    inputs = F.col("row.text"), F.col("chunks")
    result = apply_text_udf(
        assemble, "ids array<int>, reused long", *inputs, slice_bytes=LOOKUP_BYTES
    )
    encoded = left_join_prefiltered(rows, shared_chunks, "doc").select(
        "row", result.alias("result")
    )
    return unpacked(
        encoded, token_ids=F.col("result.ids"), reused_bytes=F.col("result.reused")
    )


def decode(token_ids: Column, tokenizer: SharedTokenizer) -> Column:
    """Decode token ids to text as the tokenizer does, including special tokens.

    Unknown and null ids are skipped. An empty array decodes to an empty string, and null to null.
    """
    definition = tokenizer.definition()
    id_to_token = {
        token_id: token for token, token_id in definition["model"]["vocab"].items()
    }
    id_to_token |= {
        token["id"]: token["content"] for token in definition["added_tokens"]
    }

    def concat_tokens(vocab: dict[int, str], separator: str) -> Column:
        vocab_json = json.dumps(
            [vocab.get(token_id) for token_id in range(max(vocab) + 1)]
        )
        lookup = F.from_json(F.lit(vocab_json), "array<string>")
        return F.array_join(
            F.transform(token_ids, lambda token_id: F.get(lookup, token_id)), separator
        )

    if definition["decoder"] is None:
        return concat_tokens(id_to_token, " ")
    if definition["decoder"]["type"] != "ByteLevel":
        raise ValueError("only byte-level decoders are supported")
    # Printable bytes map to themselves, and the remaining bytes to code points starting at U+0100.
    alphabet = set(map(ord, ByteLevel.alphabet()))
    unicode_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in alphabet), 256)
    )

    def to_hex(token: str) -> str:
        is_byte_level = alphabet.issuperset(map(ord, token))
        return (
            token.translate(unicode_to_byte).encode("latin-1")
            if is_byte_level
            else token.encode()
        ).hex()

    hex_text = concat_tokens(
        {token_id: to_hex(token) for token_id, token in id_to_token.items()}, ""
    )
    return F.make_valid_utf8(F.unhex(hex_text).cast("string"))


def chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the chunk boundaries of concatenated texts, including each text's start and end."""
    hashes = odd_constants(256, np.uint32, seed=3).take(data)
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    candidates = np.flatnonzero(hashes < 2**32 // chunk_bytes)
    is_char_start = data[candidates] & 0xC0 != 0x80
    # Ignore candidates near the start of a text, where the hash window overlaps the previous text.
    offset_in_text = (
        candidates - offsets[np.searchsorted(offsets, candidates, "right") - 1]
    )
    candidates = candidates[is_char_start & (offset_in_text >= _HASH_WINDOW)]
    return np.union1d(
        candidates[np.diff(candidates, prepend=0) >= _HASH_WINDOW], offsets
    )


def _find_shared_chunks(
    texts: DataFrame, tokenizer: SharedTokenizer, chunk_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return each ``doc``'s shared ``chunks`` with their token ids, omitting documents that have none."""
    chunker = partial(_split_into_chunks, chunk_bytes=chunk_bytes)
    chunks = texts.mapInArrow(chunker, "doc long, fingerprint binary, text string")
    counts = chunks.groupBy("fingerprint").count()
    shared_keys = workspace.stage(counts.filter("count > 1").select("fingerprint"))
    candidates = workspace.stage(
        chunks.filter(might_contain(shared_keys, "fingerprint"))
    )
    distinct = (
        candidates.select("fingerprint", "text")
        .dropDuplicates(["fingerprint"])
        .join(shared_keys, "fingerprint")
    )
    ids = apply_text_udf(
        lambda texts: tokenizer.tool(Encoder).of_texts(texts), "binary", F.col("text")
    )
    encoded = distinct.select("fingerprint", ids.alias("ids"))
    doc_chunks = skew_join(
        candidates.select("doc", "fingerprint").distinct(),
        encoded,
        "fingerprint",
        "doc",
    )
    return doc_chunks.groupBy("doc").agg(
        *aliased_columns(chunks="collect_list(struct(fingerprint, ids))")
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = flatten(batch["text"])
        bounds = chunk_offsets(data, offsets, chunk_bytes)
        texts = split_at_offsets(data, bounds)
        chunks = {
            "doc": batch["doc"].take(
                np.searchsorted(offsets, bounds[:-1], "right") - 1
            ),
            "fingerprint": pa.array(fingerprints(texts), pa.binary()),
            "text": texts.cast(pa.binary()).view(pa.string()),
        }
        yield pa.record_batch(chunks).filter(np.diff(bounds) >= _HASH_WINDOW)


def _assemble_tokens(
    texts: pa.Array, chunks: pa.Array, tokenizer: SharedTokenizer, chunk_bytes: int
) -> pa.Array:
    encoder = tokenizer.tool(Encoder)
    shared_ids = dict(zip(*map(as_bytes, chunks.flatten().flatten())))
    data, offsets = flatten(texts)
    bounds = chunk_offsets(data, offsets, chunk_bytes)
    segments = np.array(
        [shared_ids.get(key) for key in fingerprints(split_at_offsets(data, bounds))],
        object,
    )
    is_unique = np.equal(segments, None)
    reused_bytes = reduce_rows(
        np.add, np.diff(bounds) * ~is_unique, np.searchsorted(bounds, offsets)
    )

    # Merge a document's consecutive unshared chunks into one segment, so their boundaries need no repair.
    is_start = np.isin(bounds[:-1], offsets) | ~(is_unique & np.roll(is_unique, 1))
    bounds, segments, is_unique = (
        bounds[np.append(is_start, True)],
        segments[is_start],
        is_unique[is_start],
    )
    segments[is_unique] = np.array(
        as_bytes(encoder.of_texts(split_at_offsets(data, bounds).filter(is_unique))),
        object,
    )

    for first, last, left, window_ids, right in _compute_boundary_repairs(
        segments, bounds, data, offsets, encoder
    ):
        segments[first] = segments[first].removesuffix(left) + window_ids
        segments[first + 1 : last] = b""
        segments[last] = segments[last].removeprefix(right)
    ids, segment_offsets = encoder.unpack(pa.array(segments, pa.large_binary()))
    id_offsets = segment_offsets[np.searchsorted(bounds, offsets)].astype(np.int32)
    id_lists = pa.ListArray.from_arrays(id_offsets, ids.astype(np.int32))
    return pa.StructArray.from_arrays(
        [id_lists, reused_bytes.astype(np.int64)], ["ids", "reused"]
    )


def _compute_boundary_repairs(
    segments: np.ndarray,
    bounds: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    encoder: Encoder,
) -> list[tuple[int, int, bytes, bytes, bytes]]:
    """Re-encode windows around the segment boundaries inside each text and return one repair per window.

    A repair holds the indices of the window's first and last segments, then the packed ids of its
    overlap with the first segment, of the whole window, and of its overlap with the last segment.

    A window is resolved when both of its ends fall on token boundaries of the segments, and its first
    and last tokens match the segments' tokens there. Every pair of adjacent tokens is then adjacent in
    some valid encoding, and only one token sequence has that property.
    """
    inner = np.flatnonzero(~np.isin(bounds, offsets))
    next_text = np.searchsorted(offsets, bounds[inner])
    words = encoder.word_starts(data, offsets)
    text_bounds = set(offsets.tolist())
    id_size = encoder.id_type.itemsize
    radius = np.full(len(inner), _INITIAL_REPAIR_RADIUS)
    resolved = {}
    while True:
        lows = np.maximum(bounds[inner] - radius, offsets[next_text - 1])
        highs = np.minimum(bounds[inner] + radius, offsets[next_text])
        windows = _merge_overlapping_windows(
            words[words.searchsorted(lows, "right") - 1],
            words[words.searchsorted(highs)],
        )
        pending = [window for window in windows if window not in resolved]
        if not pending:
            return [resolved[window] for window in windows]
        spans = [
            (low, bounds[inner[start]], bounds[inner[end - 1]], high)
            for start, end, low, high in pending
        ]
        parts = [
            part.tobytes()
            for a, b, c, d in spans
            for part in (data[a:b], data[a:d], data[c:d])
        ]
        encoded = as_bytes(encoder.of_texts(pa.array(parts, pa.large_binary())))
        for (start, end, low, high), (left, window_ids, right) in zip(
            pending, batched(encoded, 3)
        ):
            first, last = inner[start] - 1, inner[end - 1]
            left_ok = segments[first].endswith(left) and (
                low in text_bounds or window_ids[:id_size] == left[:id_size]
            )
            right_ok = segments[last].startswith(right) and (
                high in text_bounds or window_ids[-id_size:] == right[-id_size:]
            )
            if left_ok and right_ok:
                resolved[start, end, low, high] = first, last, left, window_ids, right
            else:
                radius[start:end] *= 2


def _merge_overlapping_windows(
    lows: np.ndarray, highs: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping windows and return each result's range of input indices and range of bytes."""
    lows = np.minimum.accumulate(lows[::-1])[::-1]
    highs = np.maximum.accumulate(highs)
    starts = np.flatnonzero(lows >= np.append(0, highs)[:-1])
    ends = np.append(starts, len(lows))[1:]
    return list(
        zip(
            starts.tolist(),
            ends.tolist(),
            lows[starts].tolist(),
            highs[ends - 1].tolist(),
        )
    )
