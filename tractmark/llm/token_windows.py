"""Align two tokenisations of the same text, using windows between shared word boundaries.

Both tokenizers encode the full text. The two sequences are split at anchors: byte offsets where both
end a token and continue with a token that starts with a space. A window between two anchors is
usually a single word, so its token ids repeat and serve as the cache key for its alignment.

An alignment has one *step* per link, where a link is a pair of tokens with overlapping byte ranges.
The step records which of the two tokens ends at that link. A group ends where both tokens end.
"""

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tractmark.llm.batches import (
    as_bytes,
    split_at_offsets,
    flatten,
    lengths_to_offsets,
)
from tractmark.llm.tokenizer import Encoder
from tractmark.sources.files import SharedPath

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

_MAX_MODEL_BYTES = 64 * 2**20
_CACHE_BYTES = 48 * 2**20
_BYTES_PER_CACHE_ENTRY = 130
# Bytes that a byte-level vocabulary maps to the same code point. The rest are mapped in order from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Tokens(NamedTuple):
    """Concatenated token ids for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    offsets: np.ndarray

    def only(self, mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the texts selected by ``mask``, leaving the other texts empty."""
        counts = np.diff(self.offsets)
        return Tokens(self.ids[mask.repeat(counts)], lengths_to_offsets(counts * mask))

    def packed(self) -> pa.Array:
        return split_at_offsets(self.ids, self.offsets * self.ids.itemsize)

    @classmethod
    def unpacked(cls, packed: pa.Array, id_type: np.dtype) -> "Tokens":
        data, offsets = flatten(packed)
        return cls(data.view(id_type), offsets // id_type.itemsize)


class Vocabulary:
    """Maps token ids to their byte sequences."""

    def __init__(self, token_bytes: list[bytes]):
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array([len(token) for token in token_bytes], np.int32)
        self.is_spaced = np.array([token.startswith(b" ") for token in token_bytes])

    def spell(self, tokens: Tokens) -> pa.Array:
        data, offsets = flatten(self._spellings.take(tokens.ids))
        return split_at_offsets(data, offsets[tokens.offsets])


class ByteLevelSide(Encoder):
    """Wraps a byte-level tokenizer, encoding special token strings as ordinary text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.tokenizer.encode_special_tokens = True
        remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        config = json.loads(definition)
        entries = config["model"]["vocab"].items()
        bytes_by_id = {
            id_: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, id_ in entries
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.vocabulary = Vocabulary(
            [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode each text with a space prepended."""
        return Tokens(*self.unpack(self.of_texts(_prepend_space(texts))))


class SentencePieceAdapter:
    """Wraps a SentencePiece model, which adds its own leading space to each text."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self.vocabulary = Vocabulary(list(map(self._spelling, range(len(self._model)))))

    def encode(self, texts: pa.Array) -> Tokens:
        encoded = [
            np.array(self._model.encode(text), np.uint32) for text in texts.to_pylist()
        ]
        return Tokens(
            np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )


class SharedSentencePiece:
    """Loads a SentencePiece model file from a local path or URL and broadcasts it."""

    def __init__(self, spark: SparkSession, path: str):
        model = (
            SharedPath(spark, path).read_bytes()
            if "://" in path
            else Path(path).read_bytes()
        )
        if len(model) > _MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        self.n_ids = len(SentencePieceProcessor(model_proto=model))
        self._shared = spark.sparkContext.broadcast({"model": model})

    def side(self) -> SentencePieceAdapter:
        """Return the model adapter, loading it once per Python worker."""
        worker_cache = self._shared.value
        if "side" not in worker_cache:
            worker_cache["side"] = SentencePieceAdapter(worker_cache["model"])
        return worker_cache["side"]


class WindowAligner:
    """Aligns two tokenisations, caching recent windows. ``n_worked_out`` counts cache misses."""

    def __init__(self, a: ByteLevelSide, b: SentencePieceAdapter, id_type: np.dtype):
        self._sides, self._id_type = (a, b), id_type
        self._vocabularies = a.vocabulary, b.vocabulary
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = self.n_worked_out = 0

    def align(self, texts: pa.Array) -> tuple[Tokens, Tokens, pa.Array]:
        """Return both encodings and the alignment steps for each text.

        A text gets no tokens or steps if it is empty or fails to round-trip through either tokenizer.
        """
        encodings = [adapter.encode(texts) for adapter in self._sides]
        prefixed_texts = _prepend_space(texts)
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for vocabulary, tokens in zip(self._vocabularies, encodings):
            is_valid &= pc.equal(vocabulary.spell(tokens), prefixed_texts).to_numpy(
                zero_copy_only=False
            )
        a, b = (
            Tokens(ids.astype(self._id_type), offsets).only(is_valid)
            for ids, offsets in encodings
        )
        a_anchors, b_anchors = self._anchors(a, b)
        steps, offsets = flatten(
            self._recall(
                Tokens(a.ids, a_anchors).packed(), Tokens(b.ids, b_anchors).packed()
            )
        )
        return (
            a,
            b,
            split_at_offsets(steps, offsets[np.searchsorted(a_anchors, a.offsets)]),
        )

    def _anchors(self, *encodings: Tokens) -> list[np.ndarray]:
        """Return each encoding's token indices at text boundaries and where both start a token with a space."""
        candidates, byte_offsets = [], []
        for vocabulary, (ids, offsets) in zip(self._vocabularies, encodings):
            is_candidate = np.append(vocabulary.is_spaced[ids], False)
            is_candidate[offsets] = True
            candidates.append(np.flatnonzero(is_candidate))
            byte_offsets.append(
                lengths_to_offsets(vocabulary.lengths[ids])[candidates[-1]]
            )
        flags = _mark_positions(*byte_offsets)
        return [
            indices[flags[positions] == BOTH_END]
            for indices, positions in zip(candidates, byte_offsets)
        ]

    def _recall(self, a_windows: pa.Array, b_windows: pa.Array) -> pa.Array:
        """Return the alignment steps for each window, computing them only on a cache miss."""
        separator = pa.scalar(b"\xff" * self._id_type.itemsize, pa.large_binary())
        windows = pc.binary_join_element_wise(
            a_windows, b_windows, separator
        ).dictionary_encode()
        if self._memo_bytes > _CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        keys = as_bytes(windows.dictionary)
        cached = pa.array(list(map(self._memo.get, keys)), pa.large_binary())
        misses = pc.indices_nonzero(cached.is_null()).to_numpy()
        row_by_key = np.empty(len(keys), np.int64)
        row_by_key[windows.indices.to_numpy()] = np.arange(len(windows))
        computed = self._work_out(
            a_windows.take(row_by_key[misses]), b_windows.take(row_by_key[misses])
        )
        new_keys = [keys[index] for index in misses.tolist()]
        self._memo.update(zip(new_keys, as_bytes(computed)))
        self._memo_bytes += (
            sum(map(len, new_keys))
            + computed.nbytes
            + _BYTES_PER_CACHE_ENTRY * len(computed)
        )
        return pc.replace_with_mask(cached, cached.is_null(), computed).take(
            windows.indices
        )

    def _work_out(self, *packed_windows: pa.Array) -> pa.Array:
        self.n_worked_out += len(packed_windows[0])
        a, b = (Tokens.unpacked(windows, self._id_type) for windows in packed_windows)
        sides = zip(self._vocabularies, (a, b))
        a_ends, b_ends = (
            lengths_to_offsets(vocabulary.lengths[tokens.ids])
            for vocabulary, tokens in sides
        )
        flags = _mark_positions(a_ends, b_ends)
        ends = np.flatnonzero(flags)
        return split_at_offsets(
            flags[ends[1:]], np.searchsorted(ends, a_ends[a.offsets])
        )


def linked_ids(
    a_ids: np.ndarray, b_ids: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return both token ids of every link in a concatenated batch of aligned texts."""

    def expand_to_links(ids: np.ndarray, is_token_end: np.ndarray) -> np.ndarray:
        return ids[np.cumsum(is_token_end) - is_token_end]

    return expand_to_links(a_ids, steps != B_ENDS), expand_to_links(
        b_ids, steps != A_ENDS
    )


def group_ends(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the token offsets of the group boundaries in each encoding."""
    steps_by_side = (steps[steps != other_side] for other_side in (B_ENDS, A_ENDS))
    return tuple(
        np.append(0, np.flatnonzero(side_steps == BOTH_END) + 1)
        for side_steps in steps_by_side
    )


def _mark_positions(a_positions: np.ndarray, b_positions: np.ndarray) -> np.ndarray:
    flags = np.zeros(a_positions[-1] + 1, np.uint8)
    flags[a_positions] = A_ENDS
    flags[b_positions] |= B_ENDS
    return flags


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
