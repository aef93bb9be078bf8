"""Token alignment between two tokenizers, per document and aggregated over the corpus.

Used to distill a model into one with a different vocabulary. Texts are tokenized once and never
shuffled. Only id pair counts are shuffled, and those are pre-aggregated within each task.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.llm.batches import (
    split_at_offsets,
    flatten,
    lengths_to_offsets,
    slice_batches,
    text_slices,
)
from tractmark.llm.tables import Workspace
from tractmark.llm.token_windows import (
    BOTH_END,
    ByteLevelSide,
    SharedSentencePiece,
    Tokens,
    WindowAligner,
    group_ends,
    linked_ids,
)
from tractmark.llm.tokenizer import SharedTokenizer
from tractmark.operators.joins import union_by_name
from tractmark.schemas import BINARY, LONG, build_schema
from tractmark.sources.scratch import stage

_PACKED_COLUMNS = ["a_ids", "b_ids", "steps"]
_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED_SCHEMA = build_schema(
    doc_id=LONG,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    **dict.fromkeys(_PACKED_COLUMNS, BINARY),
)
_LINKS_PER_SLICE = 2**19
_MAX_BUFFERED_PAIRS = 2**20


class AlignedCorpus:
    """Token alignment of ``documents`` between byte-level tokenizer ``a`` and SentencePiece tokenizer ``b``.

    Each text is prefixed with a space. Two tokens are *linked* if their byte ranges overlap, and a
    *group* ends at every token boundary that both tokenizers share. ``rows`` has one row per
    document: a ``serial`` row id, ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``, and the packed alignment that the methods below read.

    No special tokens are added, and special token strings are treated as plain text. Texts are never
    truncated. A text has no tokens if it is null or empty, or if either tokenizer's tokens do not
    reproduce it byte for byte. Duplicate rows are counted separately, other columns are ignored, and
    empty input produces empty output.
    """

    def __init__(
        self, documents: DataFrame, a: SharedTokenizer, b: SharedSentencePiece
    ):
        definition = a.definition()
        added_ids = [token["id"] for token in definition["added_tokens"]]
        self._n_ids = max(
            max([*definition["model"]["vocab"].values(), *added_ids]) + 1, b.n_ids
        )
        self._id_type = np.dtype(np.uint16 if self._n_ids < 2**16 else np.uint32)
        texts = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
        )
        aligned = texts.mapInArrow(
            partial(_align_batches, a=a, b=b, id_type=self._id_type), _ALIGNED_SCHEMA
        )
        with Workspace(documents.sparkSession):
            with_row_ids = aligned.select(
                F.monotonically_increasing_id().alias("serial"), "*"
            )
            self.rows = stage(
                with_row_ids,
                compression="zstd",
                **{"parquet.enable.dictionary": "false"},
            )

    def groups(self) -> Column:
        """Return a column for ``rows`` that lists the groups in order, each with id arrays ``a`` and ``b``."""
        return self._of_alignments(
            _build_groups, "array<struct<a: array<int>, b: array<int>>>"
        )

    def groups_text(self) -> Column:
        """Return a column for ``rows`` with groups formatted as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        return self._of_alignments(_GroupWriter(self._n_ids), "string")

    def pair_counts(self) -> DataFrame:
        """Return ``n_links`` per ``(a_id, b_id)`` pair; ``is_best`` flags each B id's most frequent pairs."""
        count_pairs = partial(_count_pairs, id_type=self._id_type)
        partial_counts = self.rows.select(*_PACKED_COLUMNS).mapInArrow(
            count_pairs, "pair long, n_links long"
        )
        counts = partial_counts.groupBy("pair").agg(
            *aliased_columns(n_links="sum(n_links)")
        )
        counts = counts.select(
            *aliased_columns(a_id="int(pair >> 32)", b_id="int(pair & 4294967295)"),
            "n_links",
        )
        # Window partitions are bounded: each B id has at most one row per A id.
        return with_columns(
            counts, is_best="n_links = max(n_links) OVER (PARTITION BY b_id)"
        )

    def link_support(self, pairs_per_shard: int = 2**22) -> DataFrame:
        """Measure how common each document's links are in the corpus, keyed by ``serial``.

        ``n_best`` counts the links whose pair has ``is_best`` set, ties included, and ``count_sum``
        sums the pair counts of all the document's links. Links far outnumber distinct pairs, so the
        pair counts are broadcast, in shards of about ``pairs_per_shard`` with one scan per shard.
        """
        spark = self.rows.sparkSession
        with Workspace(spark) as workspace:
            counts = workspace.stage(self.pair_counts())
            n_shards = math.ceil((counts.count() + 1) / pairs_per_shard)
            shard_results = []
            for shard in range(n_shards):
                shard_df = counts.filter(
                    f"pmod(xxhash64(a_id, b_id), {n_shards}) = {shard}"
                )
                shard_df = shard_df.selectExpr(
                    "shiftleft(bigint(a_id), 32) | b_id AS pair", "is_best", "n_links"
                )
                broadcast = spark.sparkContext.broadcast(
                    [c.to_numpy() for c in shard_df.toArrow().sort_by("pair")]
                )
                compute_support = partial(
                    _compute_support, shard=broadcast, id_type=self._id_type
                )
                packed = self.rows.select("serial", *_PACKED_COLUMNS)
                support = packed.mapInArrow(
                    compute_support, "serial long, n_best long, total long"
                )
                shard_results.append(workspace.stage(support))
                broadcast.destroy()
            totals = aliased_columns(n_best="sum(n_best)", count_sum="sum(total)")
            return workspace.keep(
                union_by_name(shard_results).groupBy("serial").agg(*totals)
            )

    def _of_alignments(
        self, function: Callable[..., pa.Array], result_type: str
    ) -> Column:
        id_type = self._id_type

        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in _slice_by_links(
                map(pa.RecordBatch.from_struct_array, batches)
            ):
                yield function(*_unpack_batch(batch, id_type))

        return F.arrow_udf(apply, result_type)(F.struct(*_PACKED_COLUMNS))


def _align_batches(
    batches: Iterator[pa.RecordBatch],
    a: SharedTokenizer,
    b: SharedSentencePiece,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    aligner = WindowAligner(a.tool(ByteLevelSide), b.side(), id_type)
    for batch in slice_batches(batches):
        a_tokens, b_tokens, packed_steps = aligner.align(batch["text"])
        steps, offsets = flatten(packed_steps)
        bounds = [
            a_tokens.offsets,
            b_tokens.offsets,
            _group_offsets(steps, offsets),
            offsets,
        ]
        packed = [
            column.cast(pa.binary())
            for column in (a_tokens.packed(), b_tokens.packed(), packed_steps)
        ]
        yield pa.record_batch(
            [batch["doc_id"], *map(np.diff, bounds), *packed], _ALIGNED_SCHEMA.names
        )


def _slice_by_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["steps"], _LINKS_PER_SLICE)
    )


def _unpack_batch(batch: pa.RecordBatch, id_type: np.dtype) -> tuple[np.ndarray, ...]:
    """Return the batch's flattened A ids, B ids and steps, and the row offsets into the steps."""
    a, b = (Tokens.unpacked(batch[name], id_type) for name in ("a_ids", "b_ids"))
    return a.ids, b.ids, *flatten(batch["steps"])


def _group_offsets(steps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.flatnonzero(steps == BOTH_END).searchsorted(offsets)


def _encode_link_pairs(
    batch: pa.RecordBatch, id_type: np.dtype
) -> tuple[pa.Array, np.ndarray]:
    """Pack each link's two ids into one int64 key, and return the keys with the row offsets."""
    *aligned, offsets = _unpack_batch(batch, id_type)
    a, b = linked_ids(*aligned)
    return pa.array(a.astype(np.int64) << 32 | b), offsets


def _count_pairs(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_pair = pa.Table.from_batches(partial_counts).group_by(
            "pair", use_threads=False
        )
        return (
            by_pair.aggregate([("n_links", "sum")])
            .rename_columns({"n_links_sum": "n_links"})
            .to_batches()
        )

    buffer = []
    for batch in _slice_by_links(batches):
        counts = pc.value_counts(_encode_link_pairs(batch, id_type)[0])
        buffer.append(pa.record_batch(counts.flatten(), ["pair", "n_links"]))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_PAIRS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _compute_support(
    batches: Iterator[pa.RecordBatch], shard: Broadcast, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    # Append a sentinel entry of zeros for pairs that belong to other shards.
    shard_keys, *metrics = (np.append(column, 0) for column in shard.value)
    for batch in _slice_by_links(batches):
        pairs, offsets = _encode_link_pairs(batch, id_type)
        pairs = pairs.dictionary_encode()
        indices = shard_keys[:-1].searchsorted(pairs.dictionary)
        indices[shard_keys[indices] != pairs.dictionary] = -1
        sums = [
            np.diff(lengths_to_offsets(metric[indices][pairs.indices])[offsets])
            for metric in metrics
        ]
        yield pa.record_batch([batch["serial"], *sums], ["serial", "n_best", "total"])


def _build_groups(
    a_ids: np.ndarray, b_ids: np.ndarray, steps: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    def to_list_array(
        list_offsets: np.ndarray, values: np.ndarray | pa.Array
    ) -> pa.Array:
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), values)

    id_lists = map(
        to_list_array,
        group_ends(steps),
        (a_ids.astype(np.int32), b_ids.astype(np.int32)),
    )
    return to_list_array(
        _group_offsets(steps, offsets),
        pa.StructArray.from_arrays(list(id_lists), ["a", "b"]),
    )


class _GroupWriter:
    """Formats groups as text, using a lookup table of every id with each trailing delimiter."""

    _MARKS = (",", "|", ";", "")

    def __init__(self, n_ids: int):
        self._n_ids, self._written = n_ids, None

    def __call__(
        self,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        steps: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Array:
        if self._written is None:
            id_strings = pa.array(np.arange(self._n_ids)).cast(pa.string())
            delimited = [
                pc.binary_join_element_wise(id_strings, delimiter, "")
                for delimiter in self._MARKS
            ]
            self._written = pa.concat_arrays(delimited)
        a_ends, b_ends = group_ends(steps)
        b_starts = a_ends[1:] + b_ends[:-1]
        ends = a_ends + b_ends
        is_side_start = np.zeros(ends[-1] + 1, bool)
        is_side_start[b_starts] = is_side_start[ends] = True
        is_a = np.logical_xor.accumulate(is_side_start[:-1])
        lookup_indices = np.empty(ends[-1], np.int32)
        lookup_indices[is_a], lookup_indices[~is_a] = a_ids, b_ids
        text_ends = ends[_group_offsets(steps, offsets)]
        lookup_indices[b_starts - 1] += self._n_ids
        lookup_indices[ends[1:] - 1] += 2 * self._n_ids
        lookup_indices[np.unique(text_ends)[1:] - 1] += self._n_ids
        data, byte_offsets = flatten(self._written.take(lookup_indices))
        return split_at_offsets(data, byte_offsets[text_ends]).cast(pa.string())
