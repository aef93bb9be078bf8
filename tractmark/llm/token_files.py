"""Store a corpus as a single compressed sequence of token ids with random access.

The folder contains two Parquet tables, so it is committed and read like any other Spark output:

* ``segments``: runs of whole documents encoded as directly addressable codes, without Parquet compression,
  along with their ``shard``, the ``shard_offset`` of their first token, and document ids and end offsets;
* ``shards``: each shard's global offset, ``shard_start``. This table is written last.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.llm.addressable_codes import (
    LEVEL_TYPE,
    decode_all,
    decode_at,
    encode_levels,
)
from tractmark.llm.batches import (
    SLICE_BYTES,
    split_at_offsets,
    limit_arrow_batch_size,
    slice_batches,
    text_slices,
)
from tractmark.llm.tables import Workspace, with_exclusive_cumsum
from tractmark.llm.tokenizer import LOOKUP_BYTES, Encoder, SharedTokenizer
from tractmark.operators.joins import broadcast_if_small

_SEGMENT_SCHEMA = (
    "shard int, shard_offset long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    f"levels array<{LEVEL_TYPE}>"
)
# Rows are large, so flush pages and row groups by size rather than by row count.
_SEGMENT_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}
# Positions are matched to segments with an equi-join on chunks of this many tokens.
_CHUNK_SIZE = 2**18


class TokenFiles:
    """Reads and writes the token files in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        limit_arrow_batch_size(spark)

    def write(
        self,
        documents: DataFrame,
        tokenizer: SharedTokenizer,
        end_id: int,
        segment_bytes: int = SLICE_BYTES,
    ) -> None:
        """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order.

        The folder must be new. Each segment holds about ``segment_bytes`` of text, or a single larger
        document in full. Null or empty text produces only ``end_id``. All rows are written, including
        duplicates; null ids sort last and ties are broken by a hash of the text. Other columns are
        ignored. Empty input produces files with no tokens.
        """
        texts = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
        )
        texts = with_columns(texts, digest="xxhash64(text)")
        sort_keys = [F.asc_nulls_last("doc_id"), "digest"]
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))
        segments = sorted_texts.mapInArrow(
            partial(_encode_segments, tokenizer, end_id, segment_bytes, schema),
            _SEGMENT_SCHEMA,
        )
        segments.write.options(**_SEGMENT_WRITE_OPTIONS).parquet(
            f"{self.folder}/segments"
        )

        shard_sizes = (
            self._stored_segments()
            .groupBy("shard")
            .agg(*aliased_columns(n_tokens="sum(n_tokens)"))
        )
        with Workspace(self.spark) as workspace:
            shards = with_exclusive_cumsum(
                shard_sizes, "shard_start", F.col("n_tokens"), ["shard"], workspace
            )
            shards.select("shard", "shard_start").write.parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit) for each document."""
        return self._segments().mapInArrow(
            _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct 0-based ``position``, dropping those out of range."""
        segments = self._segments()
        chunk_expr = f"explode(sequence(start DIV {_CHUNK_SIZE}, (start + n_tokens) DIV {_CHUNK_SIZE})) AS stretch"
        positions_by_segment = (
            positions.selectExpr(
                "bigint(position) AS position", f"position DIV {_CHUNK_SIZE} AS stretch"
            )
            .distinct()
            .join(segments.selectExpr("start", "n_tokens", chunk_expr), "stretch")
            .where("position >= start AND position < start + n_tokens")
            .groupBy("start")
            .agg(*aliased_columns(positions="collect_list(position)"))
        )
        matched_segments = segments.select("start", "levels").join(
            positions_by_segment, "start"
        )
        return matched_segments.mapInArrow(
            _read_tokens_at_positions, "position long, token_id long"
        )

    def _stored_segments(self) -> DataFrame:
        return self.spark.read.schema(_SEGMENT_SCHEMA).parquet(
            f"{self.folder}/segments"
        )

    def _segments(self) -> DataFrame:
        shards = self.spark.read.schema("shard int, shard_start long").parquet(
            f"{self.folder}/shards"
        )
        segments = self._stored_segments().join(broadcast_if_small(shards), "shard")
        return with_columns(segments, start="shard_start + shard_offset")


def _encode_segments(
    tokenizer: SharedTokenizer,
    end_id: int,
    segment_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder, shard_offset = tokenizer.tool(Encoder), 0
    for batch in slice_batches(batches, max(segment_bytes, LOOKUP_BYTES)):
        encoded = encoder.of_texts(batch["text"])
        for row_slice in text_slices(batch["text"], segment_bytes):
            ids, offsets = encoder.unpack(encoded[row_slice])
            ids = np.insert(ids.astype(np.uint32), offsets[1:], end_id)
            segment = {
                "shard": TaskContext.get().partitionId(),
                "shard_offset": shard_offset,
                "n_tokens": len(ids),
                "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                "doc_ends": offsets[1:] + np.arange(1, len(offsets)),
                "levels": encode_levels(ids),
            }
            shard_offset += len(ids)
            yield pa.RecordBatch.from_pylist([segment], schema)


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in _iter_rows(batches):
        ids = decode_all(segment["levels"], segment["n_tokens"])
        offsets = np.array([0, *segment["doc_ends"]])
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": split_at_offsets(
                    ids.view(np.uint8), offsets * ids.itemsize
                ).cast(pa.binary()),
            }
        )


def _read_tokens_at_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for segment in _iter_rows(batches):
        positions = np.array(segment["positions"])
        ids = decode_at(segment["levels"], positions - segment["start"])
        yield pa.record_batch({"position": positions, "token_id": ids.astype(np.int64)})


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from (row.as_py() for row in batch.to_struct_array())
