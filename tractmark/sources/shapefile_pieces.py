"""Split a large shapefile into smaller chunks at the record offsets in its ``.shx`` index.

Each component file is split independently by copying byte ranges. The chunks cover it without gaps or
overlaps regardless of the index, so a corrupt index can only produce chunks that fail to decode.
"""

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tractmark.functions.basics import aliased_columns
from tractmark.schemas import BINARY, INT, STRING, build_schema
from tractmark.sources.scratch import stage

# Header size of a .shp or .shx file. Offsets and lengths stored in these files are in 16-bit words.
HEADER_BYTES = 100

_CHUNK_SCHEMA = build_schema(
    stem=STRING, records_before=INT, ending=STRING, file_bytes=BINARY
)


def find_large_shapefiles(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Return ``stem``, ``shx`` and ``dbf_bytes`` for shapefiles over ``piece_bytes`` with exactly one index."""
    aggregates = aliased_columns(
        shx="max(if(ending = 'shx', file_bytes, NULL))",
        dbf_bytes="sum(if(ending = 'dbf', length(file_bytes), 0))",
        is_large=f"count_if(ending = 'shx') = 1 AND sum(length(file_bytes)) > {piece_bytes}",
        has_shapes="bool_or(ending = 'shp')",
    )
    large_shapefiles = (
        files.groupBy("stem").agg(*aggregates).where("is_large AND has_shapes")
    )
    return stage(large_shapefiles.select("stem", "shx", "dbf_bytes"))


def split_into_chunks(
    files: DataFrame, large_shapefiles: DataFrame, piece_bytes: int
) -> DataFrame:
    """Split each shapefile from :func:`find_large_shapefiles` into smaller ones, keyed by ``records_before``."""
    indexed_files = files.where("ending != 'shx'").join(large_shapefiles, "stem")
    return indexed_files.mapInArrow(
        partial(_split_file_batches, piece_bytes=piece_bytes), _CHUNK_SCHEMA
    )


def _split_file_batches(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_struct_array()):
        stem, extension, shx, dbf_bytes = (
            file[name].as_py() for name in ("stem", "ending", "shx", "dbf_bytes")
        )
        content = memoryview(file["file_bytes"].as_buffer())
        start_records, offsets = _compute_chunk_boundaries(shx, dbf_bytes, piece_bytes)
        for start_record, end_record, start, end in zip(
            start_records, [*start_records[1:], None], offsets, [*offsets[1:], None]
        ):
            try:
                if extension == "shp":
                    chunk = _slice_shp(content, start, end)
                else:
                    chunk = (
                        _slice_dbf(content, start_record, end_record)
                        if extension == "dbf"
                        else bytes(content)
                    )
            except struct.error:
                chunk = b""
            yield pa.record_batch(
                [[stem], [start_record], [extension], [chunk]],
                schema=to_arrow_schema(_CHUNK_SCHEMA),
            )


def _compute_chunk_boundaries(
    shx: bytes, dbf_bytes: int, piece_bytes: int
) -> tuple[list[int], list[int]]:
    """Return the index of each chunk's first record and its byte offset in the ``.shp`` file."""
    entries = shx[HEADER_BYTES:]
    offsets = 2 * np.frombuffer(entries, ">u4", len(entries) // 8 * 2)[::2].astype(
        np.int64
    )
    cumulative_bytes = np.maximum.accumulate(offsets) + np.arange(
        len(offsets)
    ) * dbf_bytes // max(len(offsets), 1)
    start_records = np.flatnonzero(np.diff(cumulative_bytes // piece_bytes)) + 1
    return [0, *start_records.tolist()], [
        HEADER_BYTES,
        *offsets[start_records].tolist(),
    ]


def _slice_shp(shp: memoryview, start: int, end: int | None) -> bytes:
    end = 2 * struct.unpack_from(">I", shp, 24)[0] if end is None else end
    length = struct.pack(">I", (HEADER_BYTES + end - start) // 2)
    return (
        b"".join([shp[:24], length, shp[28:HEADER_BYTES], shp[start:end]])
        if start <= end
        else b""
    )


def _slice_dbf(dbf: memoryview, start_record: int, end_record: int | None) -> bytes:
    n_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    end_record = n_records if end_record is None else end_record
    records = dbf[header_size:][start_record * record_size : end_record * record_size]
    return b"".join(
        [
            dbf[:4],
            struct.pack("<I", end_record - start_record),
            dbf[8:header_size],
            records,
        ]
    )
