"""Read and write GeoParquet: Parquet files with geometry metadata under the footer key ``geo``.

Spark's Parquet source can neither write nor expose that key, so pyarrow encodes and decodes it. The
files themselves can be on any file system that Spark supports.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched, chain, compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tractmark.sources.crs import (
    WGS84,
    CrsError,
    crs_from_projjson,
    crs_from_wkt,
    with_crs,
)
from tractmark.sources.errors import InputError
from tractmark.sources.files import SharedPath
from tractmark.sources.scratch import ScratchSpace
from tractmark.sources.store import TableStore
from tractmark.sources.wkb_tables import encode_points

GEOPARQUET_VERSION = "1.1.0"
WKB = "WKB"

_PARQUET_MAGIC = b"PAR1"
_FILE_BYTES = 64 * 2**20
_MAX_CONCURRENT_FILES = 16


class GeoTable(NamedTuple):
    """A DataFrame whose binary geometry columns are tagged with their CRS, plus its GeoParquet metadata."""

    rows: DataFrame
    primary_column: str
    encodings: dict[str, str]


def write_geoparquet(
    store: TableStore, name: str, df: DataFrame, point_columns: Sequence[str]
) -> str:
    """Overwrite a table as GeoParquet and return its folder. The first point column is the primary geometry.

    Tasks build files of bounded size in memory. Spark's text sink writes each as a single line terminated
    by the Parquet magic bytes, so credentials, retries and commits work as for any other Spark write.
    """
    encoded = encode_points(df, point_columns)
    # When "crs" is omitted, the spec defaults to WGS84 in longitude, latitude order.
    column_metadata = {
        column: {"encoding": WKB, "geometry_types": ["Point"]}
        for column in point_columns
    }
    geo_metadata = {
        "version": GEOPARQUET_VERSION,
        "primary_column": point_columns[0],
        "columns": column_metadata,
    }
    schema = to_arrow_schema(encoded.schema).with_metadata(
        {"geo": json.dumps(geo_metadata)}
    )

    def write_part_files(folder: SharedPath) -> None:
        staging_folder = folder / "_drafts"
        files = encoded.mapInArrow(
            partial(_serialize_parquet_files, schema), "content binary"
        )
        writer = files.selectExpr("string(content)").write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(
            str(staging_folder), compression="none", lineSep=_PARQUET_MAGIC.decode()
        )
        staged_paths = [
            staging_folder / name
            for name in staging_folder.names()
            if name.endswith(".txt")
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
            non_empty_paths = list(
                compress(staged_paths, pool.map(SharedPath.size, staged_paths))
            )
            target_paths = (
                folder / f"part-{index:05d}.parquet"
                for index in range(len(non_empty_paths))
            )
            list(pool.map(SharedPath.move_to, non_empty_paths, target_paths))
        if not non_empty_paths:
            (folder / "part-00000.parquet").write_bytes(
                _serialize_parquet_file(schema, iter([]))
            )

    return store.write_files(name, encoded.schema, write_part_files)


def read_geoparquet(spark: SparkSession, path: str) -> GeoTable:
    """Read a GeoParquet file or folder written by any tool, validating the footer of every file.

    Raises :class:`CrsError` for any CRS other than unprojected WGS84 or NAD83, and :class:`InputError`
    if the metadata is missing or inconsistent across files, or the geometry is not WKB.
    """
    layouts = list(_read_distinct_layouts(spark, path))
    if len(layouts) != 1 or layouts[0] is None:
        raise InputError(
            f"the files in {path} do not all have the same, valid GeoParquet metadata"
        )
    primary_column, column_metadata = json.loads(layouts[0])
    df = spark.read.parquet(path)
    for column, (encoding, crs) in column_metadata.items():
        if encoding != WKB or dict(df.dtypes).get(column) != "binary":
            raise InputError(f"{column} in {path} is not a column of well-known binary")
        if crs is None:
            raise CrsError(f"{column} in {path} is not in unprojected WGS84 or NAD83")
        df = with_crs(df, column, crs)
    return GeoTable(
        df,
        primary_column,
        {column: encoding for column, (encoding, _) in column_metadata.items()},
    )


def _serialize_parquet_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        yield pa.record_batch(
            {
                "content": [
                    _serialize_parquet_file(
                        schema, chain([first_batch], batches)
                    ).removesuffix(_PARQUET_MAGIC)
                ]
            }
        )


def _serialize_parquet_file(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> bytes:
    """Serialize batches into one Parquet file until it reaches the target size or the input is exhausted."""
    buffer = pa.BufferOutputStream()
    with pq.ParquetWriter(buffer, schema) as writer:
        while (
            buffer.tell() < _FILE_BYTES and (batch := next(batches, None)) is not None
        ):
            writer.write_batch(batch.cast(schema))
    return buffer.getvalue().to_pybytes()


def _read_distinct_layouts(spark: SparkSession, path: str) -> set[str | None]:
    """Return the distinct layouts of the files under ``path``, stopping early once two are found.

    Executors read the footers that pyarrow can access. The driver reads the rest through Hadoop, in
    small batches. Only the footer of each file is read.
    """

    def read_layout_with_hadoop(uri: str) -> str | None:
        return _parse_footer_layout(SharedPath.of_uri(spark, uri).read_bytes)

    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    with ScratchSpace(spark) as scratch, ThreadPoolExecutor(
        _MAX_CONCURRENT_FILES
    ) as pool:
        footer_results = scratch.stage(
            files.mapInArrow(_try_read_footers, "layout string, unreached string")
        )
        layouts = {
            row.layout
            for row in footer_results.where("unreached IS NULL").distinct().take(2)
        }
        fallback_uris = (
            row.unreached
            for row in footer_results.where("unreached IS NOT NULL").toLocalIterator()
        )
        for uri_batch in batched(fallback_uris, _MAX_CONCURRENT_FILES):
            if len(layouts) < 2:
                layouts.update(pool.map(read_layout_with_hadoop, uri_batch))
    return layouts


def _try_read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's layout. Once pyarrow fails on a file, yield that URI and the rest as ``unreached``."""
    is_reachable = True
    schema = pa.schema({"layout": pa.string(), "unreached": pa.string()})
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        row = {"unreached": uri}
        if is_reachable:
            try:
                row = {"layout": _read_layout_with_pyarrow(uri)}
            except (OSError, pa.ArrowException):
                is_reachable = False
        yield pa.RecordBatch.from_pylist([row], schema)


def _read_layout_with_pyarrow(uri: str) -> str | None:
    fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    with fs.open_input_file(path) as file:
        return _parse_footer_layout(
            lambda n_bytes: file.read_at(
                min(n_bytes, file.size()), max(file.size() - n_bytes, 0)
            )
        )


def _parse_footer_layout(read_tail: Callable[[int], bytes]) -> str | None:
    """Return the primary column and each geometry column's encoding and CRS as JSON, or None if invalid.

    This layout must be the same for all files of a table.
    """
    if not (trailer := read_tail(8)).endswith(_PARQUET_MAGIC):
        return None
    footer = read_tail(int.from_bytes(trailer[:4], "little") + len(trailer))
    try:
        geo_metadata = json.loads(
            pq.read_metadata(pa.BufferReader(_PARQUET_MAGIC + footer)).metadata[b"geo"]
        )
        primary_column = geo_metadata["primary_column"]
        column_metadata = {
            name: (column["encoding"], _get_column_crs(column))
            for name, column in geo_metadata["columns"].items()
        }
    except (AttributeError, KeyError, OSError, TypeError, ValueError):
        return None
    return (
        json.dumps([primary_column, column_metadata], sort_keys=True)
        if primary_column in column_metadata
        else None
    )


def _get_column_crs(column: dict) -> str | None:
    if "crs" not in column:
        return WGS84
    declared_crs = column["crs"]
    return (
        crs_from_wkt(declared_crs)
        if isinstance(declared_crs, str)
        else crs_from_projjson(declared_crs or {})
    )
