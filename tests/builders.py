"""Helpers for building small test tables and geometries."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractmark.schemas import GEOMETRY_TYPE, INPUT_SCHEMAS, LONG, build_schema

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def make_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Mappings may omit null columns."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame. ``schema`` is a ``StructType``, an input table name or a DDL string."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def areas(spark: SparkSession, geometries: Mapping[int, list]) -> DataFrame:
    return frame(
        spark, geometries.items(), build_schema(area_id=LONG, geometry=GEOMETRY_TYPE)
    )


def write_inputs(
    input_dir: Path, tables: Mapping[str, Iterable], skip: Iterable[str] = ()
) -> str:
    """Write the input tables as Parquet. Tables in neither ``tables`` nor ``skip`` are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS.keys() - skip:
        pq.write_table(
            make_arrow_table(tables.get(name, []), INPUT_SCHEMAS[name]),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def make_ring(*vertices: tuple[float, float]) -> list[tuple[float, float]]:
    """Build a closed ring from (lon, lat) vertices."""
    return [(float(lon), float(lat)) for lon, lat in (*vertices, vertices[0])]


def make_box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_response(
    response_id: int,
    location_id: int,
    geocoder: str,
    body: str | None,
    hours: float = 0,
    **overrides,
) -> dict:
    """Build a response log record for a request sent ``hours`` after ``START_TIME`` (HTTP 200 by default)."""
    sent_at = START_TIME + timedelta(hours=hours)
    ids = {"response_id": response_id, "location_id": location_id, "geocoder": geocoder}
    timestamps = {"sent_at": sent_at, "logged_at": sent_at}
    return {**ids, **timestamps, "attempt": 1, "status": 200, "body": body, **overrides}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    return dict(df.selectExpr(key, value).collect())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override the session configuration for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
