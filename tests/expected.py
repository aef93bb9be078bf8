"""Helpers for running the library's reference SQL in DuckDB and comparing tables."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tractmark.jobs.sql import resolve_dependencies, load_statement
from tractmark.schemas import INPUT_SCHEMAS


class ExpectedResults:
    """Input tables and cached reference SQL results for one directory. ``overrides`` replaces tables by name."""

    def __init__(self, input_dir: str, **overrides: pa.Table):
        self.connection = duckdb.connect(config={"threads": 4})
        self._computed = {*INPUT_SCHEMAS, *overrides}
        for name, arrow_table in overrides.items():
            self.connection.from_arrow(arrow_table).create(name)
        for table in INPUT_SCHEMAS.keys() - overrides:
            path = Path(input_dir) / f"{table}.parquet"
            self.connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")

    def table(self, name: str) -> pa.Table:
        if name not in self._computed:
            for step in [*resolve_dependencies(name), name]:
                if step not in self._computed:
                    self.connection.execute(
                        f"CREATE TABLE {step} AS {load_statement(step)}"
                    )
                    self._computed.add(step)
        return self.query(f"FROM {name}")

    def frame(self, name: str) -> pd.DataFrame:
        return self.table(name).to_pandas()

    def query(self, sql: str) -> pa.Table:
        return pa.table(self.connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        check_exact=False,
        rtol=1e-9,
        atol=1e-7,
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    columns, exact_cols, float_cols = {}, [], []
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            assert not pc.any(column.is_nan()).as_py(), f"{name} holds NaN"
            columns[name] = column.to_pandas()
            float_cols.append(name)
        else:
            normalized = (
                column.cast(pa.int64())
                if pa.types.is_timestamp(column.type)
                else column
            )
            columns[name] = pd.Series(map(repr, normalized.to_pylist()), dtype=object)
            exact_cols.append(name)
    return pd.DataFrame(columns).sort_values(exact_cols + float_cols, ignore_index=True)
