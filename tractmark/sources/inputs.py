"""Locate, read and validate the tables in the input folder."""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tractmark.concurrency import ThreadSafeCache
from tractmark.schemas import INPUT_SCHEMAS
from tractmark.sources.errors import InputError
from tractmark.sources.files import SharedPath
from tractmark.sources.lineage import (
    Source,
    SourceStates,
    find_changed_sources,
    compute_row_digest,
    propagate_staleness,
)
from tractmark.sources.location_csv import read_locations_csv
from tractmark.sources.ruca import read_ruca_csv
from tractmark.sources.shapefiles import read_layer_files
from tractmark.sources.store import TableStore
from tractmark.sources.text_lines import read_numbered_lines

# Tables that can also be supplied in raw form, mapped to their file or folder name and reader.
RAW_SOURCES = {
    "locations": ("locations.csv", read_locations_csv),
    "location_lines": ("deliveries", read_numbered_lines),
    "layer_files": ("shapefiles", read_layer_files),
    "ruca_sheet": ("ruca_sheet.csv", read_ruca_csv),
}

# Row digests keyed by file signature, so that each table is scanned at most once per process.
_digest_cache: ThreadSafeCache[str] = ThreadSafeCache()


class InputFolder:
    """Input tables, each stored as a Parquet file or folder named ``<table>.parquet``, or in raw form.

    A table of the same name that a job has written to the folder takes precedence over both, so
    jobs can be chained by using one folder for input and output. ``overrides`` maps table names to
    Parquet paths and takes precedence over anything in the folder. A table's location is resolved
    on first use and cached, so a job is not affected by its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, list[str]] | None = None,
    ):
        self.spark = spark
        self._overrides = overrides or {}
        self.written = TableStore(spark, str(folder))
        self.root = self.written.root
        self._parquet_paths: ThreadSafeCache[list[str]] = ThreadSafeCache()
        self._signatures: ThreadSafeCache[str] = ThreadSafeCache()
        self._raw_tables: ThreadSafeCache[DataFrame] = ThreadSafeCache()

    def parquet_paths(self, table: str) -> list[str]:
        """Return the table's Parquet paths, or an empty list if it is missing or exists only in raw form."""

        def resolve_paths() -> list[str]:
            preferred_paths = self._overrides.get(table) or self.written.paths(table)
            return preferred_paths or self._if_present(f"{table}.parquet")

        return self._parquet_paths.get(table, resolve_paths)

    def has(self, table: str) -> bool:
        return bool(self.parquet_paths(table) or self._raw_paths(table))

    def paths(self, table: str) -> list[str]:
        """Return the Parquet or raw paths the table is read from. Raises :class:`InputError` if missing."""
        paths = self.parquet_paths(table) or self._raw_paths(table)
        if not paths:
            raise InputError(f"table {table} is missing from {self.root}")
        return paths

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Call :meth:`check` first if the files may not match it."""
        if paths := self.parquet_paths(table):
            return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(*paths)
        return self._raw_tables.get(
            table, partial(self._read_raw, table, *self.paths(table))
        )

    def source(self, table: str) -> Source:
        """Return the table as a :class:`Source` for lineage tracking."""
        signature = self.signature(table)
        return Source(
            table,
            signature,
            partial(
                _digest_cache.get,
                signature,
                lambda: compute_row_digest(self.read(table)),
            ),
        )

    def sources(self, *tables: str) -> list[Source]:
        """Return a :class:`Source` for each of the given tables that exists."""
        return [self.source(table) for table in tables if self.has(table)]

    def derived(self, table: str, sources: Sequence[str]) -> DataFrame | None:
        """Read a table that a job wrote to this folder; None if it is missing or an existing source has changed."""
        is_up_to_date = self.written.has(table) and self.written.is_current(
            table, self.sources(*sources)
        )
        return self.written.read(table) if is_up_to_date else None

    def signature(self, table: str) -> str:
        """Return a hash of the table's file paths, sizes and modification times, cached per instance."""

        def compute_signature() -> str:
            file_signatures = " ".join(
                SharedPath(self.spark, path).signature() for path in self.paths(table)
            )
            return hashlib.sha256(file_signatures.encode()).hexdigest()

        return self._signatures.get(table, compute_signature)

    def check(self, *tables: str) -> None:
        """Validate the tables, raising a single :class:`InputError` that lists all errors found."""
        errors = [error for table in tables for error in self._problems(table)]
        if errors:
            raise InputError("; ".join(errors))

    def _raw_paths(self, table: str) -> list[str]:
        return self._if_present(RAW_SOURCES[table][0]) if table in RAW_SOURCES else []

    def _read_raw(self, table: str, path: str) -> DataFrame:
        return RAW_SOURCES[table][1](self.spark, path)

    def _if_present(self, name: str) -> list[str]:
        path = self.root / name
        return [str(path)] if path.exists() else []

    def _problems(self, table: str) -> list[str]:
        try:
            paths = self.parquet_paths(table)
            actual_types = dict(
                (self.spark.read.parquet(*paths) if paths else self.read(table)).dtypes
            )
        except InputError as error:
            return [str(error)]
        except AnalysisException:
            return [f"table {table} holds no Parquet files"]
        return [
            f"{table}.{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
            for field in INPUT_SCHEMAS[table]
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]


def get_source_states(
    inputs: InputFolder, store: TableStore
) -> dict[str, SourceStates]:
    """Classify the sources of each table in ``store`` as 'unchanged', 'changed', 'absent' or 'stale'.

    Sources are looked up in both the input folder and the store's folder. A source is 'stale' if it
    is unchanged itself but depends, directly or transitively, on a changed source.
    """
    folders = inputs, InputFolder(store.spark, str(store.root))

    def get_state(table: str, name: str) -> str:
        if name in INPUT_SCHEMAS:
            sources = [source for folder in folders for source in folder.sources(name)]
        else:
            sources = [
                folder.written.as_source(name)
                for folder in folders
                if folder.written.has(name)
            ]
        if not sources:
            return "absent"
        return (
            "changed"
            if len(find_changed_sources(store.lineage(table), sources)) == len(sources)
            else "unchanged"
        )

    tables = filter(store.has, store.root.names())
    direct_states = {
        table: {name: get_state(table, name) for name in store.lineage(table)}
        for table in tables
    }
    return propagate_staleness(direct_states)
