"""Read input tables as streaming file sources."""

import math

from pyspark.sql import DataFrame, SparkSession

from tractmark.schemas import INPUT_SCHEMAS
from tractmark.sources.files import SharedPath
from tractmark.sources.inputs import InputFolder
from tractmark.sources.store import TableStore

# Arrival timestamp column of each incrementally loaded table.
ARRIVAL_TIME_COLUMNS = {
    "geocoder_responses": "logged_at",
    "location_lines": "exported_at",
}

_BYTES_PER_FILE = 8 * 2**20


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of ``table``."""
    # By default Spark skips files over a week older than the latest one. Raise maxFileAge to include them.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(INPUT_SCHEMAS[table]).parquet(folder)


def replay_as_stream(
    inputs: InputFolder, table: str, store: TableStore, n_batches: int = 3
) -> DataFrame:
    """Replay an input table in about ``n_batches`` micro-batches. Later runs pick up only new rows.

    Checkpoints are tied to their sources, so the stream always unions the same two. A ``<table>.parquet``
    folder is read in place; a table in any other form is copied to a landing folder in ``store``.
    """
    source_folder = inputs.root / f"{table}.parquet"
    landing_folder = store.root / f"{table}_arrivals"
    if not (source_folder.is_folder() and inputs.paths(table) == [str(source_folder)]):
        _land_new_rows(inputs, table, landing_folder, n_batches)

    def stream_folder(folder: SharedPath) -> DataFrame:
        n_files = sum(not name.startswith(("_", ".")) for name in folder.names())
        # Use a glob because, unlike a plain path, it is allowed to match nothing.
        return read_file_stream(
            inputs.spark,
            f"{folder}/[^_.]*",
            table,
            max(math.ceil(n_files / n_batches), 1),
        )

    return stream_folder(source_folder).union(stream_folder(landing_folder))


def _land_new_rows(
    inputs: InputFolder, table: str, landing_folder: SharedPath, n_batches: int
) -> None:
    """Append the rows missing from the landing folder, range-partitioned into files by arrival time."""
    marker = landing_folder / f"_landed_{inputs.signature(table)}"
    if marker.exists():
        return
    df = inputs.read(table)
    if landing_folder.exists():
        df = df.exceptAll(
            inputs.spark.read.schema(INPUT_SCHEMAS[table]).parquet(str(landing_folder))
        )
    total_bytes = sum(
        SharedPath(inputs.spark, path).size() for path in inputs.paths(table)
    )
    n_files = n_batches * (1 + total_bytes // (n_batches * _BYTES_PER_FILE))
    df.repartitionByRange(n_files, ARRIVAL_TIME_COLUMNS[table]).write.parquet(
        str(landing_folder), mode="append"
    )
    marker.write_text("")
