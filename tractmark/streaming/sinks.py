"""Table sinks for streaming queries.

Sinks must be idempotent so that restarts are safe: writing a batch twice must not change what is read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tractmark.functions.basics import Sql
from tractmark.sources.files import SharedPath
from tractmark.sources.scratch import ScratchSpace
from tractmark.sources.store import TableStore

LOCATIONS_PER_PARTITION = 65_536

_MAX_PARTITIONS = 4096


def partition_by_location(locations_per_part: int) -> Sql:
    """Return an expression that partitions by location ID range, so an ordered batch touches few partitions.

    Runs process locations in order. If IDs arrive unordered, narrower ranges rewrite fewer rows per batch.
    """
    return f"location_id DIV {locations_per_part}"


def utc_date(time: Sql) -> Sql:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({time}) / 86400)))"


@dataclass(frozen=True)
class Journal:
    """An append-only Parquet table, partitioned by the date column ``day``.

    Rows are never rewritten. A replayed batch appends its rows again, and ``current`` deduplicates
    them on read. Filters on ``day`` benefit from partition pruning.
    """

    store: TableStore
    name: str
    schema: str
    day: str
    current: Callable[[DataFrame], DataFrame] = lambda df: df.distinct()

    @property
    def folder(self) -> SharedPath:
        return self.store.root / f"{self.name}/days"

    def append(self, df: DataFrame) -> None:
        df.hint("rebalance", self.day).write.parquet(
            str(self.folder), mode="append", partitionBy=self.day
        )

    def read(self) -> DataFrame:
        return self.current(
            self.store.spark.read.schema(self.schema).parquet(str(self.folder))
        )


@dataclass(frozen=True)
class LiveTable:
    """A table of the current rows for each key, partitioned by the integer expression ``part_by``."""

    store: TableStore
    name: str
    part_by: Sql

    @property
    def folder(self) -> SharedPath:
        return self.store.root / self.name

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], withdrawn: Sql = "false"
    ) -> None:
        """Replace all rows for the keys in ``changes_df``, rewriting only the affected partitions.

        Rows matching ``withdrawn`` are tombstones: they delete their key's rows and are not inserted.
        """
        partition_expr = f"int(pmod({self.part_by}, {_MAX_PARTITIONS}))"
        with ScratchSpace(changes_df.sparkSession) as scratch:
            changes_df = scratch.stage(changes_df)
            partition_ids = [
                partition_id
                for (partition_id,) in changes_df.selectExpr(partition_expr)
                .distinct()
                .collect()
            ]
            merged_df = changes_df.filter(f"NOT ({withdrawn})")
            if partition_ids and self.store.has(self.name):
                existing_df = self.store.read(
                    self.name, where=f"part IN ({', '.join(map(str, partition_ids))})"
                )
                merged_df = merged_df.unionByName(
                    existing_df.join(changes_df, list(keys), "anti")
                )
            self.store.replace_parts(
                self.name, partition_ids, merged_df, partition_expr
            )


def follow(
    stream_df: DataFrame,
    table: Journal | LiveTable,
    write_batch: Callable[[DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``write_batch`` per micro-batch, checkpointing under ``table``.

    With a ``trigger_interval``, such as "1 minute", the query runs until it is stopped. Otherwise it
    processes all available data and terminates.
    """
    checkpoint_path = table.folder / "_progress"
    if not checkpoint_path.exists():
        # Write an empty batch so that the table is readable even if no data ever arrives.
        write_batch(table.store.spark.createDataFrame([], stream_df.schema).limit(0))
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint_path))
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
