"""DataFrame operations that avoid shuffling long texts and tolerate key skew."""

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractmark.functions.basics import aliased_columns
from tractmark.llm.batches import limit_arrow_batch_size, matrix_to_lists
from tractmark.operators.joins import broadcast_if_small, create_broadcast_table
from tractmark.sources.scratch import ScratchSpace, stage, stage_if_expensive

DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, digest: long>"
# The maximum number of keys that a Bloom filter is sized for.
BLOOM_FILTER_CAPACITY = 2**24

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_KEYS_PER_FILTER_WORD = 4
# Natural sort key: zero-pads every number in a file path, so that part 100000 sorts after part 99999.
_FILE_SORT_KEY_SQL = f"regexp_replace(regexp_replace(file, '[0-9]+', '{'0' * 19}$0'), '0*([0-9]{{19,}})', '$1')"

# Per-session count of in-progress writes for which shuffle file cleanup was enabled.
_active_cleanup_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


class Workspace(ScratchSpace):
    """A scratch space that cleans up shuffle files as soon as each table has been written."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        limit_arrow_batch_size(spark)

    def stage(self, df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            # These tables are mostly hashes, which do not benefit from dictionary encoding.
            return super().stage(df, **{"parquet.enable.dictionary": "false"})

    def keep(self, df: DataFrame) -> DataFrame:
        """Stage a result that outlives this workspace."""
        with _shuffle_cleanup_enabled(df.sparkSession):
            return stage(df)


def document_key() -> Column:
    """Return a document's join and sort key. It is a struct, so joins match even when the id is null."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the document key as ``doc``, and ``text`` with nulls replaced by empty strings."""
    return documents.select(
        document_key().alias("doc"), F.coalesce("text", F.lit("")).alias("text")
    )


def packed(documents: DataFrame) -> DataFrame:
    """Select the document key as ``doc`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key().alias("doc"), F.struct("*").alias("row"))


def unpacked(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``columns`` replaces the field of the same name or is appended."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def might_contain(table: DataFrame, key: str) -> Column:
    """Return a Bloom filter predicate for whether a row's ``key`` is in the staged ``table``.

    The filter has no false negatives and takes at most 32 MiB. Beyond its capacity the false positive
    rate grows, which slows the downstream join but does not change the result.
    """
    n_words = min(table.count(), BLOOM_FILTER_CAPACITY) // _KEYS_PER_FILTER_WORD + 1
    word_index = F.expr(f"int(pmod(xxhash64({key}), {n_words}))")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({key}) >>> {shift} & 63))"
            for shift in (46, 52, 58)
        )
    )
    nonzero_words = (
        table.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros((1, n_words), np.int64)
    words[0, nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    filter_df = table.sparkSession.createDataFrame(
        pa.table({"words": matrix_to_lists(words)})
    )
    return F.get(filter_df.scalar(), word_index).bitwiseAND(bit_mask) == bit_mask


def left_join_prefiltered(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join wide rows with the staged ``right``, shuffling only those that pass a Bloom filter on ``key``."""
    might_match = might_contain(right, key)
    joined = left.filter(might_match).join(right, key, "left")
    return joined.unionByName(left.filter(~might_match), allowMissingColumns=True)


def with_exclusive_cumsum(
    df: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str | Column],
    workspace: Workspace,
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows, without moving the data to a single partition.

    Rows are range-partitioned and summed within each partition. Only the partition totals are collected.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = workspace.stage(partitioned)
    totals = dict(
        sorted(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    ) or {0: 0}
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(
            create_broadcast_table(df.sparkSession, offsets, "_range", "_start"),
            "_range",
        )
        .withColumn(name, F.col("_start") + F.sum(value).over(running_window) - value)
        .drop("_range", "_start")
    )


def with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Add consecutive row numbers from 0, in storage order or otherwise in the order rows are produced.

    Files are ordered by a natural sort of their paths. Rows read from whole Parquet files are not shuffled.
    """
    df = stage_if_expensive(df)
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.select(
            F.struct("*").alias("row"), metadata.file_path, metadata.row_index
        )
    except AnalysisException:
        return with_row_numbers(stage(df), name)
    indexed = indexed.toDF("row", "file", "place")
    with Workspace(df.sparkSession) as workspace:
        files = workspace.stage(
            indexed.groupBy("file").agg(
                *aliased_columns(n_rows="count(*)", last="max(place)")
            )
        )
        if not files.filter("n_rows <= last").isEmpty():
            return with_row_numbers(
                workspace.keep(
                    unpacked(indexed.sort(F.expr(_FILE_SORT_KEY_SQL), "place"))
                ),
                name,
            )
        order = [F.expr(_FILE_SORT_KEY_SQL), "file"]
        files = workspace.keep(
            with_exclusive_cumsum(files, "before", F.col("n_rows"), order, workspace)
        )
    return unpacked(
        indexed.join(broadcast_if_small(files), "file"),
        **{name: F.expr("before + place")},
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> pa.Table:
    """Collect a deterministic sample of up to ``limit`` staged rows: those with the smallest hash of ``key``."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(2**62))
    # Prefilter so that the many tasks of a large table do not each send a full sample.
    candidates = df.filter(key_hash <= 2.0**62 * (2 * limit + 100) / max(df.count(), 1))
    return candidates.orderBy(key_hash).limit(limit).toArrow().combine_chunks()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, if it is disabled, until the last concurrent write has finished."""
    with _cleanup_lock:
        should_restore = (
            spark in _active_cleanup_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if should_restore:
            _active_cleanup_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if should_restore:
                _active_cleanup_counts[spark] -= 1
                if not _active_cleanup_counts[spark]:
                    del _active_cleanup_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
