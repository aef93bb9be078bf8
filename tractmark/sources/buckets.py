"""Bucketed Parquet tables, which avoid a shuffle for joins and aggregations on the bucket key.

Spark only reads bucketing metadata from its catalog. Each directory is therefore registered as an
external table just while it is written or opened, so no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractmark.functions.basics import identifier, quoted
from tractmark.sources.files import SharedPath


def write_bucketed(df: DataFrame, path: str, bucket_key: str) -> int:
    """Write one sorted bucket file per shuffle partition and return the number of buckets."""
    spark = df.sparkSession
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
    # Spark skips this shuffle if the data already has the same partitioning.
    writer = (
        df.repartition(n_buckets, bucket_key)
        .write.bucketBy(n_buckets, bucket_key)
        .sortBy(bucket_key)
    )
    with _temp_table_name(spark) as table:
        writer.saveAsTable(
            table, format="parquet", path=SharedPath(spark, path).absolute()
        )
    return n_buckets


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucket_key: str, n_buckets: int
) -> DataFrame:
    bucket_spec = f"CLUSTERED BY ({identifier(bucket_key)}) SORTED BY ({identifier(bucket_key)}) INTO {n_buckets} BUCKETS"
    schema_ddl = schema.toNullable().toDDL()
    location = quoted(SharedPath(spark, path).absolute())
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {location}"
        )
        return spark.table(table)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table does not affect its files or the DataFrames that read them.
    """
    table = f"spark_catalog.default.tractmark_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
