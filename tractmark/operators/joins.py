"""Joins and aggregations that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractmark.functions.basics import Sql, aliased_columns, with_columns

BROADCAST_LIMIT_ROWS = 1_000_000
SALT_BUCKETS = 2048

_HOT_KEY_SAMPLE_FRACTION = 0.02
_MIN_HOT_KEY_HITS = 4


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def broadcast_if_small(
    df: DataFrame, limit_rows: int = BROADCAST_LIMIT_ROWS
) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``limit_rows`` rows. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= limit_rows else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(join_condition), how)
    return joined.drop(*aliases.values())


def salt(spread_by: Sql) -> Sql:
    """Return the salt bucket for ``spread_by``. Hashing keeps it deterministic across task retries."""
    return f"pmod(hash({spread_by}), {SALT_BUCKETS})"


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Join staged ``rows`` to a ``lookup`` table with few rows per key, salting hot keys.

    Hot keys are detected by sampling, which affects only partitioning, never the result. Pass any join
    hint for ``lookup`` as ``hint``, because one set on the DataFrame itself would be lost during salting.
    """

    def join_with_hint(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return left.join(right.hint(hint) if hint else right, keys, how)

    n_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(key).alias("_hot")
    )
    key_counts = (
        sample.rollup("_hot").count().orderBy(F.desc("count")).take(n_buckets + 1)
    )
    hot_keys = [
        (key_hash, n_buckets * count // key_counts[0]["count"] + 1)
        for key_hash, count in key_counts
        if key_hash is not None
        and count >= max(_MIN_HOT_KEY_HITS, key_counts[0]["count"] / n_buckets)
    ]
    if not hot_keys:
        return join_with_hint(rows, lookup, [key])
    salt_counts = create_broadcast_table(rows.sparkSession, hot_keys, "_hot", "_salts")

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(
            salt_counts, F.xxhash64(key) == F.col("_hot"), "left"
        )
        return with_salt_counts.withColumn("_salt", F.expr(salt_expr)).drop(
            "_hot", "_salts"
        )

    salted_rows = add_salt(rows, f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return join_with_hint(salted_rows, replicated_lookup, [key, "_salt"]).drop("_salt")


def create_broadcast_table(
    spark: SparkSession, pairs: Iterable[tuple[int, int]], *column_names: str
) -> DataFrame:
    """Create a broadcast table of integer pairs. Expects at most a few pairs per shuffle partition."""
    values = ", ".join(f"({first}, {second}L)" for first, second in pairs)
    return F.broadcast(spark.sql(f"VALUES {values}").toDF(*column_names))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sql | None, **aggregates: Sql
) -> DataFrame:
    """Add group-level aggregates to every row. Keys must not be null.

    Rows are salted by the hash of ``spread_by``, and each group's aggregates are joined back to its
    non-empty salt buckets. Callers that have checked that all groups are small can pass ``None``
    to use a window function instead, which saves a shuffle.
    """
    if spread_by is None:
        window = f"OVER (PARTITION BY {', '.join(keys)})"
        return with_columns(
            rows, **{name: f"{sql} {window}" for name, sql in aggregates.items()}
        )
    salted_rows = with_columns(rows, _salt=salt(spread_by))
    group_aggregates = (
        salted_rows.groupBy(*keys)
        .agg(*aliased_columns(_salts="collect_set(_salt)", **aggregates))
        .transform(with_columns, _salt="explode(_salts)")
    )
    return salted_rows.join(group_aggregates, [*keys, "_salt"]).select(
        *rows.columns, *aggregates
    )


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row of each group by ``order``. Also supports streaming DataFrames.

    Uses an aggregate rather than a ranking window, so a hot key shuffles only one row per task.
    """
    return _select_row_per_group("max_by", rows, keys, order)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return _select_row_per_group("min_by", rows, keys, order)


def assert_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError`, with an example key, if rows are not unique by ``keys``."""
    duplicates = rows.groupBy(*keys).count().filter("count > 1")
    n_keys, example = duplicates.agg(F.count("*"), F.min(F.struct(*keys))).first()
    if n_keys:
        raise DuplicateKeyError(
            f"{n_keys} keys occur more than once, such as {example.asDict()}"
        )


def _select_row_per_group(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(name for name in rows.columns if name not in keys)
    row_expr = f"{agg_func}(struct({value_cols}), struct({', '.join(order)}))"
    return (
        rows.groupBy(*keys).agg(*aliased_columns(_row=row_expr)).select(*keys, "_row.*")
    )
