import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import brute_force_components
from tractmark.llm import linking, tables
from tractmark.llm.linking import find_spanning_links
from tractmark.llm.tables import (
    left_join_prefiltered,
    might_contain,
    with_row_numbers,
    with_exclusive_cumsum,
)
from tractmark.llm.union_find import find_components
from tractmark.operators.joins import skew_join


def partition(labels: dict) -> set[frozenset]:
    groups = {}
    for member, label in labels.items():
        groups.setdefault(label, set()).add(member)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, workspace):
    df = spark.range(20_000)
    lookup_df = workspace.stage(
        spark.range(0, 20_000, 10).selectExpr("id", "1 AS note")
    )
    assert 2_000 <= df.filter(might_contain(lookup_df, "id")).count() < 2_400
    assert left_join_prefiltered(df, lookup_df, "id").selectExpr(
        "count(*)", "count(note)"
    ).first() == (20_000, 2_000)


def test_skew_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = skew_join(
        skewed_df,
        session.range(30_000).selectExpr("id AS key", "-id AS value"),
        "key",
        "id",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 8_000


def test_exclusive_cumsum_carries_across_range_partitions(spark, workspace):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    cumsum_df = with_exclusive_cumsum(
        session.range(500), "before", F.col("id"), [F.desc("id")], workspace
    )
    assert dict(cumsum_df.collect()) == {
        value: sum(range(value + 1, 500)) for value in range(500)
    }


def test_row_numbers_are_contiguous_and_follow_numeric_file_order(spark, tmp_path):
    part_names = [
        "09999-a-c000",
        "20000-a-c999",
        "20000-a-c1000",
        "99999-a-c000",
        "100000-a-c000",
    ]
    for i, name in enumerate(part_names):
        ids = np.arange(4 * i, 4 * i + 4)
        pq.write_table(
            pa.table({"id": ids, "_metadata": ids}), tmp_path / f"part-{name}.parquet"
        )
    parquet_df = spark.read.parquet(str(tmp_path))

    def collect_row_numbers(df) -> list[tuple]:
        return sorted(with_row_numbers(df, "place").select("place", "id").collect())

    assert collect_row_numbers(parquet_df) == list(enumerate(range(20)))
    assert collect_row_numbers(parquet_df.filter("id % 2 = 1")) == list(
        enumerate(range(1, 20, 2))
    )
    assert collect_row_numbers(parquet_df.orderBy(F.desc("id"))) == list(
        enumerate(reversed(range(20)))
    )


def test_shuffle_cleanup_conf_is_restored_after_last_overlapping_write(spark):
    first = tables._shuffle_cleanup_enabled(spark)
    second = tables._shuffle_cleanup_enabled(spark)
    for context in (first, second):
        context.__enter__()
    for context, expected in ((first, "true"), (second, "false")):
        context.__exit__(None, None, None)
        assert spark.conf.get(tables._SHUFFLE_CLEANUP_CONF) == expected


def test_components_exceeding_task_limit_are_merged_hierarchically(spark, workspace):
    chain_df = spark.range(299).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1001, 1200).selectExpr("id AS a", "1000L AS b")
    actual = dict(
        find_components(chain_df.union(star_df), workspace, task_links=40).collect()
    )
    assert partition(actual) == {frozenset(range(300)), frozenset(range(1000, 1200))}


def test_spanning_links_preserve_connectivity_in_oversized_groups(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(linking, "_BATCH_BYTES", 2_000)
    rng = random.Random(1)
    values = [rng.randint(0, 3) for _ in range(150)] + [
        rng.randint(0, 900) for _ in range(250)
    ]
    groups = [0] * 340 + [rng.randint(1, 3) for _ in range(60)]
    rows = [
        (group, node, 1, value)
        for node, (group, value) in enumerate(zip(groups, values))
    ]
    members_df = workspace.stage(
        spark.createDataFrame(rows, "group long, node long, weight long, value long")
    )
    members_df = members_df.withColumn("member", F.col("node"))

    def make_matcher(batch):
        batch_values = batch["value"].to_numpy()
        return lambda left, right: np.abs(batch_values[left] - batch_values[right]) <= 3

    actual = dict(
        find_components(
            find_spanning_links(members_df, members_df, make_matcher, 16, workspace),
            workspace,
        ).collect()
    )
    expected = brute_force_components(
        400, lambda a, b: groups[a] == groups[b] and abs(values[a] - values[b]) <= 3
    )
    assert partition(actual) == partition(dict(enumerate(expected)))
