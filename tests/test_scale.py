"""Test query plan scalability: shuffle counts, scan pruning and correctness under key skew."""

import re

import numpy as np
import pytest

from tests.builders import (
    configured,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    write_inputs,
)
from tests.expected import ExpectedResults
from tests.small_study import small_study_tables
from tractmark.jobs import all_jobs
from tractmark.operators.joins import broadcast_if_small, with_group_aggregates
from tractmark.plans.candidates import IN_SMALL_RESPONSE, has_large_responses
from tractmark.plans.comparison import build_comparison
from tractmark.plans.study import Study

JOBS = all_jobs()


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic plans for large tables."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf_overrides):
        yield


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a skewed version of the small study in which location 9 has nearly all of the candidates."""
    tables = small_study_tables()
    rng = np.random.default_rng(0)
    for result_id, (lon, lat) in enumerate(
        rng.normal((10.4, 0.5), 1e-4, (1200, 2)).tolist(), 1
    ):
        tables["nominatim_gc"].append(
            (9, result_id, repr(lat), repr(lon) if result_id % 50 else None)
        )
        if result_id <= 150:
            tables["degauss_gc"].append((9, result_id, lat, lon, 0.9, "range"))
    return write_inputs(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(scope="module")
def crowded_expected(crowded_dir) -> ExpectedResults:
    return ExpectedResults(crowded_dir)


def largest_partition_share(df) -> float:
    partition_sizes = (
        df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .toPandas()["count"]
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_detects_large_responses(spark, small_dir, crowded_dir):
    assert not has_large_responses(Study(spark, small_dir).candidates)
    assert has_large_responses(Study(spark, crowded_dir).candidates)


def test_computes_median_and_scores_for_skewed_location(spark, crowded_dir):
    medians_df = JOBS["geometric_median_fusion"](spark, crowded_dir)
    assert collect_sorted_rows(medians_df.where("location_id IN (1, 9)"), "n_pts") == [
        (3,),
        (1326,),
    ]
    assert (
        JOBS["tract_correct_model"](spark, crowded_dir).where("location_id = 9").count()
        == 1326
    )


def test_comparison_distributes_large_response_across_partitions(
    spark, nothing_is_small
):
    truth_df = frame(
        spark,
        [(1, 0.0, 0.0)],
        "location_id bigint, lat_input double, long_input double",
    )
    candidates_df = spark.range(100_000).selectExpr(
        "least(id, 0) + 1 location_id",
        "'degauss' geocoder",
        "int(id) result_id",
        "0D lat_gc",
        "0D long_gc",
    )
    assert (
        largest_partition_share(
            build_comparison(truth_df, candidates_df).where("result_count > 0")
        )
        < 0.3
    )


def test_group_aggregates_distribute_hot_key_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(9000).selectExpr("id", "least(id, 100) AS key")
    counts_df = with_group_aggregates(skewed_df, ["key"], "id", n="count(*)")
    assert collect_sorted_rows(counts_df.groupBy("n").count()) == [
        (1, 100),
        (8900, 8900),
    ]
    assert largest_partition_share(counts_df) < 0.2


def test_broadcasts_only_tables_within_row_limit(spark, nothing_is_small):
    for row_limit, is_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(99).join(
            broadcast_if_small(spark.range(10), row_limit), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("reference_points", 0),
        ("assign_candidate_tiers", 2),
        ("strategy_centroid_all", 2),
        ("tract_concordance", 3),
        ("rating_threshold_sweep", 4),
        ("compare_strategies_as_published", 4),
    ],
)
def test_plans_shuffle_each_input_once_and_avoid_python_udfs(
    spark, data_dir, nothing_is_small, name, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, data_dir))
    assert len(re.findall(r"(?<!Broadcast)Exchange ", plan)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(JOBS["match_rate"](spark, data_dir))
    assert not re.search(
        "location_source_value|longitude|display_name|precision|rating", plan
    )


def test_large_response_filter_is_pushed_down_to_parquet(spark, data_dir):
    plan = get_physical_plan(
        Study(spark, data_dir).candidates.where(f"NOT {IN_SMALL_RESPONSE}")
    )
    assert (
        plan.count(
            "PushedFilters: [Or(LessThan(result_id,0),GreaterThan(result_id,100))]"
        )
        == 3
    )


def test_worst_geocodes_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(JOBS["worst_geocodes_by_tract"](spark, data_dir))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)
