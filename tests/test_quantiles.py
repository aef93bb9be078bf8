from pathlib import Path

import numpy as np
import pytest

from tests.builders import frame, collect_sorted_rows
from tractmark.operators.curves import kernel_density, smooth_curve
from tractmark.operators.quantiles import (
    MEDIAN,
    MAX_ROWS_PER_TASK,
    Quantile,
    box_stats,
    summarize,
)
from tractmark.sources.scratch import stage, stage_if_expensive

PROBABILITIES = (0.0, 0.25, 0.5, 0.9, 1.0)
MEASURES = {
    "n": "count(*)",
    **{f"p{i}": Quantile(p) for i, p in enumerate(PROBABILITIES)},
}

parametrize_task_limits = pytest.mark.parametrize(
    "task_limit", [MAX_ROWS_PER_TASK, 20], ids=["direct", "narrowing"]
)


@parametrize_task_limits
def test_quantiles_match_numpy(spark, task_limit):
    rng = np.random.default_rng(2)
    groups = {
        "long tail": rng.lognormal(3, 3, 3000),
        "signed": rng.normal(0, 5, 1001),
        "mostly ties": np.r_[np.zeros(900), rng.uniform(size=300)],
        "huddled": np.r_[7 + rng.uniform(size=2000) * 1e-11, 7.0001, -1e300, 1e300],
        "single": np.array([4.0]),
        None: np.array([1.0, 2.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = frame(
        spark, [*rows, ("blank", None), ("single", None)], "name string, x double"
    )
    summary_df = summarize(df, ["name"], "x", MEASURES, task_limit=task_limit)
    assert summary_df.columns == ["name", *MEASURES]
    actual = {row.name: row for row in summary_df.collect()}
    for name, values in groups.items():
        assert actual[name][2:] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-15, abs=0
        )
    assert actual["blank"][1:] == (1, None, None, None, None, None)


@parametrize_task_limits
def test_ungrouped_summary_returns_one_row_of_frequency_weighted_quantiles(
    spark, task_limit
):
    value_counts = [(value, 1 + value % 7) for value in range(100)]
    df = frame(spark, value_counts, "x int, times bigint")
    (row,) = summarize(df, [], "x", MEASURES, "times", task_limit).collect()
    assert row[1:] == pytest.approx(
        np.quantile(np.repeat(*zip(*value_counts)), PROBABILITIES)
    )


def test_range_narrowing_cleans_up_intermediate_tables(spark):
    def list_staged_tables() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("_SUCCESS"))

    values_df = stage(spark.range(1001).selectExpr("7 + id / 1e9 AS x"))
    tables_before = list_staged_tables()
    summary_df = summarize(values_df, [], "x", {"median": MEDIAN}, task_limit=20)
    assert len(list_staged_tables() - tables_before) == 1
    assert summary_df.first().median == 7 + 500 / 1e9


@parametrize_task_limits
def test_whiskers_end_at_most_extreme_non_outliers(spark, task_limit):
    values = [*range(1, 30), 47, 48, -100, 200, None]
    df = frame(spark, [("a", value) for value in values], "name string, x double")
    assert collect_sorted_rows(box_stats(df, ["name"], "x", task_limit)) == [
        ("a", 33, 1, 8, 16, 24, 48, 2)
    ]


@pytest.mark.parametrize("values", [[], [None], [3, 3]])
def test_density_is_empty_with_fewer_than_two_distinct_values(spark, values):
    assert kernel_density(frame(spark, zip(values), "x int"), "x").count() == 0


def test_density_bandwidth_uses_stddev_when_iqr_is_zero(spark):
    values = [0] * 20 + [10]
    curve_df = kernel_density(frame(spark, zip(values), "x int"), "x", grid_points=3)
    bandwidth = pytest.approx(0.9 * np.std(values, ddof=1) * 21**-0.2)
    assert collect_sorted_rows(curve_df, "x", "bandwidth") == [
        (0, bandwidth),
        (5, bandwidth),
        (10, bandwidth),
    ]


def test_spline_matches_least_squares_and_handles_small_groups(spark):
    rng = np.random.default_rng(7)
    x = np.r_[np.arange(101), rng.integers(0, 20, 400)]
    y = np.sqrt(x) + rng.normal(size=len(x))
    cubic_terms = [
        np.maximum(x - knot, 0) ** 3 / (100 - knot) for knot in (0, 4, 10, 20, 45)
    ]
    basis = np.c_[
        np.ones(len(x)), x, *(term - cubic_terms[-1] for term in cubic_terms[:-1])
    ]
    expected = (basis @ np.linalg.lstsq(basis, y)[0])[:101]

    rows = [("bend", *point) for point in zip(x, y)]
    rows += [("one", 5, 1.0), ("one", 5, 3.0), ("two", 1, 4.0), ("two", 9, 8.0)]
    curve_df = smooth_curve(
        frame(spark, rows, "name string, x int, y double"), ["name"], "x", "y"
    )
    fitted = [row[-1] for row in collect_sorted_rows(curve_df)]
    assert fitted == pytest.approx([*expected, 2, 4, 8], abs=1e-4)


@parametrize_task_limits
def test_infinite_values_produce_infinite_quantiles(spark, task_limit):
    rows = [
        ("high", 1.0),
        ("high", np.inf),
        ("high", np.inf),
        ("low", -np.inf),
        ("low", 5.0),
    ] * 9
    medians_df = summarize(
        frame(spark, rows, "g string, v double"),
        ["g"],
        "v",
        {"m": MEDIAN},
        "1L",
        task_limit,
    )
    assert collect_sorted_rows(medians_df) == [("high", np.inf), ("low", -np.inf)]


def test_staged_table_is_not_restaged(spark):
    staged_df = stage(spark.range(9))
    projected_df = staged_df.filter("id > 2").selectExpr("id * 2")
    distinct_df = staged_df.distinct()
    assert (
        stage_if_expensive(projected_df) is projected_df
        and stage_if_expensive(distinct_df) is not distinct_df
    )
