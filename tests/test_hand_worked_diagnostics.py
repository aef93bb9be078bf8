"""Test counts, plot data and diagnostics on the twelve-location study against hand-computed results."""

import pytest

from tests.builders import collect_as_dict, collect_sorted_rows, write_inputs
from tests.small_study import CASES, small_study_tables, steps
from tractmark.jobs import (
    analytic_tables,
    audits,
    diagnostics,
    evaluation,
    exploration,
    strategies,
)

THREE = "Best Available"
TWO = "Best Available (No Nominatim)"
URBAN = "urban nontribal"
NONURBAN = "nonurban nontribal"


@pytest.fixture(scope="module")
def flawed_dir(tmp_path_factory) -> str:
    """Write the study with a location on a tract border, two more in the wrong state, and a shared geocode."""
    extra_cases = {
        13: ("ZZ", 11.0, [], [(11.85, "street", 0.5)], []),
        14: ("WA", 12.7, [], [(11.85, "city", 0.1)], []),
        15: ("WA", 12.8, [], [], []),
    }
    return write_inputs(
        tmp_path_factory.mktemp("flawed"), small_study_tables(CASES | extra_cases)
    )


def test_city_with_25_percent_in_another_state_is_flagged_as_batch(spark, flawed_dir):
    assert collect_sorted_rows(audits.misplaced_city_batches(spark, flawed_dir)) == [
        ("WA", "ELTON", "PR", 3, 12, 25, True),
        ("ZZ", "ELTON", "WA", 1, 1, 100, False),
    ]


def test_point_matches_every_containing_area(spark, flawed_dir):
    matches = collect_sorted_rows(audits.point_in_area_matches(spark, flawed_dir))
    assert len(matches) == 15 * 5 + 1
    assert [row[1:] for row in matches if row[0] == 7] == [
        ("county", None, 0),
        ("state", "72", 1),
        ("state_cb", "72", 1),
        ("tract_2010", None, 0),
        ("tract_2020", "72001000100", 1),
    ]
    assert {row[2:] for row in matches if row[0] == 11} == {(None, 0)}
    border_matches = [row[2:] for row in matches if row[:2] == (13, "tract_2020")]
    assert border_matches == [("53001000100", 2), ("53001000200", 2)]


def test_coverage_gaps_and_hotspots(spark, flawed_dir):
    assert collect_sorted_rows(audits.layer_coverage_gaps(spark, flawed_dir)) == [
        ("address_state_unknown", "ZZ"),
        ("state_without_2010_tracts", "72"),
        ("tract_without_ruca", "53001000004"),
    ]
    assert collect_sorted_rows(audits.fallback_point_hotspots(spark, flawed_dir)) == [
        ("degauss", 0.5, 11.85, 3, 3, 2)
    ]


def test_trusted_location_counts_and_extents(spark, small_dir):
    assert collect_sorted_rows(evaluation.qc_counts(spark, small_dir)) == [
        (12, 1, 1, 10, 0)
    ]
    assert collect_sorted_rows(evaluation.region_extents(spark, small_dir)) == [
        ("Continental US", 9, 10.1, 11.9, 0.5, 0.5),
        ("Puerto Rico & USVI", 1, 12.5, 12.5, 0.5, 0.5),
    ]
    count_columns = ["n_nonurban", "n_urban", "n_tribal", "n_territory", "n_total"]
    assert collect_sorted_rows(
        evaluation.state_class_counts(spark, small_dir), "geoid", *count_columns
    ) == [
        ("53", 2, 5, 1, 0, 8),
        ("72", 0, 0, 0, 1, 1),
        ("78", 0, 0, 0, 0, 0),
    ]


def test_centroid_of_single_selected_point_equals_that_point(spark, small_dir):
    columns = ["location_id", "n_pts", "tiers", "spread_m", "lon", "gc_tract_correct"]
    assert collect_sorted_rows(
        analytic_tables.build_centroid_table(spark, small_dir), *columns
    ) == [
        (1, 1, [1], 0, 10.1001, True),
        (2, 1, [2], 0, 10.2001, True),
        (3, 1, [3], 0, 11.001, False),
        (4, 1, [4], 0, 11.2005, True),
        (8, 1, [3], 0, 10.3, True),
        (12, 1, [2], 0, 10.5001, True),
    ]


def test_box_plots_of_error_by_confidence(spark, small_dir):
    box_stats_df = exploration.confidence_box_stats(spark, small_dir)
    stat_columns = ["whisker_low", "q25", "q50", "q75", "whisker_high"]
    assert collect_sorted_rows(
        box_stats_df.filter("plot = 'band'"),
        "subgroup",
        "n",
        *map(steps, stat_columns),
        "n_outliers",
    ) == [
        ("degauss range", 3, 1, 1, 1, 1.5, 2, 0),
        ("degauss street", 2, 10, 12.5, 15, 17.5, 20, 0),
        ("nominatim", 2, 3, 3.5, 4, 4.5, 5, 0),
        ("postgis 0", 1, 1, 1, 1, 1, 1, 0),
        ("postgis 1-20", 3, 0, 5, 10, 15, 20, 0),
    ]
    linear_scale_exprs = [steps(f"pow(10, {name})") for name in stat_columns[::2]]
    assert collect_sorted_rows(
        box_stats_df.filter("plot = 'nominatim_log'"), "subgroup", *linear_scale_exprs
    ) == [
        ("Multiple", 10, 346.4, 12000),
        ("Single", 3, 3.9, 5),
    ]


def test_confidence_error_bins(spark, small_dir):
    bins = {
        "degauss range": [(8, 5), (8, 7), (8, 8), (8, 10), (9, 4), (9, 5), (10, 4)],
        "degauss street": [(6, 9), (7, 8)],
        "postgis": [(0, 4), (0, 20), (1, 8), (2, -1), (4, 9), (4, 16), (21, 14)],
    }
    expected_rows = [
        (panel, *cell, 1) for panel, cells in bins.items() for cell in cells
    ]
    assert (
        collect_sorted_rows(exploration.confidence_error_bins(spark, small_dir))
        == expected_rows
    )


def test_tied_strategies_share_rank_within_class(spark, small_dir):
    scores = collect_sorted_rows(strategies.strategy_scores_by_class(spark, small_dir))
    assert [row for row in scores if row[1] in (URBAN, NONURBAN)] == [
        ("All Acceptable", NONURBAN, 2, 0, 50, 50, 4),
        ("All Acceptable", URBAN, 5, 60, 0, 40, 3),
        ("All Acceptable Singletons", NONURBAN, 2, 0, 50, 50, 4),
        ("All Acceptable Singletons", URBAN, 5, 60, 0, 40, 3),
        (THREE, NONURBAN, 2, 50, 50, 0, 3),
        (THREE, URBAN, 5, 80, 0, 20, 1),
        (TWO, NONURBAN, 2, 100, 0, 0, 1),
        (TWO, URBAN, 5, 80, 0, 20, 1),
        ("Degauss Only", NONURBAN, 2, 100, 0, 0, 1),
        ("Degauss Only", URBAN, 5, 60, 0, 40, 3),
        ("PostGIS Only", NONURBAN, 2, 0, 50, 50, 4),
        ("PostGIS Only", URBAN, 5, 60, 0, 40, 3),
    ]
    assert [row[0] for row in scores if row[1] is None and row[-1] == 1] == [
        "PostGIS Only"
    ]


def test_cascade_tier_scores_and_call_costs(spark, small_dir):
    assert collect_sorted_rows(strategies.strategy_tier_scores(spark, small_dir)) == [
        (THREE, 1, 1, 100, 0),
        (THREE, 2, 2, 100, 0),
        (THREE, 3, 2, 50, 50),
        (THREE, 4, 1, 100, 0),
        (THREE, 5, 1, 100, 0),
        (TWO, 1, 1, 100, 0),
        (TWO, 2, 2, 100, 0),
        (TWO, 3, 1, 100, 0),
        (TWO, 5, 2, 100, 0),
    ]
    assert collect_sorted_rows(strategies.strategy_call_cost(spark, small_dir)) == [
        (THREE, "degauss", 9, 3, 90),
        (THREE, "nominatim", 5, 1, 50),
        (THREE, "postgis", 10, 3, 100),
        (TWO, "degauss", 9, 4, 90),
        (TWO, "nominatim", 0, 0, 0),
        (TWO, "postgis", 10, 2, 100),
    ]


def test_agreement_between_geocoders(spark, small_dir):
    count_columns = [
        "n_locations",
        "n_within_100m",
        "n_same_tract",
        "n_same_and_correct",
        "n_same_and_wrong",
    ]
    agreement_df = diagnostics.geocoder_agreement(spark, small_dir)
    # At location 2, DeGAUSS and PostGIS are nine steps (100.07 m) apart, just over the 100 m threshold.
    assert collect_sorted_rows(
        agreement_df, "geocoder_a", "geocoder_b", steps("median_gap_m"), *count_columns
    ) == [
        ("degauss", "nominatim", 1, 1, 1, 1, 1, 0),
        ("degauss", "postgis", 19.5, 4, 1, 2, 2, 0),
        ("nominatim", "postgis", 498.5, 2, 1, 2, 2, 0),
    ]


def test_class_misclassification(spark, small_dir, tmp_path):
    assert collect_sorted_rows(
        diagnostics.class_misclassification(spark, small_dir)
    ) == [
        ("none", "unresolved", 1, 100),
        (NONURBAN, NONURBAN, 2, 100),
        ("territory", "unresolved", 1, 100),
        ("tribal", "tribal", 1, 100),
        (URBAN, "unresolved", 1, 20),
        (URBAN, URBAN, 4, 80),
    ]
    misclassified_cases = {
        1: ("WA", 10.1, [(11.2, 0)], [], []),
        2: ("WA", 10.2, [(11.9, 0)], [], []),
    }
    result_df = diagnostics.class_misclassification(
        spark, write_inputs(tmp_path, small_study_tables(misclassified_cases))
    )
    assert collect_as_dict(result_df, "geocoded_class", "pct_of_true_class") == {
        "tribal": 50,
        "none": 50,
    }


def test_tract_count_bias_and_wrong_tract_hops(spark, small_dir):
    assert collect_sorted_rows(diagnostics.tract_count_bias(spark, small_dir)) == [
        ("53001000100", 6, 4, 4, 1, 1, 0),
        ("53001000200", 3, 3, 2, 0, 1, 1),
        ("72001000100", 1, 0, 0, 0, 1, 0),
    ]
    assert collect_sorted_rows(diagnostics.wrong_tract_hops(spark, small_dir)) == [
        ("degauss", 0, 9, 100),
        ("nominatim", 0, 3, 75),
        ("nominatim", 1, 1, 25),
        ("postgis", 0, 5, 500 / 6),
        ("postgis", 1, 1, 100 / 6),
    ]


def test_only_location_near_border_is_assigned_wrong_tract(spark, small_dir):
    assert collect_sorted_rows(diagnostics.border_distance_risk(spark, small_dir)) == [
        ("degauss", 100, 1, 0, 0),
        ("degauss", 3000, 4, 0, 0),
        ("nominatim", 3000, 2, 0, 0),
        ("postgis", 100, 1, 1, 100),
        ("postgis", 3000, 5, 0, 0),
    ]
