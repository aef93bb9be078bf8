"""Test reports and audits on the twelve-location study against manually computed results."""

import numpy as np
import pytest

from tests.builders import collect_as_dict, collect_sorted_rows, write_inputs
from tests.small_study import CASES, small_study_tables, steps
from tractmark.jobs import (
    audits,
    diagnostics,
    evaluation,
    exploration,
    geocoding,
    learning,
    strategies,
)


def test_spatial_accuracy(spark, small_dir):
    metrics = ["n_locations", "n_measured", *map(steps, ("min_m", "median_m", "max_m"))]
    assert collect_sorted_rows(
        evaluation.spatial_accuracy(spark, small_dir),
        "geocoder",
        "multiplicity",
        *metrics
    ) == [
        ("degauss", "Multiple", 2, 2, 4, 12, 20),
        ("degauss", "Single", 9, 6, 1, 6, 500),
        ("nominatim", "Multiple", 2, 1, 6005, 6005, 6005),
        ("nominatim", "Single", 9, 2, 3, 4, 5),
        ("postgis", "Single", 11, 8, 0, 15, 15000),
    ]


def test_tract_concordance(spark, small_dir):
    count_cols = [
        "n_single",
        "n_single_correct",
        "n_multiple",
        "n_all_correct",
        "n_any_correct",
    ]
    assert collect_sorted_rows(
        evaluation.tract_concordance(spark, small_dir), "geocoder", *count_cols
    ) == [
        ("degauss", 6, 6, 2, 2, 2),
        ("nominatim", 2, 2, 1, 0, 1),
        ("postgis", 7, 6, 0, 0, 0),
    ]


def test_class_scorecard(spark, small_dir):
    scorecard_df = evaluation.class_scorecard(spark, small_dir).filter(
        "geocoder = 'postgis'"
    )
    metrics = [
        "n",
        "pct_matched",
        "mean_rating",
        steps("median_error_m"),
        "pct_concordant",
    ]
    assert collect_sorted_rows(scorecard_df, "loc_class", *metrics) == [
        ("nonurban nontribal", 2, 50, 20, 20, 0),
        ("territory", 1, 0, None, None, None),
        ("tribal", 1, 100, 21, 1000, 100),
        ("urban nontribal", 5, 80, 3.75, 5.5, 100),
        (None, 1, 100, 105, 500, 100),
    ]


def test_confidence_profiles(spark, small_dir):
    precision_df = evaluation.precision_profile(spark, small_dir)
    assert collect_sorted_rows(
        precision_df, "degauss_precision", "n", "round(median_score, 9)"
    ) == [
        ("Missing", 3, None),
        ("range", 5, 0.9),
        ("street", 2, 0.65),
        ("zip", 1, 0.3),
    ]
    rating_df = evaluation.rating_profile(spark, small_dir).drop("pct_missing")
    assert collect_sorted_rows(rating_df) == [(11, 0, 0, 20.125, 7.5, 20.25, 105, 3, 1)]


def test_confidence_ranking(spark, small_dir):
    ranking_df = exploration.confidence_ranking(spark, small_dir)
    assert collect_sorted_rows(
        ranking_df, "band_rank", "band", "n", steps("median_m")
    ) == [
        (1, "degauss range", 3, 1),
        (2, "nominatim", 2, 4),
        (3, "postgis 1-20", 3, 10),
        (4, "degauss street", 2, 15),
        (5, "postgis >20", 2, 750),
        (6, "postgis 0", 2, 7500.5),
    ]


def test_score_error_regression(spark, small_dir):
    scores = [0.95, 0.9, 0.7, 0.6, 0.8, 0.8, 0.85, 0.85, 1]
    errors = [2, 1, 10, 20, 2, 6, 10, 30, 1]
    r2 = np.corrcoef(scores, np.log(errors))[0, 1] ** 2
    assert collect_sorted_rows(exploration.score_error_r2(spark, small_dir)) == [
        (9, 0, pytest.approx(r2))
    ]
    trends_df = exploration.score_error_trend(spark, small_dir)
    street_df = trends_df.filter(
        "degauss_precision = 'street' AND error_scale = 'truncated'"
    )
    assert collect_sorted_rows(
        street_df, "n", steps("slope"), steps("intercept"), "slope_se"
    ) == [(2, -100, 80, None)]


def test_resolved_addresses(spark, small_dir):
    tiers = collect_as_dict(
        strategies.resolve_addresses(spark, small_dir), "location_id", "tier"
    )
    assert tiers == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 8: 3, 10: 1, 12: 2} | dict.fromkeys(
        [6, 7, 9, 11]
    )


def test_rating_threshold_sweep(spark, small_dir):
    sweep = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            strategies.rating_threshold_sweep(spark, small_dir)
        )
    }
    assert sweep[0, False] == (5, 0, 5, 0, 0)
    assert sweep[20, True] == (6, 1, 3, 0, 2)
    assert sweep[25, True] == (6, 1, 3, 0, 3)


def test_learned_tier_order(spark, small_dir):
    order = collect_sorted_rows(
        learning.learn_tier_order(spark, small_dir),
        steps("mean_error_m"),
        "band",
        "n_correct",
    )
    assert order == [
        (1, "postgis 0", 0),
        (1.3, "degauss range", 0),
        (4, "nominatim", 0),
        (10, "degauss street", 1),
        (10, "postgis 1-20", 0),
        (750, "postgis >20", 0),
    ]


def test_drift_and_invalid_candidates(spark, small_dir):
    drift_df = geocoding.regeocode_drift(spark, small_dir)
    invalid_df = audits.validate_candidates(spark, small_dir)
    assert collect_sorted_rows(drift_df) == [
        ("degauss", "lost", 1, None),
        ("postgis", "gained", 1, None),
    ]
    assert collect_sorted_rows(invalid_df) == [
        (6, "postgis", "bad_rating", 1),
        (8, "nominatim", "no_point", 2),
    ]


def test_tract_vintage_crosswalk(spark, small_dir):
    crosswalk_df = audits.tract_vintage_crosswalk(spark, small_dir)
    tract_suffixes = ["right(geoid_2010, 1)", "right(geoid_2020, 3)"]
    assert collect_sorted_rows(
        crosswalk_df, *tract_suffixes, "n_locations", "pct_of_2010"
    ) == [
        ("1", "100", 5, 100),
        ("2", "100", 1, 50),
        ("2", "200", 1, 50),
        ("3", "200", 1, 100),
        ("4", "200", 1, 100),
    ]


def test_ground_truth_audits(spark, tmp_path):
    cases = CASES | {
        # The geocoders agree within 23 m for location 1 but differ by over 1 km for location 2.
        1: ("WA", 10.6, *CASES[1][2:]),
        2: ("WA", 10.2, [(11.5, 0)], [(11.51, "range", 0.9)], [11.5]),
    }
    tables = small_study_tables(cases) | {
        "zip_counties": [("01234", "53001", 1.0), ("99999", "53003", 1.0)]
    }
    tables["locations"] += [
        {"location_id": 13, "state_abbr": "WA", "latitude": 10.4, "longitude": 0.5},
        {
            "location_id": 14,
            "state_abbr": "WA",
            "zip": "99999-0001",
            "latitude": 0.5,
            "longitude": 10.4,
        },
    ]
    input_dir = write_inputs(tmp_path, tables)
    flagged_df = diagnostics.doubtful_true_positions(spark, input_dir)
    assert collect_sorted_rows(
        flagged_df, "location_id", steps("spread_m"), steps("least_error_m")
    ) == [(1, 2, 4997)]
    repairs_df = audits.suggest_position_repairs(spark, input_dir)
    assert collect_sorted_rows(repairs_df, "location_id", "slip", "repaired_lon") == [
        (13, "swapped", 10.4)
    ]
    statuses = collect_as_dict(
        audits.county_crosscheck(spark, input_dir), "location_id", "verdict"
    )
    assert [statuses[location_id] for location_id in (1, 7, 14)] == [
        "agree",
        "no_county",
        "disagree",
    ]
