"""Test the end-to-end evaluation on twelve locations against manually computed results."""

import pytest

from tests.builders import collect_as_dict, collect_sorted_rows
from tractmark.functions.basics import with_columns
from tractmark.jobs import analytic_tables, evaluation, exploration, strategies
from tractmark.plans.reporting import format_for_display
from tractmark.sources.comparison_csv import read_comparison_csv, write_comparison_csv

SUMMARY_COLUMNS = [
    "strategy",
    "pct_identified",
    "pct_misclassified",
    "pct_missing",
    "geocodes_per_100",
]
SUMMARY_ROWS = [
    ("All Acceptable", 50, 10, 40, 300),
    ("All Acceptable Singletons", 40, 10, 50, 300),
    ("Best Available", 60, 10, 30, None),
    ("Best Available (No Nominatim)", 60, 0, 40, 190),
    ("Degauss Only", 60, 0, 40, 100),
    ("PostGIS Only", 50, 10, 40, 100),
]


def test_classify_locations(spark, small_dir, output_dir, store):
    classes_df = analytic_tables.classify_locations(spark, small_dir, output_dir)
    assert collect_as_dict(classes_df, "location_id", "loc_class") == {
        **dict.fromkeys([1, 2, 8, 9, 12], "urban nontribal"),
        **dict.fromkeys([3, 5], "nonurban nontribal"),
        **dict.fromkeys([6, 10, 11]),
        4: "tribal",
        7: "territory",
    }
    assert "ruca_desc" in store.read("loc_class").columns


def test_comparisons_have_one_row_per_result_or_non_match(spark, small_dir):
    assert analytic_tables.build_comparison(spark, small_dir).count() == 37
    assert analytic_tables.build_exploration_comparison(spark, small_dir).count() == 34


def test_results_without_coordinates_count_as_unmatched(spark, small_dir):
    rates_df = evaluation.match_rate(spark, small_dir)
    assert collect_sorted_rows(
        rates_df, "geocoder", "n_single", "n_multiple", "n_none"
    ) == [
        ("degauss", 6, 2, 3),
        ("nominatim", 2, 1, 8),
        ("postgis", 8, 0, 3),
    ]


def test_as_published_counts_rows_instead_of_points(spark, small_dir):
    count_exprs = ["sum(n_single)", "sum(n_multiple)", "sum(n_none)"]
    rates_df = evaluation.match_rate(spark, small_dir, as_published=True)
    errors_df = exploration.error_summary_by_class(spark, small_dir, as_published=True)
    assert collect_sorted_rows(
        rates_df.filter("geocoder = 'nominatim'"), *count_exprs
    ) == [(2, 1, 7)]
    assert collect_sorted_rows(
        errors_df.filter("geocoder = 'nominatim'"), *count_exprs
    ) == [(8, 2, 6)]


def test_report_formats_counts_with_percentages(spark, small_dir):
    formatted_df = format_for_display(evaluation.match_rate(spark, small_dir))
    assert collect_sorted_rows(formatted_df)[0] == (
        "degauss",
        11,
        "6 (54.55%)",
        "2 (18.18%)",
        "3 (27.27%)",
    )


def test_best_available_keeps_ties_only_for_unranked_candidates(spark, small_dir):
    best_df = analytic_tables.build_best_available(spark, small_dir)
    assert collect_sorted_rows(
        best_df.filter("tier < 999"), "location_id", "tier", "round(gc_diff_m, 2)"
    ) == [
        (1, 1, 11.12),
        (2, 2, 11.12),
        (3, 3, 222.38),
        (4, 4, 55.60),
        (5, 5, 222.38),
        (8, 3, 0),
        (12, 2, 11.12),
    ]
    unranked_by_location = best_df.filter(
        "tier = 999 AND gc_tract_correct IS NULL"
    ).groupBy("location_id")
    assert collect_sorted_rows(unranked_by_location.count()) == [(6, 3), (7, 2), (9, 3)]


def test_degauss_results_are_fused_only_when_close(spark, small_dir):
    resolved_df = strategies.strategy_degauss_only(spark, small_dir).filter(
        "location_id IN (7, 8, 9)"
    )
    assert collect_sorted_rows(
        resolved_df, "location_id", "n_pts", "round(spread_m, 2)", "outcome"
    ) == [
        (7, 2, 44.48, "correct"),
        (8, 2, 222.38, "missing"),
        (9, 0, None, "missing"),
    ]


def test_strategy_summary(spark, small_dir):
    assert (
        collect_sorted_rows(
            strategies.compare_strategies(spark, small_dir), *SUMMARY_COLUMNS
        )
        == SUMMARY_ROWS
    )


def test_strategy_summary_by_row_counts(spark, small_dir):
    assert collect_sorted_rows(
        strategies.compare_strategies_as_published(spark, small_dir), *SUMMARY_COLUMNS
    ) == [
        ("All Acceptable", 50, 10, 30, 300),
        ("All Acceptable Singletons", 40, 10, 40, 300),
        ("Best Available", 60, 10, 30, None),
        ("Best Available (No Nominatim)", 60, 50, -10, 210),
        ("Degauss Only", 60, 0, 40, 100),
        ("PostGIS Only", 50, 10, 0, 100),
    ]


@pytest.mark.parametrize(
    "headers", [{}, {"location_id": "id", "postgis_rating": "rating_postgis"}]
)
def test_strategy_summary_from_comparison_csv(spark, small_dir, tmp_path, headers):
    comparison_df = analytic_tables.build_exploration_comparison(spark, small_dir)
    path = tmp_path / "csv"
    without_tracts_df = comparison_df.drop(
        "tract_geoid", "tract_geoid_true", "gc_tract_correct"
    )
    write_comparison_csv(without_tracts_df.withColumnsRenamed(headers), str(path))
    summary_df = strategies.compare_strategies(
        spark, small_dir, comparison_csv=str(path)
    )
    assert collect_sorted_rows(summary_df, *SUMMARY_COLUMNS) == SUMMARY_ROWS


def test_exploration_report_rerun_overwrites_previous_output(
    spark, small_dir, output_dir, store
):
    first_run_rows = collect_sorted_rows(
        exploration.exploration_report(spark, small_dir, output_dir)
    )
    assert (
        collect_sorted_rows(
            exploration.exploration_report(spark, small_dir, output_dir)
        )
        == first_run_rows
    )
    assert collect_sorted_rows(store.read("locations_preview"), "location_id") == [
        (n,) for n in range(1, 7)
    ]
    assert store.read("class_counts").selectExpr("sum(n_locations)").first()[0] == 10


def test_comparison_csv_supports_multiline_values_and_decimal_ratings(
    spark, small_dir, tmp_path
):
    comparison_df = with_columns(
        analytic_tables.build_exploration_comparison(spark, small_dir),
        location_source_value=r"'REAR\n4, ELM ST'",
        postgis_rating="double(postgis_rating)",
    )
    write_comparison_csv(comparison_df, path := f"{tmp_path}/sound")
    summary_df = strategies.compare_strategies(spark, small_dir, comparison_csv=path)
    assert collect_sorted_rows(summary_df, *SUMMARY_COLUMNS) == SUMMARY_ROWS
    write_comparison_csv(
        with_columns(comparison_df, location_id="'x'"), path := f"{tmp_path}/broken"
    )
    with pytest.raises(Exception, match="no whole number"):
        read_comparison_csv(spark, path)[0].collect()


def test_reports_reflect_refreshed_comparison(spark, small_dir, output_dir):
    analytic_tables.build_comparison(spark, small_dir, output_dir)
    stored_df, direct_df = (
        exploration.confidence_ranking(spark, input_dir)
        for input_dir in (output_dir, small_dir)
    )
    assert collect_sorted_rows(stored_df, "band", "n") == collect_sorted_rows(
        direct_df, "band", "n"
    )
    analytic_tables.refresh_comparison(spark, small_dir, output_dir)
    rates_df = evaluation.match_rate(spark, output_dir)
    assert collect_sorted_rows(
        rates_df, "geocoder", "n_single", "n_multiple", "n_none"
    ) == [
        ("degauss", 6, 1, 4),
        ("nominatim", 2, 1, 8),
        ("postgis", 9, 0, 2),
    ]
