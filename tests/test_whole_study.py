from pathlib import Path

import pytest

from tests.builders import write_inputs
from tests.expected import ExpectedResults, assert_same_rows
from tests.small_study import small_study_tables
from tractmark.jobs.evaluation import refresh_impact_report
from tractmark.jobs.geocoding import rerun_study
from tractmark.sources.errors import InputError

CANDIDATES_SQL = """SELECT location_id, geocoder, result_id, lat_gc, long_gc, postgis_rating, degauss_precision,
    degauss_score FROM {}"""
GROUPING_COLUMNS = {
    "match_rate": ["geocoder"],
    "tract_concordance": ["geocoder"],
    "spatial_accuracy": ["geocoder", "multiplicity"],
    "best_available_report": ["tier"],
    "compare_strategies": ["strategy"],
}


def test_rerun_evaluates_only_new_responses(
    spark, data_dir, expected, store, output_dir
):
    outcomes = expected.frame("geocode_locations")
    final_attempts_sql = (
        "parse_geocoder_responses SEMI JOIN geocode_locations USING (response_id)"
    )
    expected_rerun = ExpectedResults(
        data_dir,
        normalize_candidates=expected.query(CANDIDATES_SQL.format(final_attempts_sql)),
    )
    actual = rerun_study(spark, data_dir, output_dir).toArrow()

    count_columns = ["n_tries", "n_no_match", "n_errors"]
    assert actual.column_names[:4] == ["geocoder", *count_columns]
    assert_same_rows(
        actual.drop_columns(count_columns), expected_rerun.table("evaluation_report")
    )
    assert_same_rows(
        store.read("class_scorecard").toArrow(), expected_rerun.table("class_scorecard")
    )
    for row in actual.to_pylist():
        geocoder_outcomes = outcomes[outcomes.geocoder == row["geocoder"]]
        outcome_counts = geocoder_outcomes.outcome.value_counts()
        assert [row[name] for name in count_columns] == [
            geocoder_outcomes.tries.sum(),
            outcome_counts["no_match"],
            outcome_counts["error"],
        ]
    assert all(
        map(
            store.has,
            ["locations", "postgis_gc", "missed_locations", "loc_class", "centroid"],
        )
    )


def test_invalid_address_file_fails_rerun_before_any_request(
    spark, tmp_path, store, output_dir
):
    input_dir = write_inputs(tmp_path / "in", small_study_tables(), skip=["locations"])
    (Path(input_dir) / "locations.csv").write_text("location_id,latitude\n1,0.5\n")
    with pytest.raises(InputError, match="longitude"):
        rerun_study(spark, input_dir, output_dir)
    assert not store.has("replies")
