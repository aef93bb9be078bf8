"""Tests for incrementally upserting new and corrected locations into a stored study. All deliveries are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    START_TIME,
    make_arrow_table,
    collect_as_dict,
    collect_sorted_rows,
    write_inputs,
)
from tests.expected import ExpectedResults, assert_same_rows
from tests.small_study import small_study_tables
from tractmark.jobs.evaluation import match_rate
from tractmark.jobs.geocoding import apply_location_deliveries
from tractmark.plans.comparison import best_available
from tractmark.plans.deliveries import apply_deliveries
from tractmark.plans.geocoding import NO_THROTTLE, Response, GeocoderServices
from tractmark.plans.stages import StageTables
from tractmark.plans.study import Study
from tractmark.schemas import INPUT_SCHEMAS
from tractmark.sources.store import TableStore

TABLES = ("locations", "comparison", "best_available")


def line(location_id: int, street: str, lat_lon: str) -> str:
    return f'{location_id},"{location_id} {street}, Elton, WA, 01234",{location_id} {street},Elton,NA,01234,WA,{lat_lon}'


FIRST_DELIVERY = [
    line(1, "Elm St", "0.5,10.1"),
    line(2, "Oak St", "0.5,10.2"),
    line(3, "Elm St", "0.5,11.002"),
    line(4, "Elm St", "NA,NA"),
    line(11, "Elm St", "0.5,10.7"),
    line(13, "Ash St", "0.5,10.6"),
]


def write_delivery(input_dir: str, *files: list[str]) -> None:
    rows = [
        (f"{file_no}.csv", line_no, START_TIME, text)
        for file_no, lines in enumerate(files)
        for line_no, text in enumerate(lines, 2)
    ]
    pq.write_table(
        make_arrow_table(rows, INPUT_SCHEMAS["location_lines"]),
        f"{input_dir}/location_lines.parquet",
    )


@pytest.fixture
def input_dir(tmp_path) -> str:
    tables = small_study_tables()
    tables["postgis_gc"].append((11, 1, 0.5, 10.7, 0))
    return write_inputs(tmp_path / "inputs", tables)


@pytest.fixture
def apply(spark, input_dir, tmp_path):
    """Return a function that applies the deliveries using a stub transport where only PostGIS succeeds.

    The function returns the result DataFrame and the sorted location IDs of all geocoder calls so far.
    """
    call_log_path = tmp_path / "calls"

    def transport(request, _):
        with open(call_log_path, "a") as log_file:
            print(request["location_id"], file=log_file)
        body = json.dumps([{"lat": 0.5, "long": 10.6, "rating": 0}])
        return Response(200 if request["geocoder"] == "postgis" else 500, body)

    def run(store: TableStore):
        study = Study(spark, input_dir)
        services = GeocoderServices(study.inputs, store, transport, pace=NO_THROTTLE)
        result_df = apply_deliveries(StageTables(study, store), services)
        return result_df, sorted(map(int, call_log_path.read_text().split()))

    return run


def test_incremental_tables_and_reports_match_full_rebuild(
    spark, data_dir, expected, store, output_dir
):
    merged = expected.table("upsert_locations").drop_columns("change")
    candidates = expected.table("candidates_after_deliveries")
    full_rebuild = ExpectedResults(
        data_dir, locations=merged, normalize_candidates=candidates
    )

    apply_location_deliveries(spark, data_dir, output_dir)
    assert_same_rows(store.read("locations").toArrow(), merged)
    expected_best = full_rebuild.table("build_best_available")
    assert_same_rows(
        store.read("best_available").select(*expected_best.column_names).toArrow(),
        expected_best,
    )
    for report in (
        "qc_counts",
        "match_rate",
        "class_scorecard",
        "best_available_report",
    ):
        assert_same_rows(store.read(report).toArrow(), full_rebuild.table(report))
    geocoded_ids = expected.query(
        "SELECT location_id FROM delivery_actions WHERE action = 'geocoded'"
    )
    assert_same_rows(
        store.read("delivery_replies").select("location_id").distinct().toArrow(),
        geocoded_ids,
    )


def test_run_is_resumable_idempotent_and_reversible(
    input_dir, store, apply, monkeypatch
):
    write_delivery(input_dir, FIRST_DELIVERY)
    original_write = StageTables.write_best_available
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            StageTables,
            "write_best_available",
            lambda self, rows=None: original_write(
                self, rows and rows.filter("raise_error('stopped')")
            ),
        )
        apply(store)
    assert store.read("best_available", "location_id = 4").count() == 1

    result_df, calls = apply(store)
    assert calls == [2, 2, 2, 13, 13, 13]
    changed_df = result_df.filter("action != 'kept' AND geocoder = 'postgis'")
    assert collect_sorted_rows(
        changed_df, "location_id", "action", "long_gc", "gc_tract_correct"
    ) == [
        (2, "geocoded", 10.6, True),
        (3, "rescored", 11.001, True),
        (11, "rescored", 10.7, True),
        (13, "geocoded", 10.6, True),
    ]
    failed_df = result_df.filter("location_id IN (2, 4) AND geocoder = 'degauss'")
    assert collect_sorted_rows(failed_df, "location_id", "failure") == [(2, True)]
    assert collect_sorted_rows(store.read("best_available")) == collect_sorted_rows(
        best_available(store.read("comparison"))
    )

    versions, (rerun_df, calls_after) = list(map(store.paths, TABLES)), apply(store)
    assert (
        collect_sorted_rows(rerun_df),
        calls_after,
        list(map(store.paths, TABLES)),
    ) == (collect_sorted_rows(result_df), calls, versions)

    write_delivery(input_dir, FIRST_DELIVERY, [line(2, "Elm St", "0.5,10.2")])
    result_df, calls_after = apply(store)
    restored = collect_sorted_rows(
        result_df.filter("location_id = 2"), "action", "long_gc"
    )
    assert restored == [("kept", 10.2001), ("kept", 10.201), ("kept", None)]
    assert (
        calls_after == calls
        and collect_as_dict(store.read("best_available"), "location_id", "tier")[2] == 2
    )


def test_successive_deliveries_update_input_dir_in_place(spark, input_dir, apply):
    store = TableStore(spark, input_dir)
    write_delivery(input_dir, FIRST_DELIVERY)
    apply(store)
    write_delivery(input_dir, FIRST_DELIVERY, [line(2, "Oak St", "0.5,11.5")])
    result_df, calls = apply(store)
    assert calls == [2, 2, 2, 13, 13, 13]
    assert collect_as_dict(
        result_df.filter("long_gc = 10.6"), "location_id", "gc_tract_correct"
    ) == {2: False, 13: True}
    assert (
        collect_as_dict(match_rate(spark, input_dir), "geocoder", "n_single")["postgis"]
        == 9
    )
