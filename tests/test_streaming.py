"""Streams that are stopped and resumed while rows arrive late, twice and out of order."""

import json
import re
import uuid
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    START_TIME,
    make_arrow_table,
    configured,
    frame,
    get_physical_plan,
    make_response,
    collect_sorted_rows,
    write_inputs,
)
from tests.small_study import DELIVERY_LINES, small_study_tables
from tractmark.concurrency import run_concurrently
from tractmark.jobs import streams
from tractmark.plans.study import Study
from tractmark.schemas import INPUT_SCHEMAS
from tractmark.sources.inputs import InputFolder
from tractmark.sources.store import TableStore
from tractmark.streaming.arrivals import replay_as_stream, read_file_stream
from tractmark.streaming.deliveries import DeliveredLocations
from tractmark.streaming.replies import (
    BestAvailable,
    DailyAccuracy,
    LatestCandidates,
    ServiceHealth,
)
from tractmark.streaming.sinks import Journal, LiveTable, await_all


@pytest.fixture
def arrive(spark, tmp_path):
    """Lands rows as one more file, and returns the stream of all files."""

    def land(*rows, table="geocoder_responses"):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[table]),
            folder / f"{uuid.uuid4()}.parquet",
        )
        return read_file_stream(spark, str(folder), table)

    return land


def results(*longitudes: float, **confidence) -> str:
    return json.dumps(
        [{"lat": 0.5, "lon": x, "long": x, **confidence} for x in longitudes]
    )


def test_an_upsert_keeps_the_last_rows_of_each_key_and_rewrites_only_its_parts(
    spark, store
):
    table = LiveTable(store, "letters", "key")
    for batch in (
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d")],
        [(1, "d")],
        [(3, "e"), (3, "f")],
    ):
        table.upsert(frame(spark, batch, "key int, letter string"), ["key"])
    assert collect_sorted_rows(store.read("letters")) == [
        (1, "d"),
        (2, "c"),
        (3, "e"),
        (3, "f"),
    ]
    folders = [
        path.split("letters/")[1]
        for path in store.paths("letters") + store.superseded()
    ]
    assert folders == ["v000001/part=2", "v000003/part=1", "v000004/part=3", "v000002"]


def test_newer_answers_replace_and_withdraw_and_older_ones_do_not(store, arrive):
    first = [
        make_response(10 + key, key, "degauss", results(10.1, 10.2), hours=5)
        for key in (1, 2, 3)
    ]
    await_all(LatestCandidates(store).follow(arrive(*first)))
    later = arrive(
        first[2],
        make_response(20, 1, "degauss", results(10.3), hours=5),
        make_response(21, 2, "degauss", "[]", hours=6),
        make_response(22, 3, "degauss", results(12.0), hours=1),
        make_response(23, 3, "degauss", results(12.0), hours=9, status=503),
    )
    await_all(LatestCandidates(store).follow(later))
    current = store.spark.read.parquet(*store.paths("latest_candidates"))
    assert collect_sorted_rows(current, "location_id", "long_gc") == [
        (1, 10.3),
        (3, 10.1),
        (3, 10.2),
    ]


def test_a_choice_falls_back_when_the_best_answer_worsens(
    spark, small_dir, store, arrive
):
    table = BestAvailable(store)
    tracts = Study(spark, small_dir).layers.tracts
    steps = [
        (
            make_response(1, 1, "degauss", results(10.1, precision="street")),
            (1, 5, 10.1),
        ),
        (make_response(2, 1, "postgis", results(10.2, rating=0)), (2, 1, 10.2)),
        (make_response(3, 1, "postgis", results(10.3, rating=50)), (2, 5, 10.1)),
    ]
    for row, wanted in steps:
        await_all(table.follow(arrive(row), tracts))
        assert collect_sorted_rows(table.read(), "n_geocoders", "tier", "lon") == [
            wanted
        ]


def test_a_location_weighs_once_per_day_in_utc(spark, small_dir, store, arrive):
    study = Study(spark, small_dir)
    table = DailyAccuracy(store)
    tracts = study.layers.tracts
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        await_all(
            table.follow(
                arrive(make_response(1, 1, "postgis", results(11.5), hours=1)), tracts
            )
        )
        later = arrive(
            make_response(2, 1, "postgis", results(10.1), hours=23),
            make_response(3, 1, "postgis", "[]", hours=24),
            make_response(4, 10, "postgis", results(12.6)),
            make_response(5, 99, "postgis", results(10.1)),
        )
        await_all(table.follow(later, tracts))
    assert collect_sorted_rows(table.read(study.trusted_truth(tracts=True))) == [
        ("postgis", date(2024, 3, 1), 1, 1, 1, 0),
        ("postgis", date(2024, 3, 2), 1, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("sink", "method"), [(Journal, "append"), (LiveTable, "upsert")]
)
def test_a_stop_between_writing_and_saving_progress_doubles_nothing(
    store, arrive, monkeypatch, sink, method
):
    table = ServiceHealth(store)
    write = getattr(sink, method)
    early = make_response(1, 1, "pilot", None)
    busy = make_response(2, 1, "pilot", None, hours=99, status=429)
    await_all(table.follow(arrive(early, busy)))

    def write_and_stop(*arguments):
        write(*arguments)
        raise OSError("stopped")

    stream = arrive(early, make_response(3, 1, "pilot", None, hours=0.5, status=None))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sink, method, write_and_stop)
        await_all(table.follow(stream))
    await_all(table.follow(stream))
    counts = collect_sorted_rows(
        table.read(), "n_tries", "n_ok", "n_busy", "n_no_reply"
    )
    assert counts == [(1, 0, 1, 0), (2, 1, 0, 1)]


def test_tables_by_time_keep_no_state_and_count_rows_however_late(
    spark, small_dir, store, arrive
):
    health = ServiceHealth(store)
    daily = DailyAccuracy(store)
    tracts = Study(spark, small_dir).layers.tracts
    for key, hours in enumerate((90_000, 0)):
        stream = arrive(make_response(key, 1, "postgis", results(10.1), hours=hours))
        await_all(*(queries := (health.follow(stream), daily.follow(stream, tracts))))
        assert not any(query.lastProgress["stateOperators"] for query in queries)
    assert health.read().count() == daily.table.read().count() == 2
    assert "body" not in daily.table.read().columns


def test_tables_by_time_write_each_row_once_over_many_batches(
    spark, small_dir, store, arrive, tmp_path
):
    for key in range(6):
        arrive(
            *(
                make_response(
                    10 * key + number, key, "postgis", "[]", hours=24 * number
                )
                for number in range(2)
            )
        )
    stream = read_file_stream(
        spark,
        f"{tmp_path}/geocoder_responses.parquet",
        "geocoder_responses",
        files_per_batch=1,
    )
    health = ServiceHealth(store)
    daily = DailyAccuracy(store)
    queries = health.follow(stream), daily.follow(
        stream, Study(spark, small_dir).layers.tracts
    )
    await_all(*queries)
    assert [len(query.recentProgress) for query in queries] == [6, 6]
    assert collect_sorted_rows(health.read(), "n_tries") == [(6,), (6,)]
    for journal in (health.tries, daily.table):
        assert spark.read.parquet(str(journal.folder)).count() == 12
        one_day = journal.read().filter("sent_date = '2024-03-02'")
        assert one_day.count() == 6 and re.search(
            r"PartitionFilters: \[[^]]*2024-03-02", get_physical_plan(one_day)
        )


def test_narrower_parts_rewrite_fewer_rows_and_are_pruned_by_spark(
    spark, store, arrive
):
    table = LatestCandidates(store, locations_per_part=2)
    await_all(
        table.follow(
            arrive(
                *(make_response(key, key, "degauss", results(10.1)) for key in range(8))
            )
        )
    )
    await_all(
        table.follow(arrive(make_response(9, 5, "degauss", results(10.2), hours=1)))
    )
    assert collect_sorted_rows(
        spark.read.parquet(store.paths("latest_candidates")[-1]), "location_id"
    ) == [(4,), (5,)]
    some = store.read("latest_candidates", "part IN (1, 2)")
    assert some.count() == 4 and re.search(
        r"PartitionFilters: \[part", get_physical_plan(some)
    )


@pytest.mark.parametrize("form", ["file", "folder"])
def test_every_job_resumes_after_new_input_and_equals_a_fresh_run(
    spark, small_dir, tmp_path, form
):
    tables = small_study_tables()
    folder = tmp_path / "input"
    write_inputs(folder, tables, skip=["geocoder_responses", "location_lines"])
    (folder / "deliveries").mkdir()
    log = make_arrow_table(
        tables["geocoder_responses"], INPUT_SCHEMAS["geocoder_responses"]
    )
    jobs = [job for name, job in vars(streams).items() if name.startswith("stream_")]

    def deliver(n_tries: int, name: str, lines: list[str]) -> None:
        (folder / "deliveries" / name).write_text(
            "\n".join([DELIVERY_LINES[0], *lines])
        )
        if form == "file":
            pq.write_table(log[:n_tries], folder / "geocoder_responses.parquet")
            return
        (parts := folder / "geocoder_responses.parquet").mkdir(exist_ok=True)
        for number in range(len(list(parts.iterdir())), n_tries):
            pq.write_table(log[number : number + 1], parts / f"{number}.parquet")

    def run_all(source, output: str) -> dict:
        def run(job) -> list:
            return collect_sorted_rows(
                job(spark, str(source), f"{tmp_path}/{output}/{job.__name__}").drop(
                    "exported_at"
                )
            )

        return run_concurrently(
            spark, {job.__name__: partial(run, job) for job in jobs}
        )

    deliver(2, "a.csv", DELIVERY_LINES[1:2])
    run_all(folder, "resumed")
    deliver(5, "b.csv", DELIVERY_LINES[2:])
    assert run_all(folder, "resumed") == run_all(small_dir, "fresh")
    published = TableStore(spark, f"{tmp_path}/resumed/stream_latest_candidates").read(
        "latest_candidates"
    )
    assert collect_sorted_rows(published, "location_id", "long_gc") == [(9, 11.4)]


def test_a_late_file_never_overrides_a_newer_line(store, arrive):
    table = DeliveredLocations(store)
    day = timedelta(days=1)
    broken = ("b.csv", 3, START_TIME, "1,too,short")
    for lines in (
        [("b.csv", 2, START_TIME, "1,,,New,,,,,"), broken],
        [
            ("a.csv", 2, START_TIME - day, "1,,,Old,,,,,"),
            ("a.csv", 3, START_TIME - day, "2,,,Old,,,,,"),
            broken,
        ],
    ):
        await_all(
            *table.follow(arrive(*lines, table="location_lines"), lambda rows: rows)
        )
    assert collect_sorted_rows(table.read(), "location_id", "city") == [
        (1, "New"),
        (2, "Old"),
    ]
    assert collect_sorted_rows(table.quarantine.read(), "file_name", "line_no") == [
        ("b.csv", 3)
    ]


def test_a_single_file_and_a_folder_are_both_replayed_in_batches(
    spark, small_dir, store, arrive, tmp_path
):
    for key in range(3):
        arrive(make_response(key, key, "postgis", "{}"))
    for folder, table in (
        (small_dir, ServiceHealth(store)),
        (tmp_path, LatestCandidates(store)),
    ):
        query = table.follow(
            replay_as_stream(InputFolder(spark, folder), "geocoder_responses", store)
        )
        await_all(query)
        assert len(query.recentProgress) == 3
