import json
import time

import pytest

from tests.builders import collect_as_dict, frame, make_response, collect_sorted_rows
from tests.small_study import CASES
from tractmark.jobs import geocoding as jobs
from tractmark.jobs.strategies import resolve_addresses
from tractmark.plans import cascade, geocoding
from tractmark.plans.geocoding import NO_THROTTLE, ThrottleConfig, Response
from tractmark.sources.inputs import InputFolder

REQUESTS_SCHEMA = "location_id bigint, geocoder string, request string"
MATCH_RESPONSE_BODY = (
    '[{"lat":0.5,"long":10.1,"lon":10.1,"rating":0,"precision":"range"}]'
)


def make_requests_df(spark, request_texts):
    return frame(
        spark,
        [
            (location_id, "postgis", text)
            for location_id, text in enumerate(request_texts)
        ],
        REQUESTS_SCHEMA,
    )


def logging_transport(log_path):
    """Return a stub transport that logs each request to ``log_path`` and responds with a match."""
    body = MATCH_RESPONSE_BODY

    def transport(request, _):
        with open(log_path, "a") as log_file:
            print(request["request"], file=log_file)
        return Response(200, body)

    return transport


def test_build_requests_omits_nulls_and_accepts_base_url(spark):
    locations_df = frame(spark, [(1, None, "1 Elm St", "", None, "007")], "locations")
    requests_df = geocoding.build_requests(
        locations_df, base_urls={"postgis": "https://geo.example/v1/"}
    )
    assert collect_as_dict(requests_df, "geocoder", "request") == {
        "postgis": "https://geo.example/v1/latlong",
        "degauss": "degausslatlong",
        "nominatim": "search?street=1%20Elm%20St&city=&country=United%20States&postalcode=007"
        "&addressdetails=1&format=json",
    }
    for invalid_kwargs in ({"geocoders": ["atlas"]}, {"base_urls": {"atlas": "x"}}):
        with pytest.raises(ValueError, match="unknown geocoder"):
            geocoding.build_requests(locations_df, **invalid_kwargs)


def test_retries_only_retryable_statuses_and_continues_after_errors(spark):
    body = MATCH_RESPONSE_BODY

    def transport(request, attempt):
        if request["request"] == "raises":
            raise TimeoutError("too slow")
        return {
            "recovers": Response(503) if attempt < 3 else Response(200, body),
            "always busy": Response(429, body),
            "not found": Response(404),
            "no match": Response(200, "[]"),
        }[request["request"]]

    requests_df = make_requests_df(
        spark, ["recovers", "always busy", "not found", "no match", "raises"]
    )
    responses_df = geocoding.send_requests(requests_df, transport, NO_THROTTLE)
    assert collect_sorted_rows(
        geocoding.classify_responses(responses_df),
        "location_id",
        "tries",
        "status",
        "outcome",
    ) == [
        (0, 3, 200, "matched"),
        (1, 10, 429, "error"),
        (2, 1, 404, "error"),
        (3, 1, 200, "no_match"),
        (4, 1, None, "error"),
    ]
    assert (
        collect_as_dict(responses_df, "location_id", "error_text")[4]
        == "TimeoutError: too slow"
    )


def test_worker_respects_rate_limit(spark):
    responses_df = geocoding.send_requests(
        make_requests_df(spark, "abcde"),
        lambda *_: Response(200, repr(time.monotonic())),
        ThrottleConfig(workers=1, requests_per_second=20),
    )
    timestamps = sorted(float(row.body) for row in responses_df.collect())
    assert timestamps[-1] - timestamps[0] > 0.19


def test_rerun_sends_only_new_and_changed_requests(spark, store, tmp_path):
    transport = logging_transport(tmp_path / "sent")
    throttle = ThrottleConfig(2, None, wave_size=2)
    geocoding.collect_replies(
        make_requests_df(spark, "abc"), transport, store, pace=throttle
    )
    assert len(store.paths("replies")) == 2
    responses_df = geocoding.collect_replies(
        make_requests_df(spark, "axcde"), transport, store, pace=throttle
    )
    assert collect_sorted_rows(responses_df, "location_id", "request") == list(
        enumerate("axcde")
    )
    assert sorted((tmp_path / "sent").read_text().split()) == list("abcdex")


def test_duplicate_requests_are_sent_once_and_share_the_response(
    spark, store, tmp_path
):
    transport = logging_transport(tmp_path / "sent")
    requests_df = make_requests_df(spark, "abaab")
    responses_df = geocoding.collect_shared_replies(
        requests_df, transport, store, pace=NO_THROTTLE
    )
    assert collect_sorted_rows(responses_df, "location_id", "status") == [
        (location_id, 200) for location_id in range(5)
    ]
    assert sorted((tmp_path / "sent").read_text().split()) == ["a", "b"]


def test_recorded_responses_are_replayed_in_send_order(spark):
    rate_limited = make_response(9, 0, "postgis", None, hours=1, status=429)
    response_log = [
        make_response(2, 0, "postgis", "[]", hours=2),
        make_response(1, 0, "postgis", MATCH_RESPONSE_BODY, hours=2),
    ]
    response_log += [
        rate_limited,
        rate_limited,
        make_response(5, 1, "postgis", None, status=503),
    ]
    requests_df = geocoding.with_recorded_responses(
        make_requests_df(spark, "abc"),
        frame(spark, response_log, "geocoder_responses"),
        max_tries=10,
    )
    responses_df = geocoding.send_requests(
        requests_df, geocoding.replay_transport, NO_THROTTLE
    )
    assert collect_sorted_rows(responses_df, "location_id", "tries", "response_id") == [
        (0, 2, 1),
        (1, 2, None),
        (2, 1, None),
    ]


def test_geocode_locations_writes_valid_evaluation_inputs(
    spark, small_dir, output_dir, store, tmp_path
):
    transport = logging_transport(tmp_path / "sent")
    outcomes_df = jobs.geocode_locations(
        spark, small_dir, output_dir, transport, pace=NO_THROTTLE
    )
    assert collect_sorted_rows(outcomes_df.groupBy("outcome").count()) == [
        ("matched", 36)
    ]
    output_folder = InputFolder(spark, output_dir)
    output_folder.check("postgis_gc", "degauss_gc", "nominatim_gc")
    assert collect_sorted_rows(output_folder.read("postgis_gc"))[0] == (
        1,
        1,
        0.5,
        10.1,
        0,
    )
    assert store.read("missed_locations").count() == 0


def test_retry_missed_geocodes_is_idempotent(spark, small_dir, output_dir, store):
    first_run_df = jobs.retry_missed_geocodes(spark, small_dir, output_dir)
    assert collect_sorted_rows(
        first_run_df.filter("origin = 'retry'"), "location_id", "postgis_rating"
    ) == [(9, 3)]
    assert collect_sorted_rows(
        jobs.retry_missed_geocodes(spark, small_dir, output_dir)
    ) == collect_sorted_rows(first_run_df)
    assert store.read("remaining_failures").count() == 15


def test_retry_with_transport_requests_only_missed_geocodes(spark, small_dir, tmp_path):
    transport = logging_transport(tmp_path / "sent")
    merged_df = jobs.retry_missed_geocodes(
        spark, small_dir, transport=transport, pace=NO_THROTTLE
    )
    assert merged_df.filter("origin = 'retry'").count() == 16
    assert len((tmp_path / "sent").read_text().split()) == 16


def test_cascade_short_circuits_and_resumes_after_failure(
    spark, small_dir, store, tmp_path, monkeypatch
):
    log_path, cases = tmp_path / "asked", CASES

    def transport(request, _):
        with open(log_path, "a") as log_file:
            print(request["geocoder"][0], request["location_id"], sep="", file=log_file)
        _, _, postgis, degauss, nominatim = cases[request["location_id"]]
        results = {
            "postgis": [{"long": lon, "rating": rating} for lon, rating in postgis],
            "degauss": [
                {"lon": lon, "precision": precision} for lon, precision, _ in degauss
            ],
            "nominatim": [{"lon": lon} for lon in nominatim],
        }
        return Response(
            200,
            json.dumps(
                [{"lat": 0.5, **result} for result in results[request["geocoder"]]]
            ),
        )

    def run_cascade():
        return jobs.geocode_cascade(
            spark, small_dir, str(store.root), transport, pace=NO_THROTTLE
        )

    with monkeypatch.context() as patch, pytest.raises(ValueError, match="stopped"):
        patch.setattr(cascade, "BEST_TIERS", {"postgis": 1, "stopped": 2})
        run_cascade()
    selected_df = run_cascade()
    requested_ids = {
        "p": range(1, 13),
        "d": (2, 3, 4, 5, 6, 7, 8, 9, 11, 12),
        "n": (4, 5, 6, 7, 9, 11),
    }
    expected_calls = [
        f"{prefix}{location_id}"
        for prefix, location_ids in requested_ids.items()
        for location_id in location_ids
    ]
    assert sorted(log_path.read_text().split()) == sorted(expected_calls)
    assert collect_sorted_rows(
        selected_df.filter("nominatim_tries = 1"), "location_id"
    ) == list(zip(requested_ids["n"]))
    columns = ["location_id", "tier", "geocoder", "lat", "lon", "tract_geoid"]
    assert collect_sorted_rows(selected_df, *columns) == collect_sorted_rows(
        resolve_addresses(spark, small_dir), *columns
    )
    assert collect_sorted_rows(store.read("unresolved_addresses"), "location_id") == [
        (6,),
        (7,),
        (9,),
        (11,),
    ]
    assert store.read("resolved_addresses").count() == 8
