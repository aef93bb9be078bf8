"""Tests for CSV, JSON response and address parsing. All data is synthetic, much of it deliberately malformed."""

import csv
import io
import json
import re
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    START_TIME,
    collect_as_dict,
    configured,
    frame,
    collect_sorted_rows,
)
from tractmark.functions.text import parse_decimal, percent_encode
from tractmark.geocoders import NOMINATIM
from tractmark.jobs import geocoding, ingest
from tractmark.plans.address_parsing import address_components
from tractmark.plans.locations import address_flags
from tractmark.schemas import INPUT_SCHEMAS, LOCATIONS_SCHEMA
from tractmark.sources import location_csv
from tractmark.sources.responses import parse_candidates, parse_result_table
from tractmark.sources.text_lines import read_numbered_lines


def parse_csv_lines(spark, lines: list[str]):
    rows = [
        ("a.csv", line_no, START_TIME, line)
        for line_no, line in enumerate(["header", *lines], 1)
    ]
    return location_csv.parse_lines(frame(spark, rows, "location_lines"))


def evaluate_expression(spark, expression: str, texts) -> dict:
    return collect_as_dict(frame(spark, zip(texts), "text string"), "text", expression)


def test_parse_decimal_accepts_only_decimal_strings(spark):
    valid_cases = {" 1.5 ": 1.5, "-.5": -0.5, "+3.": 3, "2e-3": 0.002, "007": 7}
    invalid_cases = dict.fromkeys(
        ["", "NaN", "Infinity", "1,5", "1d", "0x1p3", "1e", ".", "1\n", None]
    )
    assert (
        evaluate_expression(spark, parse_decimal("text"), valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_percent_encode_matches_urllib_quote(spark):
    texts = ["".join(map(chr, range(32, 127))), "Peña + ß 😀", "%7E", ""]
    assert evaluate_expression(spark, percent_encode("text"), texts) == {
        t: quote(t, safe="") for t in texts
    }


def test_malformed_lines_are_flagged_and_blank_lines_are_skipped(spark):
    cases = {
        "1,a,b,c,d,e,f,1,2": None,
        "-9223372036854775808,,,,,,,,": None,
        '1,5" pipe,b,c,d,e,f,1,2': None,
        '1,"a,b,c,d,e,f,g,1,2': "open_quote",
        '1,a,b,c,d,e,f,1,"2""': "open_quote",
        "1,a,b,c,d,e,f,1": "wrong_field_count",
        "1,a,b,c,d,e,f,1,2,": "wrong_field_count",
        "9223372036854775808,a,b,c,d,e,f,1,2": "bad_location_id",
        "1.0,a,b,c,d,e,f,1,2": "bad_location_id",
        "NA,a,b,c,d,e,f,1,2": "bad_location_id",
    }
    assert (
        collect_as_dict(parse_csv_lines(spark, [*cases, "", "   "]), "line", "problem")
        == cases
    )


def test_values_are_trimmed_and_cast(spark):
    line = ' 7 , " 1 ""A"" St, Añon " ,"NA",  ,na,00123,wa,"36,5", -1e2'
    assert collect_sorted_rows(
        location_csv.get_valid_lines(parse_csv_lines(spark, [line])),
        *LOCATIONS_SCHEMA.names,
    ) == [(7, '1 "A" St, Añon', None, None, "na", "00123", "wa", None, -100)]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(" ,\"\\#'aé", max_size=6), min_size=6, max_size=6), min_size=10
    )
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [key, *fields, 1, 2] for key, fields in enumerate(records)
    )
    valid_df = location_csv.get_valid_lines(
        parse_csv_lines(spark, buffer.getvalue().splitlines())
    )
    assert collect_sorted_rows(valid_df, *LOCATIONS_SCHEMA.names) == [
        (key, *(field.strip() or None for field in fields), 1, 2)
        for key, fields in enumerate(records)
    ]


def test_csv_reader_and_line_parser_return_same_rows(spark, tmp_path):
    header = ",".join(LOCATIONS_SCHEMA.names).encode()
    (tmp_path / "a.csv").write_bytes(
        header + b'\r\n4,"x, ""y""",NA,,s,007,WA,1.5,2\r\n'
    )
    expected_rows = [(4, 'x, "y"', None, None, "s", "007", "WA", 1.5, 2)]
    assert (
        collect_sorted_rows(location_csv.read_locations_csv(spark, str(tmp_path)))
        == expected_rows
    )
    parsed_df = location_csv.parse_lines(read_numbered_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(parsed_df, *LOCATIONS_SCHEMA.names) == expected_rows


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 1001))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    assert lines_df.where("line = string(line_no)").count() == 2000


def test_every_line_is_either_loaded_or_quarantined(
    spark, small_dir, output_dir, store
):
    assert collect_sorted_rows(
        ingest.ingest_location_csv(spark, small_dir, output_dir), "line_no"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(
        store.read("location_quarantine"), "line_no", "reason"
    ) == [(4, "wrong_field_count")]


def test_parse_candidates_requires_json_object_or_array_of_objects(spark):
    expected_counts = {"{}": 1, ' \n{"error": "none"} ': 1, "[{}, {}]": 2}
    expected_counts |= dict.fromkeys(
        [
            None,
            "",
            "[]",
            "null",
            "7",
            '"text"',
            "<html>",
            '[{"lat":1},',
            '[{"lat":1}',
            '{"lat":1',
        ],
        0,
    )
    expected_counts |= dict.fromkeys(
        ["[1]", "[{}, 1]", "[{}, null]", "[[{}]]", "{},{}", "[{}] x", "{'a':1}"], 0
    )
    expected_counts |= dict.fromkeys(
        ['[{"lat":1,"lon":2}],"x":1', '[{}],"whole":true}', '{}],"x":[1'], 0
    )
    responses_df = frame(
        spark,
        [(b, "postgis", b) for b in expected_counts],
        "sent string, geocoder string, body string",
    )
    assert (
        collect_as_dict(
            parse_candidates(responses_df, keep_empty=True), "sent", "n_candidates"
        )
        == expected_counts
    )


def test_malformed_field_does_not_affect_other_candidate_fields(spark):
    bodies = {
        "postgis": [
            {"lat": " 1.5 ", "long": "2e1", "rating": "7", "score": 1},
            {"lat": 1, "lon": 2, "rating": 3.5},
            {"lat": 91, "long": 2, "rating": 0},
        ],
        "degauss": [
            {"lat": 0, "lon": 0, "score": "high", "precision": "range", "rating": 1},
            {"lat": [1], "lon": 2, "score": 0.5, "precision": {"a": 1}},
        ],
        "nominatim": [
            {"lat": "1,5", "lon": "2", "address": {"postcode": "00123"}},
            {"lat": "1", "lon": "2", "address": "unknown"},
        ],
    }
    responses_df = frame(
        spark,
        [(g, json.dumps(b)) for g, b in bodies.items()],
        "geocoder string, body string",
    )
    assert collect_sorted_rows(parse_candidates(responses_df).drop("n_candidates")) == [
        ("degauss", 1, 0, 0, None, "range", None, None),
        ("degauss", 2, None, None, None, None, 0.5, None),
        ("nominatim", 1, None, None, None, None, None, "00123"),
        ("nominatim", 2, 1, 2, None, None, None, None),
        ("postgis", 1, 1.5, 20, 7, None, None, None),
        ("postgis", 2, None, None, None, None, None, None),
        ("postgis", 3, None, None, 0, None, None, None),
    ]


def test_json_like_string_values_are_preserved(spark):
    body = json.dumps([{"precision": value} for value in ("[n/a]", "{}", [], None)])
    responses_df = frame(spark, [("degauss", body)], "geocoder string, body string")
    actual = collect_as_dict(
        parse_candidates(responses_df), "result_id", "degauss_precision"
    )
    assert actual == {1: "[n/a]", 2: "{}", 3: None, 4: None}


def test_parse_result_table_matches_input_schema(spark):
    body = '[{"lat":"1.5","lon":"2","importance":0.3,"address":{"road":"Elm St"}}]'
    responses_df = frame(
        spark,
        [(4, "nominatim", body)],
        "location_id bigint, geocoder string, body string",
    )
    result_df = parse_result_table(responses_df, NOMINATIM)
    assert (
        result_df.schema.simpleString() == INPUT_SCHEMAS["nominatim_gc"].simpleString()
    )
    assert collect_sorted_rows(
        result_df, "result_id", "lat", "importance", "address.road"
    ) == [(1, "1.5", 0.3, "Elm St")]


@pytest.mark.parametrize(
    ("flag", "lines"),
    [
        ("missing", [None, "", "  "]),
        (
            "po_box",
            [
                "P.O. Box 7",
                " p  o  box 7",
                "POBox7",
                "1 Elm St, Post Office Box",
                "P . O Box",
            ],
        ),
        (
            "no_house_number",
            ["4th St", "12", "Elm St", "12-B Elm St", "12. Elm St", "١٢ Elm St"],
        ),
        ("ok", ["12b Elm St", " 12-14  Elm St", "1 Depo Box Rd", "1 Po Boxwood Rd"]),
    ],
)
def test_address_flags(spark, flag, lines):
    df = frame(spark, enumerate(lines), "location_id bigint, address_1 string")
    assert collect_sorted_rows(address_flags(df)) == [
        (key, flag, flag == "ok") for key in range(len(lines))
    ]


def test_address_components(spark):
    locality = {"city": "ST ELTON", "state_abbr": "WA", "zip5": "01234"}
    cases = {
        " 12b  North Elm Street Suite 4, St. Elton, wa, 1234": locality
        | {
            "address_kind": "street_address",
            "house_number": "12B",
            "predirectional": "N",
        }
        | {
            "street_name": "ELM",
            "street_suffix": "ST",
            "unit_type": "STE",
            "unit_number": "4",
        },
        "9 1/2 West St NW, Unit B, rear door, St Elton, WA 01234-5678": locality
        | {
            "address_kind": "street_address",
            "house_number": "9 1/2",
            "street_name": "WEST",
        }
        | {
            "street_suffix": "ST",
            "postdirectional": "NW",
            "unit_type": "UNIT",
            "unit_number": "B",
        }
        | {"remark": "REAR DOOR", "zip4": "5678"},
        "P.O. Box 123, St Elton, WA, 01234": locality
        | {"address_kind": "po_box", "po_box": "123"},
        "PO Box 12345": {"address_kind": "po_box", "po_box": "12345"},
        "4 Elm Ln, PO Box 6": {
            "address_kind": "po_box",
            "po_box": "6",
            "house_number": "4",
        }
        | {"street_name": "ELM", "street_suffix": "LN"},
        "5th St & Oak Rd": {"address_kind": "intersection", "street_name": "5TH"}
        | {"street_suffix": "ST", "cross_street": "OAK RD"},
        "St Elton, WA, 01234": locality | {"address_kind": "locality"},
        "": {"address_kind": "missing"},
        None: {"address_kind": "missing"},
    }
    df = frame(
        spark, enumerate(cases), "location_id bigint, location_source_value string"
    )
    parsed_rows = (
        address_components(df).orderBy("location_id").drop("location_id").collect()
    )
    assert [
        {k: v for k, v in row.asDict().items() if v} for row in parsed_rows
    ] == list(cases.values())


def test_addresses_are_parsed_with_or_without_commas(spark):
    seattle = ("ELM", "ST", None, "SEATTLE", "WA", "98101")
    cases = {
        "12 Elm St, Seattle WA 98101": seattle,
        "12 Elm St Seattle WA 98101": seattle,
        "12 Elm St, Seattle, Washington, 98101": seattle,
        "12 Elm St, Seattle, WA 98101, USA": seattle,
        "12 Elm Street NE Seattle Washington 98101-1234 United States": seattle,
        "12 Elm St Seattle WA": ("ELM", "ST", None, "SEATTLE", "WA", None),
        "5 Oak Cove, 29 Palms, CA 92277": (
            "OAK",
            "CV",
            None,
            "29 PALMS",
            "CA",
            "92277",
        ),
        "5 Oak Cove Rd Apt 4B St Louis MO 63101": (
            "OAK COVE",
            "RD",
            "4B",
            "ST LOUIS",
            "MO",
            "63101",
        ),
        "7 Elm St St Albans West Virginia 25177": (
            "ELM",
            "ST",
            None,
            "ST ALBANS",
            "WV",
            "25177",
        ),
        "7 Elm St, Elkins, West Virginia": ("ELM", "ST", None, "ELKINS", "WV", None),
        "1 Main St, Washington, DC 20001": (
            "MAIN",
            "ST",
            None,
            "WASHINGTON",
            "DC",
            "20001",
        ),
        "Hartford CT 06103": (None, None, None, "HARTFORD", "CT", "06103"),
        "100 Broadway New York NY 10005": (
            "BROADWAY",
            None,
            None,
            "NEW YORK",
            "NY",
            "10005",
        ),
        "9 El Camino Real CA 94401": (
            "EL CAMINO REAL",
            None,
            None,
            None,
            "CA",
            "94401",
        ),
        "4 Midway Park Rd, WA, 98101": ("MIDWAY PARK", "RD", None, None, "WA", "98101"),
        "3 Elm Ct 98101": ("ELM", "CT", None, None, None, "98101"),
        "3 Ridge Run Ct": ("RIDGE RUN", "CT", None, None, None, None),
    }
    df = frame(
        spark, enumerate(cases), "location_id bigint, location_source_value string"
    )
    columns = [
        "street_name",
        "street_suffix",
        "unit_number",
        "city",
        "state_abbr",
        "zip5",
    ]
    assert address_components(df).orderBy("location_id").select(
        *columns
    ).collect() == list(cases.values())


def test_parsed_addresses_match_source_columns(spark, data_dir, expected):
    parsed_pdf = geocoding.parse_address_components(spark, data_dir).toPandas()
    expected_pdf = expected.frame("locations").merge(expected.frame("flag_addresses"))
    assert sorted(parsed_pdf["location_id"]) == sorted(expected_pdf["location_id"])
    joined_pdf = expected_pdf.dropna().merge(
        parsed_pdf, on="location_id", suffixes=("", "_parsed")
    )
    normalized_city = joined_pdf["city"].map(
        lambda name: re.sub(" +", " ", name.upper().replace(".", "")).strip()
    )
    assert (joined_pdf["city_parsed"] == normalized_city).mean() > 0.995
    assert (
        joined_pdf["state_abbr_parsed"]
        == joined_pdf["state_abbr"].str.upper().str.strip()
    ).mean() > 0.995
    assert (
        joined_pdf["zip5"] == joined_pdf["zip"].str.strip().str[:5].str.zfill(5)
    ).mean() > 0.995
    assert (
        (joined_pdf["address_kind"] == "street_address") == (joined_pdf["flag"] == "ok")
    ).mean() > 0.995
    assert joined_pdf.query("flag == 'ok'")["street_suffix"].notna().mean() > 0.995
