"""Tests for address CSV files written by other tools. All addresses and malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from tests.builders import (
    collect_as_dict,
    configured,
    get_physical_plan,
    collect_sorted_rows,
    write_inputs,
)
from tests.small_study import small_study_tables
from tractmark.concurrency import run_concurrently
from tractmark.jobs.geocoding import rerun_study
from tractmark.jobs.ingest import load_address_file
from tractmark.schemas import LOCATIONS_SCHEMA
from tractmark.sources.csv_files import read_csv
from tractmark.sources.errors import InputError
from tractmark.sources.location_csv import read_locations_csv
from tractmark.sources.ruca import read_ruca_csv, build_ruca_lookup

HEADER = ",".join(LOCATIONS_SCHEMA.names)
COLUMNS = {"id": (), "a": (), "b": ()}


def to_csv_bytes(rows, **dialect) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


@pytest.mark.parametrize(
    ("quoting", "line_end"), [(csv.QUOTE_ALL, "\n"), (csv.QUOTE_MINIMAL, "\r\n")]
)
def test_parallel_read_of_split_file_matches_sequential_read(
    spark, tmp_path, quoting, line_end
):
    rng = random.Random(2)
    tokens = [
        '"',
        '""',
        ",",
        '","',
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        '\\"',
        " ",
        "\t",
        "é",
        "NA",
        "007",
        "word",
    ]
    values = ["".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(1_800)]
    rows = list(zip(map(str, range(900)), values[::2], values[1::2]))
    rows[450] = ("450", "a value that fills several blocks\n" * 200, "")
    path = tmp_path / "rows.csv"
    path.write_bytes(
        to_csv_bytes([COLUMNS, *rows], quoting=quoting, lineterminator=line_end)
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, small_split_conf | {"spark.sql.files.openCostInBytes": "0"}):
        assert (
            spark.read.text(str(path))
            .select("_metadata.file_block_start")
            .distinct()
            .count()
            > 15
        )
        actual = read_csv(spark, str(path), COLUMNS)
    stripped = ([value.strip(" ") for value in row] for row in rows)
    expected = [
        tuple(None if value in ("", "NA") else value for value in row)
        for row in stripped
    ]
    assert get_physical_plan(actual).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(actual) == sorted(expected, key=lambda row: row[0])


def test_resolves_headers_per_file_and_treats_stray_quotes_as_literals(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        '\ufeffID,a,b\n1,12" pipe, "x,y" \n\n2,,"NA"'.encode()
    )
    (tmp_path / "two.csv.gz").write_bytes(
        gzip.compress(b'"extra\nline", B ,"A",key\r\nz,b,a,3\r\n')
    )
    (tmp_path / "header only.csv").write_text("id,a,b\n")
    (tmp_path / "late header.csv").write_bytes(b"\r\n \r\nid,a,b\r\n4,,\r\n")
    actual = read_csv(spark, str(tmp_path), COLUMNS | {"id": ["key"]})
    assert collect_sorted_rows(actual) == [
        ("1", '12" pipe', "x,y"),
        ("2", None, None),
        ("3", "a", "b"),
        ("4", None, None),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("", "has no header"),
        ("id,b\n1,2\n", "has no column a"),
        (
            'id,a,b\n1,"open,2\n' + "3,4,5\n" * 20,
            "record 1 of .* has a quote that is not closed",
        ),
        ("id,a,b\n1,2,3\n1,2\n", "record 2 of .* cannot be read: wrong_field_count"),
        ('id,a,b\n1,2,3,.,"open', "record 1 of .* cannot be read: open_quote"),
    ],
)
def test_malformed_files_raise_with_error_location(spark, tmp_path, content, complaint):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), COLUMNS, max_record_lines=10).collect()


def test_load_address_file_casts_to_schema_and_overwrites_table(
    spark, tmp_path, store, output_dir
):
    store.write("locations", spark.range(3))
    records = [
        '"1","1 Elm St\nElton","","NA"," Ñ  x ","01234","wa","","-1.0E-5"',
        "2,C:\\,,,,,,95.000000000000014,NaN",
        "3,,,,,,,1e999,north",
    ]
    (tmp_path / "locations.csv").write_text("\n".join([HEADER, *records]))
    load_address_file(spark, str(tmp_path), output_dir)
    assert store.read("locations").schema == LOCATIONS_SCHEMA
    assert collect_sorted_rows(store.read("locations")) == [
        (1, "1 Elm St\nElton", None, None, "Ñ  x", "01234", "wa", None, -1e-5),
        (2, "C:\\", *[None] * 5, 95.000000000000014, None),
        (3, *[None] * 8),
    ]


def test_read_fails_on_non_integer_id_or_missing_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1.5,,,,,,,,\n")
    with pytest.raises(
        Exception, match="record 1 of .*a.csv cannot be read: bad_location_id"
    ):
        read_locations_csv(spark, str(tmp_path)).collect()
    (tmp_path / "b.csv").write_text("location_id\n")
    with pytest.raises(
        InputError, match="b.csv has no column location_source_value, address_1"
    ):
        read_locations_csv(spark, str(tmp_path))


def test_non_strict_mode_quarantines_malformed_records(
    spark, tmp_path, store, output_dir
):
    records = [
        '1,"1 Elm St\nElton",,,,,,,',
        '2,"too\nshort"',
        "x,,,,,,,,",
        "4,,,,,,,,",
        '5,"open\n6,,,,,,,,',
    ]
    (tmp_path / "locations.csv").write_text("\n\n".join([HEADER, *records]))
    loaded_df = load_address_file(spark, str(tmp_path), output_dir, strict=False)
    assert collect_as_dict(loaded_df, "location_id", "location_source_value") == {
        1: "1 Elm St\nElton",
        4: None,
    }
    assert collect_sorted_rows(
        store.read("address_quarantine"), "record_no", "text", "reason"
    ) == [
        (2, records[1], "wrong_field_count"),
        (3, records[2], "bad_location_id"),
        (5, records[4], "open_quote"),
    ]


def test_ruca_csv_supports_multiline_fields(spark, tmp_path):
    header = ["County\nname", "State-County-Tract\nFIPS Code", "Primary RUCA\nCode"]
    rows = [["Errata:\n53001000009,1"], header, ["Upper\nElton", "53001000001", "4"]]
    (tmp_path / "sheet.csv").write_bytes(to_csv_bytes(rows))
    ruca_lookup = build_ruca_lookup(read_ruca_csv(spark, str(tmp_path / "sheet.csv")))
    assert collect_as_dict(ruca_lookup, "geoid10", "ruca") == {"53001000001": "4"}


def test_study_results_match_between_fully_quoted_csv_and_parquet(spark, tmp_path):
    tables = small_study_tables()
    rows = [
        (location_id, address.replace(", ", "\n", 1), *rest)
        for location_id, address, *rest in tables["locations"]
    ]
    input_dirs = [
        write_inputs(tmp_path / "parquet", tables | {"locations": rows}),
        write_inputs(tmp_path / "csv", tables, skip=["locations"]),
    ]
    (tmp_path / "csv/locations.csv").write_bytes(
        to_csv_bytes([LOCATIONS_SCHEMA.names, *rows], quoting=csv.QUOTE_ALL)
    )
    runs = {
        path: lambda path=path: collect_sorted_rows(rerun_study(spark, path))
        for path in input_dirs
    }
    from_parquet, from_csv = run_concurrently(spark, runs).values()
    assert from_csv == from_parquet and len(from_csv) == 3
