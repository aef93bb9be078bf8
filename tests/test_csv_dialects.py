"""Tests for locale-specific CSV exports from spreadsheets. All addresses and invalid bytes are synthetic."""

import csv
import io
import random

import pytest

from tests.builders import collect_as_dict, configured, collect_sorted_rows
from tractmark.jobs.ingest import load_address_file
from tractmark.schemas import LOCATIONS_SCHEMA
from tractmark.sources.csv_dialect import Dialect
from tractmark.sources.csv_files import read_csv
from tractmark.sources.errors import InputError

HEADER = ",".join(LOCATIONS_SCHEMA.names).encode()


@pytest.mark.parametrize(
    ("delimiter", "encoding", "letters"),
    [(";", "cp1252", "ñ€’ÿ"), ("\t", "cp437", "ñ░¢"), ("|", "utf-8-sig", "ñ😀�")],
)
def test_dialects_round_trip_across_file_splits(
    spark, tmp_path, delimiter, encoding, letters
):
    rng = random.Random(5)
    buffer = io.StringIO(newline="")
    tokens = [*letters, *',;|\t"\\.', "\n", "\r\n", "word"]
    values = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(600)]
    rows = list(zip(map(str, range(300)), values[::2], values[1::2]))
    csv.writer(buffer, delimiter=delimiter).writerows([("id", "a", "b"), *rows])
    (tmp_path / "rows.csv").write_bytes(buffer.getvalue().encode(encoding))
    columns = dict.fromkeys(["id", "a", "b"], ())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        actual = read_csv(spark, str(tmp_path), columns, Dialect(delimiter, encoding))
    assert collect_sorted_rows(actual) == sorted(rows)


def test_loads_export_with_custom_headers_and_decimal_commas(spark, tmp_path):
    lines = [
        "Nº;location_source_value;address_1;Población;state;zip;state_abbr;Y;X",
        '1;"1 Calle Sol;\nAñasco";1 Calle Sol, Apt 2;Añasco;;00610;PR;18,25;-67,125',
        "2;;;;;;;1.234,5;-1,5e1",
    ]
    (tmp_path / "locations.csv").write_bytes("\r\n".join(lines).encode("cp1252"))
    headers = {
        "location_id": "Nº",
        "city": "POBLACIÓN",
        "latitude": "Y",
        "longitude": "X",
    }
    dialect_options = {"delimiter": ";", "encoding": "cp1252", "decimal_mark": ","}
    assert collect_sorted_rows(
        load_address_file(spark, str(tmp_path), headers=headers, **dialect_options)
    ) == [
        (
            1,
            "1 Calle Sol;\nAñasco",
            "1 Calle Sol, Apt 2",
            "Añasco",
            None,
            "00610",
            "PR",
            18.25,
            -67.125,
        ),
        (2, *[None] * 7, -15),
    ]
    with pytest.raises(InputError, match="locations have no column town"):
        load_address_file(spark, str(tmp_path), headers={"town": "Población"})


def test_undecodable_records_are_rejected_or_quarantined(
    spark, tmp_path, store, output_dir
):
    records = [
        b"1,Pe\xf1a,,,,,,,",
        b"2,Pe\xc3\xb1a,,,,,,,",
        b'3,"two\nlines \x81",,,,,,,',
        b"4,,,,,,,,\xf0",
    ]
    (tmp_path / "locations.csv").write_bytes(b"\n".join([HEADER, *records]))
    with pytest.raises(Exception, match="cannot be read: bad_encoding"):
        load_address_file(spark, str(tmp_path), output_dir)
    assert not store.has("locations")

    for encoding, valid_id, invalid_record_nos in [
        ("UTF-8", 2, [1, 3, 4]),
        ("cp1252", 1, [3]),
    ]:
        loaded_df = load_address_file(
            spark, str(tmp_path), output_dir, strict=False, encoding=encoding
        )
        assert (
            collect_as_dict(loaded_df, "location_id", "location_source_value")[valid_id]
            == "Peña"
        )
        reasons = collect_as_dict(
            store.read("address_quarantine"), "record_no", "reason"
        )
        assert reasons == dict.fromkeys(invalid_record_nos, "bad_encoding")


def test_deduplicates_by_id_keeping_first_valid_record(
    spark, tmp_path, store, output_dir
):
    csv_dir = tmp_path / "locations.csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_bytes(
        b"\n".join([HEADER, b"1,short", b"1,first,,,,,,,", b"2,only,,,,,,,"])
    )
    (csv_dir / "b.csv").write_bytes(b"\n".join([HEADER, *[b"+01,again,,,,,,,"] * 500]))
    loaded_df = load_address_file(spark, str(tmp_path), output_dir, strict=False)
    assert collect_sorted_rows(loaded_df, "location_id", "location_source_value") == [
        (1, "first"),
        (2, "only"),
    ]
    reason_counts = store.read("address_quarantine").groupBy("reason").count()
    assert collect_sorted_rows(reason_counts) == [
        ("repeated_location_id", 500),
        ("wrong_field_count", 1),
    ]
    with pytest.raises(Exception, match="b.csv cannot be read: repeated_location_id"):
        load_address_file(spark, str(csv_dir), output_dir, name="b.csv")
    assert store.read("locations").count() == 2


@pytest.mark.parametrize(
    "written",
    [
        *({"delimiter": delimiter} for delimiter in ('"', " ", "||", "")),
        *(
            {"encoding": encoding}
            for encoding in ("utf-16", "shift_jis", "cp037", "hex", "runes")
        ),
        {"decimal_mark": "'"},
    ],
)
def test_rejects_dialects_unsupported_by_split_reads(written):
    with pytest.raises(InputError):
        Dialect(**written)
