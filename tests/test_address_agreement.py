import operator

import pandas as pd
import pytest

from tests.builders import frame, collect_sorted_rows
from tractmark.functions.addresses import (
    DIRECTIONS,
    RARE_STREET_SUFFIXES,
    STREET_SUFFIXES,
)
from tractmark.jobs.diagnostics import matched_address_agreement
from tractmark.jobs.geocoding import parse_address_components
from tractmark.plans.address_agreement import with_agreement

MATCH_COLUMNS = ["number_match", "street_match", "zip_match"]
MATCHED_SQL = """
WITH matched AS (
    SELECT location_id, 'degauss' AS geocoder, result_id, NULL AS number, street, zip FROM degauss_gc
    UNION ALL
    SELECT location_id, 'nominatim', result_id, address.house_number, address.road, address.postcode
    FROM nominatim_gc)
SELECT matched.*, gc_diff_m, gc_tract_correct::DOUBLE AS is_right, address_1
FROM matched JOIN build_comparison USING (location_id, geocoder, result_id) JOIN locations USING (location_id)
WHERE NOT failure AND NOT input_qc_fail
"""


def test_agreement_classifies_spelling_variants(spark):
    # Synthetic addresses.
    line = "12b  N. Peña Creek Street, Apt 4"
    locations = [
        (1, f"{line}, Elton, WA, 1234", line),
        (2, "", " . "),
        (3, "7 1/2 Elm St", "7 1/2 Elm St"),
    ]
    cases = [
        ((1, " 12B", "north peña crk. ST", "01234-5678"), ("same", "same", "same")),
        (
            (1, "12", "N Pena Creek St", "01235"),
            ("different", "different", "different"),
        ),
        ((1, " ", "Peña St", None), ("unknown", "different", "unknown")),
        ((1, None, "eña Creek", " 01234"), ("unknown", "different", "same")),
        ((1, None, "Creek,St", ""), ("unknown", "same", "unknown")),
        ((1, None, " , ", ""), ("unknown", "unknown", "unknown")),
        ((2, "12", "Elm St", "01234"), ("unknown", "unknown", "unknown")),
        ((3, "7", "Elm St", "01234"), ("different", "same", "unknown")),
    ]
    schema = "n int, location_id long, matched_number string, matched_street string, matched_zip string"
    candidates = frame(
        spark,
        [(case_no, *matched) for case_no, (matched, _) in enumerate(cases)],
        schema,
    )
    actual = with_agreement(candidates, frame(spark, locations, "locations"))
    assert [row[1:] for row in collect_sorted_rows(actual, "n", *MATCH_COLUMNS)] == [
        statuses for _, statuses in cases
    ]


def test_report_matches_token_based_reference(spark, data_dir, expected):
    abbreviations = DIRECTIONS | STREET_SUFFIXES | RARE_STREET_SUFFIXES

    def normalize(text: str | None) -> str:
        return " ".join((text or "").upper().replace(".", "").split())

    def tokenize(text: str | None) -> list[str]:
        return [
            abbreviations.get(token, token)
            for token in normalize(text).replace(",", " ").split()
        ]

    def contains_sublist(tokens: list[str], sublist: list[str]) -> bool:
        return any(
            tokens[start : start + len(sublist)] == sublist
            for start in range(len(tokens))
        )

    def classify_match(requested, matched, predicate=operator.eq) -> str:
        return (
            "unknown"
            if not (requested and matched)
            else "same" if predicate(requested, matched) else "different"
        )

    expected.table("build_comparison")
    components_by_id = {
        row.location_id: row
        for row in parse_address_components(spark, data_dir).collect()
    }
    rows = expected.query(MATCHED_SQL).to_pylist()
    for row in rows:
        components = components_by_id[row["location_id"]]
        row["number_match"] = classify_match(
            components.house_number, normalize(row["number"])
        )
        row["street_match"] = classify_match(
            tokenize(row["address_1"]), tokenize(row["street"]), contains_sublist
        )
        row["zip_match"] = classify_match(components.zip5, normalize(row["zip"])[:5])
    groups = dict(list(pd.DataFrame(rows).groupby(["geocoder", *MATCH_COLUMNS])))

    actual = {
        row[:4]: row[4:]
        for row in collect_sorted_rows(matched_address_agreement(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for key, group in groups.items():
        pct_correct = 100 * group.is_right.mean() if group.is_right.count() else None
        assert actual[key] == pytest.approx(
            (len(group), group.gc_diff_m.median(), pct_correct)
        )
