"""Compare a geocoder's matched address with the input address, and report error by agreement.

Agreement needs no ground truth, so it can serve as a proxy when a geocoder returns no confidence score.
"""

from pyspark.sql import DataFrame

from tractmark.functions.addresses import (
    DIRECTIONS,
    RARE_STREET_SUFFIXES,
    STREET_SUFFIXES,
)
from tractmark.functions.basics import Sql, is_one_of, aliased_columns, percent, quoted
from tractmark.functions.geometry import distance_m
from tractmark.functions.text import normalize_spaces
from tractmark.operators.quantiles import MEDIAN, summarize
from tractmark.plans.address_parsing import address_components

_ABBREVIATIONS = DIRECTIONS | STREET_SUFFIXES | RARE_STREET_SUFFIXES


def with_agreement(
    candidates: DataFrame, locations: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add ``number_match``, ``street_match``, ``zip_match`` and the ``extra_cols`` from ``locations``.

    ``candidates`` must have ``matched_number``, ``matched_street`` and ``matched_zip``. Each label is
    'same', 'different', or 'unknown' if either side is blank. A street matches if its tokens appear
    consecutively in the input street line, in full or as postal abbreviations. The comparison ignores
    case, full stops and extra spaces, but is accent-sensitive.
    """
    component_cols = aliased_columns(
        _number="house_number", _street=_normalize_tokens("address_1"), _zip="zip5"
    )
    input_addresses = address_components(locations, "address_1", *extra_cols).select(
        "location_id", *extra_cols, *component_cols
    )
    match_cols = aliased_columns(
        number_match=_agreement_label(f"_number = {_normalize_text('matched_number')}"),
        street_match=_agreement_label(
            f"contains(_street, {_normalize_tokens('matched_street')})"
        ),
        zip_match=_agreement_label(f"_zip = left({_normalize_text('matched_zip')}, 5)"),
    )
    return candidates.join(input_addresses, "location_id").select(
        *candidates.columns, *extra_cols, *match_cols
    )


def error_by_agreement(candidates: DataFrame, locations: DataFrame) -> DataFrame:
    """Return candidate counts and accuracy by geocoder and agreement labels. Both inputs need ``tract_geoid``."""
    ground_truth = locations.withColumnRenamed("tract_geoid", "tract_geoid_true")
    geocoded = candidates.filter("lat_gc IS NOT NULL")
    labelled = with_agreement(
        geocoded, ground_truth, "latitude", "longitude", "tract_geoid_true"
    )
    group_cols = ["geocoder", "number_match", "street_match", "zip_match"]
    accuracy_cols = aliased_columns(
        error_m=distance_m("latitude", "longitude", "lat_gc", "long_gc"),
        is_right="tract_geoid = tract_geoid_true",
    )
    measures = {
        "n_candidates": "count(*)",
        "median_error_m": MEDIAN,
        "pct_tract_correct": percent("count_if(is_right)", "count(is_right)"),
    }
    return summarize(
        labelled.select(*group_cols, *accuracy_cols), group_cols, "error_m", measures
    )


def _normalize_text(text: Sql) -> Sql:
    return f"""nullif({normalize_spaces(f"upper(replace({text}, '.'))")}, '')"""


def _normalize_tokens(text: Sql) -> Sql:
    """Normalise and abbreviate the tokens of ``text``, surrounding each with spaces. Return null if there are none."""
    abbreviation_map = f"map({', '.join(quoted(word) for pair in _ABBREVIATIONS.items() for word in pair)})"
    tokens = f"""split({_normalize_text(f"replace({text}, ',', ' ')")}, ' ')"""
    abbreviated = f"transform({tokens}, word -> if({is_one_of('word', _ABBREVIATIONS)}, {abbreviation_map}[word], word))"
    return f"(' ' || array_join({abbreviated}, ' ') || ' ')"


def _agreement_label(is_match: Sql) -> Sql:
    return f"coalesce(elt(int({is_match}) + 1, 'different', 'same'), 'unknown')"
