"""Parse the JSON responses of the geocoders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from tractmark.functions.basics import (
    Sql,
    evaluate_once,
    is_one_of,
    aliased_columns,
    quoted,
    with_columns,
)
from tractmark.functions.geometry import is_point
from tractmark.functions.text import parse_decimal, to_exact_int
from tractmark.geocoders import GEOCODERS, NOMINATIM, STATUS_OK, Geocoder
from tractmark.operators.joins import latest
from tractmark.schemas import (
    CONFIDENCE_SCHEMA,
    DOUBLE,
    INPUT_SCHEMAS,
    INT,
    RESPONSE_KEY,
    STRING,
    build_schema,
)

RESPONSE_ORDER = ["sent_at", "response_id"]
CANDIDATE_VALUE_COLUMNS = ["lat_gc", "long_gc", *CONFIDENCE_SCHEMA.names]

_JSON_OPTIONS = "map('allowSingleQuotes', 'false')"


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep only successful responses from known geocoders."""
    return responses.filter(
        f"status = {STATUS_OK} AND {is_one_of('geocoder', GEOCODERS)}"
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest successful response per geocoder and location. Supports streaming."""
    successful = filter_successful_responses(responses).select(
        *RESPONSE_KEY, *RESPONSE_ORDER, "body"
    )
    return latest(successful, RESPONSE_KEY, RESPONSE_ORDER)


def nullify_invalid_points(candidates: DataFrame) -> DataFrame:
    """Set both ``lat_gc`` and ``long_gc`` to null unless they form a valid point."""
    is_valid = is_point("lat_gc", "long_gc")
    return with_columns(
        candidates,
        lat_gc=f"if({is_valid}, lat_gc, NULL)",
        long_gc=f"if({is_valid}, long_gc, NULL)",
    )


def with_candidate_count(responses: DataFrame) -> DataFrame:
    """Add ``n_candidates``, the number of results in ``body``."""
    with_counts = with_columns(
        _with_parsed_results(responses, {"lat": DOUBLE}),
        n_candidates="bigint(size(_results))",
    )
    return with_counts.drop("_results")


def parse_candidates(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``body`` into one row per result, using the common candidate schema.

    Also adds ``n_candidates`` and the matched ``postcode``. With ``keep_empty``, a response without
    results produces one row with a null ``result_id``.
    """
    field_types = {"lat": DOUBLE, "address": build_schema(postcode=STRING)}
    longitude_cases, confidence_exprs = [], {}
    for name, geocoder in GEOCODERS.items():
        field_types[geocoder.longitude_field] = DOUBLE
        longitude_cases.append(f"WHEN '{name}' THEN _result.{geocoder.longitude_field}")
        for column, field in geocoder.confidence_fields.items():
            field_types[field] = CONFIDENCE_SCHEMA[column].dataType
            value = _cast_text(f"_result.{field}", field_types[field])
            confidence_exprs[column] = f"if(geocoder = '{name}', {value}, NULL)"
    postcode = _text("from_json(_result.address, 'postcode variant').postcode")
    results = _explode_results(responses, field_types, keep_empty)
    candidates = with_columns(
        results,
        lat_gc=parse_decimal("_result.lat"),
        long_gc=parse_decimal(f"CASE geocoder {' '.join(longitude_cases)} END"),
        **confidence_exprs,
        postcode=f"if(geocoder = '{NOMINATIM.name}', {postcode}, NULL)",
    )
    return nullify_invalid_points(candidates).drop("_result")


def parse_result_table(responses: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Parse all fields of one geocoder's results into the schema of its stored table."""
    fields = INPUT_SCHEMAS[geocoder.table].fields
    fields = [
        field for field in fields if field.name not in ("location_id", "result_id")
    ]
    geocoder_responses = responses.filter(f"geocoder = '{geocoder.name}'").select(
        "location_id", "body"
    )
    results = _explode_results(
        geocoder_responses,
        {field.name: field.dataType for field in fields},
        keep_empty=False,
    )
    cast_exprs = {
        field.name: _cast_text(f"_result.{field.name}", field.dataType)
        for field in fields
    }
    return results.select("location_id", "result_id", *aliased_columns(**cast_exprs))


def _explode_results(
    responses: DataFrame, field_types: Mapping[str, DataType], keep_empty: bool
) -> DataFrame:
    passthrough_columns = [name for name in responses.columns if name != "body"]
    generator = "posexplode_outer" if keep_empty else "posexplode"
    return (
        _with_parsed_results(responses, field_types)
        .selectExpr(*passthrough_columns, "_results", "size(_results) AS n_candidates")
        .selectExpr(
            *passthrough_columns,
            "n_candidates",
            f"{generator}(_results) AS (result_id, _result)",
        )
        .transform(with_columns, result_id="result_id + 1")
    )


def _with_parsed_results(
    responses: DataFrame, field_types: Mapping[str, DataType]
) -> DataFrame:
    """Add ``_results``, parsed from a JSON object or array of objects; any other body gives an empty array.

    Fields are read as strings or variants, so a type mismatch in one does not null out the others.
    To verify that the body is exactly one JSON value, it is parsed both inside an object, followed
    by a sentinel field, and inside an array.
    """
    is_object = rf"body RLIKE {quoted(r'^\s*\{')}"
    json_array = f"if({is_object}, concat('[', body, ']'), body)"
    envelope = f"""concat('{{"results":', {json_array}, ',"whole":true}}')"""
    result_ddl = ", ".join(
        f"`{name}` {'variant' if field_types[name] == STRING else 'string'}"
        for name in field_types
    )
    parsed = f"from_json({envelope}, 'results array<struct<{result_ddl}>>, whole boolean', {_JSON_OPTIONS})"
    is_valid = f"""_parsed.whole
        AND json_array_length(concat('[', body, ',0]')) = 2
        AND size(array_compact(_parsed.results)) = size(_parsed.results)
        AND (size(_parsed.results) = 1 OR NOT {is_object})"""
    return with_columns(responses, _parsed=evaluate_once(parsed)).selectExpr(
        *responses.columns,
        f"coalesce(if({is_valid}, _parsed.results, NULL), array()) AS _results",
    )


def _cast_text(text: Sql, data_type: DataType) -> Sql:
    if data_type == DOUBLE:
        return parse_decimal(text)
    if data_type == INT:
        return to_exact_int(parse_decimal(text))
    if isinstance(data_type, StructType):
        return f"from_json({text}, {quoted(data_type.simpleString())})"
    return _text(text)


def _text(value: Sql) -> Sql:
    """Cast a variant to a string, returning null if it holds an object or array."""
    return (
        f"if(schema_of_variant({value}) RLIKE '^(OBJECT|ARRAY)', NULL, string({value}))"
    )
