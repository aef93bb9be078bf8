"""Parse locations from CSV: complete address files, and deliveries with one record per line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractmark.functions.basics import aliased_columns, quoted, with_columns
from tractmark.functions.text import blank_to_null, parse_decimal
from tractmark.operators.joins import with_group_aggregates
from tractmark.schemas import DOUBLE, LOCATIONS_SCHEMA, STRING, build_schema
from tractmark.sources.csv_dialect import DEFAULT_DIALECT, Dialect
from tractmark.sources.csv_files import (
    RECORD_KEY,
    read_records,
    fail_on_malformed_records,
    with_parsed_values,
)
from tractmark.sources.errors import InputError
from tractmark.sources.scratch import stage

LINE_KEY = ["file_name", "line_no"]
# Later exports override earlier ones; ties are broken by file name, then line number.
DELIVERY_ORDER = ["exported_at", "file_name", "line_no"]

CSV_OPTIONS = {"escape": '"', "nullValue": "NA", "ignoreLeadingWhiteSpace": "true"}

_STRING_SCHEMA = build_schema(**dict.fromkeys(LOCATIONS_SCHEMA.names, STRING))
_FULL_LINE_PATTERN = rf"^{DEFAULT_DIALECT.field}(?:,{DEFAULT_DIALECT.field}){{{len(LOCATIONS_SCHEMA) - 1}}}\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_LOCATION_ID_EXPR = f"if(location_id RLIKE {quoted(_INTEGER_PATTERN)}, try_cast(location_id AS BIGINT), NULL)"
_COORDINATE_EXPRS = {
    field.name: parse_decimal(field.name)
    for field in LOCATIONS_SCHEMA
    if field.dataType == DOUBLE
}


def read_address_records(
    spark: SparkSession,
    path: str,
    dialect: Dialect = DEFAULT_DIALECT,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every record of an address file, or a folder of them, into typed location columns.

    ``problem`` is null if the record parses and no earlier valid record has the same id. Coordinates
    that are not finite numbers become null. ``headers`` maps column names to alternative headers.
    """
    header_aliases = {
        name: [header.strip().lower()] for name, header in (headers or {}).items()
    }
    if unknown_columns := sorted(header_aliases.keys() - LOCATIONS_SCHEMA.names):
        raise InputError(f"locations have no column {', '.join(unknown_columns)}")
    columns = {name: header_aliases.get(name, ()) for name in LOCATIONS_SCHEMA.names}
    decimal_point_exprs = {
        name: dialect.with_decimal_point(name) for name in _COORDINATE_EXPRS
    }
    finite_exprs = {
        name: f"if(abs({name}) < double('inf'), {name}, NULL)"
        for name in _COORDINATE_EXPRS
    }
    problem_expr = "coalesce(problem, if(location_id IS NULL, 'bad_location_id', NULL))"
    records = (
        with_parsed_values(read_records(spark, path, dialect), path, columns, dialect)
        .select(*RECORD_KEY, "text", "problem", "values.*")
        .transform(with_columns, **decimal_point_exprs)
        .transform(with_columns, location_id=_LOCATION_ID_EXPR, **_COORDINATE_EXPRS)
        .transform(with_columns, problem=problem_expr, **finite_exprs)
    )
    return _mark_duplicate_ids(stage(records))


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read locations with :func:`read_address_records`, failing the job on any invalid record."""
    return fail_on_malformed_records(read_address_records(spark, path)).select(
        *LOCATIONS_SCHEMA.names
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed location columns and a ``problem`` column that is null for valid lines.

    Headers and blank lines are dropped. Line structure is validated separately from parsing,
    because the CSV reader silently closes quotes and pads short records. Supports streaming.
    """
    cleaned_exprs = {
        name: f"nullif({blank_to_null(f'fields.{name}')}, 'NA')"
        for name in LOCATIONS_SCHEMA.names
    }
    problem_expr = f"""CASE
        WHEN line RLIKE {quoted(_FULL_LINE_PATTERN)} THEN if(location_id IS NULL, 'bad_location_id', NULL)
        WHEN line RLIKE {quoted(DEFAULT_DIALECT.quotes_closed)} THEN 'wrong_field_count'
        ELSE 'open_quote'
    END"""
    return (
        lines.filter("line_no != 1 AND trim(line) != ''")
        .withColumn(
            "fields",
            F.explode(F.array(F.from_csv("line", _STRING_SCHEMA.toDDL(), CSV_OPTIONS))),
        )
        .select(*lines.columns, *aliased_columns(**cleaned_exprs))
        .transform(with_columns, location_id=_LOCATION_ID_EXPR, **_COORDINATE_EXPRS)
        .transform(with_columns, problem=problem_expr)
    )


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the location columns and delivery metadata of each valid line from :func:`parse_lines`."""
    return parsed.filter("problem IS NULL").select(
        *LINE_KEY, "exported_at", *LOCATIONS_SCHEMA.names
    )


def get_rejected_lines(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the raw invalid lines with their rejection ``reason`` and any ``extra_columns``."""
    return parsed.filter("problem IS NOT NULL").selectExpr(
        *LINE_KEY, "line", "problem AS reason", *extra_columns
    )


def _mark_duplicate_ids(records: DataFrame) -> DataFrame:
    """Flag duplicate ids, which would fan out downstream joins. If there are none, only ids are shuffled."""
    valid_records = records.filter("problem IS NULL")
    order_key = ", ".join(RECORD_KEY)
    if valid_records.groupBy("location_id").count().filter("count > 1").isEmpty():
        return records
    with_earliest = with_group_aggregates(
        valid_records, ["location_id"], order_key, earliest=f"min(struct({order_key}))"
    )
    flagged = with_columns(
        with_earliest,
        problem=f"if(struct({order_key}) > earliest, 'repeated_location_id', NULL)",
    )
    return flagged.drop("earliest").unionByName(records.filter("problem IS NOT NULL"))
