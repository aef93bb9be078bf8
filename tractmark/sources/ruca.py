"""Lookup table from 2010 census tract to rural-urban commuting area (RUCA) code."""

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractmark.functions.basics import Sql, aliased_columns, quoted, with_columns
from tractmark.functions.classes import ruca_description, ruca_urban
from tractmark.functions.text import blank_to_null
from tractmark.schemas import INPUT_SCHEMAS
from tractmark.sources.csv_files import read_records
from tractmark.sources.errors import InputError

_TRACT_GEOID_PATTERN = r"^[0-9]{11}\z"
_DIGITS_PATTERN = r"^[0-9]+\z"

# Matched against worksheet headers normalized to lowercase words separated by single spaces.
_HEADER_PATTERNS = {
    "county_fips": r"(state )?county (fips|code)",
    "state_abbr": r"(select )?state( abbr)?$",
    "county_name": r"(select )?county( name)?$",
    "tract_fips": r"(state county )?tract (fips|code)",
    "primary_code": r"primary (ruca )?code",
    "population": r"(tract )?population(?! density)",
}
_REQUIRED_COLUMNS = {"tract_fips", "primary_code"}
_MAX_ROWS_ABOVE_HEADER = 50
_ABSENT_FROM = "absent_from"


def read_ruca_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the worksheet from a single CSV file, keeping title and header rows and every cell as a string.

    Columns are located by header, which may follow title rows. The tract and code columns are required.
    Cells may contain line breaks.
    """
    records = read_records(spark, path)
    leading_rows = (
        records.filter(f"record_no <= {_MAX_ROWS_ABOVE_HEADER}")
        .orderBy("record_no")
        .collect()
    )
    column_indexes = next(
        (
            indexes
            for row in leading_rows
            if _REQUIRED_COLUMNS <= (indexes := _get_column_indexes(row.text)).keys()
        ),
        None,
    )
    if column_indexes is None:
        raise InputError(f"{path} has no header with a tract code and a primary code")
    csv_schema = ", ".join(
        f"_{index} string" for index in range(max(column_indexes.values()) + 1)
    )
    column_names = INPUT_SCHEMAS["ruca_sheet"].names[1:]
    column_exprs = {
        name: (
            f"cells._{column_indexes[name]}"
            if name in column_indexes
            else "string(NULL)"
        )
        for name in column_names
    }
    parsed = records.withColumn(
        "cells", F.from_csv("text", csv_schema, {"escape": '"'})
    )
    sheet = parsed.select(*aliased_columns(row_no="record_no + 1", **column_exprs))
    return (
        sheet
        if "population" in column_indexes
        else sheet.withMetadata("population", {_ABSENT_FROM: path})
    )


def build_ruca_lookup(sheet: DataFrame) -> DataFrame:
    """Build the RUCA lookup from the raw worksheet, keeping the first row for each tract.

    Title, header and note rows are filtered out by the format of the key. Keys that lost a leading
    zero are dropped too, since they cannot be repaired reliably.
    """
    codes = _get_first_value_per_tract(sheet, "ruca", blank_to_null("primary_code"))
    return with_columns(
        codes, ruca_urban=ruca_urban("ruca"), ruca_desc=ruca_description("ruca")
    )


def extract_tract_populations(sheet: DataFrame) -> DataFrame:
    """Return the ``population`` of each row that :func:`build_ruca_lookup` keeps; null unless it is all digits."""
    if path := sheet.schema["population"].metadata.get(_ABSENT_FROM):
        raise InputError(f"{path} has no column of tract populations")
    population_expr = f"if(trim(population) RLIKE {quoted(_DIGITS_PATTERN)}, try_cast(population AS DOUBLE), NULL)"
    return _get_first_value_per_tract(sheet, "population", population_expr)


def _get_first_value_per_tract(sheet: DataFrame, name: str, value: Sql) -> DataFrame:
    tract_rows = with_columns(sheet, geoid10="trim(tract_fips)").filter(
        f"geoid10 RLIKE {quoted(_TRACT_GEOID_PATTERN)}"
    )
    return tract_rows.groupBy("geoid10").agg(
        *aliased_columns(**{name: f"min_by({value}, row_no)"})
    )


def _get_column_indexes(line: str) -> dict[str, int]:
    headers = [
        " ".join(re.findall("[a-z0-9]+", cell))
        for cell in next(csv.reader([line.lower()]))
    ]
    return {
        name: index
        for index, header in reversed(list(enumerate(headers)))
        for name, pattern in _HEADER_PATTERNS.items()
        if re.match(pattern, header)
    }
