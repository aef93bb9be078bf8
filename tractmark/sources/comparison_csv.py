"""Read and write the comparison table as CSV, with a header and ``NA`` for null."""

from pyspark.sql import DataFrame, SparkSession

from tractmark.functions.basics import Sql, aliased_columns, quoted
from tractmark.sources.csv_files import read_csv
from tractmark.sources.responses import nullify_invalid_points

# Columns to read, each with its data type and header aliases.
_COLUMNS = {
    "location_id": ("bigint", ["id"]),
    "geocoder": ("string", []),
    "result_id": ("int", ["result_postgis", "result_degauss", "result_nominatim"]),
    "lat_input": ("double", []),
    "long_input": ("double", []),
    "lat_gc": ("double", []),
    "long_gc": ("double", []),
    "postgis_rating": ("int", ["rating_postgis"]),
    "degauss_precision": ("string", ["precision_degauss"]),
    "degauss_score": ("double", ["score_degauss"]),
}
_CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "NA"}


def write_comparison_csv(comparison: DataFrame, path: str) -> None:
    """Write a comparison without its geometry columns. The output directory must not already exist."""
    writer = comparison.drop("geometry", "geometry_true").write.options(**_CSV_OPTIONS)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_comparison_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ground-truth coordinates and candidates from a comparison CSV, ignoring other columns.

    Quoted values may contain line breaks. An invalid location ID fails the read.
    """
    raw_df = read_csv(
        spark, path, {name: aliases for name, (_, aliases) in _COLUMNS.items()}
    )
    cast_exprs = {
        name: _cast_text(name, data_type) for name, (data_type, _) in _COLUMNS.items()
    }
    error_message = quoted(f"{path} has a location id that is no whole number")
    cast_exprs["location_id"] = (
        f"coalesce({cast_exprs['location_id']}, raise_error({error_message}))"
    )
    typed_df = raw_df.select(*aliased_columns(**cast_exprs))
    candidates = nullify_invalid_points(
        typed_df.filter("result_id IS NOT NULL").drop("lat_input", "long_input")
    )
    return (
        typed_df.select("location_id", "lat_input", "long_input").distinct(),
        candidates,
    )


def _cast_text(text: Sql, data_type: str) -> Sql:
    """Cast ``text`` to ``data_type``, accepting integers that other tools write as ``3.0`` or ``1e+05``."""
    if data_type not in ("int", "bigint"):
        return f"try_cast({text} AS {data_type})"
    number = f"try_cast({text} AS decimal(38, 18))"
    return f"if({number} = floor({number}), try_cast({number} AS {data_type}), NULL)"
