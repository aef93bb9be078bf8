"""Convert point columns to and from well-known binary (WKB) for use with other spatial tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tractmark.functions.basics import identifier, aliased_columns
from tractmark.functions.wkb import point_from_wkb, point_to_wkb
from tractmark.sources.crs import WGS84, align_crs, with_crs


def encode_points(df: DataFrame, columns: Sequence[str], crs: str = WGS84) -> DataFrame:
    """Encode point columns as WKB, with CRS metadata that is preserved in the output files."""
    df = df.withColumns({column: point_to_wkb(column) for column in columns})
    for column in columns:
        df = with_crs(df, column, crs)
    return df


def decode_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Validate the CRS of each WKB column and add its decoded points as ``<name>_point``."""
    for column in columns:
        df = align_crs(df, column)
    return df.withColumns(
        {f"{column}_point": point_from_wkb(column) for column in columns}
    )


def compute_point_extent(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a WKB column's row count, point count and min/max bounding box."""
    points_df = align_crs(df, column).select(
        point_from_wkb(identifier(column)).alias("point")
    )
    bbox_exprs = {
        f"{agg}_{axis}": f"{agg}(point.{axis})"
        for agg in ("min", "max")
        for axis in ("lon", "lat")
    }
    return points_df.agg(
        *aliased_columns(n_rows="count(*)", n_points="count(point)", **bbox_exprs)
    )
