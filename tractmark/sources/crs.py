"""Coordinate reference system (CRS) metadata for geometry columns.

All computation is in degrees of longitude and latitude. WGS84 and NAD83 differ by a metre or two,
far less than geocoding error, so they are treated as equivalent. Any other CRS is rejected.
"""

import re

from pyspark.sql import DataFrame

WGS84, NAD83 = "WGS84", "NAD83"

# WKT names of the two datums, normalized to upper case without separators.
_CRS_BY_DATUM = {
    "DWGS1984": WGS84,
    "WGS1984": WGS84,
    "WGS84": WGS84,
    "WORLDGEODETICSYSTEM1984": WGS84,
    "WORLDGEODETICSYSTEM1984ENSEMBLE": WGS84,
    "DNORTHAMERICAN1983": NAD83,
    "NAD83": NAD83,
    "NORTHAMERICAN1983": NAD83,
    "NORTHAMERICANDATUM1983": NAD83,
}
# Authority codes for each supported CRS.
_CRS_BY_CODE = {
    "EPSG:4326": WGS84,
    "OGC:CRS84": WGS84,
    "EPSG:4269": NAD83,
    "OGC:CRS83": NAD83,
}
_GEOGRAPHIC_CRS_PATTERN = re.compile(
    r'\W*GEOG(?:CS|CRS)\s*\[.*?DATUM\s*\[\s*"([^"]*)"', re.DOTALL
)


class CrsError(ValueError):
    """Raised when a geometry column's CRS is missing or would require reprojection."""


def crs_from_wkt(wkt: str) -> str | None:
    """Return the CRS described by a WKT string, or None if it is unsupported."""
    match = _GEOGRAPHIC_CRS_PATTERN.match(wkt.upper())
    return _crs_from_datum(match[1]) if match else None


def crs_from_projjson(projjson: dict) -> str | None:
    """Return the CRS described by a PROJJSON object, or None if it is unsupported."""
    if projjson.get("type", "GeographicCRS") != "GeographicCRS":
        return None
    if datum := projjson.get("datum") or projjson.get("datum_ensemble"):
        return _crs_from_datum(datum["name"])
    crs_id = projjson.get("id", {})
    return _CRS_BY_CODE.get(f"{crs_id.get('authority')}:{crs_id.get('code')}")


def with_crs(df: DataFrame, column: str, crs: str = WGS84) -> DataFrame:
    """Set the CRS in a column's metadata, which Spark persists in the Parquet footer."""
    return df.withMetadata(column, {**df.schema[column].metadata, "crs": crs})


def align_crs(df: DataFrame, column: str, crs: str = WGS84) -> DataFrame:
    """Relabel a column as ``crs`` without changing its coordinates.

    Raises :class:`CrsError` if the source or target CRS is missing or unsupported.
    """
    source_crs = df.schema[column].metadata.get("crs")
    if not {source_crs, crs} <= {WGS84, NAD83}:
        raise CrsError(
            f"cannot bring {column} from {source_crs or 'an undeclared system'} to {crs}"
        )
    return with_crs(df, column, crs)


def _crs_from_datum(name: str) -> str | None:
    return _CRS_BY_DATUM.get(re.sub(r"[^A-Z0-9]", "", name.upper()))
