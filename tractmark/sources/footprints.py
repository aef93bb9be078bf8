"""Decode building footprints from well-known binary (WKB) and compute their centroids."""

from pyspark.sql import DataFrame

from tractmark.functions.basics import (
    Sql,
    evaluate_once,
    aliased_columns,
    struct,
    with_columns,
)
from tractmark.functions.geometry import Vector, vertices
from tractmark.functions.wkb import shape_from_wkb

# In radians, under a micrometre. Anything thinner is rounding error from collinear vertices.
_MIN_WIDTH = "1e-14"
_ORIGIN = Vector.of("_origin")
_ZERO = Vector("0D", "0D", "0D")


def decode_footprints(footprints: DataFrame) -> DataFrame:
    """Deduplicate footprints and decode ``wkb`` into ``shape``, ``point`` and ``geometry``."""
    passthrough_columns = [name for name in footprints.columns if name != "wkb"]
    decoded = footprints.distinct().withColumn("decoded", shape_from_wkb("wkb"))
    return decoded.select(*passthrough_columns, "decoded.*")


def summarize_shapes(decoded: DataFrame) -> DataFrame:
    """Return the polygon, ring and vertex counts and the bounding box of each shape."""
    vertices_expr = f"if(shape = 'point', array(point), {vertices('geometry')})"
    summary_columns = aliased_columns(
        n_polygons="if(shape = 'point', 0, array_size(geometry))",
        n_rings="if(shape = 'point', 0, array_size(flatten(geometry)))",
        n_vertices="array_size(corners)",
        min_lon="array_min(corners.lon)",
        min_lat="array_min(corners.lat)",
        max_lon="array_max(corners.lon)",
        max_lat="array_max(corners.lat)",
    )
    return with_columns(decoded, corners=vertices_expr).select(
        "footprint_id", "shape", *summary_columns
    )


def with_centroid(decoded: DataFrame) -> DataFrame:
    """Add ``centre``: the point itself, or the area-weighted centroid; null for a degenerate polygon.

    Each edge forms a signed triangle with the shape's first vertex. Using offsets from that vertex
    preserves floating-point precision for buildings that are tiny relative to the globe, and avoids
    special handling of the antimeridian.
    """
    first_vertex = f"get({vertices('geometry')}, 0)"
    merge_expr = _area_moment_struct(
        "mass.area + part.area", Vector.of("mass.moment") + Vector.of("part.moment")
    )
    total_area_moment = f"""aggregate(
        flatten(transform(geometry, rings -> transform(rings, (ring, ring_no) -> {_ring_area_moment()}))),
        {_area_moment_struct("0D", _ZERO)},
        (mass, part) -> {merge_expr}
    )"""
    origin_distance = (Vector.toward("vertex.lat", "vertex.lon") - _ORIGIN).length()
    extent = (
        f"array_max(transform({vertices('geometry')}, vertex -> {origin_distance}))"
    )
    has_area = f"_mass.area > {_MIN_WIDTH} * {extent}"
    centroid = (_ORIGIN * "_mass.area" + Vector.of("_mass.moment")).point()
    return (
        with_columns(
            decoded,
            _origin=Vector.toward(
                f"{first_vertex}.lat", f"{first_vertex}.lon"
            ).struct(),
        )
        .transform(with_columns, _mass=evaluate_once(total_area_moment))
        .selectExpr(*decoded.columns, f"if({has_area}, {centroid}, point) AS centre")
    )


def _ring_area_moment() -> Sql:
    """Build SQL for the area of ``ring`` and its moment about the origin, negated for holes."""
    offset = Vector.toward("vertex.lat", "vertex.lon") - _ORIGIN
    p = Vector.of("total.previous")
    q = Vector.of("corner")
    triangle_area = f"{_ORIGIN.dot(p.cross(q))} / 2"
    merge_expr = struct(
        area=f"total.area + {triangle_area}",
        moment=(Vector.of("total.moment") + (p + q) * f"{triangle_area} / 3").struct(),
        previous="corner",
    )
    sign = "sign(total.area) * if(ring_no = 0, 1, -1)"
    return f"""aggregate(
        transform(concat(ring, slice(ring, 1, 1)), vertex -> {offset.struct()}),
        {struct(area="0D", moment=_ZERO.struct(), previous=_ZERO.struct())},
        (total, corner) -> {merge_expr},
        total -> {_area_moment_struct(f"total.area * {sign}", Vector.of("total.moment") * sign)}
    )"""


def _area_moment_struct(area: Sql, moment: Vector) -> Sql:
    return struct(area=area, moment=moment.struct())
