"""Branch-and-bound search for the area whose boundary is nearest to a point, with no distance limit.

Edges are indexed by midpoint in a tree of nested cubes. Each cube has an anchor point on one of its
edges and a bounding radius that covers all of them. The search descends the tree with one equi-join
per level, pruning cubes that cannot contain an edge closer than the nearest anchor.
"""

from pyspark.sql import DataFrame

from tractmark.functions.basics import (
    Sql,
    evaluate_once,
    aliased_columns,
    struct,
    with_columns,
)
from tractmark.functions.geometry import Vector, chord_to_arc_m, point_or_null
from tractmark.operators.edges import border_edges, chord_to_edge, with_axes
from tractmark.operators.joins import skew_join
from tractmark.sources.scratch import ScratchSpace, stage

# Each level has eight times as many cubes per axis: 800 km wide at the first level, 1.6 km at the last.
_LEVELS = 4
_BITS_PER_LEVEL = 3
# Upper bound on the rounding error of a distance, even between antipodal points.
_ROUNDING_TOLERANCE_M = 1
_ROOT_CUBE = Vector("0L", "0L", "0L").struct()
_VECTOR = Vector.of("_vector")


def with_nearest_area(
    points: DataFrame,
    lat: Sql,
    lon: Sql,
    areas: DataFrame,
    tie_tolerance_m: float = 0.001,
) -> DataFrame:
    """Add ``distance_m`` to the nearest edge of ``areas``, and that area's ID as ``nearest_geoid``.

    Areas within ``tie_tolerance_m`` of the minimum distance are tied, and the smallest geoid is chosen.
    Both columns are null if the point is missing or ``areas`` is empty. Points are deduplicated
    before the search.
    """
    staged_points = stage(
        with_columns(
            points, _spot=point_or_null(lat, lon), _row="monotonically_increasing_id()"
        )
    )
    with ScratchSpace(points.sparkSession) as scratch:
        *levels, leaves = _build_cube_tree(areas, scratch)
        distinct_points = staged_points.select("_spot").dropna().distinct()
        initial_cols = {
            "_vector": Vector.toward("_spot.lat", "_spot.lon").struct(),
            "cube": _ROOT_CUBE,
        }
        frontier = scratch.stage(with_columns(distinct_points, **initial_cols))
        for level in levels:
            frontier = scratch.stage(
                _expand_frontier(
                    frontier, level, tie_tolerance_m + _ROUNDING_TOLERANCE_M
                )
            )
        nearest = stage(
            skew_join(frontier, leaves, "cube", "_spot")
            .selectExpr("_spot", "_vector", "inline(edges)")
            .select(
                "_spot",
                "geoid",
                *aliased_columns(away_m=chord_to_arc_m(chord_to_edge(_VECTOR, "axes"))),
            )
            .transform(with_columns, least_m="min(away_m) OVER (PARTITION BY _spot)")
            .filter(f"away_m <= least_m + {tie_tolerance_m!r}D")
            .groupBy("_spot")
            .agg(*aliased_columns(nearest_geoid="min(geoid)", distance_m="min(away_m)"))
        )
    joined = skew_join(staged_points, nearest, "_spot", "_row", "left")
    return joined.select(*points.columns, "nearest_geoid", "distance_m")


def _build_cube_tree(areas: DataFrame, scratch: ScratchSpace) -> list[DataFrame]:
    """Return one table per level mapping each ``cube`` to its ``children``, then a leaf table of ``edges``."""
    midpoint = Vector.of("axes.middle")
    leaf_cube = (
        (midpoint * str(2 ** (_LEVELS * _BITS_PER_LEVEL))).each("floor").struct()
    )
    edges = with_axes(border_edges(areas.select("geoid", "geometry")))
    edges = scratch.stage(
        edges.select("geoid", "axes", *aliased_columns(finest=leaf_cube))
    )

    def get_cube_key(level: int) -> Sql:
        shift = (_LEVELS - level) * _BITS_PER_LEVEL
        cube_coords = Vector(
            *(f"shiftright({coord}, {shift})" for coord in Vector.of("finest"))
        )
        return cube_coords.struct() if level else _ROOT_CUBE

    anchor = Vector.of("min(axes.middle)")
    max_offset = Vector(
        *(
            f"greatest(max({x}) - {anchor_x}, {anchor_x} - min({x}))"
            for x, anchor_x in zip(midpoint, anchor)
        )
    )
    radius_m = f"{chord_to_arc_m(max_offset.length())} + {chord_to_arc_m('2 * max(axes.half_sin)')} / 2"
    levels = [
        edges.groupBy(
            *aliased_columns(cube=get_cube_key(level), child=get_cube_key(level + 1))
        )
        .agg(*aliased_columns(anchor="min(axes.middle)", radius_m=radius_m))
        .groupBy("cube")
        .agg(*aliased_columns(children="collect_list(struct(child, anchor, radius_m))"))
        for level in range(_LEVELS)
    ]
    leaves = edges.groupBy(*aliased_columns(cube="finest")).agg(
        *aliased_columns(edges="collect_list(struct(geoid, axes))")
    )
    return [*levels, leaves]


def _expand_frontier(
    frontier: DataFrame, level: DataFrame, tolerance_m: float
) -> DataFrame:
    """Replace each point's cubes with their candidate children, pruning most before exploding them into rows."""
    anchor_distance_m = chord_to_arc_m((_VECTOR - Vector.of("part.anchor")).length())
    child_bound = struct(
        cube="part.child", low_m=f"away_m - part.radius_m - {tolerance_m!r}D"
    )
    candidate_children = f"filter(zip_with(children, aways, (part, away_m) -> {child_bound}), one -> one.low_m <= high_m)"
    return (
        skew_join(frontier, level, "cube", "_spot")
        .transform(
            with_columns,
            aways=evaluate_once(f"transform(children, part -> {anchor_distance_m})"),
        )
        .transform(with_columns, high_m=evaluate_once("array_min(aways)"))
        .selectExpr("_spot", "_vector", "high_m", f"inline({candidate_children})")
        .transform(with_columns, high_m="min(high_m) OVER (PARTITION BY _spot)")
        .filter("low_m <= high_m")
        .select("_spot", "_vector", "cube")
    )
