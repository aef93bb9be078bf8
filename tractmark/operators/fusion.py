"""Aggregate groups of points into their spherical centroid and maximum pairwise distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tractmark.functions.basics import Sql, aliased_columns, struct, with_columns
from tractmark.functions.geometry import Vector, chord_to_arc_m, point
from tractmark.sources.scratch import stage

# Subdivisions of each box per axis in every iteration of the farthest-pair search.
_SPLITS_PER_AXIS = 4


def centroid(lat: Sql, lon: Sql) -> Sql:
    """Build an aggregate for the spherical centroid: the direction of the summed unit vectors, as a point.

    Null coordinates are skipped. Identical points return exactly that point, which matters on a border.
    The result is null if the vectors cancel out.
    """
    total = Vector.toward(lat, lon).each("sum")
    return f"""CASE
        WHEN min({lat}) = max({lat}) AND min({lon}) = max({lon})
            THEN {point(f"min({lat})", f"min({lon})")}
        WHEN {total.length()} > 1e-12 * count({lat}) THEN {total.point()}
    END"""


def small_group_spread_m(lat: Sql, lon: Sql) -> Sql:
    """Build an aggregate for the maximum pairwise distance: 0 for one point and null for none.

    All points are collected into one row, so use this only for groups known to be small; otherwise
    use :func:`group_spreads`.
    """
    vectors = (
        f"collect_list(if({lat} IS NULL, NULL, {Vector.toward(lat, lon).struct()}))"
    )
    chord = (Vector.of("p") - Vector.of("q")).length()
    max_chord = f"(p, i) -> aggregate(slice({vectors}, 1, i), 0D, (m, q) -> greatest(m, {chord}))"
    return chord_to_arc_m(f"array_max(transform({vectors}, {max_chord}))")


def group_spreads(
    points: DataFrame, keys: Sequence[str], lat: Sql, lon: Sql
) -> DataFrame:
    """Compute ``spread_m``, the maximum pairwise distance, for groups of any size.

    Uses branch and bound over successively smaller boxes. For a pair of boxes, one point from each
    gives a lower bound and the box extents give an upper bound. Only pairs that could still exceed
    the group's best distance are subdivided, so the interior of a group is pruned immediately and
    no task sees all of its points. Keys must not be null.
    """
    points, groups = _centre_points(points, keys, lat, lon)
    root_cell = Vector("0L", "0L", "0L").struct()
    pairs = groups.select(*keys, *aliased_columns(cell_a=root_cell, cell_b=root_cell))
    best = groups.select(*keys, *aliased_columns(best="0D"))
    scale = 1.0
    while not pairs.isEmpty():
        active_cells = pairs.selectExpr(
            *keys, "explode(array(cell_a, cell_b)) AS parent"
        ).distinct()
        points = with_columns(
            points,
            parent=_cell_index(scale),
            cell=_cell_index(scale * _SPLITS_PER_AXIS),
        )
        points = stage(points.join(stage(active_cells), [*keys, "parent"], "semi"))
        scored = stage(_split_and_score_pairs(pairs, points, keys))
        lower_bounds = scored.selectExpr(*keys, "reached AS best").unionByName(best)
        best = stage(
            lower_bounds.groupBy(*keys).agg(*aliased_columns(best="max(best)"))
        )
        candidates = scored.join(best, list(keys)).filter("bound > best * (1 + 1e-12)")
        pairs = candidates.select(*keys, "cell_a", "cell_b")
        scale *= _SPLITS_PER_AXIS
    return best.select(*keys, *aliased_columns(spread_m=chord_to_arc_m("best")))


def _centre_points(
    points: DataFrame, keys: Sequence[str], lat: Sql, lon: Sql
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct points as a ``vector`` from their group's bounding box centre, and the groups."""
    vector = Vector.of("vector")
    low, high = vector.each("min"), vector.each("max")
    points = stage(
        points.select(
            *keys, *aliased_columns(vector=Vector.toward(lat, lon).struct())
        ).distinct()
    )
    box = aliased_columns(
        middle=((low + high) * "0.5D").struct(), extent=(high - low).length()
    )
    groups = stage(points.groupBy(*keys).agg(*box))
    centred = with_columns(
        points.join(groups, list(keys)), vector=(vector - Vector.of("middle")).struct()
    )
    return centred, groups


def _cell_index(scale: float) -> Sql:
    """Return the point's cell index in its group's bounding cube, divided into ``scale`` cells per axis."""
    normalized = Vector.of(
        "vector"
    ) * "coalesce(try_divide(0.999D, extent), 0)" + Vector(*["0.5D"] * 3)
    return (normalized * f"{scale}D").each("floor").struct()


def _split_and_score_pairs(
    pairs: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Subdivide both boxes of each active pair and compute lower and upper distance bounds per child pair."""
    vector = Vector.of("vector")
    box = struct(
        low=vector.each("min").struct(),
        high=vector.each("max").struct(),
        reach_squared=f"max({vector.dot(vector)})",
        member="min(vector)",
    )
    boxes = stage(
        points.groupBy(*keys, "parent", "cell").agg(*aliased_columns(box=box))
    )
    children = pairs
    for side in "ab":
        renames = {"parent": f"cell_{side}", "cell": f"child_{side}", "box": side}
        children = children.join(
            boxes.withColumnsRenamed(renames), [*keys, f"cell_{side}"]
        )
    max_diff = Vector(
        *(f"greatest(a.high.{x} - b.low.{x}, b.high.{x} - a.low.{x})" for x in "xyz")
    )
    # |p - q|^2 = 2|p|^2 + 2|q|^2 - |p + q|^2. This bound is tighter for points arranged in a circle.
    min_sum = Vector(
        *(
            f"greatest(a.low.{x} + b.low.{x}, -a.high.{x} - b.high.{x}, 0)"
            for x in "xyz"
        )
    )
    radial_bound = (
        f"sqrt(2 * (a.reach_squared + b.reach_squared) - {min_sum.dot(min_sum)})"
    )
    scores = aliased_columns(
        cell_a="child_a",
        cell_b="child_b",
        reached=(Vector.of("a.member") - Vector.of("b.member")).length(),
        bound=f"least({max_diff.length()}, {radial_bound})",
    )
    return children.filter("cell_a != cell_b OR child_a <= child_b").select(
        *keys, *scores
    )
