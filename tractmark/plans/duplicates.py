"""Detect duplicate locations: the same building listed again, possibly with a slightly different spelling.

Rows with the same street line in the same 3D grid cell are all linked, so they collapse into a single
node. Candidate pairs are generated by blocking on house number and position, then checked for distance
using bounding boxes, which are subdivided only while the result is inconclusive.
"""

import math

from pyspark.sql import DataFrame

from tractmark.functions.addresses import address_flag
from tractmark.functions.basics import Sql, aliased_columns, with_columns
from tractmark.functions.geometry import (
    EARTH_RADIUS_M,
    Vector,
    distance_m,
    is_point,
    point,
)
from tractmark.functions.text import normalize_spaces
from tractmark.operators.graph import connected_components
from tractmark.operators.joins import (
    broadcast_if_small,
    skew_join,
    union_by_name,
    with_group_aggregates,
)
from tractmark.sources.scratch import ScratchSpace, stage

# Approximate limit on the nodes from one block that a task compares with their neighbours.
NODES_PER_SALT_BUCKET = 512

_BLOCK_WIDTH_IN_RADII = 8
_SPLITS_PER_STEP = 4
# In radians, under a micrometre. A smaller bounding box is treated as a single point.
_ROUNDING_TOLERANCE = 1e-14
_VECTOR = Vector.of("vector")


def find_duplicate_groups(
    locations: DataFrame,
    radius_m: float = 50,
    max_edits: int = 2,
    nodes_per_slice: int = NODES_PER_SALT_BUCKET,
) -> DataFrame:
    """Return each location's ``group_id``, group size ``n_members``, and ``kept`` flag for deduplication.

    Two locations are linked if they lie within ``radius_m`` of each other and their street lines have
    the same first word and an edit distance of at most ``max_edits``, ignoring case, full stops and
    extra whitespace. Each group is a connected component, identified by its minimum location id. A
    location without coordinates or a house number forms a singleton group.
    """
    if radius_m <= 0:
        raise ValueError("the distance must be above 0")
    max_chord = 2 * math.sin(radius_m / EARTH_RADIUS_M / 2)
    # A cube's diagonal is 1.73 times its side, so any two points in a cell are within the match radius.
    cell_size = max_chord / 1.75
    is_linkable = (
        f"({address_flag('address_1')} = 'ok' AND {is_point('latitude', 'longitude')})"
    )
    match_cols = aliased_columns(
        line=normalize_spaces("replace(upper(address_1), '.')"),
        spot=point("latitude", "longitude"),
        vector=Vector.toward("latitude", "longitude").struct(),
        cube=_grid_cell(cell_size),
    )
    with ScratchSpace(locations.sparkSession) as scratch:
        points = scratch.stage(
            locations.filter(is_linkable).select("location_id", *match_cols)
        )
        points = with_group_aggregates(
            points, ["line", "cube"], "location_id", node="min(location_id)"
        )
        points = scratch.stage(points)
        nodes = scratch.stage(_aggregate_by_cell(points, cell_size, "line"))
        pairs = _find_similar_neighbours(
            nodes, max_chord, max_edits, nodes_per_slice, scratch
        )
        edges = _find_pairs_within_distance(
            pairs, points, cell_size, max_chord, radius_m, scratch
        )
        groups = connected_components(nodes.select("node"), edges).selectExpr(
            "node", "component AS group_id"
        )
        grouped = stage(
            skew_join(
                points.select("location_id", "node"), groups, "node", "location_id"
            )
        )
    unlinkable = locations.filter(f"{is_linkable} IS NOT TRUE")
    members = [
        with_group_aggregates(
            grouped.drop("node"), ["group_id"], "location_id", n_members="count(*)"
        ),
        unlinkable.select(
            "location_id", *aliased_columns(group_id="location_id", n_members="1L")
        ),
    ]
    return with_columns(union_by_name(members), kept="location_id = group_id")


def _grid_cell(cell_size: float) -> Sql:
    return Vector(*(f"floor({coord} / {cell_size!r}D)" for coord in _VECTOR)).struct()


def _aggregate_by_cell(
    points: DataFrame, cell_size: float, *group_cols: str
) -> DataFrame:
    """Aggregate points by node and grid cell into a ``patch``: a bounding box and a representative point."""
    bbox = (
        f"{_VECTOR.each('min').struct()} AS low, {_VECTOR.each('max').struct()} AS high"
    )
    cells = with_columns(points, cube=_grid_cell(cell_size)).groupBy(
        "node", "cube", *group_cols
    )
    return cells.agg(
        *aliased_columns(patch=f"struct(node, cube, min(spot) AS spot, {bbox})")
    ).drop("cube")


def _find_similar_neighbours(
    nodes: DataFrame,
    max_chord: float,
    max_edits: int,
    nodes_per_slice: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return patch pairs ``a`` and ``b`` with similar street lines, where ``b`` is in or near ``a``'s block."""
    width = f"{_BLOCK_WIDTH_IN_RADII * max_chord!r}D"
    margin = f"{2 * max_chord!r}D"
    block_key = "struct(substring_index(line, ' ', 1) AS number, x, y, z)"
    left = with_columns(
        nodes, **{axis: f"floor(patch.low.{axis} / {width})" for axis in "xyz"}
    )
    left = left.select(*aliased_columns(block=block_key, a="patch", line_a="line"))
    for axis in "xyz":
        first, last = (
            f"floor((patch.low.{axis} {sign} {margin}) / {width})" for sign in "-+"
        )
        nodes = with_columns(nodes, **{axis: f"explode(sequence({first}, {last}))"})
    right = nodes.select(*aliased_columns(block=block_key, b="patch", line_b="line"))

    salt_counts = left.groupBy("block").agg(
        *aliased_columns(n_slices=f"ceil(count(*) / {nodes_per_slice})")
    )
    skewed_blocks = broadcast_if_small(
        scratch.stage(salt_counts.filter("n_slices > 1"))
    )

    def add_salt(df: DataFrame, salt_expr: Sql) -> DataFrame:
        return with_columns(
            df.join(skewed_blocks, "block", "left"), slice_no=salt_expr
        ).drop("n_slices")

    left = add_salt(left, "pmod(xxhash64(a.node), coalesce(n_slices, 1))")
    right = add_salt(right, "explode(sequence(0L, coalesce(n_slices, 1) - 1))")
    is_similar = f"a.node < b.node AND levenshtein(line_a, line_b, {max_edits}) >= 0"
    return left.join(right, ["block", "slice_no"]).filter(is_similar).select("a", "b")


def _find_pairs_within_distance(
    pairs: DataFrame,
    points: DataFrame,
    cell_size: float,
    max_chord: float,
    radius_m: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges between nodes whose paired patches have any two points within ``radius_m``."""
    bbox_gap = Vector(
        *(f"greatest(a.low.{x} - b.high.{x}, b.low.{x} - a.high.{x}, 0)" for x in "xyz")
    ).length()
    diagonals = ", ".join(
        (Vector.of(f"{side}.high") - Vector.of(f"{side}.low")).length() for side in "ab"
    )
    edge_exprs = {
        "link": "struct(a.node AS a, b.node AS b)",
        "is_close": f"{distance_m('a.spot.lat', 'a.spot.lon', 'b.spot.lat', 'b.spot.lon')} <= {radius_m!r}D",
    }
    edges = []
    while True:
        pairs = scratch.stage(
            with_columns(
                pairs.filter(f"{bbox_gap} <= {max_chord + _ROUNDING_TOLERANCE!r}D"),
                **edge_exprs,
            )
        )
        edges.append(pairs.filter("is_close").select("link"))
        unresolved = pairs.filter(
            f"NOT is_close AND greatest({diagonals}) > {_ROUNDING_TOLERANCE}"
        )
        pairs = unresolved.join(edges[-1], "link", "anti").select("a", "b")
        if pairs.isEmpty():
            return union_by_name(edges).select("link.*")
        subcells = _aggregate_by_cell(
            with_columns(points, whole=_grid_cell(cell_size)),
            cell_size / _SPLITS_PER_STEP,
            "whole",
        )
        cell_size /= _SPLITS_PER_STEP
        for side in "ab":
            refined = with_columns(
                pairs, node=f"{side}.node", whole=f"{side}.cube"
            ).join(subcells, ["node", "whole"])
            pairs = with_columns(refined, **{side: "patch"}).select("a", "b")
