"""Group areas that intersect, directly or transitively."""

from pyspark.sql import DataFrame

from tractmark.functions.basics import Sql, aliased_columns, struct
from tractmark.functions.geometry import Vector, vertices
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.edges import border_edges, with_axes
from tractmark.operators.graph import connected_components
from tractmark.operators.grid import Grid, as_tiles, with_arcs
from tractmark.sources.scratch import stage

_TILE_LEVEL = 5
_EDGES_PER_CELL = 4
# A point within this many radians of an edge is treated as lying on it.
_ON_EDGE_TOLERANCE = "1e-14"


def overlap_groups(areas: DataFrame, key: str, index: AreaIndex) -> DataFrame:
    """Return each area's ``component`` and ``component_size`` in the intersection graph.

    Two areas intersect if one covers a vertex of the other (touching, nested or equal areas), or if
    their boundaries cross. ``index`` must be built from ``areas`` and labelled by ``key``.
    """
    distinct_vertices = areas.selectExpr(f"inline({vertices('geometry')})").distinct()
    vertex_matches = index.all_holding(distinct_vertices, "lat", "lon", "holders")
    edges = border_edges(areas.select(key, "geometry")).groupBy("a", "b")
    crossings = _find_edge_crossings(edges.agg(*aliased_columns(owner=f"min({key})")))
    # Link every area that covers a vertex to the first one, which connects them without enumerating all pairs.
    links = vertex_matches.selectExpr(
        "get(holders, 0) AS a", "explode(holders) AS b"
    ).unionByName(crossings.selectExpr("one.owner AS a", "other.owner AS b"))
    components = connected_components(areas.selectExpr(f"{key} AS node"), links)
    return components.withColumnRenamed("node", key)


def _candidate_edge_pairs(edges: DataFrame) -> DataFrame:
    """Self-join edges on grid cell into ``(one, other)`` pairs, using finer cells where edges are dense."""
    tiles = Grid(_TILE_LEVEL).cells(with_arcs(edges))
    grid = Grid("level", "tile")
    endpoint_vectors = {
        f"at_{end}": Vector.toward(f"{end}.lat", f"{end}.lon").struct() for end in "ab"
    }
    edge = struct(
        **{name: name for name in [*edges.columns, "axes"]}, **endpoint_vectors
    )
    cells = with_axes(grid.cells(as_tiles(tiles, _TILE_LEVEL, _EDGES_PER_CELL)))
    cells = stage(
        cells.select(*aliased_columns(cell=grid.cell("strip", "row"), one=edge))
    )
    return cells.join(cells.withColumnRenamed("one", "other"), "cell")


def _find_edge_crossings(edges: DataFrame) -> DataFrame:
    """Return the edge pairs ``(one, other)`` that cross, excluding those that only touch."""

    def signed_distance(endpoint: Sql, edge: Sql) -> Sql:
        return Vector.of(endpoint).dot(Vector.of(f"{edge}.axes.left"))

    def straddles(edge: Sql, line: Sql) -> Sql:
        distances = f"{signed_distance(f'{edge}.at_a', line)}, {signed_distance(f'{edge}.at_b', line)}"
        return f"least({distances}) < -{_ON_EDGE_TOLERANCE} AND greatest({distances}) > {_ON_EDGE_TOLERANCE}"

    is_crossing = f"{straddles('one', 'other')} AND {straddles('other', 'one')}"
    return _candidate_edge_pairs(edges).filter(f"one < other AND {is_crossing}")
