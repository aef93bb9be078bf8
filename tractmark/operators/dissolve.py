"""Dissolve areas into the outline of their union."""

import math
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tractmark.concurrency import run_concurrently
from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.border_runs import (
    decode_contact_edges,
    find_near_edge_pairs,
    decode_run_edges,
    runs_with_contacts,
)
from tractmark.operators.exact_arcs import Arc, SplitEdge
from tractmark.operators.graph import connected_components
from tractmark.schemas import BINARY, DOUBLE, LONG, POINT_TYPE, build_schema
from tractmark.sources.scratch import ScratchSpace, stage

_TIP = build_schema(place=BINARY, bearing=BINARY)
_POLYGONS = ArrayType(LONG)
_PIECE_SCHEMA = build_schema(
    polygon_id=LONG,
    start=_TIP,
    end=_TIP,
    path=ArrayType(POINT_TYPE),
    probe=POINT_TYPE,
    left=_POLYGONS,
    right=_POLYGONS,
    touched=_POLYGONS,
)
_RING_SCHEMA = build_schema(polygon_id=LONG, area=DOUBLE, ring=ArrayType(POINT_TYPE))
_PIECES_PER_BATCH = 4096


def dissolve(areas: DataFrame, key: str) -> DataFrame:
    """Return the union of ``areas``, as one row per connected polygon with its holes.

    Borders are split at edge intersections, and a piece is kept if exactly one of its sides is covered,
    as determined by a spatial index lookup of a nearby probe point. Consecutive edges with no contacts
    remain one piece. Pieces are linked at shared endpoints, and each ring is then ordered
    independently. Cost scales with the number of vertices and intersections, regardless of polygon size.

    Input vertex coordinates are preserved exactly. Each output polygon is identified by the first
    ``key`` and ``polygon_no`` among its source polygons.
    """
    spark = areas.sparkSession
    parts = areas.selectExpr(key, "posexplode(geometry) AS (position, rings)").where(
        "size(rings) > 0"
    )
    source_aggs = aliased_columns(
        first=f"min(struct({key}, position + 1 AS polygon_no))",
        keys=f"collect_set({key})",
    )
    with ScratchSpace(spark) as scratch:
        deduplicated = parts.groupBy("rings").agg(*source_aggs)
        polygons = scratch.stage(
            with_columns(deduplicated, polygon_id="monotonically_increasing_id()")
        )
        pieces = scratch.stage(_pieces_with_sides(polygons, scratch))
        links = pieces.selectExpr(
            "polygon_id AS a", "explode(array_union(touched, left)) AS b"
        )
        jobs = {
            "groups": lambda: connected_components(
                polygons.selectExpr("polygon_id AS node"), links
            ),
            "rings": lambda: _assemble_rings(
                pieces.where("(size(left) = 0) != (size(right) = 0)"), scratch
            ),
        }
        components, rings = run_concurrently(spark, jobs).values()
        components = components.selectExpr("node AS polygon_id", "component")
        outlines = (
            rings.join(components, "polygon_id")
            .groupBy("component")
            .agg(
                *aliased_columns(
                    geometry="array(sort_array(collect_list(struct(area, ring)), false).ring)"
                )
            )
        )
        labels = (
            with_columns(
                polygons.join(components, "polygon_id"), source="explode(keys)"
            )
            .groupBy("component")
            .agg(*aliased_columns(first="min(first)", n_areas="count(DISTINCT source)"))
        )
        return stage(
            labels.join(outlines, "component").select("first.*", "n_areas", "geometry")
        )


def _pieces_with_sides(polygons: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return all border pieces with the polygons that cover their ``left`` and ``right`` sides."""
    jobs = {
        "index": lambda: AreaIndex.build(
            with_columns(polygons, geometry="array(rings)"), "polygon_id"
        ),
        "pieces": lambda: scratch.stage(
            runs_with_contacts(polygons, scratch).mapInArrow(
                _split_runs_into_pieces, _PIECE_SCHEMA
            )
        ),
    }
    index, pieces = run_concurrently(polygons.sparkSession, jobs).values()
    symmetric_diff = (
        "array_except(array_union({0}, holders), array_intersect({0}, holders))"
    )
    located = index.all_holding(pieces, "probe.lat", "probe.lon", "holders")
    return with_columns(
        located,
        left=symmetric_diff.format("left"),
        right=symmetric_diff.format("right"),
    )


def _split_runs_into_pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pieces = (
        piece
        for batch in batches
        for run in batch.to_pylist()
        for piece in _split_run(**run)
    )
    for chunk in batched(pieces, _PIECES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(_PIECE_SCHEMA))


def _split_run(
    polygon_id: int, vertices: bytes, contacts: list[dict] | None
) -> Iterator[dict]:
    run_edges = decode_run_edges(vertices)
    edge_groups = [(polygon_id, run_edges)]
    edge_groups += [
        (contact["polygon_id"], decode_contact_edges(contact["edges"]))
        for contact in contacts or ()
    ]
    owners = [owner for owner, group in edge_groups for _ in group]
    edges = np.concatenate([group for _, group in edge_groups])
    edge_indices, near_indices, doubles_back = find_near_edge_pairs(run_edges, edges)
    # Every edge is near itself and its two neighbours in the ring.
    is_untouched = np.bincount(edge_indices) == 3
    is_untouched[edge_indices[doubles_back]] = False

    @cache
    def get_arc(index: int) -> Arc:
        return Arc(owners[index], edges[index].tolist())

    def split_edge(index: int) -> list[dict]:
        edge = SplitEdge(
            get_arc(index),
            list(map(get_arc, near_indices[edge_indices == index].tolist())),
        )
        return [{"polygon_id": polygon_id, **piece} for piece in edge.pieces()]

    for untouched, index_group in groupby(
        range(len(run_edges)), is_untouched.__getitem__
    ):
        if untouched:
            first, last = (indices := list(index_group))[0], indices[-1]
            path = np.vstack([run_edges[indices, 0], run_edges[last, 1]]).tolist()
            yield split_edge(first)[0] | {
                "end": split_edge(last)[0]["end"],
                "path": list(map(tuple, path)),
            }
        else:
            yield from chain.from_iterable(map(split_edge, index_group))


def _assemble_rings(pieces: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Orient pieces with their covered side on the left, and link them into closed rings.

    Incoming and outgoing pieces alternate around a vertex. Taking the next one anticlockwise keeps
    a ring along the same uncovered region where polygons touch at a single point.
    """
    orientations = {
        "tail": "start, `end`",
        "head": "`end`, start",
        "path": "path, reverse(path)",
    }
    pieces = with_columns(
        pieces,
        **{
            name: f"if(size(left) > 0, {branches})"
            for name, branches in orientations.items()
        },
    )
    pieces = pieces.groupBy("tail", "head").agg(
        *aliased_columns(polygon_id="min(polygon_id)", path="min(path)")
    )
    pieces = scratch.stage(with_columns(pieces, node="monotonically_increasing_id()"))
    window = "OVER (PARTITION BY tip.place ORDER BY tip.bearing)"
    endpoints = pieces.selectExpr(
        "node", "stack(2, tail, false, head, true) AS (tip, arrives)"
    )
    endpoints = with_columns(
        endpoints, successor=f"coalesce(lead(node) {window}, first(node) {window})"
    )
    successors = scratch.stage(endpoints.where("arrives").select("node", "successor"))
    rings = connected_components(
        successors.select("node"), successors.selectExpr("node AS a", "successor AS b")
    )
    ring_aggs = aliased_columns(
        polygon_id="min(polygon_id)",
        steps="collect_list(struct(node, successor, path))",
    )
    steps = pieces.join(successors, "node").join(rings, "node")
    return (
        steps.groupBy("component")
        .agg(*ring_aggs)
        .mapInArrow(_order_ring_vertices, _RING_SCHEMA)
    )


def _order_ring_vertices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Traverse each ring from its smallest vertex, dropping rings with fewer than three distinct points."""
    for batch in batches:
        rows = []
        for polygon_id, steps in zip(batch["polygon_id"].to_pylist(), batch["steps"]):
            nodes, successors, paths = steps.values.flatten()
            steps_by_node = dict(
                zip(nodes.to_pylist(), zip(paths, successors.to_pylist()))
            )
            node, ordered_paths = min(steps_by_node), []
            for _ in range(len(steps_by_node)):
                path, node = steps_by_node[node]
                ordered_paths.append(np.column_stack(path.values.flatten())[:-1])
            points = np.vstack(ordered_paths)
            if (
                len(
                    points := points[(points != np.roll(points, 1, axis=0)).any(axis=1)]
                )
                >= 3
            ):
                ring = list(
                    map(
                        tuple,
                        np.roll(
                            points, -np.lexsort(points.T[::-1])[0], axis=0
                        ).tolist(),
                    )
                )
                ring.append(ring[0])
                rows.append(
                    {"polygon_id": polygon_id, "area": _signed_area(ring), "ring": ring}
                )
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_RING_SCHEMA))


def _signed_area(ring: list[tuple[float, float]]) -> float:
    """Return the shoelace sum: positive for an exterior (anticlockwise) ring, negative for a hole."""
    offsets = [
        (math.remainder(lon - ring[0][0], 360), lat - ring[0][1]) for lon, lat in ring
    ]
    return sum(
        x * next_y - next_x * y for (x, y), (next_x, next_y) in pairwise(offsets)
    )
