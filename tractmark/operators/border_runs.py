"""Split borders into short runs of edges and find the contacts between runs.

Runs are paired by an equi-join on grid cells sized to the runs themselves. Each pair emits only the
edges that are close to each other, so shuffle size scales with the number of vertices and contacts,
and no row ever holds a whole polygon.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tractmark.functions.basics import array, aliased_columns, with_columns
from tractmark.functions.geometry import Vector
from tractmark.operators.exact_arcs import NEAR_TOLERANCE, is_same_point
from tractmark.operators.joins import skew_join
from tractmark.schemas import BINARY, DOUBLE, LONG, build_schema
from tractmark.sources.scratch import ScratchSpace

_EDGES_PER_RUN = 64
# Upper bound on the rounding error in a distance from an edge's plane, relative to the vector lengths.
_ROUNDING_TOLERANCE = 1e-14

_RUN_SCHEMA = build_schema(
    polygon_id=LONG,
    vertices=BINARY,
    centre=build_schema(x=DOUBLE, y=DOUBLE, z=DOUBLE),
    radius=DOUBLE,
)
_CONTACT_SCHEMA = build_schema(run_id=LONG, polygon_id=LONG, edges=BINARY)


def runs_with_contacts(polygons: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Split the ``rings`` of each ``polygon_id`` into runs of ``vertices`` with their ``contacts``.

    A contact lists the ``edges`` of another run that may be within ``NEAR_TOLERANCE`` of this run.
    Use :func:`decode_run_edges` and :func:`decode_contact_edges` to decode the binary fields.
    """
    runs = polygons.selectExpr("polygon_id", "explode(rings) AS ring").mapInArrow(
        _split_rings_into_runs, _RUN_SCHEMA
    )
    index_columns = {
        "run_id": "monotonically_increasing_id()",
        "level": "least(ceil(log2(4 * radius)), 3)",
    }
    runs = scratch.stage(with_columns(runs, **index_columns))
    # Rows are small but expensive to process, so these partitions must not be coalesced by size.
    num_partitions = int(polygons.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = _find_overlapping_spheres(runs)
    for role in ("host", "guest"):
        run_data = runs.selectExpr(
            f"run_id AS {role}_id", f"struct(run_id, polygon_id, vertices) AS {role}"
        )
        pairs = pairs.join(run_data, f"{role}_id")
    pairs = pairs.repartition(num_partitions, "host_id", "guest_id").select(
        "host", "guest"
    )
    contact_rows = pairs.mapInArrow(_meet, _CONTACT_SCHEMA).repartition(
        num_partitions, "run_id"
    )
    contacts = contact_rows.groupBy("run_id").agg(
        *aliased_columns(contacts="collect_list(struct(polygon_id, edges))")
    )
    joined = runs.repartition(num_partitions, "run_id").join(contacts, "run_id", "left")
    return joined.select("polygon_id", "vertices", "contacts")


def decode_run_edges(vertices: bytes) -> np.ndarray:
    """Decode a run's vertices into edges, each a pair of (lon, lat) endpoints."""
    points = np.frombuffer(vertices).reshape(-1, 2)
    return np.stack([points[:-1], points[1:]], axis=1)


def decode_contact_edges(edges: bytes) -> np.ndarray:
    return np.frombuffer(edges).reshape(-1, 2, 2)


def find_near_edge_pairs(
    edges_a: np.ndarray, edges_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of edge pairs that may be within ``NEAR_TOLERANCE``, and whether each may double back."""
    edges_a = _unit_vectors(edges_a)
    edges_b = _unit_vectors(edges_b)
    # An edge is bounded by the sphere that has its chord as a diameter.
    threshold = (
        _norm(edges_a[:, 1] - edges_a[:, 0])[:, None]
        + _norm(edges_b[:, 1] - edges_b[:, 0])
        + 2 * NEAR_TOLERANCE
    )
    indices_a, indices_b = np.nonzero(
        _norm(edges_a.sum(axis=1)[:, None] - edges_b.sum(axis=1)) <= threshold
    )
    edges_a = edges_a[indices_a]
    edges_b = edges_b[indices_b]
    sides_b = _classify_endpoint_sides(edges_b, edges_a)
    sides_a = _classify_endpoint_sides(edges_a, edges_b)
    is_near = (abs(sides_b.sum(axis=1)) < 2) & (abs(sides_a.sum(axis=1)) < 2)
    are_opposed = (
        (edges_a[:, 1] - edges_a[:, 0]) * (edges_b[:, 1] - edges_b[:, 0])
    ).sum(axis=1) <= 0
    return (
        indices_a[is_near],
        indices_b[is_near],
        (are_opposed & ~sides_b.any(axis=1))[is_near],
    )


def _classify_endpoint_sides(edges: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Classify each endpoint as left of (1), right of (-1) or within ``NEAR_TOLERANCE`` of (0) its line."""
    chords = lines[:, 1:] - lines[:, :1]
    offsets = edges - lines[:, :1]
    heights = (np.cross(lines[:, :1], chords) * offsets).sum(axis=2)
    margins = (NEAR_TOLERANCE + _ROUNDING_TOLERANCE) * _norm(
        chords
    ) + _ROUNDING_TOLERANCE * _norm(offsets)
    return np.sign(heights) * (abs(heights) > margins)


def _unit_vectors(points: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(np.moveaxis(points, -1, 0))
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def _norm(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=-1)


def _split_rings_into_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop zero-length edges and emit runs, each with a bounding sphere padded by ``NEAR_TOLERANCE``."""
    for batch in batches:
        rows = []
        for polygon_id, ring in zip(batch["polygon_id"].to_pylist(), batch["ring"]):
            points = np.column_stack(ring.values.flatten())
            points = np.vstack([points, points[:1]])
            short_edge_indices = np.flatnonzero(
                _norm(np.diff(_unit_vectors(points), axis=0)) < _ROUNDING_TOLERANCE
            )
            duplicate_indices = [
                i + 1 for i in short_edge_indices if is_same_point(*points[i : i + 2])
            ]
            points = np.delete(points, duplicate_indices, axis=0)
            for start in range(0, len(points) - 1, _EDGES_PER_RUN):
                vectors = _unit_vectors(
                    run := points[start : start + _EDGES_PER_RUN + 1]
                )
                centre = vectors.sum(axis=0) / _norm(vectors.sum(axis=0))
                radius = _norm(vectors - centre).max() + NEAR_TOLERANCE
                # Edges can extend outside a bounding sphere that covers more than a hemisphere.
                sphere = {
                    "centre": tuple(centre),
                    "radius": radius if radius < math.sqrt(2) else 2.0,
                }
                rows.append(
                    {"polygon_id": polygon_id, "vertices": run.tobytes(), **sphere}
                )
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_RUN_SCHEMA))


def _find_overlapping_spheres(runs: DataFrame) -> DataFrame:
    """Return each pair of runs with overlapping bounding spheres once, joining at the larger one's grid level.

    The larger (host) emits all cells in range, the smaller (guest) only its own. Coarse cells can be skewed, so the join is salted.
    """
    levels = [str(level) for (level,) in runs.select("level").distinct().collect()] or [
        "0"
    ]
    hosts = runs.selectExpr(
        "run_id AS host_id", "centre AS host", "radius AS host_radius", "level"
    )
    guests = runs.selectExpr("run_id AS guest_id", "centre", "radius", "level AS own")
    guests = with_columns(guests, level=f"explode({array(levels)})").where(
        "level >= own"
    )
    for axis in "xyz":
        low, high = (
            f"floor((host.{axis} {sign} pow(2, level - 1)) / pow(2, level))"
            for sign in "-+"
        )
        hosts = with_columns(hosts, **{axis: f"explode(sequence({low}, {high}))"})
        guests = with_columns(guests, **{axis: f"floor(centre.{axis} / pow(2, level))"})
    cell = "array(level, x, y, z)"
    guests, hosts = (
        with_columns(side, cell=cell).drop("level", *"xyz") for side in (guests, hosts)
    )
    overlap = (
        f"{(Vector.of('host') - Vector.of('centre')).length()} <= radius + host_radius"
    )
    host_is_larger = (
        "radius < host_radius OR radius = host_radius AND guest_id < host_id"
    )
    candidates = skew_join(guests, hosts, "cell", "guest_id")
    return candidates.where(host_is_larger).where(overlap).select("host_id", "guest_id")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pair in zip(batch["host"].to_pylist(), batch["guest"].to_pylist()):
            edges = [decode_run_edges(run["vertices"]) for run in pair]
            for source, target, source_edges, indices in zip(
                pair, reversed(pair), edges, find_near_edge_pairs(*edges)
            ):
                if len(near_edges := source_edges[np.unique(indices)]):
                    contact = (
                        target["run_id"],
                        source["polygon_id"],
                        near_edges.tobytes(),
                    )
                    rows.append(dict(zip(_CONTACT_SCHEMA.names, contact)))
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_CONTACT_SCHEMA))
