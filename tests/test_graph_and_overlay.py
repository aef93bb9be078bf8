from itertools import combinations

import numpy as np
import pytest

from tests import sphere
from tests.builders import (
    areas,
    make_box,
    collect_as_dict,
    frame,
    make_ring,
    collect_sorted_rows,
)
from tractmark.jobs import audits
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.border_runs import runs_with_contacts
from tractmark.operators.dissolve import dissolve
from tractmark.operators.graph import (
    MAX_LINKS_PER_TASK,
    connected_components,
    path_lengths,
)
from tractmark.operators.overlay import overlap_groups
from tractmark.sources.scratch import ScratchSpace

SHAPES = {
    # A plus sign: the boundaries cross, but neither polygon contains a vertex of the other.
    1: [[make_box(0, 0.04, 0.1, 0.06)]],
    2: [[make_box(0.04, 0, 0.06, 0.1)[::-1]]],
    # A polygon with a hole (3), a disjoint polygon inside the hole (4), and one that overlaps it (5).
    3: [[make_box(1, 0, 1.1, 0.1), make_box(1.02, 0.02, 1.08, 0.08)]],
    4: [[make_box(1.04, 0.04, 1.06, 0.06)]],
    5: [[make_box(1.005, 0.005, 1.01, 0.01)]],
    # Two identical polygons, and a third that touches them at a single vertex.
    6: [[make_box(2, 0, 2.1, 0.1)]],
    7: [[make_box(2, 0, 2.1, 0.1)]],
    8: [[make_box(2.1, 0.1, 2.2, 0.2)]],
    # Disjoint triangles with overlapping bounding boxes.
    9: [[make_ring((3, 0), (3.1, 0), (3, 0.1))]],
    10: [[make_ring((3.1, 0.1), (3.1, 0.02), (3.02, 0.1))]],
    # A concave polygon and a rectangle that share part of a meridian; their union has a new hole.
    11: [[make_ring((4, 0), (4.1, 0), (4.1, 0.1), (4.05, 0.02), (4, 0.1))]],
    12: [[make_box(4, 0.08, 4.12, 0.12)], [make_box(179.95, 50, -179.95, 50.1)]],
    13: [[make_box(-179.99, 50.05, -179.9, 50.2)]],
}


def count_containing_geometries(geometries, points: np.ndarray) -> np.ndarray:
    return np.sum(
        [sphere.contains_points(geometry, points) for geometry in geometries], axis=0
    )


@pytest.mark.parametrize(
    "task_limit", [MAX_LINKS_PER_TASK, 8], ids=["in one task", "contracted"]
)
def test_connected_components_of_chain_star_and_isolated_node(spark, task_limit):
    edges = (
        [(n, n + 1) for n in range(49)]
        + [(100, n) for n in range(60, 100)]
        + [(3, 3), (1, 0)]
    )
    nodes_df = frame(spark, zip([*range(50), *range(60, 101), 200]), "node bigint")
    components_df = connected_components(
        nodes_df, frame(spark, edges, "a bigint, b bigint"), task_limit
    )
    assert collect_sorted_rows(
        components_df.groupBy("component", "component_size").count()
    ) == [
        (0, 50, 50),
        (60, 41, 41),
        (200, 1, 1),
    ]


def test_path_lengths_in_cycle_stop_at_max_depth(spark):
    edges_df = frame(spark, [(n, (n + 1) % 14) for n in range(14)], "a int, b int")
    pairs_df = frame(
        spark, [(0, n) for n in (*range(14), 99)], "source int, target int"
    )
    hops_by_target = collect_as_dict(
        path_lengths(pairs_df, edges_df, 5), "target", "steps"
    )
    assert hops_by_target == {
        n: min(n, 14 - n) for n in range(14) if min(n, 14 - n) <= 5
    }


def test_overlap_groups(spark):
    areas_df = areas(spark, SHAPES)
    groups_df = overlap_groups(
        areas_df, "area_id", AreaIndex.build(areas_df, "area_id")
    )
    members = groups_df.groupBy("component").agg({"area_id": "collect_list"}).collect()
    assert sorted(sorted(ids) for _, ids in members) == [
        [1, 2],
        [3, 5],
        [4],
        [6, 7, 8],
        [9],
        [10],
        [11, 12, 13],
    ]


def test_dissolve_preserves_coverage_without_overlaps(spark):
    dissolved_rows = dissolve(areas(spark, SHAPES), "area_id").toArrow().to_pylist()
    counts_by_polygon = {
        (r["area_id"], r["polygon_no"]): (r["n_areas"], len(r["geometry"][0]))
        for r in dissolved_rows
    }
    assert counts_by_polygon == {
        (1, 1): (2, 1),
        (3, 1): (2, 2),
        (4, 1): (1, 1),
        (6, 1): (3, 1),
        (9, 1): (1, 1),
        (10, 1): (1, 1),
        (11, 1): (2, 2),
        (12, 2): (2, 1),
    }
    origins = [(0, 0), (1, 0), (2, 0), (3, 0), (4, 0), (179.93, 50)]
    jitter = np.random.default_rng(4).uniform(-0.01, 0.21, (1000, 1, 2))
    points = sphere.to_unit_vectors((jitter + origins).reshape(-1, 2))
    input_counts = count_containing_geometries(SHAPES.values(), points)
    assert (
        count_containing_geometries([row["geometry"] for row in dissolved_rows], points)
        == (input_counts > 0)
    ).all()


def test_dissolve_preserves_and_covers_input_vertices_at_full_precision(spark):
    isolated_box = make_box(-100.123456789, 45.123456781, -100.023456784, 45.223456784)
    triangles = np.random.default_rng(3).uniform(0, 0.2, (12, 3, 2))
    shapes = {0: [[isolated_box]]} | {
        area_id: [[make_ring(*triangle)]]
        for area_id, triangle in enumerate(triangles, 1)
    }
    dissolved_df = dissolve(areas(spark, shapes), "area_id")
    assert dissolved_df.filter("area_id = 0").first().geometry == [[isolated_box]]
    vertices_df = frame(
        spark,
        [*isolated_box, *triangles.reshape(-1, 2).tolist()],
        "lon double, lat double",
    )
    matches_df = AreaIndex.build(dissolved_df, "area_id").first_holding(
        vertices_df, "lat", "lon", "area_id"
    )
    assert matches_df.filter("area_id IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("n_shapes", "side", "drift"), [(120, 30, 1e-10), (3000, 150, 3e-9)]
)
def test_dissolve_handles_grid_aligned_shapes_with_shared_vertices_and_slivers(
    spark, n_shapes, side, drift
):
    rng, shapes = np.random.default_rng(9), {}
    for area_id in range(1, n_shapes + 1):
        vertices = rng.integers(0, side, 2) + np.array(
            make_box(0, 0, 1, 1)
        ) * rng.integers(1, 5, 2)
        vertices = vertices[: 3 + area_id % 2] / 100 + (-100, 45)
        shapes[area_id] = [[make_ring(*vertices)]]
        if area_id % 4 == 0:
            # A near-duplicate offset by less than a millimetre creates very thin slivers.
            shapes[-area_id] = [
                [make_ring(*(vertices + rng.normal(0, drift, vertices.shape)))]
            ]
    dissolved_geometries = (
        dissolve(areas(spark, shapes), "area_id").toArrow()["geometry"].to_pylist()
    )
    points = sphere.to_unit_vectors(
        rng.uniform(0, (side + 4) / 100, (20_000, 2)) + (-100, 45)
    )
    assert (
        count_containing_geometries(dissolved_geometries, points)
        == (count_containing_geometries(shapes.values(), points) > 0)
    ).all()


def make_coastline_ring(n_vertices: int, lon: float, radius: float) -> list:
    angles = np.linspace(0, 2 * np.pi, n_vertices, endpoint=False)
    radii = radius * (1 + 0.05 * np.sin(40 * angles))
    return make_ring(
        *np.column_stack([lon + radii * np.cos(angles), 45 + radii * np.sin(angles)])
    )


def test_dissolve_merges_100k_vertex_ring_with_intersecting_polygons(spark):
    shapes = {
        1: [
            [
                make_coastline_ring(100_000, -100, 0.5),
                make_coastline_ring(1_000, -100, 0.1),
            ]
        ],
        2: [[make_coastline_ring(5_000, -99.5, 0.2)[::-1]]],
        3: [[make_box(-101, 44.99, -99, 45.01)]],
        4: [[make_coastline_ring(500, -100.3, 0.05)]],
    }
    (dissolved_row,) = dissolve(areas(spark, shapes), "area_id").toArrow().to_pylist()
    # Four rings: the exterior, both halves of the split hole, and a gap between areas 1 and 2 in the south.
    assert (dissolved_row["n_areas"], len(dissolved_row["geometry"][0])) == (4, 4)
    points = sphere.to_unit_vectors(
        np.random.default_rng(5).uniform((-101, 44.4), (-99, 45.6), (150, 2))
    )
    assert (
        count_containing_geometries([dissolved_row["geometry"]], points)
        == (count_containing_geometries(shapes.values(), points) > 0)
    ).all()


def test_border_run_contacts_include_only_touching_edges_inside_large_polygon(spark):
    shapes = {
        1: [[make_coastline_ring(20_000, -100, 0.5)]],
        2: [[make_box(-110, 40, -90, 50)]],
    }
    polygons_df = areas(spark, shapes).selectExpr(
        "area_id AS polygon_id", "geometry[0] AS rings"
    )
    with ScratchSpace(spark) as scratch:
        runs = runs_with_contacts(polygons_df, scratch).collect()
    edge_counts = [
        (
            run.polygon_id,
            sum(len(contact.edges) // 32 for contact in run.contacts or ()),
        )
        for run in runs
    ]
    assert sorted(edge_counts) == [(1, 2)] * 313 + [(2, 0)]


def test_dissolve_removes_duplicate_vertices_and_spikes(spark):
    spiked_ring = make_ring((0, 0), (0, 0), (1, 0), (1, 1), (1, 2), (1, 1), (0, 1))
    shapes = {
        1: [[spiked_ring]],
        2: [[make_ring((5, 5), (5, 6))]],
        3: [[make_ring((7, 7))]],
        4: [[[]]],
    }
    dissolved_df = dissolve(areas(spark, shapes), "area_id")
    assert collect_sorted_rows(dissolved_df, "area_id", "geometry") == [
        (1, [[make_box(0, 0, 1, 1)]])
    ]
    assert dissolve(areas(spark, {}), "area_id").isEmpty()


def test_dissolve_tribal_areas_preserves_coverage_without_overlaps(
    spark, data_dir, expected
):
    input_geometries = expected.table("tribal_areas")["geometry"].to_pylist()
    vertices = [
        (v["lon"], v["lat"])
        for geometry in input_geometries
        for v in geometry[0][0][:20]
    ]
    points = sphere.to_unit_vectors(
        vertices + np.random.default_rng(6).normal(0, 0.003, (len(vertices), 2))
    )
    dissolved_geometries = (
        audits.dissolve_tribal_areas(spark, data_dir).toArrow()["geometry"].to_pylist()
    )
    assert (
        count_containing_geometries(dissolved_geometries, points)
        == (count_containing_geometries(input_geometries, points) > 0)
    ).all()


def test_tribal_groups_match_brute_force(spark, data_dir, expected):
    shapes = {
        row["area_id"]: row["geometry"]
        for row in expected.table("tribal_areas").to_pylist()
    }
    vertices = {
        area_id: sphere.to_unit_vectors(
            [vertex for polygon in geometry for vertex in polygon[0]]
        )
        for area_id, geometry in shapes.items()
    }
    bounding_radii = {
        area_id: np.linalg.norm(points - points[0], axis=1).max()
        for area_id, points in vertices.items()
    }
    groups = {area_id: frozenset([area_id]) for area_id in shapes}
    for a, b in combinations(shapes, 2):
        is_near = (
            np.linalg.norm(vertices[a][0] - vertices[b][0])
            <= bounding_radii[a] + bounding_radii[b]
        )
        if is_near and sphere.geometries_intersect(shapes[a], shapes[b]):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    tribal_matches = expected.frame("location_areas").query("layer == 'tribal'")
    counts = tribal_matches.groupby(
        tribal_matches["geoid"].map(lambda geoid: min(groups[int(geoid)]))
    )["location_id"].nunique()
    assert collect_sorted_rows(audits.tribal_overlap_groups(spark, data_dir)) == sorted(
        (area_id, min(group), len(group), counts.get(min(group), 0))
        for area_id, group in groups.items()
    )
