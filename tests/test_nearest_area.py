import math

import numpy as np
import pytest

from tests.builders import make_box, frame, make_ring, collect_sorted_rows
from tests.sphere import RADIUS_M, pairwise_distances_m, to_unit_vectors
from tractmark.jobs.analytic_tables import nearest_tract_fallback
from tractmark.operators.nearest_area import with_nearest_area
from tractmark.schemas import GEOMETRY_TYPE, STRING, build_schema

AREAS_SCHEMA = build_schema(geoid=STRING, geometry=GEOMETRY_TYPE)
POINTS_SCHEMA = "id long, lon double, lat double"


def border_distances_m(geometry: list, points: np.ndarray) -> np.ndarray:
    rings = [to_unit_vectors(ring) for polygon in geometry for ring in polygon]
    a = np.concatenate([ring[:-1] for ring in rings])
    b = np.concatenate([ring[1:] for ring in rings])
    normals = np.cross(a, b - a)
    normals /= np.linalg.norm(normals, axis=1, keepdims=True)
    projects_onto_arc = (points @ np.cross(normals, a).T >= 0) & (
        points @ np.cross(b, normals).T >= 0
    )
    arc_distances = np.where(
        projects_onto_arc,
        RADIUS_M * np.arcsin(abs(points @ normals.T).clip(max=1)),
        np.inf,
    )
    return np.minimum(arc_distances, pairwise_distances_m(points, a)).min(axis=1)


def test_near_and_far_points_match_brute_force(spark):
    rng = np.random.default_rng(6)
    geometries = [
        [[make_box(20, 20, 40, 40), make_box(25, 25, 35, 35)]],
        [[make_box(40, 20, 41, 40)], [make_box(60, 0, 61, 1)]],
    ]
    points = [(0.0, 0.0)] * 300 + [
        (40.0, 45.0),
        (30.0, 30.0),
        (180.0, 60.0),
        (-180.0, 60.0),
        (0.0, 90.0),
    ]
    for center in np.array([(-100, 45), (-100.5, 45.2), (180, 62), (150, -70)]):
        angles = np.linspace(0, math.tau, 200, endpoint=False)
        vertices = (
            center
            + rng.uniform(0.1, 0.2, (200, 1)) * np.c_[np.cos(angles), np.sin(angles)]
        )
        geometries.append([[make_ring(*(vertices + 180) % 360 - 180)]])
        points += map(
            tuple, (center + rng.uniform(-0.4, 0.4, (150, 2)) + 180) % 360 - 180
        )
    points += map(tuple, rng.uniform((-180, -90), (180, 90), (500, 2)))
    layer_df = frame(
        spark,
        [(str(i), geometry) for i, geometry in enumerate(geometries)],
        AREAS_SCHEMA,
    )
    points_df = frame(
        spark,
        [(i, *point) for i, point in enumerate([*points, (None, 95.0)])],
        POINTS_SCHEMA,
    )
    nearest_df = with_nearest_area(points_df, "lat", "lon", layer_df)
    *valid_rows, invalid_row = collect_sorted_rows(
        nearest_df, "id", "nearest_geoid", "distance_m"
    )

    distances = np.column_stack(
        [
            border_distances_m(geometry, to_unit_vectors(points))
            for geometry in geometries
        ]
    )
    min_distances = distances.min(axis=1)
    assert [row[2] for row in valid_rows] == pytest.approx(min_distances, abs=1e-4)
    assert [int(row[1]) for row in valid_rows] == (
        distances <= min_distances[:, None] + 0.001
    ).argmax(axis=1).tolist()
    assert invalid_row[1:] == (None, None)


def test_empty_layer_preserves_all_rows(spark):
    result_df = with_nearest_area(
        frame(spark, [(1, 2.0, 3.0)], POINTS_SCHEMA),
        "lat",
        "lon",
        frame(spark, [], AREAS_SCHEMA),
    )
    assert collect_sorted_rows(result_df) == [(1, 2.0, 3.0, None, None)]


def test_fallback_returns_only_points_outside_all_tracts(spark, small_dir):
    one_degree_west_m = RADIUS_M * math.asin(
        math.cos(math.radians(0.5)) * math.sin(math.radians(1))
    )
    expected = ("postgis", 12, 1, "53001000100", pytest.approx(one_degree_west_m))
    assert collect_sorted_rows(nearest_tract_fallback(spark, small_dir)) == [expected]
