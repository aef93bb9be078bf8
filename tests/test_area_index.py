import math

import numpy as np
import pytest

from tests import sphere
from tests.builders import (
    areas,
    make_box,
    collect_as_dict,
    configured,
    frame,
    get_physical_plan,
    make_ring,
)
from tractmark.operators.area_index import AreaIndex

SHAPES = {
    1: [[make_box(0, 10, 1, 11), make_box(0.4, 10.4, 0.6, 10.6)]],
    2: [[make_box(1, 10, 2, 11)[::-1]], [make_box(3, 10, 4, 11)]],
    3: [[make_ring((5, 0), (7, 0), (7, 2), (6, 0.5), (5, 2))]],
    4: [[make_box(179, 0, -179, 1)]],
    5: [[make_box(0, 39, 1, 40)]],
    6: [[make_box(0, -40, 1, -39)]],
    7: [[make_box(179.5, 20, 180, 21)]],
    8: [[make_box(0.8, 10.8, 1.2, 11.2)]],
}
CASES = {
    "inside": ((0.2, 10.2), [1]),
    "in a hole": ((0.5, 10.5), []),
    "on the edge of a hole": ((0.4, 10.5), [1]),
    "south of a hole": ((0.5, 10.2), [1]),
    "in a clockwise ring": ((1.5, 10.5), [2]),
    "in a second polygon": ((3.5, 10.5), [2]),
    "between two polygons": ((2.5, 10.5), []),
    "on a shared edge": ((1, 10.5), [1, 2]),
    "on a shared corner": ((1, 10), [1, 2]),
    "in line with an edge but beyond it": ((1, 9.99), []),
    "in an overlap": ((0.9, 10.9), [1, 8]),
    "in a notch": ((6, 1), []),
    "due south of a vertex": ((6, 0.25), [3]),
    "on an eastern tip": ((7, 2), [3]),
    "on an edge along the equator": ((6.3, 0), [3]),
    "west of the antimeridian": ((179.9, 0.5), [4]),
    "east of the antimeridian": ((-179.9, 0.5), [4]),
    "on the antimeridian": ((180, 0.5), [4]),
    "opposite a ring across the antimeridian": ((0, 0.5), []),
    "under the bulge of a northern edge": ((0.5, 40.0005), [5]),
    "under the bulge of a southern edge": ((0.5, 39.0005), []),
    "in a bulge of the southern hemisphere": ((0.5, -40.0005), [6]),
    "on an edge along the antimeridian": ((-180, 20.5), [7]),
    "beside an edge along the antimeridian": ((179.99, 20.5), [7]),
    "at the pole": ((0, 90), []),
    "without a longitude": ((None, 10.2), []),
    "not a number": ((0.2, math.nan), []),
    "infinitely far": ((math.inf, 10.2), []),
    "a full turn away": ((360.2, 10.2), []),
}


def find_containing_areas(spark, index: AreaIndex, points: list) -> list[list]:
    points_df = frame(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "i int, x double, y double",
    )
    area_ids_by_point = collect_as_dict(
        index.all_holding(points_df, "y", "x", "ids"), "i", "ids"
    )
    return [area_ids_by_point[i] for i in range(len(points))]


@pytest.fixture(scope="module")
def index(spark):
    return AreaIndex.build(areas(spark, SHAPES), "area_id")


@pytest.fixture(scope="module")
def answers(spark, index):
    return dict(
        zip(
            CASES,
            find_containing_areas(spark, index, [point for point, _ in CASES.values()]),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_point_in_polygon(answers, case):
    assert answers[case] == CASES[case][1]


def test_first_holding_returns_smallest_label_and_keeps_unmatched_rows(spark, index):
    points = frame(
        spark, [(1, 1.0, 10.9), (2, 50.0, 50.0)], "id int, lon double, lat double"
    )
    assert collect_as_dict(
        index.first_holding(points, "lat", "lon", "area"), "id", "area"
    ) == {1: 1, 2: None}


def test_extra_columns_pass_through_regardless_of_name(spark, index):
    points = spark.sql(
        "SELECT 0.2D AS lon, 10.2D AS lat, 7 AS area, 8 AS side, 9 AS `no. of rooms`"
    )
    assert index.all_holding(points, "lat", "lon", "held by").first() == (
        0.2,
        10.2,
        7,
        8,
        9,
        [1],
    )


def test_small_index_avoids_shuffling_points(spark, index):
    points = spark.range(10).selectExpr("double(id) AS lon", "double(id) AS lat")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        index.first_holding(points, "lat", "lon", "a")
    )


def test_empty_layer_matches_no_points(spark):
    assert find_containing_areas(
        spark, AreaIndex.build(areas(spark, {}), "area_id"), [(0.0, 0.0)]
    ) == [[]]


@pytest.mark.parametrize(
    ("corners", "message"),
    [
        (make_ring((0, 80), (120, 80), (-120, 80)), "around a pole"),
        (make_box(0, 0, 5e5, 4e6), "not in degrees"),
    ],
)
def test_unsupported_geometry_raises_error_with_area_id(spark, corners, message):
    with pytest.raises(Exception, match=f"area 7 .* {message}"):
        AreaIndex.build(areas(spark, {7: [[corners]]}), "area_id")


@pytest.mark.parametrize(("lat", "area"), [("10.2D", 1), ("double(NULL)", None)])
def test_skewed_cell_is_split_when_index_is_too_large_to_broadcast(spark, lat, area):
    index = AreaIndex.build(
        areas(spark, {1: SHAPES[1]}), "area_id", broadcast_limit_bytes=10_000
    )
    points = spark.range(0, 80_000, 1, 8).selectExpr(
        "0.2D AS lon", f"{lat} AS lat", "9 AS `no. of rooms`"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = index.first_holding(points, "lat", "lon", "area")
        actual = joined_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
        assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert actual.column_names == [*points.columns, "area", "task"]
    assert actual["area"].to_pylist() == [area] * 80_000
    assert np.bincount(actual["task"].to_numpy()).max() < 80_000 / 3


@pytest.mark.parametrize(
    "options",
    [
        {"tile_level": 0, "arcs_per_cell": 0.5},
        {"tile_level": 5, "broadcast_limit_bytes": 0},
    ],
)
def test_random_star_polygons_match_brute_force_across_grid_options(spark, options):
    rng = np.random.default_rng(5)
    shapes, points = {}, []
    for area_id, centre in enumerate(
        [(-100, 45), (-100.3, 45.2), (180, 62), (0, 0), (150, -70)]
    ):
        angles = np.linspace(0, math.tau, 60, endpoint=False)
        vertices = (
            centre
            + rng.uniform(0.1, 1, (60, 1)) * np.c_[np.cos(angles), np.sin(angles)]
        )
        nearby_points = centre + rng.uniform(-1, 1, (400, 2))
        # Cover the ray-casting edge case where a ray passes exactly through a vertex.
        nearby_points[:60, 0] = vertices[:, 0]
        for coordinates in (vertices, nearby_points):
            coordinates[:, 0] = (coordinates[:, 0] + 180) % 360 - 180
        shapes[area_id] = [[make_ring(*vertices)]]
        points += nearby_points.tolist()
    index = AreaIndex.build(areas(spark, shapes), "area_id", **options)
    is_inside = {
        area_id: sphere.contains_points(shape, sphere.to_unit_vectors(points))
        for area_id, shape in shapes.items()
    }
    assert find_containing_areas(spark, index, points) == [
        [area_id for area_id in shapes if is_inside[area_id][i]]
        for i in range(len(points))
    ]
    assert all(
        2 in area_ids
        for area_ids in find_containing_areas(spark, index, shapes[2][0][0])
    )
