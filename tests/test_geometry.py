import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import sphere
from tests.builders import (
    areas,
    make_box,
    collect_as_dict,
    configured,
    frame,
    get_physical_plan,
    make_ring,
    collect_sorted_rows,
)
from tractmark.functions.basics import aliased_columns
from tractmark.functions.geometry import distance_m
from tractmark.operators import geometric_median
from tractmark.operators.edges import with_border_distance
from tractmark.operators.fusion import centroid, group_spreads, small_group_spread_m
from tractmark.operators.geometric_median import group_medians, small_group_medians

METRES_PER_DEGREE = 111_195.101
points = st.tuples(st.floats(-180, 180), st.floats(-90, 90))


def compute_distances(spark, pairs: list) -> list:
    pairs_df = frame(
        spark, [(*a, *b) for a, b in pairs], "x double, y double, u double, v double"
    )
    return [
        row[0] for row in pairs_df.selectExpr(distance_m("y", "x", "v", "u")).collect()
    ]


def make_grouped_points_df(spark, groups: dict):
    rows = [(name, *point) for name, members in groups.items() for point in members]
    return frame(spark, rows, "name string, lon double, lat double")


def make_point_clouds() -> dict[str, list]:
    rng = np.random.default_rng(3)
    angles = rng.uniform(0, 2 * np.pi, 600)
    return {
        "town": rng.normal((-100, 40), 0.01, (1500, 2)).tolist(),
        "circle": np.c_[np.cos(angles), np.sin(angles)].tolist(),
        "mostly one point": [(10.0, 10.0)] * 300
        + rng.normal(10.1, 0.1, (200, 2)).tolist(),
        "two towns and a stray": [(0.0, 0.0)]
        + rng.normal((179.9, 60), 0.001, (200, 2)).tolist()
        + rng.normal((-179.5, 60), 0.001, (199, 2)).tolist(),
        "one point": [(7.1, 8.3)] * 200,
    }


def test_known_distances(spark):
    cases = {
        ((0, 0), (1, 0)): METRES_PER_DEGREE,
        ((179.5, 0), (-179.5, 0)): METRES_PER_DEGREE,
        ((0, 60), (1, 60)): 55_597.021,
        ((0, 0), (180, 0)): 20_015_118.212,
        ((5, 5), (5, 5)): 0,
        ((0, 0), (None, 0)): None,
        ((0, 91), (0, 0)): None,
    }
    assert compute_distances(spark, list(cases)) == pytest.approx(
        list(cases.values()), abs=1e-3
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(points, points), min_size=20, max_size=40))
def test_distance_is_symmetric_and_matches_the_angle_between_vectors(spark, pairs):
    expected_distances = [
        sphere.pairwise_distances_m(
            sphere.to_unit_vectors([a]), sphere.to_unit_vectors([b])
        ).item()
        for a, b in pairs
    ]
    actual_distances = compute_distances(spark, pairs + [(b, a) for a, b in pairs])
    assert actual_distances == pytest.approx(expected_distances * 2, rel=1e-7, abs=1e-6)


def test_centroids(spark):
    groups = {
        "north": [(0, 60), (10, 60)],
        "antimeridian": [(179, 10), (-179, 10)],
        "equal": [(-99.123457, 36.7)] * 3,
        "opposite": [(0, 0), (180, 0)],
        "with a blank": [(3, 4), (None, None)],
    }
    centroids_df = (
        make_grouped_points_df(spark, groups)
        .groupBy("name")
        .agg(*aliased_columns(centre=centroid("lat", "lon")))
    )
    centroids = collect_as_dict(centroids_df, "name", "centre")
    assert centroids["north"] == pytest.approx((5, 60.094499))
    assert np.abs(centroids["antimeridian"]) == pytest.approx((180, 10.001493))
    assert (centroids["equal"], centroids["with a blank"]) == (
        (-99.123457, 36.7),
        (3, 4),
    )
    assert centroids["opposite"] is None


def test_both_spread_implementations_match_brute_force(spark):
    groups = make_point_clouds()
    groups["globe"] = (
        np.random.default_rng(1).uniform((-180, -90), (180, 90), (400, 2)).tolist()
    )
    expected_spreads = {
        name: sphere.pairwise_distances_m(*[sphere.to_unit_vectors(g)] * 2).max()
        for name, g in groups.items()
    }
    points_df = make_grouped_points_df(spark, groups)
    spreads_df = group_spreads(points_df, ["name"], "lat", "lon")
    small_group_spreads_df = points_df.groupBy("name").agg(
        *aliased_columns(spread_m=small_group_spread_m("lat", "lon"))
    )
    assert collect_as_dict(spreads_df, "name", "spread_m") == pytest.approx(
        expected_spreads, rel=1e-9
    )
    assert collect_as_dict(small_group_spreads_df, "name", "spread_m") == pytest.approx(
        expected_spreads, rel=1e-9
    )


def assert_medians(medians_df, groups: dict) -> None:
    rows = medians_df.collect()
    assert sorted(row.name for row in rows) == sorted(groups)
    for row in rows:
        members = sphere.to_unit_vectors(groups[row.name])
        total_distance = sphere.pairwise_distances_m(
            sphere.to_unit_vectors([(row.lon, row.lat)]), members
        ).sum()
        assert row.n_pts == len(members)
        assert row.total_m == pytest.approx(total_distance, rel=1e-7, abs=1e-6)
        assert (
            total_distance <= 1.001 * sphere.min_total_distance_m(members) + 1e-6
        ), row.name
        if row.name == "one point":
            assert (row.lon, row.lat, row.total_m) == (7.1, 8.3, 0)


def test_small_group_medians_are_within_tolerance_of_optimum(spark):
    rng = np.random.default_rng(8)
    groups = {"one point": [(7.1, 8.3)] * 3, "opposite": [(0, 0), (180, 0)]}
    for i in range(60):
        size = rng.integers(2, 9)
        offsets = rng.normal(size=(size, 2)) * 10.0 ** rng.uniform(-5, 0, (size, 1))
        members = ((offsets + (180, 50) + 180) % 360 - 180).tolist()
        outliers = rng.uniform((-180, -90), (180, 90), (i % 4 * i % 7, 2)).tolist()
        groups[str(i)] = members + members[: i % 3] + outliers
    assert_medians(
        small_group_medians(
            make_grouped_points_df(spark, groups), ["name"], "lat", "lon"
        ),
        groups,
    )


def test_large_group_medians_are_within_tolerance_of_optimum(spark):
    assert_medians(
        group_medians(
            make_grouped_points_df(spark, make_point_clouds()), ["name"], "lat", "lon"
        ),
        make_point_clouds(),
    )


def test_border_distance_handles_edges_vertices_and_holes(spark):
    area_df = areas(spark, {1: [[make_box(0, -1, 4, 1), make_box(2, -0.1, 2.5, 0.1)]]})
    coords = {1: (0.25, 0), 2: (1.9, 0), 3: (4, 1), 4: (5, 3)}
    rows = [(point_id, 1, *point) for point_id, point in coords.items()] + [
        (5, None, 0, 0)
    ]
    points_df = frame(spark, rows, "id int, area bigint, lon double, lat double")
    result_df = with_border_distance(
        points_df, "lat", "lon", "area", area_df.toDF("geoid", "geometry")
    )
    vertex_distance = sphere.pairwise_distances_m(
        sphere.to_unit_vectors([(5, 3)]), sphere.to_unit_vectors([(4, 1)])
    ).item()
    expected_distances = {
        1: 0.25 * METRES_PER_DEGREE,
        2: 0.1 * METRES_PER_DEGREE,
        3: 0,
        4: vertex_distance,
        5: None,
    }
    assert collect_as_dict(result_df, "id", "border_m") == pytest.approx(
        expected_distances, abs=1e-2
    )


def test_border_distance_avoids_higher_order_functions_and_preserves_duplicates(spark):
    tract_df = areas(spark, {1: [[make_box(0, -1, 4, 1)]]}).toDF("geoid", "geometry")
    rows = [(1, 1, 0.25, 0), (1, 1, 0.25, 0), (2, 7, 0.25, 0), (3, 1, None, None)]
    points_df = frame(spark, rows, "id int, area bigint, lon double, lat double")
    result_df = with_border_distance(points_df, "lat", "lon", "area", tract_df)
    assert "lambdafunction" not in get_physical_plan(result_df)
    interior_row = (1, pytest.approx(0.25 * METRES_PER_DEGREE, abs=1e-2))
    assert collect_sorted_rows(result_df, "id", "border_m") == [
        interior_row,
        interior_row,
        (2, None),
        (3, None),
    ]


def test_border_distance_matches_brute_force_for_complex_tract_with_skewed_points(
    spark,
):
    rng = np.random.default_rng(5)
    angles = np.linspace(0, 2 * np.pi, 600, endpoint=False)
    radii = 0.02 + 0.006 * np.sin(7 * angles) + rng.uniform(0, 0.002, 600)
    vertices = (radii * [np.cos(angles), np.sin(angles)]).T + (10, 60)
    coords = np.vstack(
        [rng.uniform(-0.03, 0.03, (1500, 2)), np.full((3000, 2), 0.01)]
    ) + (10, 60)
    rows = [(point_id, 1, *point) for point_id, point in enumerate(coords.tolist())]
    points_df = frame(spark, rows, "id int, area bigint, lon double, lat double")
    tract_df = areas(spark, {1: [[make_ring(*vertices)]]}).toDF("geoid", "geometry")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_join_conf):
        result_df = with_border_distance(points_df, "lat", "lon", "area", tract_df)
        result_pdf = (
            result_df.selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
            .sort_values("id")
        )
    assert (
        len(result_pdf) == len(coords)
        and result_pdf["task"].value_counts().max() < len(coords) / 3
    )

    vectors = sphere.to_unit_vectors(coords)
    starts = sphere.to_unit_vectors(vertices)
    normals = np.cross(starts, (ends := np.roll(starts, -1, axis=0)) - starts)
    normals /= np.linalg.norm(normals, axis=1, keepdims=True)
    projects_onto_edge = (vectors @ np.cross(normals, starts).T >= 0) & (
        vectors @ np.cross(normals, ends).T <= 0
    )
    edge_distances = np.where(
        projects_onto_edge,
        sphere.RADIUS_M * np.arcsin(abs(vectors @ normals.T)),
        sphere.pairwise_distances_m(vectors, starts),
    )
    assert result_pdf["border_m"].to_numpy() == pytest.approx(
        edge_distances.min(axis=1), abs=1e-4
    )


def test_median_meets_tolerance_when_fast_path_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(geometric_median, "_QUICK_STEPS", 0)
    groups = {
        "near": [(0, 0), (1, 0), (0.5, 0.9)],
        "far": [(0, 40), (120, 40), (-120, 40), (60, 50)],
    }
    assert_medians(
        small_group_medians(
            make_grouped_points_df(spark, groups), ["name"], "lat", "lon"
        ),
        groups,
    )


def test_lower_bound_accounts_for_points_closer_than_their_centroid(spark):
    # From the first centroid, the two points merged into the second are 170 degrees away, not 180.
    centroids = sphere.to_unit_vectors([(0, 0), (180, 0)])
    weights = np.array([3.0, 2.0])
    resultants = np.cos(np.radians([0, 10]))
    min_total_distance = np.radians(340)
    assert not geometric_median.is_lower_bound(
        1.001 * min_total_distance, centroids, weights, resultants
    )
    assert geometric_median.is_lower_bound(
        0.95 * min_total_distance, centroids, weights, resultants
    )
    groups = {
        "globe": np.random.default_rng(1)
        .uniform((-180, -90), (180, 90), (400, 2))
        .tolist()
    }
    assert_medians(
        group_medians(make_grouped_points_df(spark, groups), ["name"], "lat", "lon"),
        groups,
    )


def test_group_medians_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(geometric_median, "_MAX_PASSES", 1)
    with pytest.raises(geometric_median.ConvergenceError):
        group_medians(
            make_grouped_points_df(spark, {"lopsided": [(0, 0)] * 3 + [(5, 5)]}),
            ["name"],
            "lat",
            "lon",
        )
