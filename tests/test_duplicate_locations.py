"""Tests for location deduplication. All addresses are synthetic."""

import duckdb
import numpy as np

from tests.builders import collect_as_dict, frame, collect_sorted_rows, write_inputs
from tests.sphere import RADIUS_M, pairwise_distances_m, to_unit_vectors
from tractmark.jobs.audits import group_duplicate_locations
from tractmark.plans.duplicates import find_duplicate_groups

DEGREES_PER_METRE = float(np.degrees(1 / RADIUS_M))


def make_location_rows(records: list[tuple]) -> list[dict]:
    columns = ("location_id", "address_1", "longitude", "latitude")
    return [
        dict(zip(columns, (location_id, *record)))
        for location_id, record in enumerate(records)
    ]


def test_grouping_handles_spelling_variants_transitive_matches_and_unmatchable_rows(
    spark, tmp_path, store, output_dir
):
    groups = [
        [
            ("1 Elm St.", 0.0, 0.0),
            ("  1  ELM st ", 49 * DEGREES_PER_METRE, 0.0),
            ("1 Elm Str", 98 * DEGREES_PER_METRE, 0.0),
        ],
        [("1 Elm St", 149 * DEGREES_PER_METRE, 0.0)],
        [("2 Elm St", 0.0, 0.0)],
        [("1 Oak St", 0.0, 0.0)],
        [
            ("7 Peña Río Rd", 180 - DEGREES_PER_METRE, 0.0),
            ("7 Pena Rio Rd", DEGREES_PER_METRE - 180, 0.0),
        ],
        [("8 Ñandú 🏠🏠 Way", 5.0, 5.0), ("8 Ñandú ab Way", 5.0, 5.0)],
        *(
            [record]
            for record in [
                ("PO Box 3", 1.0, 1.0),
                (None, 1.0, 1.0),
                ("4 Ash St", None, 1.0),
            ]
            * 2
        ),
    ]
    input_dir = write_inputs(
        tmp_path / "in", {"locations": make_location_rows(sum(groups, []))}
    )
    expected = []
    for group in groups:
        group_id = len(expected)
        expected += [
            (group_id + offset, group_id, len(group), offset == 0)
            for offset in range(len(group))
        ]
    assert (
        collect_sorted_rows(group_duplicate_locations(spark, input_dir, output_dir))
        == expected
    )
    assert collect_sorted_rows(store.read("distinct_locations"), "location_id") == [
        row[:1] for row in expected if row[3]
    ]


def test_dense_clusters_near_distance_threshold_match_brute_force(spark):
    rng = np.random.default_rng(7)
    addresses = ["5 MAIN ST", "5 MAIN STR", "5 MAINE STRE", "5 BAY AVE"]
    clusters = [
        (x, y, address_idx)
        for x in range(8)
        for y in range(4)
        for address_idx in rng.choice(4, 2)
    ]
    points = np.concatenate(
        [61 * np.array([x, y]) + rng.uniform(-6, 6, (25, 2)) for x, y, _ in clusters]
    )
    points, address_indices = 1 + points * DEGREES_PER_METRE, np.repeat(
        [address_idx for *_, address_idx in clusters], 25
    )
    records = [
        (addresses[address_idx], *point)
        for address_idx, point in zip(address_indices, points)
    ]
    locations = frame(spark, make_location_rows(records), "locations")
    actual = collect_as_dict(
        find_duplicate_groups(locations, nodes_per_slice=8), "location_id", "group_id"
    )

    levenshtein_exprs = ", ".join(
        f"levenshtein('{a}', '{b}')" for a in addresses for b in addresses
    )
    edit_distances = np.reshape(
        duckdb.sql(f"SELECT {levenshtein_exprs}").fetchall(), (len(addresses), -1)
    )
    adjacency = (
        pairwise_distances_m(to_unit_vectors(points), to_unit_vectors(points)) <= 50
    ) & (edit_distances[address_indices][:, address_indices] <= 2)
    group_ids = np.arange(len(points))
    previous_ids = None
    while not np.array_equal(group_ids, previous_ids):
        group_ids, previous_ids = (
            np.where(adjacency, group_ids, len(points)).min(axis=1),
            group_ids,
        )
    assert 4 < len(set(group_ids)) < 50
    assert actual == dict(enumerate(group_ids))
