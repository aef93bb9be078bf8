import math
import struct

import numpy as np
import pytest

from tests import sphere
from tests.builders import (
    make_box,
    collect_as_dict,
    frame,
    make_ring,
    collect_sorted_rows,
)
from tests.expected import assert_same_rows
from tractmark.jobs import analytic_tables, ingest
from tractmark.sources.crs import NAD83, CrsError, with_crs
from tractmark.sources.footprints import (
    decode_footprints,
    summarize_shapes,
    with_centroid,
)
from tractmark.sources.wkb_tables import decode_points, encode_points


def point_wkb(lon: float, lat: float, order: str = "<") -> bytes:
    return struct.pack(f"{order}BI2d", order == "<", 1, lon, lat)


def polygon_wkb(rings: list, order: str = "<") -> bytes:
    packed_rings = (
        struct.pack(f"{order}I{2 * len(r)}d", len(r), *np.ravel(r)) for r in rings
    )
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + b"".join(
        packed_rings
    )


def multipolygon_wkb(polygons: list[bytes], order: str = "<") -> bytes:
    return struct.pack(f"{order}BII", order == "<", 6, len(polygons)) + b"".join(
        polygons
    )


def decoded(spark, blobs: list):
    return decode_footprints(
        frame(spark, enumerate(blobs), "footprint_id bigint, wkb binary")
    )


def planar_centroid(geometry: list) -> np.ndarray:
    """Return the planar area-weighted centroid in degrees, accurate to a millimetre for a building."""
    origin = np.array(geometry[0][0][0])
    area = 0
    moment = 0
    for polygon in geometry:
        for ring_index, ring in enumerate(polygon):
            offsets = (np.array(ring) - origin + 180) % 360 - 180
            cross = offsets[:-1, 0] * offsets[1:, 1] - offsets[1:, 0] * offsets[:-1, 1]
            cross *= np.sign(cross.sum()) * (-1 if ring_index else 1)
            area = area + cross.sum()
            moment = moment + cross @ (offsets[:-1] + offsets[1:]) / 3
    return origin + moment / area


def test_classifies_valid_missing_empty_and_invalid_wkb(spark):
    square = make_box(1, 2, 3, 4)
    hole = make_box(1.5, 2.5, 2, 3)
    null_stats = (None,) * 7
    # The invalid values are corrupted on purpose for this test.
    cases = [
        (point_wkb(1, 2, ">"), ("point", 0, 0, 1, 1, 2, 1, 2)),
        (polygon_wkb([square, hole], ">"), ("polygon", 1, 2, 10, 1, 2, 3, 4)),
        (
            multipolygon_wkb(
                [polygon_wkb([square], ">"), polygon_wkb([make_box(5, 6, 7, 8)])]
            ),
            ("multipolygon", 2, 2, 10, 1, 2, 7, 8),
        ),
        (None, ("missing", *null_stats)),
        (point_wkb(math.nan, math.nan), ("empty", *null_stats)),
        (polygon_wkb([]), ("empty", *null_stats)),
        (multipolygon_wkb([polygon_wkb([[]])]), ("empty", *null_stats)),
        (b"", ("invalid", *null_stats)),
        (point_wkb(1, math.nan), ("invalid", *null_stats)),
        (point_wkb(1, 91), ("invalid", *null_stats)),
        (point_wkb(1, 2) + b"\0", ("invalid", *null_stats)),
        (polygon_wkb([square])[:-1], ("invalid", *null_stats)),
        (multipolygon_wkb([point_wkb(1, 2)]), ("invalid", *null_stats)),
        (struct.pack("<BII", 1, 2, 0), ("invalid", *null_stats)),
        (struct.pack("<BIII", 1, 3, 2**32 - 1, 2**32 - 1), ("invalid", *null_stats)),
    ]
    summary = collect_sorted_rows(
        summarize_shapes(decoded(spark, [blob for blob, _ in cases]))
    )
    assert [row[1:] for row in summary] == [expected_row for _, expected_row in cases]


def test_centroids_are_area_weighted_and_exclude_holes(spark):
    shapes = [
        [
            [
                make_box(-100, 60, -99.9998, 60.0001)[::-1],
                make_box(-99.99999, 60.00001, -99.9999, 60.00009),
            ]
        ],
        [[make_box(5, 5, 5.0001, 5.0001)], [make_box(5.001, 5, 5.0013, 5.0001)[::-1]]],
        [[make_box(179.9999, 52, -179.9997, 52.0001)]],
    ]
    blobs = [
        multipolygon_wkb([polygon_wkb(rings) for rings in shape]) for shape in shapes
    ]
    blobs += [
        point_wkb(3.3, 4.4),
        polygon_wkb([make_ring((1, 1), (1, 1.0001), (1, 1.0002))]),
        None,
    ]
    centroids = collect_as_dict(
        with_centroid(decoded(spark, blobs)), "footprint_id", "centre"
    )
    expected_vectors = sphere.to_unit_vectors(
        [planar_centroid(shape) for shape in shapes]
    )
    assert (
        sphere.pairwise_distances_m(
            sphere.to_unit_vectors([centroids[i] for i in range(3)]), expected_vectors
        ).trace()
        < 0.003
    )
    assert (centroids[3], centroids[4], centroids[5]) == ((3.3, 4.4), None, None)


def test_computes_centroid_of_two_centimetre_square(spark):
    (row,) = with_centroid(
        decoded(spark, [polygon_wkb([make_box(5, 5, 5 + 2e-7, 5 + 2e-7)])])
    ).collect()
    assert tuple(row.centre) == pytest.approx((5 + 1e-7, 5 + 1e-7), abs=1e-10)


def test_imported_shapes_round_trip_to_source_wkb(
    spark, data_dir, expected, output_dir, store
):
    summary_df = ingest.import_footprint_wkb(spark, data_dir, output_dir)
    wkb_by_id = {
        row["footprint_id"]: row["wkb"]
        for row in expected.table("footprints").to_pylist()
    }
    shapes = store.read("footprint_shapes").collect()
    assert summary_df.count() == len(wkb_by_id) and len(shapes) > 0.95 * len(wkb_by_id)
    for footprint_id, shape, point, geometry in shapes:
        order = "<" if wkb_by_id[footprint_id][0] else ">"
        if shape == "point":
            assert point_wkb(*point, order) == wkb_by_id[footprint_id]
        else:
            for rings in geometry:
                assert any(
                    polygon_wkb(rings, polygon_order) in wkb_by_id[footprint_id]
                    for polygon_order in "<>"
                )


def test_every_footprint_becomes_a_location_or_is_rejected(
    spark, data_dir, expected, output_dir, store
):
    locations = ingest.build_reference_locations(spark, data_dir, output_dir).collect()
    ingest.import_footprint_wkb(spark, data_dir, output_dir)
    shapes = {row.footprint_id: row for row in store.read("footprint_shapes").collect()}
    footprints_pdf = expected.frame("footprints").merge(
        expected.frame("street_line_flags"), on="address_1"
    )
    valid_ids = set(footprints_pdf.query("flag == 'ok'")["footprint_id"]) & set(shapes)
    assert sorted(row.footprint_id for row in locations) == sorted(valid_ids)
    rejected = collect_as_dict(
        store.read("rejected_footprints"), "footprint_id", "reason"
    )
    assert set(rejected) == set(footprints_pdf["footprint_id"]) - valid_ids

    actual_vectors = sphere.to_unit_vectors(
        [(row.longitude, row.latitude) for row in locations]
    )
    valid_shapes = (shapes[row.footprint_id] for row in locations)
    expected_vectors = sphere.to_unit_vectors(
        [shape.point or planar_centroid(shape.geometry) for shape in valid_shapes]
    )
    assert (
        sphere.pairwise_distances_m(actual_vectors, expected_vectors).diagonal().max()
        < 0.01
    )
    geoids = np.array([row.county_geoid for row in locations])
    for county in expected.query(
        "FROM census_areas WHERE layer = 'county'"
    ).to_pylist():
        assert (
            sphere.contains_points(county["geometry"], actual_vectors)
            == (geoids == county["geoid"])
        ).all()


def test_crs_metadata_is_persisted_and_validated(spark, tmp_path):
    points_df = spark.sql("SELECT named_struct('lon', 0D, 'lat', 0D) AS spot")
    encode_points(points_df, ["spot"], NAD83).write.parquet(str(tmp_path / "points"))
    stored_df = spark.read.parquet(str(tmp_path / "points"))
    assert decode_points(stored_df, ["spot"]).first() == (point_wkb(0, 0), (0, 0))
    for invalid_df in (
        with_crs(stored_df, "spot", "EPSG:3857"),
        stored_df.withMetadata("spot", {}),
    ):
        with pytest.raises(CrsError):
            decode_points(invalid_df, ["spot"])


def test_wkb_export_preserves_exact_coordinates(spark, data_dir, expected):
    exported = analytic_tables.export_comparison_wkb(spark, data_dir).toArrow()
    expected.table("build_comparison")
    expected_table = expected.query(
        """SELECT location_id, geocoder, result_id, lat_gc, long_gc,
            if(abs(lat_input) <= 90 AND abs(long_input) <= 180, lat_input, NULL) AS lat_true,
            if(lat_true IS NULL, NULL, long_input) AS long_true
        FROM build_comparison"""
    )
    assert_same_rows(exported.select(expected_table.column_names), expected_table)
    for row in exported.to_pylist():
        for column, suffix in (("geometry_hex", "gc"), ("geometry_true_hex", "true")):
            lon = row[f"long_{suffix}"]
            lat = row[f"lat_{suffix}"]
            assert row[column] == (
                None if lat is None else point_wkb(lon, lat).hex().upper()
            )
