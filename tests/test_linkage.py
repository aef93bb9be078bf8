import math

import pytest

from tests.builders import (
    areas,
    make_box,
    collect_as_dict,
    make_ring,
    collect_sorted_rows,
    write_inputs,
)
from tests.small_study import small_study_tables
from tests.sphere import RADIUS_M
from tractmark.functions.geometry import area_m2
from tractmark.jobs.diagnostics import linked_measure_bias


def test_spherical_polygon_area(spark):
    octant = make_ring((0, 0), (90, 0), (0, 90))
    square = make_box(10, 0, 10.001, 0.001)
    antimeridian_square = make_box(179.9995, 0, -179.9995, 0.001)
    polygon_with_hole = [
        make_box(10, 0, 10.003, 0.003),
        make_box(10.001, 0.001, 10.002, 0.002),
    ]
    geometries = {
        1: [[octant]],
        2: [[square[::-1]]],
        3: [[square], [antimeridian_square]],
        4: [polygon_with_hole],
    }
    unit_area = (RADIUS_M * math.radians(0.001)) ** 2
    expected = {
        1: math.pi / 2 * RADIUS_M**2,
        2: unit_area,
        3: 2 * unit_area,
        4: 8 * unit_area,
    }
    assert collect_as_dict(
        areas(spark, geometries), "area_id", area_m2("geometry")
    ) == pytest.approx(expected, rel=1e-8)


def test_linked_measure_bias_matches_manual_calculation(spark, tmp_path):
    # PostGIS places two addresses in the correct tract, one a tract to the east, and one in a tract with no measure.
    lon_pairs = {1: (10.1, 10.2), 2: (11.1, 11.2), 3: (10.9, 11.1), 4: (11.9, 12.5)}
    tables = small_study_tables(
        {
            location_id: ("WA", true_lon, [(geocoded_lon, 0)], [], [])
            for location_id, (true_lon, geocoded_lon) in lon_pairs.items()
        }
    )
    tracts = {f"530010000{west}": west for west in (10, 11, 12)}
    tables["census_areas"] = [
        area for area in tables["census_areas"] if area[1] != "tract_2010"
    ] + [
        (geoid, "tract_2010", "53", "WA", geoid, [[make_box(x, 0, x + 1, 1)]])
        for geoid, x in tracts.items()
    ]
    populations = [" 100 ", "10000", "1,000", "1", "1", "1"]
    tables["ruca_sheet"] = [
        {"row_no": row_no, "tract_fips": geoid, "population": population}
        for row_no, (geoid, population) in enumerate(zip([*tracts] * 2, populations))
    ]
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            linked_measure_bias(spark, write_inputs(tmp_path, tables))
        )
    }
    assert len(actual) == 6
    assert actual["PostGIS Only"] == pytest.approx((3, 1, 2 / 3, math.sqrt(4 / 3), 0.5))
    assert actual["Degauss Only"] == (0, 4, None, None, None)
