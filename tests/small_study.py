"""Twelve synthetic locations with hand-computed expected results.

Every area spans latitude 0 to 1 and every point has latitude 0.5, so only longitudes matter.
"""

from tests.builders import START_TIME, make_box, make_response

LAT = 0.5

# id: state, true longitude, PostGIS (lon, rating), DeGAUSS (lon, precision, score), Nominatim lons
CASES = {
    1: ("WA", 10.1, [(10.1001, 0)], [(10.1002, "range", 0.95)], [10.1003]),
    2: ("WA", 10.2, [(10.201, 5)], [(10.2001, "range", 0.9)], []),
    3: ("WA", 10.999, [(11.001, 20)], [(10.998, "street", 0.7)], []),
    4: ("WA", 11.2, [(11.3, 21)], [], [11.2005]),
    5: ("WA", 11.5, [], [(11.502, "street", 0.6)], [11.501, 10.3]),
    6: ("WA", 11.9, [(11.95, 105)], [(11.85, "zip", 0.3)], []),
    7: ("PR", 12.5, [], [(12.5002, "range", 0.8), (12.5006, "range", 0.8)], []),
    8: (
        "WA",
        10.3,
        [(10.3, 10)],
        [(10.301, "range", 0.85), (10.303, "range", 0.85)],
        [None, None],
    ),
    9: ("WA", 10.4, [], [], []),
    10: ("WA", 12.6, [(12.6001, 0)], [], []),
    11: ("WA", None, [], [], []),
    12: ("WA", 10.5, [(9.0, 0)], [(10.5001, "range", 1.0)], []),
}

# layer, geoid, state abbreviation, western and eastern longitude
AREAS = [
    ("state", "53", "WA", 10, 12),
    ("state", "72", "PR", 12, 13),
    ("state_cb", "53", "WA", 10, 12),
    ("state_cb", "72", "PR", 12, 13),
    ("state_cb", "78", "VI", 14, 15),
    ("county", "53001", "WA", 10, 12),
    ("tract_2020", "53001000100", "WA", 10, 11),
    ("tract_2020", "53001000200", "WA", 11, 12),
    ("tract_2020", "72001000100", "PR", 12, 13),
    ("tract_2010", "53001000001", "WA", 10, 10.6),
    ("tract_2010", "53001000002", "WA", 10.6, 11.4),
    ("tract_2010", "53001000003", "WA", 11.4, 11.8),
    ("tract_2010", "53001000004", "WA", 11.8, 12),
]
RUCA_CODES_BY_TRACT = {"53001000001": "1", "53001000002": "10", "53001000003": "99"}
DELIVERY_LINES = [
    "id,address,street,city,state,zip,code,lat,lon",
    '2,"2 Oak St, Elton, WA, 01234",2 Oak St,Elton,NA,01234,WA,0.5,11.2',
    '13,"13 Elm St, Elton, WA, 01234",13 Elm St,Elton,NA,01234,WA,0.5,10.1',
    "14,too,short",
]


def steps(metres: str) -> str:
    """Return SQL that converts metres to steps of 0.0001 degrees of longitude, the unit of the test errors."""
    return f"round({metres} / 11.119087, 1)"


def small_study_tables(cases: dict = CASES) -> dict[str, list]:
    tables = {
        name: [] for name in ("locations", "postgis_gc", "degauss_gc", "nominatim_gc")
    }
    for location_id, (state, lon, postgis, degauss, nominatim) in cases.items():
        address = (
            f"{location_id} Elm St, Elton, {state}, 01234",
            f"{location_id} Elm St",
            "Elton",
            None,
            "01234",
        )
        tables["locations"].append((location_id, *address, state, lon and LAT, lon))
        tables["postgis_gc"] += [
            (location_id, 1, LAT, x, rating) for x, rating in postgis
        ]
        tables["degauss_gc"] += [
            (location_id, result_id, LAT, x, score, precision)
            for result_id, (x, precision, score) in enumerate(degauss, start=1)
        ]
        tables["nominatim_gc"] += [
            (location_id, result_id, x and str(LAT), x and str(x))
            for result_id, x in enumerate(nominatim, 1)
        ]
    return tables | {
        "census_areas": [
            (
                geoid,
                layer,
                geoid[:2],
                state_abbr,
                f"Area {geoid}",
                [[make_box(west, 0, east, 1)]],
            )
            for layer, geoid, state_abbr, west, east in AREAS
        ],
        "tribal_areas": [
            (1, "West", [[make_box(11.15, 0, 11.25, 1)]]),
            (2, "East", [[make_box(11.18, 0, 11.28, 1)]]),
        ],
        "ruca_sheet": [
            {"row_no": row_no, "tract_fips": tract, "primary_code": code}
            for row_no, (tract, code) in enumerate(RUCA_CODES_BY_TRACT.items())
        ],
        "location_lines": [
            ("a.csv", n, START_TIME, line)
            for n, line in enumerate(DELIVERY_LINES, start=1)
        ],
        "geocoder_responses": [
            make_response(1, 9, "postgis", None, status=503),
            make_response(
                2, 9, "postgis", '[{"lat":0.5,"long":10.4,"rating":3}]', hours=1
            ),
            make_response(
                3, 9, "postgis", '[{"lat":0.5,"long":11.4,"rating":9}]', hours=2
            ),
            make_response(4, 7, "degauss", "[]"),
            make_response(5, 1, "nominatim", None, status=500),
        ],
    }
