"""Schemas and key columns of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()


def build_schema(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Composite keys for a geocoder's response for one location, and for a candidate within that response.
RESPONSE_KEY = ["location_id", "geocoder"]
CANDIDATE_KEY = [*RESPONSE_KEY, "result_id"]

POINT_TYPE = build_schema(lon=DOUBLE, lat=DOUBLE)
# Multipolygon nesting: polygons, rings (exterior first, then holes), vertices.
GEOMETRY_TYPE = ArrayType(ArrayType(ArrayType(POINT_TYPE)))

LOCATIONS_SCHEMA = build_schema(
    location_id=LONG,
    location_source_value=STRING,
    address_1=STRING,
    city=STRING,
    state=STRING,
    zip=STRING,
    state_abbr=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

# Geocoder-reported confidence columns in the normalized candidate table.
CONFIDENCE_SCHEMA = build_schema(
    postgis_rating=INT, degauss_precision=STRING, degauss_score=DOUBLE
)

INPUT_SCHEMAS = {
    "locations": LOCATIONS_SCHEMA,
    "postgis_gc": build_schema(
        location_id=LONG, result_id=INT, lat=DOUBLE, long=DOUBLE, rating=INT
    ),
    "degauss_gc": build_schema(
        location_id=LONG,
        result_id=INT,
        lat=DOUBLE,
        lon=DOUBLE,
        score=DOUBLE,
        precision=STRING,
        street=STRING,
        zip=STRING,
    ),
    "nominatim_gc": build_schema(
        location_id=LONG,
        result_id=INT,
        lat=STRING,
        lon=STRING,
        place_type=STRING,
        importance=DOUBLE,
        display_name=STRING,
        address=build_schema(
            house_number=STRING, road=STRING, city=STRING, state=STRING, postcode=STRING
        ),
    ),
    "geocoder_responses": build_schema(
        response_id=LONG,
        location_id=LONG,
        geocoder=STRING,
        attempt=INT,
        sent_at=TIMESTAMP,
        logged_at=TIMESTAMP,
        status=INT,
        error_text=STRING,
        elapsed_ms=INT,
        body=STRING,
    ),
    "location_lines": build_schema(
        file_name=STRING, line_no=LONG, exported_at=TIMESTAMP, line=STRING
    ),
    "footprints": build_schema(
        footprint_id=LONG,
        layer=STRING,
        address_1=STRING,
        city=STRING,
        state_abbr=STRING,
        zip=STRING,
        wkb=BINARY,
    ),
    "layer_files": build_schema(file_path=STRING, file_bytes=BINARY),
    "census_areas": build_schema(
        geoid=STRING,
        layer=STRING,
        state_fips=STRING,
        stusps=STRING,
        name=STRING,
        geometry=GEOMETRY_TYPE,
    ),
    "tribal_areas": build_schema(area_id=LONG, name=STRING, geometry=GEOMETRY_TYPE),
    "ruca_sheet": build_schema(
        row_no=LONG,
        county_fips=STRING,
        state_abbr=STRING,
        county_name=STRING,
        tract_fips=STRING,
        primary_code=STRING,
        population=STRING,
    ),
    "zip_counties": build_schema(zip=STRING, county_geoid=STRING, address_share=DOUBLE),
}
