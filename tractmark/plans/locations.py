"""Coordinate validation, address validation and classification of the reference locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.addresses import address_flag, address_key
from tractmark.functions.basics import (
    array,
    evaluate_once,
    aliased_columns,
    percent,
    quoted,
    struct,
    with_columns,
)
from tractmark.functions.classes import (
    TRIBAL,
    location_class,
    ruca_description,
    ruca_urban,
    state_territory,
)
from tractmark.functions.text import blank_to_null
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.joins import broadcast_if_small, union_by_name
from tractmark.sources.footprints import with_centroid

# Minimum count and percentage of a town's rows that must be misplaced to flag a batch error.
BATCH_MIN_ROWS = 3
BATCH_MIN_PERCENT = 25

# Common coordinate entry errors, mapped to the (latitude, longitude) expressions that correct them.
_COORDINATE_FIXES = {
    "swapped": ("longitude", "latitude"),
    "longitude_sign": ("latitude", "-longitude"),
    "latitude_sign": ("-latitude", "longitude"),
}

_ZIP_CODE_PATTERN = r"^([0-9]{5})(-[0-9]{4})?\z"
# 2**14 registers give a relative standard error below 1%.
_HLL_LG_CONFIG_K = 14


def with_state_check(locations: DataFrame, states: AreaIndex) -> DataFrame:
    """Add ``state_spatial``, the state containing the point, and flag mismatches with the address.

    ``qc_fail`` is true for points outside every state, and otherwise null if the address has no state.
    """
    located = states.first_holding(locations, "latitude", "longitude", "_state")
    qc_columns = aliased_columns(
        state_spatial="_state.stusps",
        qc_fail="_state IS NULL OR _state.stusps != state_abbr",
    )
    return located.select(*locations.columns, *qc_columns)


def with_location_class(
    df: DataFrame,
    ruca_index: AreaIndex,
    tribal_index: AreaIndex,
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Add ``loc_class`` and its inputs, derived from ``state_abbr``, the RUCA code and tribal areas."""
    located = ruca_index.first_holding(df, lat, lon, "_tract")
    located = tribal_index.first_holding(located, lat, lon, "_tribal_area")
    class_columns = aliased_columns(
        state_territory=state_territory("state_abbr"),
        ruca="_tract.ruca",
        ruca_urban=ruca_urban("ruca"),
        ruca_desc=ruca_description("ruca"),
        tribal=f"if(_tribal_area IS NULL, 'nontribal', '{TRIBAL}')",
        loc_class=location_class("state_territory", "tribal", "ruca_urban"),
    )
    return located.select(*df.columns, *class_columns)


def match_locations_to_areas(
    locations: DataFrame, areas: DataFrame, index: AreaIndex
) -> DataFrame:
    """Return a row per location, layer and containing area; geoid is null if a layer has no match."""
    layers = areas.selectExpr("collect_set(layer)").scalar()
    return (
        index.all_holding(locations, "latitude", "longitude", "holders")
        .withColumn("layers", layers)
        .selectExpr("location_id", "holders", "explode(layers) AS layer")
        .transform(
            with_columns, geoids="filter(holders, holder -> holder.layer = layer).geoid"
        )
        .selectExpr(
            "location_id",
            "layer",
            "explode_outer(geoids) AS geoid",
            "size(geoids) n_matches",
        )
    )


def check_zip_county_consistency(
    locations: DataFrame, counties: AreaIndex, crosswalk: DataFrame
) -> DataFrame:
    """Check whether the county containing each point is in the crosswalk for the address's ZIP code."""
    # The set size is bounded by the number of counties, even if the crosswalk has duplicate rows.
    counties_by_zip = crosswalk.groupBy(*aliased_columns(zip5="zip")).agg(
        *aliased_columns(listed="collect_set(county_geoid)")
    )
    verdict = """CASE
        WHEN county_geoid IS NULL THEN 'no_county'
        WHEN n_zip_counties = 0 THEN 'no_zip'
        WHEN array_contains(listed, county_geoid) THEN 'agree'
        ELSE 'disagree'
    END"""
    output_columns = aliased_columns(
        county_geoid="county.geoid",
        county_name="county.name",
        zip5="zip5",
        n_zip_counties="bigint(coalesce(array_size(listed), 0))",
        verdict=verdict,
    )
    return (
        counties.first_holding(locations, "latitude", "longitude", "county")
        .transform(
            with_columns,
            zip5=f"nullif(regexp_extract(trim(zip), {quoted(_ZIP_CODE_PATTERN)}), '')",
        )
        .join(broadcast_if_small(counties_by_zip), "zip5", "left")
        .select("location_id", *output_columns)
    )


def address_flags(locations: DataFrame) -> DataFrame:
    """Flag whether each street address can be geocoded to a building, with the reason if not."""
    flags = aliased_columns(flag=address_flag("address_1"), successful="flag = 'ok'")
    return locations.select("location_id", *flags)


def sample(locations: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample rows by lowest seeded ID hash, which is uniform and independent of the file layout."""
    return locations.orderBy(
        F.xxhash64(F.lit(seed), "location_id"), "location_id"
    ).limit(size)


def estimate_distinct_addresses(locations: DataFrame) -> DataFrame:
    """Estimate distinct addresses per state with HyperLogLog, and overall by merging the sketches."""
    sketch = (
        f"hll_sketch_agg({address_key('location_source_value')}, {_HLL_LG_CONFIG_K})"
    )
    sketches = locations.groupBy("state_abbr").agg(
        *aliased_columns(n="count(*)", sketch=sketch)
    )
    per_state = aliased_columns(
        scope="'state'",
        state_abbr="state_abbr",
        n_locations="n",
        n_addresses="hll_sketch_estimate(sketch)",
    )
    overall = aliased_columns(
        scope="'all'",
        n_locations="coalesce(sum(n), 0)",
        n_addresses="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return union_by_name([sketches.select(*per_state), sketches.agg(*overall)])


def compute_qc_totals(qc_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_state_check` into one row of location counts by QC status."""
    counts = {
        name: f"count_if(latitude IS NOT NULL AND qc_fail IS {flag})"
        for name, flag in {
            "n_excluded": "TRUE",
            "n_included": "FALSE",
            "n_undecided": "NULL",
        }.items()
    }
    return qc_df.agg(
        *aliased_columns(
            n_read="count(*)", n_no_latitude="count_if(latitude IS NULL)", **counts
        )
    )


def find_misplaced_towns(qc_df: DataFrame) -> DataFrame:
    """Count each town's out-of-state points by the state they fall in, and flag batch errors."""
    is_batch = f"n_misplaced >= {BATCH_MIN_ROWS} AND 100 * n_misplaced >= {BATCH_MIN_PERCENT} * n_town"
    return (
        with_columns(qc_df, city_key=f"upper({blank_to_null('city')})")
        .filter(
            "latitude IS NOT NULL AND state_abbr IS NOT NULL AND city_key IS NOT NULL"
        )
        .groupBy("state_abbr", "city_key", "state_spatial")
        .agg(*aliased_columns(n_misplaced="count_if(qc_fail)", n_town="count(*)"))
        .transform(
            with_columns, n_town="sum(n_town) OVER (PARTITION BY state_abbr, city_key)"
        )
        .filter("state_spatial IS NOT NULL AND n_misplaced > 0")
        .transform(
            with_columns,
            pct_misplaced=percent("n_misplaced", "n_town"),
            is_batch=is_batch,
        )
    )


def suggest_coordinate_fixes(qc_df: DataFrame, states: AreaIndex) -> DataFrame:
    """For points that fail the state check, return each fix that moves them into the address's state."""
    fixes = array(
        struct(slip=quoted(name), repaired_lat=lat, repaired_lon=lon)
        for name, (lat, lon) in _COORDINATE_FIXES.items()
    )
    candidate_fixes = qc_df.filter("qc_fail").selectExpr(
        "location_id", "state_abbr", "latitude", "longitude", f"inline({fixes})"
    )
    located = states.first_holding(
        candidate_fixes, "repaired_lat", "repaired_lon", "state"
    )
    return located.filter("state.stusps = state_abbr").drop("state")


def build_tract_crosswalk(locations: DataFrame, ruca_index: AreaIndex) -> DataFrame:
    """Build a crosswalk from 2010 tracts to 2020 tracts (``tract_geoid``), weighted by location count."""
    pct_exprs = {
        f"pct_of_{year}": percent(
            "n_locations", f"sum(n_locations) OVER (PARTITION BY geoid_{year})"
        )
        for year in (2010, 2020)
    }
    return (
        ruca_index.first_holding(locations, "latitude", "longitude", "old")
        .filter("old IS NOT NULL AND tract_geoid IS NOT NULL")
        .groupBy(
            *aliased_columns(
                geoid_2010="old.geoid", geoid_2020="tract_geoid", ruca="old.ruca"
            )
        )
        .agg(*aliased_columns(n_locations="count(*)"))
        .transform(with_columns, **pct_exprs)
    )


def find_coverage_gaps(
    locations: DataFrame, areas: DataFrame, ruca: DataFrame
) -> DataFrame:
    """Find state and tract join keys that have no match in the table they are joined to."""

    def select_codes(layer: str, column: str) -> DataFrame:
        return areas.filter(f"layer = '{layer}'").select(column)

    states = select_codes("state", "state_fips")
    tracts_2010 = select_codes("tract_2010", "geoid")
    address_states = locations.select("state_abbr").dropna()
    gaps = {
        "state_without_2020_tracts": states.subtract(
            select_codes("tract_2020", "state_fips")
        ),
        "state_without_2010_tracts": states.subtract(
            select_codes("tract_2010", "state_fips")
        ),
        "tract_without_ruca": tracts_2010.subtract(ruca.select("geoid10")),
        "ruca_without_tract": ruca.select("geoid10").subtract(tracts_2010),
        "address_state_unknown": address_states.subtract(
            select_codes("state", "stusps")
        ),
    }
    return union_by_name(
        gap.toDF("code").selectExpr(f"'{name}' gap", "code")
        for name, gap in gaps.items()
    )


def convert_footprints_to_locations(
    footprints: DataFrame, counties: AreaIndex
) -> DataFrame:
    """Convert decoded footprints to locations, setting a rejection ``reason`` on unusable ones."""
    address_parts = ", ".join(
        map(blank_to_null, ["address_1", "city", "state_abbr", "zip"])
    )
    reason = """CASE
        WHEN shape IN ('missing', 'invalid', 'empty') THEN concat('shape_', shape)
        WHEN centre IS NULL THEN 'shape_without_area'
        WHEN flag != 'ok' THEN concat('address_', flag)
    END"""
    columns = aliased_columns(
        location_source_value=f"concat_ws(', ', {address_parts})",
        latitude="centre.lat",
        longitude="centre.lon",
        reason=reason,
    )
    flagged = with_columns(
        with_centroid(footprints), flag=evaluate_once(address_flag("address_1"))
    )
    locations = flagged.select("footprint_id", "layer", *columns)
    located = counties.first_holding(locations, "latitude", "longitude", "county")
    return located.selectExpr(*locations.columns, "county.geoid AS county_geoid")
