"""Combine geocoder results into one candidate table and run analyses that need no ground truth."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tractmark.functions.addresses import address_key
from tractmark.functions.basics import (
    Sql,
    array,
    is_one_of,
    aliased_columns,
    quoted,
    struct,
    with_columns,
)
from tractmark.functions.text import parse_decimal
from tractmark.geocoders import ALL_GEOCODERS, PRECISIONS, get_geocoder
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.fusion import centroid, group_spreads, small_group_spread_m
from tractmark.operators.joins import union_by_name
from tractmark.schemas import (
    CANDIDATE_KEY,
    CONFIDENCE_SCHEMA,
    DOUBLE,
    RESPONSE_KEY,
    STRING,
)
from tractmark.sources.responses import nullify_invalid_points
from tractmark.sources.scratch import stage

# Geocoders normally return only a few results. Results are numbered, so this filter can verify that
# for a whole table using Parquet statistics, without scanning rows.
IN_SMALL_RESPONSE = "(result_id >= 0 AND result_id <= 100)"

# False or null for DeGAUSS results that are ZIP code centroids or have unknown precision.
IS_NOT_ZIP_MATCH = "(geocoder != 'degauss' OR degauss_precision != 'zip')"


def normalize(results: Mapping[str, DataFrame], matched: bool = False) -> DataFrame:
    """Union result tables, keyed by geocoder name, into the common candidate schema.

    Candidates with invalid coordinates are kept, with both coordinates set to null. If ``matched`` is
    true, the matched address components reported by each geocoder are included.
    """
    return nullify_invalid_points(
        union_by_name(
            _select_common_columns(name, df, matched) for name, df in results.items()
        )
    )


def exclude_zip_matches(candidates: DataFrame) -> DataFrame:
    """Drop DeGAUSS ZIP-level and null-precision matches for exploration, without renumbering ``result_id``."""
    return candidates.filter(IS_NOT_ZIP_MATCH)


def with_tract(candidates: DataFrame, tracts: AreaIndex) -> DataFrame:
    """Add ``tract_geoid``. Points on a border get the smallest geoid, so no rows are duplicated."""
    return tracts.first_holding(candidates, "lat_gc", "long_gc", "tract_geoid")


def has_large_responses(candidates: DataFrame) -> bool:
    """Return whether any location might have too many candidates for a single task.

    Plans return the same rows for either value of ``long_replies``. With ``True`` they distribute
    each location across tasks to handle skew, which can be skipped if this check returns ``False``.
    """
    return candidates.filter(f"NOT {IN_SMALL_RESPONSE}").count() > 0


def get_salt_expr(long_replies: bool) -> Sql | None:
    """Return the expression ``with_group_aggregates`` uses to salt a location's candidates, or ``None``."""
    return "result_id div 1024" if long_replies else None


def small_response_spread_m(lat: Sql, lon: Sql) -> Sql:
    """Return a spread aggregate, exact except for groups covered by :func:`compute_large_response_spreads`."""
    return small_group_spread_m(f"if({IN_SMALL_RESPONSE}, {lat}, NULL)", lon)


def find_large_response_groups(points: DataFrame, keys: list[str]) -> DataFrame:
    """Return the distinct keys of groups with a ``result_id`` outside the small-response range.

    The keys are staged so that Spark can broadcast them based on their size, or split a skewed join.
    """
    return stage(points.filter(f"NOT {IN_SMALL_RESPONSE}").select(*keys).distinct())


def compute_large_response_spreads(points: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the exact spread, ``long_spread_m``, of each group from :func:`find_large_response_groups`."""
    large_group_points = points.join(
        find_large_response_groups(points, keys), keys, "semi"
    )
    spreads = group_spreads(large_group_points, keys, "lat_gc", "long_gc")
    return spreads.withColumnRenamed("spread_m", "long_spread_m")


def compute_response_spreads(
    candidates: DataFrame, long_replies: bool = True
) -> DataFrame:
    """Compute the point count, spread and centroid of each response with at least one point."""
    points = candidates.filter("lat_gc IS NOT NULL")
    response_stats = points.groupBy(*RESPONSE_KEY).agg(
        *aliased_columns(
            n_pts="count(*)",
            spread_m=small_response_spread_m("lat_gc", "long_gc"),
            centre=centroid("lat_gc", "long_gc"),
        )
    )
    if long_replies:
        response_stats = response_stats.join(
            compute_large_response_spreads(points, RESPONSE_KEY), RESPONSE_KEY, "left"
        )
        response_stats = with_columns(
            response_stats, spread_m="coalesce(long_spread_m, spread_m)"
        )
    return response_stats.select(
        *RESPONSE_KEY, "n_pts", "spread_m", "centre.lat", "centre.lon"
    )


def find_missing_candidates(locations: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (location, geocoder) pairs with no candidates. A candidate with null coordinates still counts."""
    flags = {name: f"bool_or(geocoder = '{name}')" for name in ALL_GEOCODERS}
    missing_geocoders = array(f"if({name}, NULL, '{name}')" for name in ALL_GEOCODERS)
    return (
        locations.select("location_id", "location_source_value")
        .join(
            candidates.groupBy("location_id").agg(*aliased_columns(**flags)),
            "location_id",
            "left",
        )
        .transform(with_columns, absent=f"array_compact({missing_geocoders})")
        .selectExpr(
            "location_id",
            "explode(absent) AS geocoder",
            "location_source_value",
            "size(absent) AS n_geocoders_missed",
        )
    )


def problems(candidates: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each response's failed data quality checks, with the number of affected results."""
    confidence = "struct(degauss_precision, degauss_score)"

    def count_violations(geocoder: str, condition: Sql) -> Sql:
        return f"count_if(geocoder = '{geocoder}' AND ({condition}) IS NOT TRUE)"

    counts = {
        "no_point": "count_if(lat_gc IS NULL)",
        "zero_point": "count_if(lat_gc = 0 AND long_gc = 0)",
        "bad_rating": count_violations("postgis", "postgis_rating BETWEEN 0 AND 100"),
        "bad_score": count_violations("degauss", "degauss_score BETWEEN 0 AND 1"),
        "bad_precision": count_violations(
            "degauss", is_one_of("degauss_precision", PRECISIONS)
        ),
        "mixed_confidence": f"if(min({confidence}) != max({confidence}), count(*), 0)",
    }
    check_results = array(
        struct(problem=quoted(name), n_rows=name)
        for name in [*counts, "unknown_location"]
    )
    return (
        candidates.groupBy(*RESPONSE_KEY)
        .agg(*aliased_columns(n_results="count(*)", **counts))
        .join(
            locations.selectExpr("location_id", "true AS is_known"),
            "location_id",
            "left",
        )
        .transform(with_columns, unknown_location="if(is_known, 0, n_results)")
        .selectExpr(*RESPONSE_KEY, f"inline({check_results})")
        .filter("n_rows > 0")
    )


def find_tract_border_candidates(candidates: DataFrame, tracts: AreaIndex) -> DataFrame:
    """Return candidates that fall in multiple tracts and would be duplicated by a plain spatial join."""
    border_candidates = tracts.all_holding(
        candidates, "lat_gc", "long_gc", "geoids"
    ).filter("size(geoids) > 1")
    summary_cols = aliased_columns(
        n_tracts="bigint(size(geoids))",
        first_geoid="array_min(geoids)",
        last_geoid="array_max(geoids)",
    )
    return border_candidates.select(*CANDIDATE_KEY, *summary_cols)


def find_hotspots(candidates: DataFrame, locations: DataFrame) -> DataFrame:
    """Find points that a geocoder returns for two or more distinct addresses.

    Aggregates in stages (location, address, then point) so that a hot key never overloads one task.
    """
    point_key = ["geocoder", "lat_gc", "long_gc"]
    addresses = locations.select(
        "location_id", *aliased_columns(address=address_key("location_source_value"))
    )
    return (
        candidates.filter("lat_gc IS NOT NULL")
        .groupBy(*point_key, "location_id")
        .agg(
            *aliased_columns(is_coarse="bool_or(degauss_precision IN ('zip', 'city'))")
        )
        .join(addresses, "location_id")
        .groupBy(*point_key, "address")
        .agg(*aliased_columns(n="count(*)", n_coarse="count_if(is_coarse)"))
        .groupBy(*point_key)
        .agg(
            *aliased_columns(
                n_locations="sum(n)",
                n_addresses="count(address)",
                n_coarse="sum(n_coarse)",
            )
        )
        .filter("n_addresses > 1")
    )


def _select_common_columns(name: str, df: DataFrame, matched: bool) -> DataFrame:
    geocoder = get_geocoder(name)

    def to_double(field: str) -> Sql:
        is_string = df.schema[field].dataType == STRING
        return (
            parse_decimal(f"`{field}`")
            if is_string
            else f"nanvl(double(`{field}`), NULL)"
        )

    columns = {
        "lat_gc": to_double("lat"),
        "long_gc": to_double(geocoder.longitude_field),
    }
    for column in CONFIDENCE_SCHEMA:
        field = geocoder.confidence_fields.get(column.name)
        if field is None:
            columns[column.name] = f"cast(NULL AS {column.dataType.simpleString()})"
        else:
            columns[column.name] = (
                to_double(field) if column.dataType == DOUBLE else f"`{field}`"
            )
    if matched:
        columns |= geocoder.matched_fields
    return df.select(
        *aliased_columns(
            location_id="location_id",
            geocoder=quoted(name),
            result_id="result_id",
            **columns,
        )
    )
