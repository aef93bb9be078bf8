"""Build the comparison table, which scores every candidate against ground truth, and its derived tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import array, aliased_columns, quoted, with_columns
from tractmark.functions.geometry import distance_m, point_or_null
from tractmark.functions.tiers import (
    ALL_RESULTS_RULES,
    NO_TIER,
    NOMINATIM_MATCH,
    STANDARD_RULES,
    TWO_GEOCODER_RULES,
    evaluation_tier,
    tier_label,
)
from tractmark.geocoders import ALL_GEOCODERS
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.fusion import centroid, small_group_spread_m
from tractmark.operators.joins import salt, with_group_aggregates
from tractmark.plans.candidates import get_salt_expr, with_tract
from tractmark.schemas import CANDIDATE_KEY, CONFIDENCE_SCHEMA, RESPONSE_KEY

# Maps location table columns to their names in the comparison table.
TRUTH_COLUMNS = {
    "location_source_value": "location_source_value",
    "latitude": "lat_input",
    "longitude": "long_input",
    "qc_fail": "input_qc_fail",
    "loc_class": "loc_class",
    "tract_geoid": "tract_geoid_true",
}
COLUMNS = [
    *CANDIDATE_KEY,
    *TRUTH_COLUMNS.values(),
    "lat_gc",
    "long_gc",
    *CONFIDENCE_SCHEMA.names,
    "tract_geoid",
    "failure",
    "gc_diff_m",
    "gc_tract_correct",
    "result_count",
]
POINT_COLUMNS = ["geometry", "geometry_true"]


def build_ground_truth(locations: DataFrame) -> DataFrame:
    """Return locations with a non-null latitude, including the state check, class and tract columns if present."""
    columns = {
        new: old for old, new in TRUTH_COLUMNS.items() if old in locations.columns
    }
    columns["location_source_value"] = "upper(location_source_value)"
    return locations.filter("latitude IS NOT NULL").select(
        "location_id", *aliased_columns(**columns)
    )


def extract_ground_truth(comparison: DataFrame, addresses: bool = False) -> DataFrame:
    """Return one ground truth row per location, including the address only if ``addresses`` is true."""
    # Every location has a row for every geocoder, so one geocoder's rows cover the full ground truth.
    truth = comparison.filter(f"geocoder = '{ALL_GEOCODERS[0]}'").select(
        "location_id", *TRUTH_COLUMNS.values()
    )
    return (truth if addresses else truth.drop("location_source_value")).distinct()


def extract_candidates(comparison: DataFrame) -> DataFrame:
    """Return the candidates in a comparison table, including ``tract_geoid`` if present."""
    candidate_cols = {
        *CANDIDATE_KEY,
        "lat_gc",
        "long_gc",
        *CONFIDENCE_SCHEMA.names,
        "tract_geoid",
    }
    return comparison.filter("result_id IS NOT NULL").select(
        *filter(candidate_cols.__contains__, comparison.columns)
    )


def build_comparison(
    truth: DataFrame,
    candidates: DataFrame,
    tracts: AreaIndex | None = None,
    geocoders: Sequence[str] = ALL_GEOCODERS,
    long_replies: bool = True,
    bucketed: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per location and candidate, with a placeholder row where a geocoder returned none.

    If ``tracts`` is given, candidates are enriched with ``tract_geoid``. Each side is shuffled once by
    location, unless both come from a table already ``bucketed`` by location. ``carried`` lists
    additional candidate columns to pass through.
    """
    enriched = with_tract(candidates, tracts) if tracts else candidates
    geocoder_expr = f"explode({array(map(quoted, geocoders))})"
    if long_replies:
        truth_per_geocoder = with_columns(truth, geocoder=geocoder_expr)
        return compute_accuracy_metrics(
            _join_salted(truth_per_geocoder, candidates, enriched), carried
        )
    if not bucketed:
        truth = truth.repartition("location_id")
        enriched = enriched.repartition("location_id")
    return compute_accuracy_metrics(
        _join_by_location(with_columns(truth, geocoder=geocoder_expr), enriched),
        carried,
    )


def _join_by_location(
    truth_per_geocoder: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Join while preserving partitioning by location, which later per-location and per-response steps reuse."""
    results = with_group_aggregates(
        candidates, RESPONSE_KEY, None, result_count="count(*)"
    )
    results = results.withColumnsRenamed(
        {"location_id": "_location_id", "geocoder": "_geocoder"}
    )
    # Using "=" would make geocoder a join key and reshuffle both sides.
    join_condition = F.expr(
        "location_id = _location_id AND array_contains(array(geocoder), _geocoder)"
    )
    return truth_per_geocoder.join(results, join_condition, "left")


def _join_salted(
    truth_per_geocoder: DataFrame, keys: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count each response's results, then replicate its ground truth row per salt value for a salted join."""
    salt_expr = salt(get_salt_expr(long_replies=True))
    responses = keys.groupBy(*RESPONSE_KEY).agg(
        *aliased_columns(result_count="count(*)", _salts=f"collect_set({salt_expr})")
    )
    return (
        truth_per_geocoder.join(responses, RESPONSE_KEY, "left")
        .transform(with_columns, _salt="explode_outer(_salts)")
        .join(
            with_columns(candidates, _salt=salt_expr), [*RESPONSE_KEY, "_salt"], "left"
        )
    )


def compute_accuracy_metrics(
    joined: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy metrics for candidates joined to ground truth and select the comparison columns."""
    metrics = {
        "failure": "lat_gc IS NULL",
        "gc_diff_m": distance_m("lat_input", "long_input", "lat_gc", "long_gc"),
        "result_count": "greatest(result_count, 1L)",
    }
    if {"tract_geoid", "tract_geoid_true"} <= set(joined.columns):
        metrics["gc_tract_correct"] = "tract_geoid = tract_geoid_true"
    available_cols = {*joined.columns, *metrics}
    return joined.selectExpr(
        *(f"{metrics.get(c, c)} AS {c}" for c in COLUMNS if c in available_cols),
        *carried,
    )


def with_point_geometries(comparison: DataFrame) -> DataFrame:
    """Add the geocoded point as ``geometry`` and the ground truth point as ``geometry_true``."""
    return with_columns(
        comparison,
        geometry=point_or_null("lat_gc", "long_gc"),
        geometry_true=point_or_null("lat_input", "long_input"),
    )


def compute_candidate_tiers(comparison: DataFrame) -> DataFrame:
    """Compute each row's tier, with one column per rule set."""
    tiers = aliased_columns(
        tier_main=evaluation_tier(),
        tier_a=STANDARD_RULES.tier(),
        tier_a2=TWO_GEOCODER_RULES.tier(),
        tier_b=ALL_RESULTS_RULES.tier(),
    )
    return comparison.select(*CANDIDATE_KEY, *tiers)


def best_available(comparison: DataFrame) -> DataFrame:
    """Return the single-result responses with the best ``tier`` for each location that passed QC.

    Ties occur only when no result has a tier. All tied rows are kept, with a null ``gc_tract_correct``.
    """
    # After the filter a location has at most one row per geocoder, so the window is small.
    return (
        comparison.filter("result_count = 1 AND NOT input_qc_fail")
        .transform(with_columns, tier=evaluation_tier())
        .transform(with_columns, _best="min(tier) OVER (PARTITION BY location_id)")
        .filter("tier = _best")
        .transform(
            with_columns,
            gc_tract_correct=f"if(tier = {NO_TIER}, NULL, gc_tract_correct)",
        )
        .transform(with_columns, tier_label=tier_label("tier"))
        .drop("_best")
    )


def centroid_table(selected: DataFrame, tracts: AreaIndex) -> DataFrame:
    """Compute the centroid of each location's single-result responses in tiers 1 to 4 and check its tract."""
    centroids = (
        selected.filter(f"tier <= {NOMINATIM_MATCH} AND result_count = 1")
        .groupBy("location_id", "tract_geoid_true")
        .agg(
            *aliased_columns(
                n_pts="count(*)",
                tiers="sort_array(collect_list(tier))",
                spread_m=small_group_spread_m("lat_gc", "long_gc"),
                geometry=centroid("lat_gc", "long_gc"),
            )
        )
        .transform(with_columns, lat="geometry.lat", lon="geometry.lon")
    )
    enriched = tracts.first_holding(centroids, "lat", "lon", "tract_geoid")
    return with_columns(enriched, gc_tract_correct="tract_geoid = tract_geoid_true")
