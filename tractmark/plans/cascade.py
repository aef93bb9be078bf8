"""Run the best-available strategy against the geocoders, skipping requests that cannot change the result."""

from pyspark.sql import DataFrame

from tractmark.functions.basics import aliased_columns, struct, with_columns
from tractmark.functions.tiers import (
    NO_TIER,
    NOMINATIM_MATCH,
    PERFECT_RATING,
    RANGE_MATCH,
    STANDARD_RULES,
)
from tractmark.geocoders import STATUS_OK
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.joins import union_by_name
from tractmark.plans.candidates import with_tract
from tractmark.plans.geocoding import GeocoderServices
from tractmark.schemas import RESPONSE_KEY
from tractmark.sources.responses import parse_candidates
from tractmark.sources.scratch import stage

# Geocoders in query order, each mapped to the best tier it can achieve.
BEST_TIERS = {
    "postgis": PERFECT_RATING,
    "degauss": RANGE_MATCH,
    "nominatim": NOMINATIM_MATCH,
}


def run_geocoder_cascade(
    locations: DataFrame, services: GeocoderServices, tracts: AreaIndex
) -> DataFrame:
    """Return each location's attempts per geocoder and its best result's ``tier``, geocoder, point and tract.

    Each geocoder is queried only for locations where it could improve on the current best result, so
    the selection is the same as when querying all three.
    """
    summaries: list[DataFrame] = []
    for geocoder, best_tier in BEST_TIERS.items():
        if summaries:
            resolved = union_by_name(summaries).filter(f"offer.tier < {best_tier}")
            locations = stage(locations.join(resolved, "location_id", "anti"))
        summaries.append(
            stage(_summarize_responses(services.ask(locations, [geocoder]), tracts))
        )
    attempts = {
        f"{name}_tries": f"max(if(geocoder = '{name}', tries, 0))"
        for name in BEST_TIERS
    }
    best_results = (
        union_by_name(summaries)
        .groupBy("location_id")
        .agg(*aliased_columns(**attempts, best="min(offer)"))
    )
    return best_results.select("location_id", *attempts, "best.*")


def _summarize_responses(replies: DataFrame, tracts: AreaIndex) -> DataFrame:
    """Return each response's attempt count, with ``offer`` set for a single result that has a tier and a tract."""
    responses = replies.select(
        *RESPONSE_KEY,
        "tries",
        *aliased_columns(body=f"if(status = {STATUS_OK}, body, NULL)"),
    )
    first_results = parse_candidates(responses, keep_empty=True).filter(
        "coalesce(result_id, 1) = 1"
    )
    enriched = with_tract(
        first_results.withColumnRenamed("n_candidates", "result_count"), tracts
    )
    result_struct = struct(
        tier="tier",
        geocoder="geocoder",
        lat="lat_gc",
        lon="long_gc",
        tract_geoid="tract_geoid",
    )
    eligible_result = aliased_columns(
        offer=f"if(tier < {NO_TIER} AND tract_geoid IS NOT NULL, {result_struct}, NULL)"
    )
    return with_columns(enriched, tier=STANDARD_RULES.tier()).select(
        *RESPONSE_KEY, "tries", *eligible_result
    )
