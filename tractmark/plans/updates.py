"""Incremental updates that merge new deliveries and geocoding runs into existing tables."""

from pyspark.sql import DataFrame

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.functions.geometry import distance_m
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.joins import first_per_group, latest, union_by_name
from tractmark.operators.quantiles import MEDIAN, summarize
from tractmark.plans.candidates import with_tract
from tractmark.plans.comparison import (
    TRUTH_COLUMNS,
    compute_accuracy_metrics,
    with_point_geometries,
)
from tractmark.schemas import CANDIDATE_KEY, LOCATIONS_SCHEMA, RESPONSE_KEY
from tractmark.sources.location_csv import DELIVERY_ORDER
from tractmark.sources.responses import (
    CANDIDATE_VALUE_COLUMNS,
    RESPONSE_ORDER,
    filter_successful_responses,
    get_latest_responses,
    parse_candidates,
    with_candidate_count,
)
from tractmark.sources.scratch import stage

# Minimum shift, in metres, for a geocode that stays in its tract to be classified as moved.
MOVED_THRESHOLD_M = 100


def upsert_locations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the latest incoming row for each location and record the change type in ``change``.

    The changes are staged, so the result can be both written and reported without parsing twice.
    """
    values = f"struct({', '.join(LOCATIONS_SCHEMA.names[1:])})"
    changes = stage(
        latest(incoming, ["location_id"], DELIVERY_ORDER)
        .join(
            existing.select("location_id", *aliased_columns(old=values)),
            "location_id",
            "left",
        )
        .filter(f"old IS DISTINCT FROM {values}")
        .select(
            *LOCATIONS_SCHEMA.names,
            *aliased_columns(change="if(old IS NULL, 'inserted', 'updated')"),
        )
    )
    unchanged = existing.join(changes, "location_id", "anti")
    return with_columns(unchanged, change="'unchanged'").unionByName(changes)


def get_candidates_from_retries(
    unmatched: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return candidates from the first non-empty response for each unmatched location and geocoder."""
    successful_responses = filter_successful_responses(responses).select(
        *RESPONSE_KEY, *RESPONSE_ORDER, "body"
    )
    first_matches = first_per_group(
        with_candidate_count(successful_responses).filter("n_candidates > 0"),
        RESPONSE_KEY,
        RESPONSE_ORDER,
    )
    retry_matches = first_matches.select(*RESPONSE_KEY, "body").join(
        unmatched, RESPONSE_KEY, "semi"
    )
    return parse_candidates(retry_matches).select(
        *CANDIDATE_KEY, *CANDIDATE_VALUE_COLUMNS
    )


def refresh_comparison(
    existing: DataFrame, responses: DataFrame, tracts: AreaIndex
) -> DataFrame:
    """Replace the comparison rows that have a new response and flag them as ``refreshed``.

    Tracts and accuracy metrics are computed only for new candidates; ground truth comes from existing rows.
    """
    if "refreshed" not in existing.columns:
        existing = with_columns(existing, refreshed="false")
    ground_truth = existing.select(*RESPONSE_KEY, *TRUTH_COLUMNS.values()).distinct()
    latest_responses = stage(
        get_latest_responses(responses).select(*RESPONSE_KEY, "body")
    )
    candidates = with_tract(
        parse_candidates(
            latest_responses.join(ground_truth, RESPONSE_KEY), keep_empty=True
        ),
        tracts,
    )
    refreshed = with_point_geometries(
        compute_accuracy_metrics(
            candidates.withColumnRenamed("n_candidates", "result_count")
        )
    )
    unchanged = existing.join(latest_responses, RESPONSE_KEY, "anti")
    return unchanged.unionByName(with_columns(refreshed, refreshed="true"))


def compute_geocode_drift(
    locations: DataFrame, candidates: DataFrame, responses: DataFrame, tracts: AreaIndex
) -> DataFrame:
    """Summarize drift in each geocoder's first point per location between the stored and new runs."""
    new_candidates = parse_candidates(get_latest_responses(responses), keep_empty=True)
    runs = union_by_name(
        run.selectExpr(*CANDIDATE_KEY, "lat_gc", "long_gc", f"{is_new} AS is_new")
        for run, is_new in ((candidates, "false"), (new_candidates, "true"))
    )
    first_point = "min(struct(result_id, lat_gc, long_gc)) FILTER (WHERE lat_gc IS NOT NULL AND {})"
    agg_exprs = aliased_columns(
        was_asked="bool_or(is_new)",
        old=first_point.format("NOT is_new"),
        new=first_point.format("is_new"),
    )
    pairs = runs.groupBy(*RESPONSE_KEY).agg(*agg_exprs).filter("was_asked")
    pairs = pairs.join(locations.select("location_id"), "location_id")
    for run in ("old", "new"):
        pairs = tracts.first_holding(
            pairs, f"{run}.lat_gc", f"{run}.long_gc", f"{run}_tract"
        )
    change_type = f"""CASE
        WHEN old IS NULL THEN if(new IS NULL, 'neither', 'gained')
        WHEN new IS NULL THEN 'lost'
        WHEN old_tract IS DISTINCT FROM new_tract THEN 'tract_changed'
        ELSE if(shift_m >= {MOVED_THRESHOLD_M}, 'moved', 'stable')
    END"""
    shift_m = distance_m("old.lat_gc", "old.long_gc", "new.lat_gc", "new.long_gc")
    changes = pairs.select(
        "geocoder", *aliased_columns(shift_m=shift_m, change=change_type)
    )
    metrics = {"n_locations": "count(*)", "median_shift_m": MEDIAN}
    return summarize(changes, ["geocoder", "change"], "shift_m", metrics)
