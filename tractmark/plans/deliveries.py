"""Incrementally apply new and corrected locations to a stored study, reprocessing only those that changed."""

from pyspark.sql import DataFrame

from tractmark.functions.basics import array, aliased_columns, with_columns
from tractmark.geocoders import GEOCODERS
from tractmark.operators.joins import union_by_name
from tractmark.plans.candidates import has_large_responses
from tractmark.plans.comparison import (
    COLUMNS,
    build_ground_truth,
    best_available,
    build_comparison,
    with_point_geometries,
)
from tractmark.plans.geocoding import GeocoderServices
from tractmark.plans.stages import StageTables
from tractmark.plans.study import Study
from tractmark.plans.updates import upsert_locations
from tractmark.schemas import CANDIDATE_KEY, LOCATIONS_SCHEMA
from tractmark.sources.lineage import Source, compute_row_digest
from tractmark.sources.location_csv import get_valid_lines, parse_lines
from tractmark.sources.responses import (
    CANDIDATE_VALUE_COLUMNS,
    filter_successful_responses,
    parse_candidates,
)
from tractmark.sources.scratch import stage

REPLIES = "delivery_replies"
ACTIONS = "delivery_actions"

# All location fields used in geocoder requests.
_REQUEST_FIELDS_ARRAY = array(
    dict.fromkeys(
        value
        for geocoder in GEOCODERS.values()
        for value in geocoder.parameters.values()
    )
)


def apply_deliveries(stages: StageTables, services: GeocoderServices) -> DataFrame:
    """Update the stored locations, comparison and best geocodes from ``location_lines``.

    Returns the comparison with each location's ``action``: 'geocoded' if it is new or its request
    fields changed, 'rescored' after any other correction, and otherwise 'kept'.

    Each table is replaced atomically and records the deliveries applied to it, so a repeated or
    resumed run writes only stale tables. The list of locations affected by any delivery is written
    first and never shrinks, so reverted corrections are also fully rolled back.
    """
    study, store = stages.study, stages.store
    sources = study.inputs.sources("locations", "location_lines")
    merged = upsert_locations(
        study.locations,
        get_valid_lines(parse_lines(study.inputs.read("location_lines"))),
    )
    sources.append(
        Source.known_by(
            "locations", compute_row_digest(merged.select(*LOCATIONS_SCHEMA.names))
        )
    )
    comparison = stages.comparison()
    best_results = stages.best_available()
    if not store.has("locations"):
        store.write("locations", study.locations)

    previous_actions = store.read(ACTIONS) if store.has(ACTIONS) else merged.limit(0)
    actions = store.ensure(
        ACTIONS,
        sources,
        lambda: _determine_actions(study.locations, merged, previous_actions),
    )
    if not store.is_current("comparison", [*sources, *stages.inputs()]):
        affected = stage(merged.drop("change").join(actions, "location_id"))
        recomputed = stage(_recompute_comparison(study, affected, services))
        if "refreshed" in comparison.columns:
            recomputed = with_columns(recomputed, refreshed="false")
        comparison = stages.update_comparison(
            _replace_location_rows(comparison, actions, recomputed), sources
        )
        stages.write_best_available(
            _replace_location_rows(best_results, actions, best_available(recomputed))
        )
    store.ensure("locations", sources, lambda: merged.drop("change"))
    labelled = comparison.join(actions, "location_id", "left")
    return labelled.select(
        *COLUMNS, *aliased_columns(action="coalesce(action, 'kept')")
    )


def _determine_actions(
    original: DataFrame, merged: DataFrame, previous_actions: DataFrame
) -> DataFrame:
    """Return the ``action`` for each location that differs from ``original`` or is in ``previous_actions``."""
    changed = merged.filter("change != 'unchanged'").select(
        "location_id", *aliased_columns(new=_REQUEST_FIELDS_ARRAY)
    )
    compared = changed.join(
        original.select("location_id", *aliased_columns(old=_REQUEST_FIELDS_ARRAY)),
        "location_id",
        "left",
    )
    action = "CASE WHEN new IS NULL THEN 'kept' WHEN new <=> old THEN 'rescored' ELSE 'geocoded' END"
    affected = compared.join(
        previous_actions.select("location_id"), "location_id", "full"
    )
    return affected.select("location_id", *aliased_columns(action=action))


def _recompute_comparison(
    study: Study, affected: DataFrame, services: GeocoderServices
) -> DataFrame:
    """Rebuild comparison rows from responses for each current address, falling back to the initial run."""
    services.ask(affected.filter("action = 'geocoded'"), table=REPLIES, share=False)
    responses = stage(services.stored_replies(affected, REPLIES))
    complete_ids = (
        responses.groupBy("location_id").count().filter(f"count = {len(GEOCODERS)}")
    )
    candidate_dfs = [
        parse_candidates(
            filter_successful_responses(
                responses.join(complete_ids, "location_id", "semi")
            )
        )
    ]
    incomplete_ids = stage(
        affected.select("location_id").join(complete_ids, "location_id", "anti")
    )
    if not incomplete_ids.isEmpty():
        candidate_dfs.append(
            study.candidates.join(incomplete_ids, "location_id", "semi")
        )
    candidates = stage(
        union_by_name(
            df.select(*CANDIDATE_KEY, *CANDIDATE_VALUE_COLUMNS) for df in candidate_dfs
        )
    )
    truth = build_ground_truth(
        study.enrich(affected, check=True, tracts=True, classes=True)
    )
    is_skewed = has_large_responses(candidates)
    return with_point_geometries(
        build_comparison(truth, candidates, study.layers.tracts, long_replies=is_skewed)
    )


def _replace_location_rows(
    existing: DataFrame, locations: DataFrame, replacements: DataFrame
) -> DataFrame:
    return existing.join(locations, "location_id", "anti").unionByName(replacements)
