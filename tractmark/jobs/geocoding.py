"""Jobs that prepare and execute geocoding runs and parse the responses into candidates."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractmark.concurrency import run_concurrently
from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.geocoders import ALL_GEOCODERS, GEOCODERS
from tractmark.plans import candidates, geocoding, locations, updates
from tractmark.plans.address_parsing import address_components
from tractmark.plans.cascade import run_geocoder_cascade
from tractmark.plans.deliveries import apply_deliveries
from tractmark.plans.report_sets import write_evaluation
from tractmark.plans.stages import StageTables
from tractmark.plans.study import Study
from tractmark.schemas import CANDIDATE_KEY, RESPONSE_KEY
from tractmark.sources import responses
from tractmark.sources.scratch import stage
from tractmark.sources.store import TableStore


def parse_address_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each full address into house number, street, unit, city, state and ZIP code."""
    return address_components(Study(spark, input_dir).locations)


def sample_trial_locations(
    spark: SparkSession, input_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of addresses for a trial run."""
    return locations.sample(Study(spark, input_dir).locations, size, seed)


def approx_distinct_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses to geocode, per state and overall."""
    return locations.estimate_distinct_addresses(Study(spark, input_dir).locations)


def geocode_requests(
    spark: SparkSession,
    input_dir: str,
    geocoders: Sequence[str] = ALL_GEOCODERS,
    base_urls: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build all geocoder requests and identify the first location in each group of duplicates."""
    requests_df = geocoding.build_requests(
        Study(spark, input_dir).locations, geocoders, base_urls
    )
    return geocoding.mark_duplicate_requests(requests_df)


def geocode_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transport: geocoding.Transport | None = None,
    base_urls: Mapping[str, str] | None = None,
    pace: geocoding.ThrottleConfig | None = None,
) -> DataFrame:
    """Geocode every address with every geocoder and return the outcome of each request.

    With a ``transport``, requests are deduplicated before sending. Without one, responses are replayed
    from the request log. Writes ``replies``, one result table per geocoder and ``missed_locations``.
    A rerun with the same output directory sends only new and changed requests.
    """
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    return _geocode_all(
        study.locations,
        geocoding.GeocoderServices(study.inputs, store, transport, base_urls, pace),
    )


def geocode_cascade(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transport: geocoding.Transport | None = None,
    base_urls: Mapping[str, str] | None = None,
    pace: geocoding.ThrottleConfig | None = None,
) -> DataFrame:
    """Resolve each address to a tract, calling the next geocoder only if it could improve the result.

    Sends requests and resumes in the same way as :func:`geocode_locations`. Writes ``replies``,
    ``resolved_addresses`` and ``unresolved_addresses``.
    """
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    services = geocoding.GeocoderServices(
        study.inputs, store, transport, base_urls, pace
    )
    results_df = stage(
        run_geocoder_cascade(study.locations, services, study.layers.tracts)
    )
    store.write("resolved_addresses", results_df.filter("tier IS NOT NULL"))
    unresolved_df = study.locations.join(
        results_df.filter("tier IS NULL"), "location_id", "semi"
    )
    store.write(
        "unresolved_addresses",
        unresolved_df.select("location_id", "location_source_value"),
    )
    return results_df


def rerun_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transport: geocoding.Transport | None = None,
    base_urls: Mapping[str, str] | None = None,
    pace: geocoding.ThrottleConfig | None = None,
) -> DataFrame:
    """Re-geocode every address, then rebuild all stages and the evaluation from only those responses.

    Writes ``locations`` and the outputs of :func:`geocode_locations`, ``rebuild_analytic_tables`` and
    ``evaluation_report``. Returns the evaluation metrics with each geocoder's attempt, no-match and
    error counts. Inputs are validated before the first request, and a resumed run skips requests that
    already have a stored response.
    """
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    study.inputs.check("locations", "census_areas", "tribal_areas", "ruca_sheet")
    locations_df = store.ensure(
        "locations", study.inputs.sources("locations"), lambda: study.locations
    )
    outcomes_df = _geocode_all(
        locations_df,
        geocoding.GeocoderServices(study.inputs, store, transport, base_urls, pace),
    )

    table_names = ["locations", *(geocoder.table for geocoder in GEOCODERS.values())]
    stages = StageTables(
        Study(
            spark,
            input_dir,
            overrides={name: store.paths(name) for name in table_names},
        ),
        store,
    )
    stages.rebuild()
    metrics_df = write_evaluation(stages)
    request_aggs = aliased_columns(
        n_tries="sum(tries)",
        n_no_match="count_if(outcome = 'no_match')",
        n_errors="count_if(outcome = 'error')",
    )
    return (
        outcomes_df.groupBy("geocoder").agg(*request_aggs).join(metrics_df, "geocoder")
    )


def apply_location_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transport: geocoding.Transport | None = None,
    base_urls: Mapping[str, str] | None = None,
    pace: geocoding.ThrottleConfig | None = None,
) -> DataFrame:
    """Apply location deliveries to the stored tables, geocoding only new and changed addresses.

    Upserts their rows into ``locations``, ``comparison`` and ``best_available``, then writes the
    ``evaluation_report`` tables from those. Returns the comparison with the action taken per location.
    """
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    services = geocoding.GeocoderServices(
        study.inputs, store, transport, base_urls, pace
    )
    updated_df = apply_deliveries(StageTables(study, store), services)
    updated_study = Study(
        spark, input_dir, overrides={"locations": store.paths("locations")}
    )
    write_evaluation(StageTables(updated_study, store))
    return updated_df


def retry_missed_geocodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transport: geocoding.Transport | None = None,
    base_urls: Mapping[str, str] | None = None,
    pace: geocoding.ThrottleConfig = geocoding.DEFAULT_THROTTLE,
) -> DataFrame:
    """Retry the addresses that a geocoder failed to match and append any new candidates.

    Retries are sent through ``transport`` if provided, and otherwise read from the request log. Writes
    ``candidates``, with each row's ``origin``, and ``remaining_failures``.
    """
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    result_sources = study.inputs.sources(
        *(geocoder.table for geocoder in GEOCODERS.values())
    )
    existing_df = store.ensure(
        "candidates",
        result_sources,
        lambda: with_columns(study.candidates, origin="'stored'"),
    )
    unmatched_df = candidates.find_missing_candidates(
        study.locations, existing_df
    ).select(*RESPONSE_KEY)
    if transport is None:
        recovered_df = updates.get_candidates_from_retries(
            unmatched_df, study.inputs.read("geocoder_responses")
        )
    else:
        requests_df = geocoding.build_requests(study.locations, base_urls=base_urls)
        table_name = f"retry_replies_{store.next_version('remaining_failures')}"
        responses_df = geocoding.collect_shared_replies(
            requests_df.join(unmatched_df, RESPONSE_KEY, "semi"),
            transport,
            store,
            table_name,
            pace,
        )
        recovered_df = responses.parse_candidates(
            responses.filter_successful_responses(responses_df)
        )
    recovered_df = recovered_df.selectExpr(
        *CANDIDATE_KEY, *responses.CANDIDATE_VALUE_COLUMNS, "'retry' AS origin"
    )
    store.append("candidates", recovered_df)
    merged_df = store.read("candidates")
    store.write(
        "remaining_failures",
        candidates.find_missing_candidates(study.locations, merged_df),
    )
    return merged_df


def parse_geocoder_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the successful responses in the request log into numbered, typed candidates."""
    log_df = Study(spark, input_dir).inputs.read("geocoder_responses")
    parsed_df = responses.parse_candidates(
        responses.filter_successful_responses(log_df)
    )
    columns = [
        "response_id",
        "result_id",
        *RESPONSE_KEY,
        *responses.CANDIDATE_VALUE_COLUMNS,
        "postcode",
    ]
    # Deduplicate after parsing to avoid shuffling the response bodies.
    return parsed_df.selectExpr(*columns).distinct()


def normalize_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the geocoders' stored results into one table with a common schema."""
    return Study(spark, input_dir).candidates


def missed_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the (address, geocoder) pairs that have no candidates."""
    study = Study(spark, input_dir)
    return candidates.find_missing_candidates(study.locations, study.candidates)


def regeocode_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the geocodes that were gained, lost, moved or unchanged between the stored and new runs."""
    study = Study(spark, input_dir)
    log_df = study.inputs.read("geocoder_responses")
    return updates.compute_geocode_drift(
        study.locations, study.candidates, log_df, study.layers.tracts
    )


def _geocode_all(
    addresses: DataFrame, services: geocoding.GeocoderServices
) -> DataFrame:
    responses_df = services.ask(addresses)
    store = services.store
    successful_df = responses.filter_successful_responses(responses_df)
    write_tasks = {
        name: partial(
            store.write,
            geocoder.table,
            responses.parse_result_table(successful_df, geocoder),
        )
        for name, geocoder in GEOCODERS.items()
    }
    candidates_df = candidates.normalize(run_concurrently(store.spark, write_tasks))
    store.write(
        "missed_locations",
        candidates.find_missing_candidates(addresses, candidates_df),
        ["geocoder"],
    )
    return geocoding.classify_responses(responses_df)
