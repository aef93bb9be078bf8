"""Jobs that run the streaming queries over all currently available input.

When rerun with the same output directory, each query resumes from its checkpoint. Tables keyed by
location are rewritten in range partitions of ``locations_per_part`` IDs, so that value must not change
after the first run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractmark.plans.study import Study
from tractmark.sources.inputs import InputFolder
from tractmark.sources.store import TableStore
from tractmark.streaming.arrivals import replay_as_stream
from tractmark.streaming.deliveries import DeliveredLocations
from tractmark.streaming.replies import (
    BestAvailable,
    DailyAccuracy,
    LatestCandidates,
    ServiceHealth,
)
from tractmark.streaming.sinks import LOCATIONS_PER_PARTITION, await_all


def stream_latest_candidates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    locations_per_part: int = LOCATIONS_PER_PARTITION,
) -> DataFrame:
    """Maintain each address's latest candidates in ``latest_candidates`` from the response stream."""
    inputs = InputFolder(spark, input_dir)
    store = TableStore(spark, output_dir)
    table = LatestCandidates(store, locations_per_part)
    await_all(table.follow(replay_as_stream(inputs, "geocoder_responses", store)))
    return table.read()


def stream_best_available(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    locations_per_part: int = LOCATIONS_PER_PARTITION,
) -> DataFrame:
    """Maintain each address's best geocode and tract in ``current_geocodes`` from the response stream."""
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    table = BestAvailable(store, locations_per_part)
    await_all(
        table.follow(
            replay_as_stream(study.inputs, "geocoder_responses", store),
            study.layers.tracts,
        )
    )
    return table.read()


def stream_daily_accuracy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each day's latest responses in ``daily_answers`` and evaluate them against ground truth."""
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    table = DailyAccuracy(store)
    await_all(
        table.follow(
            replay_as_stream(study.inputs, "geocoder_responses", store),
            study.layers.tracts,
        )
    )
    return table.read(study.trusted_truth(tracts=True))


def stream_service_health(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each service's hourly request volume, failures and latency in ``service_health``."""
    inputs = InputFolder(spark, input_dir)
    store = TableStore(spark, output_dir)
    table = ServiceHealth(store)
    await_all(table.follow(replay_as_stream(inputs, "geocoder_responses", store)))
    return table.read()


def stream_location_enrichment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    locations_per_part: int = LOCATIONS_PER_PARTITION,
) -> DataFrame:
    """Enrich each location in the delivery stream with its QC flag, class and tract.

    Maintains ``delivered_locations`` and ``delivery_quarantine``.
    """
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    study.layers.prepare("states", "tracts", "commuting", "tribal")
    enrich = partial(study.enrich, check=True, tracts=True, classes=True)
    table = DeliveredLocations(store, locations_per_part)
    await_all(
        *table.follow(replay_as_stream(study.inputs, "location_lines", store), enrich)
    )
    return table.read().select(
        "location_id",
        "exported_at",
        "latitude",
        "longitude",
        "tract_geoid",
        "loc_class",
        "qc_fail",
    )
