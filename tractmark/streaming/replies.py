"""Tables maintained incrementally from the geocoder response log.

Updates are idempotent and order-independent, such as keeping the response with the latest send time.
A late response is therefore always processed but never overwrites a newer one. The two per-location
tables keep one row of streaming state per response key or location. The two time-based tables are
stateless: they append the few columns they need to a date-partitioned log that is never rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractmark.functions.basics import array, aliased_columns, with_columns
from tractmark.functions.geometry import distance_m
from tractmark.geocoders import ALL_GEOCODERS, BUSY_STATUSES, STATUS_OK
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.joins import latest
from tractmark.plans.candidates import with_tract
from tractmark.plans.strategies import select_best_candidate
from tractmark.schemas import CANDIDATE_KEY, RESPONSE_KEY
from tractmark.sources.responses import (
    CANDIDATE_VALUE_COLUMNS,
    RESPONSE_ORDER,
    filter_successful_responses,
    get_latest_responses,
    parse_candidates,
)
from tractmark.sources.store import TableStore
from tractmark.streaming.sinks import (
    LOCATIONS_PER_PARTITION,
    Journal,
    LiveTable,
    partition_by_location,
    follow,
    utc_date,
)

_ATTEMPT_SCHEMA = "response_id long, geocoder string, attempt int, status int, elapsed_ms int, hour long, sent_date date"
_DAILY_RESPONSE_SCHEMA = """location_id long, geocoder string, sent_at timestamp, response_id long,
    lat_gc double, long_gc double, tract_geoid string, sent_date date"""
_HEALTH_AGGREGATES = {
    "n_tries": "count(*)",
    "n_ok": f"count_if(status = {STATUS_OK})",
    "n_busy": f"count_if(status IN {BUSY_STATUSES})",
    "n_no_reply": "count_if(status IS NULL)",
    "n_other": f"count_if(status NOT IN {(STATUS_OK, *BUSY_STATUSES)})",
    "n_retries": "count_if(attempt > 1)",
    "mean_elapsed_ms": "avg(elapsed_ms)",
    "max_elapsed_ms": "max(elapsed_ms)",
}


class LatestCandidates:
    """Maintains the candidates from each geocoder's latest response for each location."""

    def __init__(
        self, store: TableStore, locations_per_part: int = LOCATIONS_PER_PARTITION
    ):
        self.table = LiveTable(
            store, "latest_candidates", partition_by_location(locations_per_part)
        )

    def follow(
        self, responses_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame) -> None:
            # A response with no results yields a tombstone row, which deletes the previous candidates.
            parsed_df = parse_candidates(batch_df, keep_empty=True)
            changes_df = parsed_df.selectExpr(
                *CANDIDATE_KEY, "response_id", "sent_at", *CANDIDATE_VALUE_COLUMNS
            )
            self.table.upsert(changes_df, RESPONSE_KEY, withdrawn="result_id IS NULL")

        return follow(
            get_latest_responses(responses_df),
            self.table,
            write_batch,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class BestAvailable:
    """Maintains each location's best geocode, reselecting it on every successful response."""

    def __init__(
        self, store: TableStore, locations_per_part: int = LOCATIONS_PER_PARTITION
    ):
        self.table = LiveTable(
            store, "current_geocodes", partition_by_location(locations_per_part)
        )

    def follow(
        self,
        responses_df: DataFrame,
        tracts: AreaIndex,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        response_struct = f"struct({', '.join(RESPONSE_ORDER)}, geocoder, body)"
        latest_per_geocoder = array(
            f"max(if(geocoder = '{name}', {response_struct}, NULL))"
            for name in ALL_GEOCODERS
        )
        updates_df = (
            filter_successful_responses(responses_df)
            .groupBy("location_id")
            .agg(*aliased_columns(answers=latest_per_geocoder))
        )

        def write_batch(batch_df: DataFrame) -> None:
            latest_df = batch_df.selectExpr("location_id", "inline(answers)").filter(
                "geocoder IS NOT NULL"
            )
            best_df = select_best_candidate(
                with_tract(parse_candidates(latest_df, keep_empty=True), tracts)
            )
            self.table.upsert(best_df, ["location_id"])

        return follow(updates_df, self.table, write_batch, trigger_interval)

    def read(self) -> DataFrame:
        return self.table.read()


class DailyAccuracy:
    """Tracks each geocoder's daily accuracy, using its latest successful response per location and day."""

    KEYS = (*RESPONSE_KEY, "sent_date")

    def __init__(self, store: TableStore):
        self._newest = partial(latest, keys=self.KEYS, order=RESPONSE_ORDER)
        self.table = Journal(
            store, "daily_answers", _DAILY_RESPONSE_SCHEMA, "sent_date", self._newest
        )

    def follow(
        self,
        responses_df: DataFrame,
        tracts: AreaIndex,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame) -> None:
            parsed_df = parse_candidates(self._newest(batch_df), keep_empty=True)
            top_candidates_df = parsed_df.filter("coalesce(result_id, 1) = 1")
            points_df = top_candidates_df.select(
                *self.KEYS, *RESPONSE_ORDER, "lat_gc", "long_gc"
            )
            self.table.append(with_tract(points_df, tracts))

        successful_df = with_columns(
            filter_successful_responses(responses_df), sent_date=utc_date("sent_at")
        )
        return follow(
            successful_df.select(*self.KEYS, *RESPONSE_ORDER, "body"),
            self.table,
            write_batch,
            trigger_interval,
        )

    def read(self, ground_truth_df: DataFrame) -> DataFrame:
        """Compute accuracy for the locations in ``ground_truth_df``. Filters on ``sent_date`` are pushed down."""
        metrics = aliased_columns(
            n_locations="count(*)",
            n_matched="count(lat_gc)",
            n_correct="count_if(tract_geoid = tract_geoid_true)",
            mean_error_m=f"avg({distance_m('lat_input', 'long_input', 'lat_gc', 'long_gc')})",
        )
        return (
            self.table.read()
            .join(ground_truth_df, "location_id")
            .groupBy("geocoder", "sent_date")
            .agg(*metrics)
        )


class ServiceHealth:
    """Tracks each geocoder's hourly request volume, throttling, failures and latency."""

    def __init__(self, store: TableStore):
        self.tries = Journal(store, "service_tries", _ATTEMPT_SCHEMA, "sent_date")
        self.table = LiveTable(
            store, "service_health", f"unix_date({utc_date('hour_start')})"
        )

    def follow(
        self, responses_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame) -> None:
            self.tries.append(batch_df)
            dates, hours = batch_df.selectExpr(
                "collect_set(sent_date)", "collect_set(hour)"
            ).first()
            affected_df = self.tries.read().filter(
                F.col("sent_date").isin(dates) & F.col("hour").isin(hours)
            )
            by_hour = affected_df.groupBy(
                "geocoder",
                *aliased_columns(hour_start="timestamp_seconds(hour * 3600)"),
            )
            self.table.upsert(
                by_hour.agg(*aliased_columns(**_HEALTH_AGGREGATES)),
                ["geocoder", "hour_start"],
            )

        time_columns = aliased_columns(
            hour="bigint(floor(unix_seconds(sent_at) / 3600))",
            sent_date=utc_date("sent_at"),
        )
        attempts_df = responses_df.select(
            "response_id", "geocoder", "attempt", "status", "elapsed_ms", *time_columns
        )
        return follow(attempts_df, self.tries, write_batch, trigger_interval)

    def read(self) -> DataFrame:
        return self.table.read()
