"""Maintain the locations table from a stream of CSV deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tractmark.operators.joins import latest
from tractmark.sources.location_csv import (
    DELIVERY_ORDER,
    get_rejected_lines,
    get_valid_lines,
    parse_lines,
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

_REJECTED_LINE_SCHEMA = (
    "file_name string, line_no long, line string, reason string, exported_date date"
)


class DeliveredLocations:
    """Maintains the latest enriched record for each location and a quarantine table of rejected lines."""

    def __init__(
        self, store: TableStore, locations_per_part: int = LOCATIONS_PER_PARTITION
    ):
        self.table = LiveTable(
            store, "delivered_locations", partition_by_location(locations_per_part)
        )
        self.quarantine = Journal(
            store, "delivery_quarantine", _REJECTED_LINE_SCHEMA, "exported_date"
        )

    def follow(
        self,
        lines_df: DataFrame,
        enrich: Callable[[DataFrame], DataFrame],
        trigger_interval: str | None = None,
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start one streaming query per table. ``enrich`` receives only the locations in each micro-batch."""
        parsed_df = parse_lines(lines_df)
        latest_df = latest(get_valid_lines(parsed_df), ["location_id"], DELIVERY_ORDER)
        rejected_df = get_rejected_lines(
            parsed_df, f"{utc_date('exported_at')} AS exported_date"
        )
        return (
            follow(
                latest_df,
                self.table,
                lambda df: self.table.upsert(enrich(df), ["location_id"]),
                trigger_interval,
            ),
            follow(
                rejected_df, self.quarantine, self.quarantine.append, trigger_interval
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()
