"""Helpers for writing and displaying small report tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.concurrency import run_concurrently
from tractmark.functions.basics import aliased_columns
from tractmark.sources.store import TableStore

PREVIEW_ROWS = 6

# Reports are sorted by their first two columns, except for these.
_SORT_COLUMNS = {
    "class_scorecard": ["loc_class", "geocoder"],
    "confidence_ranking": ["band_rank"],
    "state_class_counts": ["name"],
}


def preview(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` rows, ordered by ``keys``."""
    return rows.orderBy(*keys).limit(PREVIEW_ROWS)


def format_for_display(report: DataFrame) -> DataFrame:
    """Combine each ``n_x`` and its ``pct_x`` into one column, and round distances and percentages."""
    column_exprs = {}
    for name, dtype in report.dtypes:
        count_column = name.replace("pct_", "n_", 1)
        if name.startswith("pct_") and count_column in column_exprs:
            column_exprs[count_column] = (
                f"format_string('%d (%s%%)', {count_column}, bround({name}, 2))"
            )
        elif dtype == "double" and (name.startswith("pct") or name.endswith("_m")):
            column_exprs[name] = f"bround({name}, 2)"
        else:
            column_exprs[name] = name
    return report.select(*aliased_columns(**column_exprs))


def write_reports(
    store: TableStore, report_builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build, sort and write the reports concurrently, and return the stored tables by name."""

    def write_report(name: str) -> DataFrame:
        report = report_builders[name]()
        sort_columns = _SORT_COLUMNS.get(name, report.columns[:2])
        # Reports have one row per group or grid point, so they fit in a single sorted file.
        return store.write(
            name,
            report.repartition(1).sortWithinPartitions(
                *map(F.asc_nulls_last, sort_columns)
            ),
        )

    return run_concurrently(
        store.spark, {name: partial(write_report, name) for name in report_builders}
    )
