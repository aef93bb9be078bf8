"""Built-in jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also take ``output_dir``. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tractmark.jobs import (
    analytic_tables,
    audits,
    diagnostics,
    evaluation,
    exploration,
    geocoding,
    ingest,
    learning,
    strategies,
    streams,
)

JOB_MODULES = (
    ingest,
    geocoding,
    audits,
    analytic_tables,
    evaluation,
    exploration,
    strategies,
    diagnostics,
    learning,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in ``JOB_MODULES`` order."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
