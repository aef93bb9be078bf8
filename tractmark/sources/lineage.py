"""Lineage tracking and change detection for stored tables.

A missing source does not invalidate a table, so inputs can be archived once the comparison is
stored. An existing source counts as changed only if its rows have changed. Unmodified files need
no scan; after a copy or a rewrite, a single scan checks the row digest.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from tractmark.concurrency import run_concurrently
from tractmark.functions.basics import Sql, identifier

# Maps each source name to the fingerprints (stamps and digests) that a table is up to date with.
Lineage = Mapping[str, list[str]]
# Maps each source name to its state: 'unchanged', 'changed', 'stale' or 'absent'.
SourceStates = Mapping[str, str]


@dataclass(frozen=True)
class Source:
    """The current version of a source table. ``stamp`` fingerprints its files and ``digest`` its rows."""

    name: str
    stamp: str
    digest: Callable[[], str]

    @classmethod
    def known_by(cls, name: str, fingerprint: str) -> "Source":
        """Create a source identified by a single location-independent fingerprint."""
        return cls(name, fingerprint, lambda: fingerprint)


def build_lineage(spark: SparkSession, sources: Sequence[Source]) -> Lineage:
    """Build the lineage of a table from its ``sources``. Sources that share a name are all accepted versions."""
    digests = run_concurrently(
        spark, {source.stamp: source.digest for source in sources}
    )
    lineage: dict[str, list[str]] = {}
    for source in sources:
        lineage.setdefault(source.name, []).extend(
            {source.stamp, digests[source.stamp]}
        )
    return lineage


def find_changed_sources(lineage: Lineage, sources: Iterable[Source]) -> list[str]:
    """Return the names of the sources that are missing from ``lineage`` or whose rows have changed."""

    def is_unchanged(source: Source) -> bool:
        fingerprints = lineage.get(source.name)
        return bool(fingerprints) and (
            source.stamp in fingerprints or source.digest() in fingerprints
        )

    return [source.name for source in sources if not is_unchanged(source)]


def is_stale(states: SourceStates) -> bool:
    return not {"changed", "stale"}.isdisjoint(states.values())


def propagate_staleness(
    states_by_table: Mapping[str, SourceStates],
) -> dict[str, SourceStates]:
    """Transitively mark each unchanged source as 'stale' if it is itself a stale table in ``states_by_table``."""
    updated_states = {table: dict(states) for table, states in states_by_table.items()}
    pending_tables = [
        table for table, states in updated_states.items() if is_stale(states)
    ]
    while pending_tables:
        source = pending_tables.pop()
        for table, states in updated_states.items():
            if table != source and states.get(source) == "unchanged":
                states[source] = "stale"
                pending_tables.append(table)
    return updated_states


def compute_row_digest(df: DataFrame) -> str:
    """Return the row count and the sum of row hashes, a checksum independent of row order and file layout."""
    hash_inputs = [
        expr
        for field in df.schema
        for expr in _hash_input_exprs(identifier(field.name), field.dataType)
    ]
    hash_sum = f"sum(CAST(xxhash64({', '.join(hash_inputs)}) AS DECIMAL(28)))"
    return "{}:{}".format(*df.selectExpr("count(*)", hash_sum).first())


def _hash_input_exprs(value: Sql, data_type: DataType) -> list[Sql]:
    """Return hash inputs with null flags and array sizes, since Spark's hash ignores nulls and array boundaries."""
    if isinstance(data_type, StructType):
        field_exprs = (
            _hash_input_exprs(f"{value}.{identifier(field.name)}", field.dataType)
            for field in data_type
        )
        return [f"isnull({value})", *(expr for exprs in field_exprs for expr in exprs)]
    return [
        f"isnull({value})",
        value,
        *([f"size({value})"] if isinstance(data_type, ArrayType) else []),
    ]
