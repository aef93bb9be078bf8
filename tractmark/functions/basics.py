"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Sql = str


def aliased_columns(**expressions: Sql) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(frame: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Add or replace columns. Chain with ``frame.transform(with_columns, name=...)``."""
    return frame.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def quoted(text: str) -> Sql:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def identifier(name: str) -> Sql:
    """Backtick-quote a column name so that it can contain any character."""
    return f"`{name.replace('`', '``')}`"


def is_one_of(value: Sql, allowed_values: Iterable[str]) -> Sql:
    return f"({value} IN ({', '.join(map(quoted, allowed_values))}))"


def array(items: Iterable[Sql]) -> Sql:
    return f"array({', '.join(items)})"


def struct(**fields: Sql) -> Sql:
    pairs = ", ".join(f"{quoted(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def decoded(code: Sql, mapping: Mapping[str, str]) -> Sql:
    """Look up ``code`` in ``mapping`` with a CASE expression; null for unmapped codes."""
    branches = " ".join(
        f"WHEN {quoted(key)} THEN {quoted(value)}" for key, value in mapping.items()
    )
    return f"CASE {code} {branches} END"


def percent(numerator: Sql, denominator: Sql) -> Sql:
    """Return ``numerator`` as an unrounded percentage of ``denominator``; null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def evaluate_once(expression: Sql) -> Sql:
    """Wrap ``expression`` in a single-row generator to prevent repeated evaluation.

    Catalyst inlines a projected expression into every filter that references it. It does not
    inline through a generator, so an expensive expression wrapped in one runs once per row.
    """
    return f"explode(array({expression}))"
