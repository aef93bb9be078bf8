"""DuckDB reference queries for validating job outputs on small inputs.

Each file contains one SELECT, which may reference the input tables and any other file in this package
by name. The SQL favors readability over performance and uses different geometry algorithms from the
library. Three macros are expanded when a file is loaded:

* ``distance_m(lat, lon, lat, lon)``: the great-circle distance between two points.
* ``areas_holding(points, 'layer')``: a point-in-polygon join that returns ``(lat, lon, layer, geoid)``
  for each area containing one of ``points``. The layer is a LIKE pattern.
* ``recomputed(file, given, ...)``: re-evaluates that file and its dependencies, except those listed
  in ``given``, against tables that the enclosing query has redefined.
"""

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}
_MACRO_PATTERN = re.compile(r"\b(distance_m|areas_holding|recomputed)\(([^()]*)\)")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statement(name: str) -> str:
    """Load a file's SELECT and expand its macros, leaving references to other files unresolved."""

    def expand_macro(match: re.Match) -> str:
        arguments = (argument.strip() for argument in match[2].split(","))
        render = (
            reference_sql
            if match[1] == "recomputed"
            else _SQL_FILES[match[1]].read_text().format
        )
        return f"(\n{render(*arguments)})"

    return _MACRO_PATTERN.sub(expand_macro, _SQL_FILES[name].read_text())


def resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        relation
        for relation in _RELATION_PATTERN.findall(load_statement(name))
        if relation in _SQL_FILES
    ]
    all_deps = (
        dep
        for relation in dict.fromkeys(direct_deps)
        for dep in [*resolve_dependencies(relation), relation]
    )
    return list(dict.fromkeys(all_deps))


def has_reference_sql(name: str) -> bool:
    return name in _SQL_FILES


def reference_sql(name: str, *given: str) -> str:
    """Build the reference query for job ``name``, with a CTE for each dependency not listed in ``given``."""
    cte_names = (
        cte_name
        for cte_name in [*resolve_dependencies(name), name]
        if cte_name not in given
    )
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{load_statement(cte_name)})"
        for cte_name in cte_names
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
