"""Connected components and bounded shortest paths for undirected graphs, given as edge lists ``(a, b)``."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.operators.joins import skew_join, with_group_aggregates
from tractmark.sources.scratch import ScratchSpace, stage

# Maximum number of edges that a single task merges in memory.
MAX_LINKS_PER_TASK = 250_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, task_limit: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and ``component_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled as the node
    with the smallest hash among itself and its neighbours. Each round removes a roughly constant
    fraction of the nodes, even from a long chain. Once at most ``task_limit`` edges remain, a single
    task merges them with union-find.
    """
    labels = nodes.selectExpr("node", "node AS name")
    with ScratchSpace(nodes.sparkSession) as scratch:
        edges = scratch.stage(_deduplicate_links(edges))
        iteration = 0
        while edges.count() > task_limit:
            iteration += 1
            neighbours = _symmetrize_links(edges).selectExpr(
                "a", "explode(array(a, b)) AS b"
            )
            min_hash_node = f"min_by(b, struct(xxhash64(b, {iteration}), b))"
            label_mapping = scratch.stage(
                neighbours.groupBy("a").agg(*aliased_columns(b=min_hash_node))
            )
            labels = scratch.stage(
                _relabel_nodes(labels, "name", label_mapping, spread_by="node")
            )
            partly_relabelled = scratch.stage(
                _relabel_nodes(edges, "a", label_mapping, spread_by="b")
            )
            edges = scratch.stage(
                _deduplicate_links(
                    _relabel_nodes(partly_relabelled, "b", label_mapping, spread_by="a")
                )
            )
        labels = stage(
            _relabel_nodes(
                labels, "name", edges.coalesce(1).mapInArrow(_union_find, edges.schema)
            )
        )
    return with_group_aggregates(
        labels, ["name"], "node", component="min(node)", component_size="count(*)"
    ).drop("name")


def path_lengths(pairs: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Return the shortest path length, ``steps``, for ``(source, target)`` pairs at most ``max_hops`` apart.

    Uses a bidirectional search to half the depth from each end, so only the small neighbourhoods
    of the requested nodes are materialised.
    """
    # Add self-loops so that a single join both retains and expands a neighbourhood.
    adjacency = _deduplicate_links(edges).selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, next)"
    )
    adjacency = stage(adjacency.distinct())
    reachable = pairs.selectExpr("explode(array(source, target)) AS origin").distinct()
    reachable = with_columns(reachable, node="origin", steps="0")
    for _ in range((max_hops + 1) // 2):
        expanded = reachable.join(adjacency, "node").groupBy(
            "origin", *aliased_columns(node="next")
        )
        reachable = expanded.agg(
            *aliased_columns(steps="min(steps + int(next != node))")
        )
    reachable = stage(reachable)
    forward = reachable.selectExpr("origin AS source", "node", "steps AS out")
    backward = reachable.filter(f"steps <= {max_hops // 2}").selectExpr(
        "origin AS target", "node", "steps"
    )
    return (
        pairs.join(backward, "target")
        .join(forward, ["source", "node"])
        .groupBy("source", "target")
        .agg(*aliased_columns(steps="min(out + steps)"))
    )


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return canonical_edges.distinct()


def _symmetrize_links(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _relabel_nodes(
    df: DataFrame, column: str, label_mapping: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Map ``column`` from ``a`` to ``b`` using ``label_mapping``, leaving unmatched values unchanged.

    The label of a giant component is a hot key, so the join is salted by ``spread_by``. Without
    ``spread_by``, ``label_mapping`` is broadcast and must be within the per-task limit.
    """
    lookup = label_mapping.selectExpr(f"a AS {column}", "b AS _new")
    if spread_by:
        joined = skew_join(df, lookup, column, spread_by, "left")
    else:
        joined = df.join(lookup.hint("broadcast"), column, "left")
    return with_columns(joined, **{column: f"coalesce(_new, {column})"}).select(
        *df.columns
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the edges and yield each node with the root of its component."""
    parents, schema = {}, None

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    if parents:
        yield pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema=schema
        )
