"""Distributed connected components using union-find."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.llm.batches import mix_bits
from tractmark.llm.tables import Workspace
from tractmark.operators.joins import skew_join

# Limit on the number of edges a task buffers before merging them.
MAX_LINKS_PER_TASK = 500_000


def find_components(
    edges: DataFrame, workspace: Workspace, task_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the ``(a, b)`` edge list to its component's ``root``, ignoring self-loops.

    Each task runs union-find on its own edges. A node seen by several tasks takes the root with the
    lowest pseudorandom rank, and edges between different roots move to the next level. Even a long
    chain therefore contracts by a steady fraction per level, until the remaining edges fit in one task.
    """
    levels = []
    while True:
        merge_edges = partial(_merge_links, task_links=task_links, seed=len(levels))
        edges = edges.filter("a != b").distinct()
        forest = workspace.stage(
            edges.mapInArrow(merge_edges, "node long, root long, rank long")
        )
        edges = forest.filter("node != root").selectExpr("node AS a", "root AS b")
        if edges.count() <= task_links:
            break
        parents = workspace.stage(
            forest.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        )
        levels.append(parents)
        edges = workspace.stage(_replace_with_roots(edges, "a", parents, spread_by="b"))
        edges = _replace_with_roots(edges, "b", parents, spread_by="a")
    roots = workspace.stage(
        edges.repartition(1).mapInArrow(merge_edges, forest.schema).drop("rank")
    )
    for parents in reversed(levels):
        roots = workspace.stage(
            _replace_with_roots(parents, "root", roots, spread_by="node")
        )
    return roots


def union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``(a, b)`` pair in place, pointing every element at its set's minimum."""
    while True:
        a, b = parents[a], parents[b]
        roots_differ = a != b
        if not roots_differ.any():
            return
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents[:] = grandparents


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str
) -> DataFrame:
    joined = skew_join(
        df,
        roots.selectExpr(f"node AS {column}", "root AS _root"),
        column,
        spread_by,
        "left",
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _merge_links(
    batches: Iterator[pa.RecordBatch], task_links: int, seed: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > task_links:
            yield _build_forest(pa.concat_batches(buffer), seed)
            buffer = []
    if buffer:
        yield _build_forest(pa.concat_batches(buffer), seed)


def _build_forest(edges: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks, inverse = np.unique(
        mix_bits((endpoints ^ seed).view(np.uint64)).view(np.int64), return_inverse=True
    )
    nodes = np.empty_like(ranks)
    parents = np.arange(len(ranks))
    nodes[inverse] = endpoints
    union_sets(parents, *inverse.reshape(2, -1))
    return pa.record_batch(
        {"node": nodes, "root": nodes[parents], "rank": ranks[parents]}
    )
