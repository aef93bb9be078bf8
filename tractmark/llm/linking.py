"""Linking of matching members within groups of any size, without materializing all pairs."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.llm.tables import Workspace
from tractmark.llm.union_find import find_components, union_sets
from tractmark.operators.joins import BROADCAST_LIMIT_ROWS, skew_join

# Takes a batch and returns a function that maps two arrays of row indices to a mask of the matching pairs.
MatcherFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]
# Regroups skewed groups whose members have a ``root``, so that every matching pair across roots still shares a group.
Tiler = Callable[[DataFrame, int, Workspace], DataFrame]

_BATCH_BYTES = 2**21
# Replicating a skewed group this many times costs about as much as running a tiler.
_MAX_UNFILTERED_BLOCKS = 4


def find_spanning_links(
    members: DataFrame,
    weights: DataFrame,
    matcher: MatcherFactory,
    block_weight: int,
    workspace: Workspace,
    tiler: Tiler | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all matching pairs within groups.

    ``members`` has ``group``, a numeric ``member``, ``weight`` and the columns that the matcher reads.
    Edges connect ``node`` values, which members already known to be connected may share.
    ``weights`` has ``group`` and ``weight``, and its rows sum to each group's approximate weight.

    A group of up to two blocks is compared in a single task. A larger (skewed) group is hash-partitioned
    into blocks with two different salts, which connects a large cluster of near-duplicates in linear time.
    Only the members outside its largest component are then compared with all the others, one pair of blocks
    per task. If they fill more than a few blocks, the optional ``tiler`` prunes those comparisons.
    """
    totals = weights.groupBy("group").agg(
        *aliased_columns(blocks=f"ceil(sum(weight) / {block_weight})")
    )
    skewed_groups = workspace.stage(totals.filter("blocks > 2"))
    n_skewed = skewed_groups.count()
    if n_skewed == 0:
        return workspace.stage(_link_within_partitions(members, matcher))
    if n_skewed <= BROADCAST_LIMIT_ROWS:
        joined = members.join(F.broadcast(skewed_groups), "group", "left")
    else:
        joined = skew_join(members, skewed_groups, "group", "member", "left")
    unskewed_links = workspace.stage(
        _link_within_partitions(joined.filter("blocks IS NULL").drop("blocks"), matcher)
    )

    skewed_members = workspace.stage(joined.filter("blocks IS NOT NULL"))
    salted = with_columns(skewed_members, deal="explode(array(0, 1))")
    salted = with_columns(
        salted, group="xxhash64(group, deal, pmod(xxhash64(member, deal), blocks))"
    )
    components = find_components(
        _link_within_partitions(salted.select(*members.columns), matcher), workspace
    )
    tiles = _build_remaining_tiles(
        skewed_members, components, block_weight, workspace, tiler
    )
    remaining_links = workspace.stage(
        _link_within_partitions(tiles.select(*members.columns), matcher)
    )
    return unskewed_links.union(remaining_links).union(
        components.select("node", "root")
    )


def _build_remaining_tiles(
    skewed_members: DataFrame,
    components: DataFrame,
    block_weight: int,
    workspace: Workspace,
    tiler: Tiler | None,
) -> DataFrame:
    """Split skewed groups into tiles (block pairs) covering every pair not within the largest component."""
    with_roots = skew_join(skewed_members, components, "node", "member", "left")
    with_roots = workspace.stage(
        with_columns(
            with_roots, root="coalesce(root, node)", node="coalesce(root, node)"
        )
    )
    component_weights = with_roots.groupBy("group", "root").agg(
        *aliased_columns(weight="sum(weight)")
    )
    layout = component_weights.groupBy("group").agg(
        *aliased_columns(
            core="max_by(root, struct(weight, root))",
            n_core=f"ceil(max(weight) / {block_weight})",
            n_rest=f"ceil((sum(weight) - max(weight)) / {block_weight})",
        )
    )
    if (
        tiler is None
        or (fragmented := layout.filter(f"n_rest > {_MAX_UNFILTERED_BLOCKS}")).isEmpty()
    ):
        return _build_all_tiles(with_roots, layout)
    fragmented = workspace.stage(
        skew_join(with_roots, fragmented.select("group"), "group", "member")
    )
    tiles = _build_all_tiles(
        with_roots, layout.filter(f"n_rest <= {_MAX_UNFILTERED_BLOCKS}")
    )
    return tiles.unionByName(tiler(fragmented, block_weight, workspace))


def _build_all_tiles(with_roots: DataFrame, layout: DataFrame) -> DataFrame:
    block = "if(root = core, n_rest + pmod(xxhash64(member), n_core), pmod(xxhash64(member), n_rest))"
    return (
        skew_join(with_roots, layout.filter("n_rest > 0"), "group", "member")
        .transform(with_columns, block=block)
        .transform(
            with_columns,
            other="explode(sequence(0L, n_rest - 1 + if(root = core, 0, n_core)))",
        )
        .filter("block != other")
        .transform(
            with_columns,
            group="xxhash64(group, least(block, other), greatest(block, other))",
        )
        .select(*with_roots.columns)
    )


def _link_within_partitions(members: DataFrame, matcher: MatcherFactory) -> DataFrame:
    sorted_df = (
        members.drop("member", "weight")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return sorted_df.mapInArrow(
        partial(_link_sorted_batches, matcher=matcher), "a long, b long"
    )


def _link_sorted_batches(
    batches: Iterator[pa.RecordBatch], matcher: MatcherFactory
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_group(batches):
        groups = rows["group"].to_numpy()
        same_as_prev = np.concatenate([[False], groups[1:] == groups[:-1], [False]])
        non_singleton = same_as_prev[:-1] | same_as_prev[1:]
        if non_singleton.any():
            yield _link_groups(
                rows.filter(non_singleton), ~same_as_prev[:-1][non_singleton], matcher
            )


def _link_groups(
    rows: pa.RecordBatch, is_first: np.ndarray, matcher: MatcherFactory
) -> pa.RecordBatch:
    """Compare rows within each group at offsets 1, 2 and so on, skipping pairs that are already connected."""
    is_match = matcher(rows)
    nodes, node_idx = np.unique(rows["node"].to_numpy(), return_inverse=True)
    parents = np.arange(len(nodes))
    starts = np.flatnonzero(is_first)
    group_idx = np.cumsum(is_first) - 1
    ends = np.append(starts[1:], len(rows))[group_idx]
    active = np.arange(len(rows))
    roots = node_idx
    offset = 1
    while len(active := active[active + offset < ends[active]]):
        left = active[roots[active] != roots[active + offset]]
        left = left[is_match(left, left + offset)]
        if len(left):
            union_sets(parents, node_idx[left], node_idx[left + offset])
            roots = parents[node_idx]
            has_multiple_roots = np.minimum.reduceat(
                roots, starts
            ) != np.maximum.reduceat(roots, starts)
            active = active[has_multiple_roots[group_idx[active]]]
        offset += 1
    non_root = nodes != nodes[parents]
    return pa.record_batch({"a": nodes[non_root], "b": nodes[parents[non_root]]})


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by group into similarly sized batches, without splitting any group."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) < _BATCH_BYTES:
            continue
        rows = pa.concat_batches(buffer)
        groups = rows["group"].to_numpy()
        step = len(rows) * _BATCH_BYTES // rows.nbytes + 1
        start = 0
        for end in np.searchsorted(
            groups, np.append(groups[step:-step:step], groups[-1])
        ):
            if end > start:
                yield rows[start:end]
                start = end
        buffer = [rows[start:]]
    if buffer:
        yield pa.concat_batches(buffer)
