"""Exact prefix filtering to prune pairs in large clusters of texts that are similar but below the threshold.

Pages generated from one template form such a cluster. Each text's shingles are sorted by frequency in
the cluster, rarest first. The overlap of two texts is bounded by the number of shingles either has from
their first common one onward, so a pair that reaches the threshold shares a shingle early in both
(Xiao, Wang, Lin and Yu, 2008). Template shingles sort last, and only pair up texts with little other content.

The leading shingles are a text's *prefix*. Each has a partner size limit, stored as ``room``: the size of
the largest text that could still reach the threshold if this were the first shingle the two share.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import Sql, aliased_columns, with_columns
from tractmark.llm.batches import lengths_to_offsets
from tractmark.llm.shingles import Shingles, as_ratio
from tractmark.llm.tables import Workspace, with_exclusive_cumsum
from tractmark.operators.joins import skew_join

Shingler = Callable[[pa.Array], Shingles]

_MEMBER_COLUMNS = ["group", "root", "member", "weight"]
_PREFIX_SCHEMA = "size long, anchor long, shingles array<long>, rooms array<long>"
_POSTING_SCHEMA = "home long, owner long, shingle long, entries array<struct<member: long, size: long, room: long>>"


def possible_tiles(
    crowds: DataFrame,
    block_weight: int,
    workspace: Workspace,
    shingler: Shingler,
    threshold: float,
) -> DataFrame:
    """Regroup oversized clusters into block pairs, each holding only the members that may match within it.

    ``crowds`` has ``group``, its number of ``blocks``, ``member``, ``text``, ``weight``, and the ``root``
    of each member's known connected component. Every pair that reaches the threshold and is not
    already connected shares at least one output ``group``.
    """
    prefixes = workspace.stage(
        _compute_prefixes(crowds, shingler, threshold, workspace)
    )
    home_blocks = _assign_home_blocks(prefixes, block_weight, workspace).groupBy("home")
    postings = workspace.stage(
        home_blocks.applyInArrow(_build_posting_lists, _POSTING_SCHEMA)
    )
    return skew_join(
        workspace.stage(_assign_block_pairs(postings, workspace)),
        crowds.drop("group"),
        "member",
        "group",
    )


def _compute_prefixes(
    crowds: DataFrame, shingler: Shingler, threshold: float, workspace: Workspace
) -> DataFrame:
    """Compute each member's prefix, excluding shingles unique to it. Members with an empty prefix are dropped."""
    block_key = aliased_columns(block="xxhash64(group, pmod(xxhash64(member), blocks))")
    blocks = crowds.select(
        *block_key, *(F.col(name).cast("long") for name in _MEMBER_COLUMNS), "text"
    ).groupBy("block")
    counts = blocks.applyInArrow(
        lambda rows: _count_block_shingles(rows, shingler),
        "block long, shingle long, n long",
    )
    counts = workspace.stage(counts)
    shared_shingles = (
        counts.groupBy("shingle").agg(*aliased_columns(n="sum(n)")).filter("n > 1")
    )
    frequencies = skew_join(
        counts.drop("n"), shared_shingles, "shingle", "block"
    ).groupBy("block")
    return blocks.cogroup(frequencies).applyInArrow(
        lambda rows, block_frequencies: _compute_block_prefixes(
            rows, block_frequencies, shingler, threshold
        ),
        ", ".join([*(f"{name} long" for name in _MEMBER_COLUMNS), _PREFIX_SCHEMA]),
    )


def _assign_home_blocks(
    prefixes: DataFrame, block_weight: int, workspace: Workspace
) -> DataFrame:
    """Partition clusters into blocks, co-locating members of a component and texts with the same ``anchor``.

    A component that exceeds ``block_weight`` gets dedicated blocks and is recorded as their ``owner``.
    """
    component_aggs = aliased_columns(
        owner=f"if(sum(weight) > {block_weight}, root, NULL)", anchor="min(anchor)"
    )
    members = skew_join(
        prefixes.drop("anchor"),
        prefixes.groupBy("root").agg(*component_aggs),
        "root",
        "member",
    )
    sort_columns = ["group", "owner", "anchor", "root", "member"]
    with_offsets = with_exclusive_cumsum(
        members, "before", F.col("weight"), sort_columns, workspace
    )
    return with_columns(
        with_offsets,
        home=f"xxhash64(group, isnull(owner), owner, before DIV {block_weight})",
    )


def _assign_block_pairs(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign each ``member`` to every block pair (``group``) in which it passes the size filter for some shingle.

    The smaller text of a matching pair is within its own size limit, so only blocks with such a text are on the index
    side of the join. The many blocks of a shingle's most common owner are already connected and are never paired.
    """
    postings = with_columns(
        postings, least="array_min(entries.size)", most="array_max(entries.room)"
    )
    shingle_aggs = aliased_columns(
        usual="mode(owner, true)", is_offered="bool_or(most >= least)"
    )
    candidates = skew_join(
        postings,
        postings.groupBy("shingle").agg(*shingle_aggs).filter("is_offered"),
        "shingle",
        "home",
    )
    side_columns = aliased_columns(
        is_usual="coalesce(owner = usual, false)",
        side="struct(home, owner, least, most, entries)",
    )
    candidates = workspace.stage(candidates.select("shingle", *side_columns))

    def with_join_key(rows: DataFrame, alias: str) -> DataFrame:
        return rows.selectExpr(
            "xxhash64(shingle, is_usual) AS meeting", f"side AS {alias}"
        )

    def filter_by_size(side: str, other_side: str) -> Sql:
        return f"filter({side}.entries, e -> e.room >= {other_side}.least AND e.size <= {other_side}.most).member"

    probe_side = with_columns(
        candidates, is_usual="explode(if(is_usual, array(false), array(false, true)))"
    )
    index_side = candidates.filter("side.most >= side.least")
    block_pairs = skew_join(
        with_join_key(probe_side, "guest"),
        with_join_key(index_side, "host"),
        "meeting",
        "guest.home",
    )
    members_expr = f"array_distinct(flatten(collect_set({filter_by_size('guest', 'host')} || {filter_by_size('host', 'guest')})))"
    return (
        block_pairs.filter("guest.most >= host.least AND host.most >= guest.least")
        .filter("coalesce(guest.owner != host.owner, true)")
        .groupBy(
            *aliased_columns(
                group="xxhash64(least(guest.home, host.home), greatest(guest.home, host.home))"
            )
        )
        .agg(*aliased_columns(members=members_expr))
        .selectExpr("group", "explode(members) AS member")
    )


def _hash_block_shingles(
    block: pa.Table, shingler: Shingler
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and a cluster-specific hash for each distinct shingle of each text."""
    rows, hashes = shingler(block["text"].combine_chunks()).distinct()
    return rows, hashes.view(np.int64) ^ block["group"].to_numpy()[rows]


def _count_block_shingles(block: pa.Table, shingler: Shingler) -> pa.Table:
    shingles, counts = np.unique(
        _hash_block_shingles(block, shingler)[1], return_counts=True
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(counts)),
            "shingle": shingles,
            "n": counts,
        }
    )


def _compute_block_prefixes(
    block: pa.Table, frequencies: pa.Table, shingler: Shingler, threshold: float
) -> pa.Table:
    if not len(frequencies):
        return pa.table({})
    rows, shingles = _hash_block_shingles(block, shingler)
    positions = pc.index_in(shingles, frequencies["shingle"].combine_chunks())
    counts = frequencies["n"].take(positions).fill_null(1).to_numpy()
    order = np.lexsort((shingles, counts, rows))
    shingles, counts = shingles[order], counts[order]

    numerator, denominator = as_ratio(threshold)
    sizes = np.bincount(rows, minlength=len(block))
    size_limits = (np.cumsum(sizes)[rows] - np.arange(len(rows))) * (
        denominator + numerator
    ) // numerator - sizes[rows]
    in_prefix = (counts > 1) & (size_limits * denominator >= sizes[rows] * numerator)
    # Anchor each text on a frequency-weighted MinHash of its index prefix, so near duplicates usually share an anchor.
    anchors = np.full(len(block), np.inf)
    in_index_prefix = in_prefix & (size_limits >= sizes[rows])
    np.minimum.at(
        anchors,
        rows[in_index_prefix],
        shingles[in_index_prefix].view(np.uint64) / counts[in_index_prefix],
    )

    lengths = np.bincount(rows[in_prefix], minlength=len(block))
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    list_columns = (
        pa.ListArray.from_arrays(offsets, values[in_prefix])
        for values in (shingles, size_limits)
    )
    columns = [
        *block.select(_MEMBER_COLUMNS).columns,
        sizes,
        anchors.view(np.int64),
        *list_columns,
    ]
    return pa.table(
        columns, [*_MEMBER_COLUMNS, "size", "anchor", "shingles", "rooms"]
    ).filter(lengths > 0)


def _build_posting_lists(home: pa.Table) -> pa.Table:
    shingles, size_limits = (
        pc.list_flatten(home[name]).to_numpy() for name in ("shingles", "rooms")
    )
    order = np.argsort(shingles, kind="stable")
    rows = np.repeat(
        np.arange(len(home)), pc.list_value_length(home["shingles"]).to_numpy()
    )[order]
    distinct_shingles, counts = np.unique(shingles, return_counts=True)
    fields = [
        *(home[name].to_numpy()[rows] for name in ("member", "size")),
        size_limits[order],
    ]
    entries = pa.StructArray.from_arrays(fields, ["member", "size", "room"])
    posting_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), entries
    )
    constant_columns = {
        name: pa.repeat(home[name][0], len(distinct_shingles))
        for name in ("home", "owner")
    }
    return pa.table(
        {**constant_columns, "shingle": distinct_shingles, "entries": posting_lists}
    )
