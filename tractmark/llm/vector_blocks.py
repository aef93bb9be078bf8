"""Pivot-based index that groups nearby vectors into blocks so an exact search can prune most of them.

Each vector is assigned to the nearest of a bounded number of pivots, then bucketed by distance into
one of a few *shells*. A shell's radius bounds the inner products of its members with any query. Shells
are ordered with neighbours adjacent and outliers last, then split into equal-sized blocks.

A search probes each query's *home* block first and uses those results to prune the other blocks.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.llm.batches import lengths_to_offsets
from tractmark.llm.tables import Workspace
from tractmark.llm.vectors import (
    ROUNDING_TOLERANCE,
    VECTORS_PER_SLICE,
    map_vector_batches,
)
from tractmark.operators.joins import broadcast_if_small

_SAMPLES_PER_PIVOT = 8
_CENTRING_STEPS = 2
# Shell boundaries, in multiples of the median distance to the nearest pivot.
_SHELL_BOUNDARIES = np.array([1.4, 2.0, 4.0])
_RANGE_TYPE = "struct<first: long, last: long>"


class Shells(NamedTuple):
    """Per-shell metadata: pivot, radius, maximum squared norm, and first and last block."""

    pivots: np.ndarray
    radii: np.ndarray
    squares: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def only(self, indices: np.ndarray) -> "Shells":
        return Shells(*(field[indices] for field in self))

    def score_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds per query and shell, for scores clamped to 64 bits."""
        query_sq_norms = _squares(queries)[:, None]
        pivot_sq_norms = _squares(self.pivots)
        products = queries @ self.pivots.T
        max_deviation = np.sqrt(query_sq_norms) * self.radii
        tolerance = ROUNDING_TOLERANCE * (
            query_sq_norms + pivot_sq_norms + self.squares
        )
        min_dist = (
            np.sqrt(
                (query_sq_norms + pivot_sq_norms - 2 * products - tolerance).clip(0)
            )
            - self.radii
        )
        upper = np.minimum(
            products + max_deviation,
            (query_sq_norms + self.squares - np.square(min_dist.clip(0))) / 2,
        )
        return (products - max_deviation - tolerance).clip(max=2.0**63), (
            upper + tolerance
        ).clip(-(2.0**63))

    def likeliest(self, queries: np.ndarray) -> pa.Array:
        """For each query, return the block range of the shell whose pivot scores highest."""
        best_shells = (queries @ self.pivots.T).argmax(axis=1)
        return _to_range_structs(self.firsts[best_shells], self.lasts[best_shells])

    def reaching(
        self, queries: np.ndarray, min_scores: np.ndarray, max_scores: np.ndarray
    ) -> pa.Array:
        """For each query, return disjoint ranges of all blocks that may contain a score in its interval."""
        lower, upper = self.score_bounds(queries)
        query_idx, shell_idx = np.nonzero(
            (upper >= min_scores[:, None]) & (lower <= max_scores[:, None])
        )
        firsts = self.firsts[shell_idx]
        lasts = self.lasts[shell_idx]
        firsts[1:] += (query_idx[1:] == query_idx[:-1]) & (firsts[1:] == lasts[:-1])
        nonempty = firsts <= lasts
        offsets = lengths_to_offsets(
            np.bincount(query_idx[nonempty], minlength=len(queries))
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            _to_range_structs(firsts[nonempty], lasts[nonempty]),
        )


class PivotBlockIndex:
    """Index that exposes staged ``vectors`` as ``rows``, each with a ``shell`` and a ``block``.

    Blocks hold about ``block_rows`` rows. Pivots are fitted on ``sample`` and affect only performance. There
    is one per eight sampled vectors, with at most four shells each, which bounds the broadcast ``shells``.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample: np.ndarray,
        block_rows: int,
        workspace: Workspace,
    ):
        spark = vectors.sparkSession
        self._width = sample.shape[1]
        pivots = _recentre_pivots(
            _order_pivots(
                farthest_first_traversal(sample, len(sample) // _SAMPLES_PER_PIVOT + 1)
            ),
            sample,
        )
        median_distance = (
            np.median(_find_nearest_pivots(sample, pivots)[1]) if len(sample) else 0
        )
        assign_shells = partial(
            _assign_to_shells, pivots=pivots, edges=median_distance * _SHELL_BOUNDARIES
        )
        assignment_col = map_vector_batches(
            assign_shells, "key long, distance double, square double", self._width
        )
        assigned = workspace.stage(vectors.withColumn("place", assignment_col))
        shell_aggs = aliased_columns(
            radius="max(place.distance)", square="max(place.square)", n_rows="count(*)"
        )
        shell_stats = (
            assigned.groupBy("place.key").agg(*shell_aggs).toArrow().sort_by("key")
        )
        keys, radii, max_sq_norms, counts = (
            column.to_numpy() for column in shell_stats
        )
        offsets = lengths_to_offsets(counts)
        spans = offsets[:-1] // block_rows, (offsets[1:] - 1) // block_rows
        self.shells = spark.sparkContext.broadcast(
            Shells(pivots[keys % len(pivots)], radii, max_sq_norms, *spans)
        )
        self._is_empty = not len(keys)

        shell_lookup = pa.table(
            {
                "key": keys,
                "shell": np.arange(len(keys)),
                "start": offsets[:-1],
                "n_rows": counts,
            }
        )
        joined = assigned.join(
            F.broadcast(spark.createDataFrame(shell_lookup)), F.expr("place.key = key")
        )
        block_cols = aliased_columns(
            block=f"(start + pmod(xxhash64(vec_id, vector), n_rows)) DIV {block_rows}"
        )
        self.rows = joined.select(*vectors.columns, "shell", *block_cols)

    def with_home(self, queries: DataFrame) -> DataFrame:
        """Add ``home``, the block most likely to contain the highest scores for each ``vector``."""
        shells = self.shells
        queries = queries.limit(0) if self._is_empty else queries
        best_range = map_vector_batches(
            lambda matrix: shells.value.likeliest(matrix), _RANGE_TYPE, self._width
        )
        home_expr = "home.first + pmod(xxhash64(query_id), home.last - home.first + 1)"
        return with_columns(queries.withColumn("home", best_range), home=home_expr)

    def with_ranges(self, queries: DataFrame) -> DataFrame:
        """Add the ``ranges`` of blocks in which each ``vector`` may score between ``low`` and ``high``."""
        shells = self.shells
        result_type = f"array<{_RANGE_TYPE}>"
        ranges = map_vector_batches(
            lambda *args: shells.value.reaching(*args),
            result_type,
            self._width,
            "low",
            "high",
        )
        return queries.withColumn("ranges", ranges)


def explode_to_other_blocks(queries: DataFrame) -> DataFrame:
    """Explode each query into one row per ``block`` in its ``ranges``, excluding its ``home`` block."""
    block_ranges = queries.selectExpr("*", "inline(ranges)")
    probes = with_columns(
        block_ranges.drop("ranges"), block="explode(sequence(first, last))"
    )
    return probes.filter("block != home").drop("first", "last")


def search_tiles(
    probes: DataFrame,
    index_rows: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    probes_per_tile: int,
    workspace: Workspace,
) -> DataFrame:
    """Call ``search_fn`` with about ``probes_per_tile`` probes of a ``block`` at a time, plus that block's rows.

    Blocks with no probes are filtered out before the cogroup shuffle.
    """
    tile_counts = probes.groupBy("block").agg(
        *aliased_columns(n_parts=f"ceil(count(*) / {probes_per_tile})")
    )
    tile_counts = broadcast_if_small(workspace.stage(tile_counts))
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    num_partitions = int(
        index_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def partition_by_tile(df: DataFrame, part_expr: str) -> DataFrame:
        salted = with_columns(df.join(tile_counts, "block"), part=part_expr).drop(
            "n_parts"
        )
        return salted.repartition(num_partitions, "block", "part")

    def search_if_nonempty(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return (
            search_fn(queries, candidates)
            if len(queries) and len(candidates)
            else pa.table({})
        )

    probe_groups = partition_by_tile(
        probes, "pmod(xxhash64(query_id, block), n_parts)"
    ).groupBy("block", "part")
    index_groups = partition_by_tile(
        index_rows, "explode(sequence(0L, n_parts - 1))"
    ).groupBy("block", "part")
    return probe_groups.cogroup(index_groups).applyInArrow(search_if_nonempty, schema)


def farthest_first_traversal(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by starting at the origin and repeatedly adding the vector farthest from those selected."""
    sq_norms = _squares(sample)
    pivots = [np.zeros(sample.shape[1])]
    min_sq_dists = sq_norms.copy()
    while len(pivots) < max_pivots and min_sq_dists.max(initial=0) > 0:
        farthest = min_sq_dists.argmax()
        pivots.append(sample[farthest])
        min_sq_dists = np.minimum(
            min_sq_dists, sq_norms + sq_norms[farthest] - 2 * (sample @ pivots[-1])
        )
        min_sq_dists[farthest] = 0
    return np.array(pivots)


def _order_pivots(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by inserting each one directly after the nearest previously selected pivot."""
    sq_norms, order = _squares(pivots), [0]
    for i in range(1, len(pivots)):
        nearest = (sq_norms[:i] - 2 * (pivots[:i] @ pivots[i])).argmin()
        order.insert(order.index(int(nearest)) + 1, i)
    return pivots[order]


def _recentre_pivots(pivots: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Move each pivot to the mean of its assigned sample vectors to reduce its shell radii."""
    for _ in range(_CENTRING_STEPS):
        pivot_ids = _find_nearest_pivots(sample, pivots)[0]
        sums = np.zeros_like(pivots)
        np.add.at(sums, pivot_ids, sample)
        counts = np.bincount(pivot_ids, minlength=len(pivots))[:, None]
        pivots = np.where(counts > 0, sums / counts.clip(1), pivots)
    return pivots


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    half_sq_norms = _squares(pivots) / 2
    chunks = np.array_split(vectors, len(vectors) // VECTORS_PER_SLICE + 1)
    pivot_ids = np.concatenate(
        [(chunk @ pivots.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )
    return pivot_ids, np.linalg.norm(vectors - pivots[pivot_ids], axis=1)


def _assign_to_shells(
    vectors: np.ndarray, pivots: np.ndarray, edges: np.ndarray
) -> pa.Array:
    pivot_ids, distances = _find_nearest_pivots(vectors, pivots)
    keys = np.searchsorted(edges, distances) * len(pivots) + pivot_ids
    return pa.StructArray.from_arrays(
        [keys, distances, _squares(vectors)], ["key", "distance", "square"]
    )


def _to_range_structs(firsts: np.ndarray, lasts: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([firsts, lasts], ["first", "last"])


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1)
