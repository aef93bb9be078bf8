"""Exact top-k maximum inner product search with pivot-based pruning.

Each vector's distance to every pivot is precomputed. The difference between two vectors' distances
to any pivot is a lower bound on the distance between them (Micó, Oncina and Vidal, 1994), which
gives an upper bound on their inner product. A query scores candidates in descending order of this
bound and stops once the bound falls below its k-th best score.

The same pruning applies to whole blocks of nearby candidates: a query gets an initial k-th best score
from one block and is then routed only to the blocks that could improve on it. The savings depend on
how clustered the vectors are.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import with_columns
from tractmark.llm.batches import lists_to_matrix, matrix_to_lists
from tractmark.llm.tables import Workspace, bounded_sample
from tractmark.llm.vector_blocks import (
    PivotBlockIndex,
    explode_to_other_blocks,
    farthest_first_traversal,
    search_tiles,
)
from tractmark.llm.vectors import (
    GREATEST_LONG,
    LEAST_LONG,
    ROUNDING_TOLERANCE,
    count_and_width,
    limit_duplicate_vectors,
    fixed_point,
    map_vector_batches,
)

_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    n_pivots: int = 32,
    pivot_sample: int = 16_384,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates for each query, excluding its own ``vec_id``.

    Both inputs need ``vec_id`` and ``embedding``. Components are quantised to ``floor(scale * x)``, so
    scores are exact integers, clamped to 64 bits. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``; ties are broken by the smaller id. Pivots are chosen from at most
    ``pivot_sample`` candidates. Each task compares about ``block_rows`` candidates against an eighth
    as many queries at a time.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated, and queries with the same id share one ranking. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    with Workspace(candidates.sparkSession) as workspace:
        queries = workspace.stage(
            _quantize_embeddings(queries, scale).toDF("query_id", "vector").distinct()
        )
        candidates = workspace.stage(
            limit_duplicate_vectors(_quantize_embeddings(candidates, scale), k + 1)
        )
        width = max(count_and_width(df)[1] for df in (queries, candidates))
        sample = bounded_sample(candidates, "vec_id", pivot_sample)["vector"]
        sample = lists_to_matrix(sample, width).astype(float)
        block_index = PivotBlockIndex(candidates, sample, block_rows, workspace)
        pivots = farthest_first_traversal(sample, n_pivots)
        distances = map_vector_batches(
            partial(_pivot_distances, pivots=pivots), "array<double>", width
        )
        indexed_candidates = workspace.stage(
            block_index.rows.withColumn("distances", distances)
        )
        queries = workspace.stage(
            block_index.with_home(queries.withColumn("distances", distances))
        )
        search = partial(
            _search_tile,
            k=k,
            shells=block_index.shells,
            n_pivots=len(pivots),
            width=width,
        )

        def search_blocks(probes: DataFrame) -> DataFrame:
            return search_tiles(
                probes,
                indexed_candidates,
                search,
                _RESULT_SCHEMA,
                block_rows // 8 + 1,
                workspace,
            )

        home_matches = search_blocks(
            with_columns(queries, block="home", low=f"{LEAST_LONG}L")
        )
        home_matches = workspace.stage(_keep_top_k(home_matches, k))
        thresholds = queries.join(
            home_matches.filter(f"rank = {k}").select("query_id", "score"),
            "query_id",
            "left",
        )
        bounds = with_columns(
            thresholds, low=f"coalesce(score, {LEAST_LONG}L)", high=f"{GREATEST_LONG}L"
        )
        other_matches = search_blocks(
            explode_to_other_blocks(workspace.stage(block_index.with_ranges(bounds)))
        )
        return workspace.keep(
            _keep_top_k(other_matches.union(home_matches.drop("rank")), k)
        )


class PivotTable:
    """A block of integer vectors and their pivot distances. ``n_scored`` counts inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._farthest = distances.max(axis=1)
        self._squares = np.square(vectors, dtype=float).sum(axis=1)
        self.n_scored = 0

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: int = LEAST_LONG,
        max_scores: np.ndarray | float = np.inf,
    ) -> np.ndarray:
        """Return rows of ``query_id``, candidate id and score for the top ``k`` candidates in this block.

        Candidates below ``min_score`` may be pruned. ``max_scores`` are precomputed upper bounds on the scores.
        """
        sq_norm = np.square(query, dtype=float).sum()
        min_dists = (
            abs(self._by_pivot - distances[:, None]).max(axis=0)
            - ROUNDING_TOLERANCE * self._farthest
        )
        bounds = (
            (sq_norm + self._squares) * (1 + ROUNDING_TOLERANCE)
            - np.square(min_dists.clip(0))
        ) / 2
        bounds = bounds.clip(float(LEAST_LONG), max_scores)
        pending = np.flatnonzero((bounds >= min_score) & (self._ids != query_id))
        pending = pending[np.argsort(-bounds[pending])]
        ids = self._ids[:0]
        scores = self._ids[:0]
        batch_size = 2 * k
        while len(pending):
            rows = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            ids = np.append(ids, self._ids[rows])
            scores = np.append(scores, self._scores(rows, query, sq_norm))
            if len(ids) >= k:
                meets_threshold = scores >= np.partition(scores, -k)[-k]
                top_k = np.lexsort((ids[meets_threshold], ~scores[meets_threshold]))[:k]
                ids = ids[meets_threshold][top_k]
                scores = scores[meets_threshold][top_k]
                pending = pending[bounds[pending] >= scores[-1]]
        return np.column_stack([np.full_like(ids, query_id), ids, scores])

    def _scores(
        self, rows: np.ndarray, query: np.ndarray, sq_norm: float
    ) -> np.ndarray:
        self.n_scored += len(rows)
        scores = self._vectors[rows] @ query
        for overflow_index in np.flatnonzero(self._squares[rows] * sq_norm >= 2.0**124):
            exact_score = sum(
                map(
                    int.__mul__,
                    self._vectors[rows[overflow_index]].tolist(),
                    query.tolist(),
                )
            )
            scores[overflow_index] = min(max(exact_score, LEAST_LONG), GREATEST_LONG)
        return scores


def _quantize_embeddings(df: DataFrame, scale: int) -> DataFrame:
    vector = fixed_point(F.col("embedding"), scale)
    return df.select(F.col("vec_id").cast("long"), vector.alias("vector")).dropna()


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> pa.Array:
    return matrix_to_lists(
        np.column_stack([np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots])
    )


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    shells: Broadcast,
    n_pivots: int,
    width: int,
) -> pa.Table:
    def to_arrays(
        table: pa.Table, id_col: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distances = lists_to_matrix(table["distances"], n_pivots)
        return (
            table[id_col].to_numpy(),
            lists_to_matrix(table["vector"], width),
            distances,
        )

    pivot_table = PivotTable(*to_arrays(candidates, "vec_id"))
    query_arrays = to_arrays(queries, "query_id")
    shell_ids, shell_indices = np.unique(
        candidates["shell"].to_numpy(), return_inverse=True
    )
    _, max_scores = shells.value.only(shell_ids).score_bounds(
        query_arrays[1].astype(float)
    )
    matches = [
        pivot_table.search(*query, k, min_score, shell_max_scores[shell_indices])
        for *query, min_score, shell_max_scores in zip(
            *query_arrays, queries["low"].to_numpy(), max_scores
        )
    ]
    return pa.table(list(np.concatenate(matches).T), ["query_id", "vec_id", "score"])
