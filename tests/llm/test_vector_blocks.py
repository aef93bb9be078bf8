"""Tests for vector search with block pruning, using synthetic clustered vectors."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.builders import frame, collect_sorted_rows
from tests.llm.test_hard_negatives import brute_force_hard_negatives, make_embeddings_df
from tractmark.llm.hard_negatives import mine_hard_negatives
from tractmark.llm.top_k import top_inner_products
from tractmark.llm.vector_blocks import PivotBlockIndex, Shells, explode_to_other_blocks


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return unit vectors in 50 clusters plus outliers; a third of the rows are duplicates of one vector."""
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(50, 32)).repeat(78, axis=0) + 0.25 * rng.normal(
        size=(3_900, 32)
    )
    rows = np.vstack([rows, rng.normal(size=(100, 32)), rows[:1].repeat(2_000, axis=0)])
    return rng.permutation(rows / np.linalg.norm(rows, axis=1, keepdims=True))


@settings(deadline=None)
@given(
    arrays(np.int64, (8, 3), elements=st.integers(-(2**28), 2**28) | st.integers(-2, 2))
)
def test_shell_bounds_contain_all_member_scores(rows):
    query = rows[:1].astype(float)
    pivot = rows[1:2] / 3
    members = rows[2:]
    radius = np.linalg.norm(members - pivot, axis=1).max()
    max_sq_norm = np.square(members).sum(axis=1).max()
    lower, upper = Shells(pivot, radius, float(max_sq_norm), None, None).score_bounds(
        query
    )
    assert (
        lower.item() <= (members @ rows[0]).min()
        and (members @ rows[0]).max() <= upper.item()
    )


def test_queries_probe_required_blocks_once_and_prune_most_others(
    spark, workspace, vectors
):
    quantised = np.unique(np.floor(1024 * vectors).astype(np.int64), axis=0)
    vectors_df = workspace.stage(
        frame(spark, enumerate(quantised.tolist()), "vec_id long, vector array<long>")
    )
    index = PivotBlockIndex(vectors_df, quantised[::3].astype(float), 100, workspace)
    block_ids = index.rows.toArrow().sort_by("vec_id")["block"].to_numpy()
    assert np.bincount(block_ids).max() < 140

    scores = quantised[::40] @ quantised.T
    thresholds = np.sort(scores, axis=1)[:, -10]
    query_rows = [
        (query_id, quantised[40 * query_id].tolist(), low, 2**62)
        for query_id, low in enumerate(thresholds)
    ]
    queries_df = index.with_home(
        frame(
            spark, query_rows, "query_id long, vector array<long>, low long, high long"
        )
    )
    probes = collect_sorted_rows(queries_df, "query_id", "home")
    probes += collect_sorted_rows(
        explode_to_other_blocks(index.with_ranges(queries_df)), "query_id", "block"
    )
    required = {
        (query_id, block_ids[vec_id])
        for query_id, vec_id in zip(*np.nonzero(scores >= thresholds[:, None]))
    }
    assert required <= set(probes) and len(set(probes)) == len(probes) < 0.15 * 100 * 40


def test_top_inner_products_match_brute_force(spark, vectors):
    quantised = np.floor(1024 * vectors).astype(np.int64)
    expected = []
    for query_id in range(0, len(vectors), 100):
        scores = quantised @ quantised[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    vectors_df = make_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 100 = 0"),
        vectors_df,
        pivot_sample=1_000,
        block_rows=200,
    )
    assert collect_sorted_rows(result_df) == expected
    assert top_inner_products(vectors_df.limit(3), vectors_df.limit(0)).isEmpty()


def test_hard_negatives_match_brute_force(spark, vectors):
    rows = [
        (vec_id, vector, vec_id % 7 // 2)
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    vectors_df = make_embeddings_df(spark, rows)
    result_df = mine_hard_negatives(
        vectors_df,
        vectors_df.filter("vec_id % 200 = 0"),
        block_rows=200,
        pivot_sample=1_000,
    )
    assert (
        collect_sorted_rows(result_df)
        == brute_force_hard_negatives(rows, range(0, len(rows), 200))
        != []
    )
