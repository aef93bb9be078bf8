import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.expected import assert_same_rows
from tests.llm.corpus import brute_force_components, table
from tractmark.llm import queries
from tractmark.llm.binary_codes import BinaryCodes
from tractmark.llm.top_k import PivotTable, top_inner_products
from tractmark.llm.vector_duplicates import vector_duplicates

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_estimates_are_unbiased_and_match_standard_errors():
    rng = np.random.default_rng(0)
    codes = BinaryCodes(48)
    unit_vectors = unit(rng.normal(size=(2_000, 48)))
    signs, factors = codes.encode(unit_vectors)
    errors = (
        np.diag(
            codes.estimates(signs, factors, rotate_to_cosine(rng, unit_vectors, 0.9))
        )
        - 0.9
    )
    assert abs(errors.mean()) < 0.002
    assert 0.9 < (errors / codes.standard_errors(factors, 0.9)).std() < 1.1


def test_vector_duplicates_match_brute_force_including_dense_cells(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(60, 16)))
    cluster = rotate_to_cosine(rng, np.repeat(base[:1], 90, axis=0), 0.95)
    # These two vectors have a cosine similarity of exactly 0.9.
    boundary_pair = np.pad([[1.0, 0, 0, 0], [9, 3, 3, 1]], ((0, 0), (0, 12)))
    near = rotate_to_cosine(rng, base[:30], 0.9001)
    far = rotate_to_cosine(rng, base[30:], 0.8999)
    vectors = np.vstack([base, near, far, cluster, cluster[:9], boundary_pair])
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.9
    component_ids = brute_force_components(len(vectors), lambda a, b: adjacency[a, b])
    expected = [
        (index, adjacency[index].sum() - 1, root, root == index)
        for index, root in enumerate(component_ids)
    ]

    embeddings = [
        (1e200 * vectors[0]).tolist(),
        *vectors[1:-1].tolist(),
        [9.0, 3.0, 3.0, 1.0],
    ]
    embeddings += [*INVALID_EMBEDDINGS, [], [0.0, 0.0], [0.0, 0.0]]
    expected += [
        (index, 0, index, True) for index in range(len(vectors), len(embeddings))
    ]
    expected += [(None, 0, None, True)]
    actual = vector_duplicates(
        table(spark, SCHEMA, [*enumerate(embeddings), (None, None)]), block_rows=8
    )
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_rows_with_duplicate_ids_are_treated_as_separate_vectors(spark):
    df = table(
        spark,
        SCHEMA,
        [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (0, [0.1, 1.0])],
    )
    actual = sorted(map(tuple, vector_duplicates(df).collect()))
    assert actual == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (1, 1, 1, True),
        (1, 1, 1, True),
    ]


def test_recall_is_high_just_above_threshold_across_many_cells(spark):
    rng = np.random.default_rng(2)
    unit_vectors = unit(rng.normal(size=(5_000, 64)))
    vectors = np.vstack([unit_vectors, rotate_to_cosine(rng, unit_vectors, 0.901)])
    true_links = np.concatenate(
        [(chunk @ vectors.T >= 0.9).sum(axis=1) - 1 for chunk in np.split(vectors, 10)]
    )
    actual = vector_duplicates(table(spark, SCHEMA, list(enumerate(vectors.tolist()))))
    n_links = actual.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert (n_links <= true_links).all()
    assert n_links.sum() / true_links.sum() >= 0.99


def test_near_duplicate_cluster_spanning_many_cells_keeps_all_links(spark):
    rng = np.random.default_rng(5)
    vectors = rotate_to_cosine(
        rng, np.repeat(unit(rng.normal(size=(1, 64))), 3_000, axis=0), 0.99
    )
    actual = vector_duplicates(table(spark, SCHEMA, list(enumerate(vectors.tolist()))))
    assert Counter((row.n_links, row.component_id) for row in actual.collect()) == {
        (2_999, 0): 3_000
    }


@pytest.mark.parametrize("threshold", [0.1, 0.99])
def test_cell_pruning_drops_no_matches(spark, threshold):
    vectors = unit(np.random.default_rng(6).normal(size=(1_500, 3)))
    df = table(spark, SCHEMA, list(enumerate(vectors.tolist())))
    actual = vector_duplicates(df, threshold, block_rows=64).toArrow().sort_by("vec_id")
    assert (
        actual["n_links"].to_pylist()
        == ((vectors @ vectors.T >= threshold).sum(axis=1) - 1).tolist()
    )


def test_embedding_duplicates_link_counts_match_cross_join(spark, data_dir, duck):
    link_counts_sql = """SELECT a.vec_id, count_if(list_cosine_similarity(a.embedding, b.embedding) >= 0.9) - 1
        FROM embeddings a, embeddings b GROUP BY ALL"""
    actual = queries.embedding_duplicates(spark, data_dir).select("vec_id", "n_links")
    assert dict(actual.collect()) == dict(duck.sql(link_counts_sql).fetchall())


def test_embedding_neighbours_match_reference_sql(spark, data_dir, duck):
    expected = pa.table(duck.sql(queries.EMBEDDING_NEIGHBOURS_SQL))
    assert_same_rows(queries.embedding_neighbours(spark, data_dir).toArrow(), expected)


def test_top_k_matches_brute_force_with_ties_and_edge_cases(spark):
    vectors = np.random.default_rng(3).integers(-2, 3, (300, 3)).astype(float).tolist()
    vectors += [
        [0.0, 0.0, 0.0],
        [],
        [-0.0001],
        [3e6, 1.0, 0.0],
        [1e30, -1e30, 1.0],
        [-1e30, 0.0, 0.0],
    ]
    int64_min, int64_max = -(2**63), 2**63 - 1
    quantized = [
        [min(max(math.floor(1024 * x), int64_min), int64_max) for x in vector]
        for vector in vectors
    ]
    expected = []
    for query_id in range(280, len(vectors)):
        scores = [
            min(
                max(sum(map(int.__mul__, quantized[query_id], row)), int64_min),
                int64_max,
            )
            for row in quantized
        ]
        top_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    df = table(
        spark,
        SCHEMA,
        [*enumerate(vectors + INVALID_EMBEDDINGS), (290, vectors[290]), (None, [9.0])],
    )
    actual = top_inner_products(df.filter("vec_id >= 280"), df, k=5, block_rows=100)
    assert sorted(map(tuple, actual.collect())) == expected


def test_top_k_returns_all_candidates_when_fewer_than_k(spark):
    df = table(spark, SCHEMA, [(0, [1.0]), (1, [-1.0])])
    assert sorted(top_inner_products(df, df).collect()) == [
        (0, 1, 1, -(2**20)),
        (1, 1, 0, -(2**20)),
    ]


def test_pivots_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(4)
    centres = np.repeat(unit(rng.normal(size=(40, 32))), 100, axis=0)
    vectors = np.floor(1024 * rotate_to_cosine(rng, centres, 0.99)).astype(np.int64)
    distances = np.linalg.norm(vectors[:, None] - vectors[::130], axis=2)
    pivot_table = PivotTable(np.arange(4_000), vectors, distances)
    actual = pivot_table.search(7, vectors[7], distances[7], 10)
    assert (
        actual[:, 2].tolist()
        == sorted(np.delete(vectors @ vectors[7], 7), reverse=True)[:10]
    )
    assert pivot_table.n_scored < 400
