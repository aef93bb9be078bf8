import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.builders import collect_sorted_rows
from tests.llm.corpus import table
from tractmark.llm.hard_negatives import EncodedBlock, mine_hard_negatives
from tractmark.llm.interval_codes import IntervalCodes


def make_embeddings_df(spark, rows):
    df = table(spark, "vec_id long, embedding array<double>, class int", rows)
    return df.drop("label").withColumnsRenamed(
        {"class": "label", "doc": "band", "node": "anchor_id"}
    )


def brute_force_hard_negatives(rows, anchor_ids) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            entry = label, [math.floor(256 * x) for x in vector]
            valid_rows[vec_id] = min(entry, valid_rows.get(vec_id, entry))
    triplets = []
    for anchor in valid_rows.keys() & anchor_ids:
        label, vector = valid_rows[anchor]
        scores = {
            other: sum(map(int.__mul__, vector, other_vec))
            for other, (_, other_vec) in valid_rows.items()
        }
        scores = {
            other: min(max(score, -(2**63)), 2**63 - 1)
            for other, score in scores.items()
        }
        ranked = sorted(
            valid_rows.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranked if valid_rows[other][0] == label][
            :5
        ]:
            in_band = [
                n
                for n in ranked
                if 50 * scores[positive] <= 100 * scores[n] <= 95 * scores[positive]
            ]
            negatives = [other for other in in_band if valid_rows[other][0] != label][
                :3
            ]
            for rank, negative in enumerate(negatives, 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


@settings(deadline=None)
@given(
    arrays(
        np.int64, (12, 5), elements=st.integers(-(2**28), 2**28) | st.integers(-2, 2)
    )
)
def test_interval_always_contains_inner_product(vectors):
    encoder = IntervalCodes(5)
    estimates, error_bounds = encoder.intervals(encoder.encode(vectors), vectors[0])
    assert (abs(vectors @ vectors[0] - estimates) <= error_bounds).all()


def test_interval_codes_prune_most_rows_in_clustered_block():
    rng = np.random.default_rng(0)
    encoder = IntervalCodes(64)
    vectors = (
        32 * rng.normal(size=(40, 64)).repeat(100, 0)
        + 12 * rng.normal(size=(4_000, 64))
    ).astype(int)
    block = EncodedBlock(np.arange(4_000), vectors, encoder.encode(vectors), encoder)
    for anchor in vectors[::100]:
        actual = block.search(
            anchor, np.ones(4_000, bool), np.array([[0, -(10**9), 10**9]]), 5
        )
        assert actual[:, 2].tolist() == sorted(vectors @ anchor, reverse=True)[:5]
    assert block.n_scored < 0.05 * 40 * 4_000


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 2**11, 2**12, 2**14]),
    st.integers(1, 5),
    st.integers(1, 4),
)
def test_block_search_returns_top_k_per_band_across_32_bit_boundary(
    seed, scale, n_bands, k
):
    rng = np.random.default_rng(seed)
    encoder = IntervalCodes(8)
    ids = rng.permutation(700)
    vectors = scale * rng.integers(-5, 6, (700, 8))
    mask = rng.random(700) < 0.9
    scores = vectors @ vectors[0]
    bands = np.column_stack(
        [np.arange(n_bands), np.sort(rng.choice(scores, (n_bands, 2)))]
    )
    ranked = sorted(zip(ids[mask], scores[mask]), key=lambda row: (-row[1], row[0]))
    expected = [
        [[band, *row] for row in ranked if low <= row[1] <= high][:k]
        for band, low, high in bands
    ]
    actual = EncodedBlock(ids, vectors, encoder.encode(vectors), encoder).search(
        vectors[0], mask, bands, k
    )
    assert actual.tolist() == sum(expected, [])


@pytest.mark.parametrize("block_rows", [8192, 20])
def test_negatives_match_brute_force_with_ties_and_skewed_labels(spark, block_rows):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-3, 4, size=(400, 6)) / 4).tolist()
    labels = rng.choice([0, 0, 0, 0, 1, 2, 3, -7], 400).tolist()
    rows = list(zip(range(400), vectors, labels))
    rows += [
        rows[10],
        (20, vectors[21], -9),
        (None, vectors[0], 0),
        (410, vectors[0], None),
        (420, None, 1),
    ]
    rows += [
        (430, [1.0, None], 1),
        (440, [math.nan], 1),
        (450, [-math.inf], 1),
        (460, [0.0] * 6, 1),
    ]
    rows += [(470, [], 2), (480, [0.5, 0.75], 2)]
    rows += [(490, [1.0] * 6, 50), (491, [-1.0] * 6, 50), (500, [1.0], 51)]
    embeddings = make_embeddings_df(spark, rows)
    actual = mine_hard_negatives(
        embeddings, embeddings.filter("vec_id % 10 = 0"), block_rows=block_rows
    )
    assert dict(actual.dtypes)["rank"] == "int"
    assert collect_sorted_rows(actual) == brute_force_hard_negatives(
        rows, set(range(0, 510, 10))
    )


def test_scores_are_clamped_to_int64_range(spark):
    rows = [
        (0, [1e9, 1e9], 0),
        (1, [1e9, 0.0], 0),
        (2, [1e9, -1e9 + 1e5], 1),
        (3, [-1e9, -1e9], 1),
    ]
    embeddings = make_embeddings_df(spark, rows)
    actual = collect_sorted_rows(mine_hard_negatives(embeddings, embeddings))
    assert actual == brute_force_hard_negatives(rows, range(4)) != []


def test_empty_embeddings_or_anchors_return_no_rows(spark):
    embeddings = make_embeddings_df(
        spark, [(0, [1.0], 0), (1, [1.0], 0), (2, [0.75], 1)]
    )
    assert mine_hard_negatives(embeddings.limit(0), embeddings).isEmpty()
    assert mine_hard_negatives(embeddings, embeddings.limit(0)).isEmpty()
