"""Tests for prefix filtering on large groups of synthetic pages that share a template."""

import random
from collections import defaultdict
from functools import partial
from itertools import combinations

import pytest

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    jaccard_cluster_ids,
    shingle_set,
    words,
)
from tractmark.llm import minhash
from tractmark.llm.near_duplicates import near_duplicates
from tractmark.llm.prefix_filter import possible_tiles
from tractmark.llm.shingles import character_shingles, word_shingles


@pytest.fixture
def tiles_of(spark, workspace):
    """Return a function that maps each text's index to its prefix filter tiles, given known component roots."""

    def assign_tiles(
        texts: list[str], roots: list[int], shingler, block_weight: int
    ) -> dict[int, set]:
        rows = [
            (7, 9, member, text, 1, root)
            for member, (text, root) in enumerate(zip(texts, roots))
        ]
        schema = (
            "group long, blocks long, member long, text string, weight int, root long"
        )
        members_df = workspace.stage(spark.createDataFrame(rows, schema))
        tiles = defaultdict(set)
        for row in possible_tiles(
            members_df, block_weight, workspace, shingler, 0.8
        ).collect():
            tiles[row.member].add(row.group)
        return tiles

    return assign_tiles


def test_similar_pairs_from_different_components_share_a_tile(tiles_of):
    rng = random.Random(1)
    texts = [
        "".join(rng.sample("abcdefghijklmnop", rng.randint(1, 14))) for _ in range(500)
    ]
    roots = [
        rng.choice([0, 1, member // 3 * 3, member, member]) for member in range(500)
    ]
    tiles = tiles_of(texts, roots, partial(character_shingles, width=1), 12)
    sets = list(map(set, texts))
    pairs = list(combinations(range(500), 2))
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 500
    assert all(tiles[a] & tiles[b] for a, b in similar_pairs if roots[a] != roots[b])


def test_only_near_duplicate_templated_pages_are_assigned_tiles(tiles_of):
    rng = random.Random(2)
    template = words(rng, 170)
    pages = [template + words(rng, 30) for _ in range(600)]
    pages += [apply_random_edits(rng, pages[i % 3], 1) for i in range(90)]
    tiles = tiles_of(
        list(map(" ".join, pages)),
        list(range(690)),
        partial(word_shingles, width=3),
        40,
    )
    assert tiles.keys() == {0, 1, 2, *range(600, 690)}
    assert sum(map(len, tiles.values())) < 3 * len(tiles)


def test_templated_page_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 20_000)
    rng = random.Random(3)
    template = words(rng, 120)
    pages = [template + words(rng, rng.randint(14, 30)) for _ in range(300)]
    pages += [apply_random_edits(rng, pages[i % 2], 1) for i in range(80)]
    pages += [apply_random_edits(rng, page, 2) for page in pages[2:22]]
    # This page is a near-duplicate of the pages with at most 15 non-template words.
    pages.append(template + words(rng, 5))
    cluster_ids = jaccard_cluster_ids([shingle_set(page, 3) for page in pages], 85)
    assert 200 < len(set(cluster_ids)) < 290
    result_df = near_duplicates(
        documents(spark, list(enumerate(map(" ".join, pages)))), 3, 0.85
    )
    assert [
        row.component_id for row in result_df.orderBy("doc_id").collect()
    ] == cluster_ids
