import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.expected import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    ascii_lower,
    documents,
    apply_random_edits,
    jaccard_cluster_ids,
    shingle_set,
    words,
)
from tractmark.llm import minhash, queries
from tractmark.llm.line_duplicates import remove_duplicate_lines
from tractmark.llm.near_duplicates import TensoredBanding, near_duplicates
from tractmark.llm.shingles import character_shingles, word_shingles


def test_document_duplicates_match_reference_sql(spark, data_dir, duck):
    expected = pa.table(duck.sql(queries.DOCUMENT_DUPLICATES_SQL))
    assert_same_rows(queries.document_duplicates(spark, data_dir).toArrow(), expected)


def test_document_clusters_match_brute_force_with_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SIGNATURES", 24)
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 30_000)
    rng = random.Random(2)
    base, chained, long_doc, borderline = (
        words(rng, 120),
        words(rng, 100),
        words(rng, 200_000),
        words(rng, 22),
    )
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 5))) for _ in range(250)
    ]
    texts += [
        " ".join(chained := apply_random_edits(rng, chained, 2)) for _ in range(15)
    ]
    texts += [
        " ".join(part)
        for part in (
            long_doc,
            long_doc[:190_000],
            long_doc[:150_000] + words(rng, 50_000),
        )
    ]
    # The first two texts share 17 of 20 shingles, exactly the Jaccard threshold; the third is below it.
    texts += [" ".join(borderline), " ".join(borderline[:19]), " ".join(borderline[4:])]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "one two",
        "ONE\vTWO",
        "É",
        "é",
        "a b",
        "a b",
    ]
    shingle_sets = [
        shingle_set(re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), 3)
        for text in texts
    ]
    cluster_ids = jaccard_cluster_ids(shingle_sets, 85)
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    expected = [
        (i, len(shingle_sets[i]), cluster_id, cluster_id == i)
        for i, cluster_id in enumerate(cluster_ids)
    ]
    expected += [expected[0], (None, len(shingle_sets[0]), 0, False)]
    assert Counter(
        near_duplicates(documents(spark, rows), 3, 0.85).collect()
    ) == Counter(expected)


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(3)
    base_lines = [words(rng, 60) for _ in range(12)]
    long_line = words(rng, 40_000)

    def make_line() -> str:
        return " ".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.choice([0, 0, 1, 25]))
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 6))) for _ in range(60)
    ]
    texts += [
        None,
        "",
        "\n\n",
        "ok\n\n OK\r\n\nоk",
        "ok",
        "日本語のテキスト🙂\n日本語のテキスト🙂\n",
    ]
    texts += [
        " ".join(long_line),
        " ".join(apply_random_edits(rng, long_line, 50)) + "\ntail",
    ]
    lines = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        for line in (text or "").split("\n")
    ]
    shingle_sets = [
        shingle_set(ascii_lower(line.strip(string.whitespace)), 5) for _, line in lines
    ]
    cluster_ids = jaccard_cluster_ids(shingle_sets, 80)
    expected = []
    for doc_id, text in enumerate(texts):
        doc_lines = [
            (line, cluster_ids[i] == i)
            for i, (line_doc_id, line) in enumerate(lines)
            if line_doc_id == doc_id
        ]
        retained_lines = [line for line, is_first in doc_lines if is_first]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines) - len(retained_lines),
            )
        )

    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "ok\nunnamed"),
        (99, "again\n" * 20_000),
    ]
    expected += [expected[0], (None, "unnamed", 1), (99, "again\n", 19_999)]
    deduplicated_df = remove_duplicate_lines(documents(spark, rows))
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "lines_removed",
    ]
    assert Counter(
        deduplicated_df.select("doc_id", "text", "lines_removed").collect()
    ) == Counter(expected)


def test_line_dedup_has_high_recall_and_no_false_positives_near_threshold(spark):
    rng = random.Random(6)
    pairs = {True: [], False: []}
    while len(pairs[True]) < 3_000:
        original = words(rng, rng.randint(10, 60))
        lines = [
            " ".join(line)
            for line in (
                original,
                apply_random_edits(rng, original, len(original) // 18 + 1),
            )
        ]
        left, right = (shingle_set(line, 5) for line in lines)
        if 0.78 <= (similarity := len(left & right) / len(left | right)) <= 0.82:
            pairs[similarity >= 0.8].append("\n".join(lines))
    deduplicated_df = remove_duplicate_lines(
        documents(spark, list(enumerate(pairs[True] + pairs[False])))
    )
    removed_counts = dict(
        deduplicated_df.groupBy(deduplicated_df.doc_id < 3_000)
        .sum("lines_removed")
        .collect()
    )
    assert removed_counts[True] >= 0.995 * 3_000 and removed_counts[False] == 0


def test_minhash_agreement_estimates_jaccard_similarity():
    rng = random.Random(4)
    sequences = [words(rng, 100) for _ in range(400)]
    texts = [
        " ".join(part)
        for sequence in sequences
        for part in (sequence[:90], sequence[10:])
    ]
    signatures = word_shingles(pa.array(texts), 1).minhashes(120)
    agreement = (signatures[:, ::2] == signatures[:, 1::2]).mean(axis=0)
    assert abs(agreement.mean() - 0.8) < 0.01
    assert agreement.std() < 1.15 * np.sqrt(0.8 * 0.2 / 120)


def test_shingles_with_large_code_points_do_not_collide():
    text = "".join(random.Random(5).choices("\U0010ffff\U0010fffe\0a", k=3_000))
    (shingles,) = character_shingles(pa.array([text]), 7).sets()
    assert len(shingles) == len(shingle_set(text, 7))


def test_tensored_banding_uses_square_number_of_hash_tables():
    banding = TensoredBanding(0.85)
    assert (banding.collection_size**2, banding.n_keys * banding.key_hashes) == (
        169,
        78,
    )
    assert (1 - (1 - 0.85**3) ** banding.collection_size) ** 2 >= 1 - 1e-5
