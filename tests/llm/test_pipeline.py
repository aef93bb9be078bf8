import random
from collections import Counter
from functools import partial

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import random_prose, table, words
from tractmark.concurrency import run_concurrently
from tractmark.llm import bpe, queries
from tractmark.llm.line_duplicates import remove_duplicate_lines
from tractmark.llm.token_counts import with_prefix_counts
from tractmark.llm.tokenizer import SharedTokenizer, tokenizer_path
from tractmark.sources.scratch import stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    clean = [random_prose(rng, 4) for _ in range(40)] + [random_prose(rng, 3_000)]
    # Junk made up for the test.
    junk = [" ".join(word.upper() + "!!" for word in words(rng, 50)) for _ in range(12)]
    banner = random_prose(rng, 1)
    rewrapped = clean[3].replace("\n", " ", 1)[::-1].replace("\n", " ", 1)[::-1]
    texts = (
        dict(enumerate(clean))
        | dict(enumerate(junk, 100))
        | {200: None, 201: "", 202: clean[2]}
    )
    texts |= {
        0: f"{banner}\n{clean[0]}",
        1: f"{clean[1]}\n{banner}",
        203: rewrapped,
        None: random_prose(rng, 4),
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    labels = [(number, 1) for number in range(0, 41, 2)] + [
        (number, 0) for number in range(100, 110)
    ]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = given = table(spark, SCHEMA, [*rows, rows[5]])
    results = []
    for _, function in corpus_pipeline.STAGES:
        assert docs.dtypes == given.dtypes
        docs = stage(function(spark, docs, str(tmp_path)))
        results.append(
            docs.orderBy("_metadata.file_path", "_metadata.row_index").collect()
        )
    filtered, cleaned, distinct, mixed, encoded = results

    originals = [*range(41), None]
    assert Counter(row.doc_id for row in filtered) == Counter([*originals, 5, 202, 203])
    assert Counter(row.doc_id for row in cleaned) == Counter([*originals, 5, 203])
    assert [(row.text, row.n_chars) for row in cleaned if row.doc_id == 1] == [
        (clean[1], len(clean[1]))
    ]
    assert Counter(row.doc_id for row in distinct) == Counter(originals)
    assert set(mixed) <= set(distinct) and max(Counter(mixed).values()) == 3
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    assert sorted((row.sequence_no, row.doc_id, row.token_ids) for row in encoded) == [
        (number, row.doc_id, tokenizer.encode(row.text).ids)
        for number, row in enumerate(mixed)
    ]


def test_a_whole_run_is_numbered_throughout_and_leaves_no_fragment_of_a_copy(
    spark, data_dir, duck
):
    rows = (
        corpus_pipeline.run(spark, data_dir)
        .select("doc_id", "sequence_no", "n_tokens")
        .toPandas()
    )
    assert (
        sorted(rows.sequence_no) == list(range(len(rows))) and rows.n_tokens.min() > 0
    )
    groups = duck.sql(queries.DOCUMENT_DUPLICATES_SQL).df()
    taken = groups[groups.doc_id.isin(rows.doc_id)]
    assert len(taken) > 0.4 * len(groups) and taken.component_id.is_unique


def test_what_is_left_of_a_near_copy_goes_but_a_short_text_with_a_banner_stays(spark):
    rng = random.Random(10)
    original = random_prose(rng, 6)
    banner = random_prose(rng, 1)
    texts = [
        f"{original}\n{banner}",
        f"{original}\n{random_prose(rng, 1)}",
        f"Short.\n{banner}",
    ]
    docs = table(spark, "doc_id long, text string", list(enumerate(texts)))
    left = corpus_pipeline.deduplicate_lines(spark, docs, "")
    assert dict(left.select("doc_id", "text").collect()) == {0: texts[0], 2: "Short."}


def test_earlier_result_columns_are_replaced(spark):
    results = ["lines_removed", "token_ids", "reused_bytes", "prefix_tokens"]
    docs = spark.createDataFrame(
        [(1, "to\nto", *["earlier"] * 4)], ["doc_id", "text", *results]
    )
    path = tokenizer_path(queries.WORD_TOKENIZER)
    tokenizer = SharedTokenizer(spark, path)
    found = with_prefix_counts(
        bpe.encode(stage(remove_duplicate_lines(docs)), tokenizer), tokenizer
    )
    assert found.collect() == [
        (1, "to", 1, Tokenizer.from_file(path).encode("to").ids, 0, [1, 1])
    ]


@pytest.mark.parametrize(
    ("job", "is_flawed"),
    [
        (queries.deduplicated_lines, "lines_removed > 0"),
        (queries.document_quality, "NOT kept"),
    ],
)
def test_the_filtering_queries_judge_every_row_and_fault_some(
    spark, data_dir, duck, job, is_flawed
):
    n_rows, n_flawed = (
        job(spark, data_dir).selectExpr("count(*)", f"count_if({is_flawed})").first()
    )
    assert [(n_rows,)] == duck.sql("SELECT count(*) FROM documents").fetchall()
    assert 0.1 * n_rows < n_flawed < 0.6 * n_rows


def test_later_stages_accept_rows_that_earlier_ones_would_drop(spark):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(None, "same words", None, "a", None)] * 2,
    ]
    docs = table(spark, SCHEMA, rows).repartition(2).cache()

    def n_rows(function) -> int:
        return len(function(spark, docs, "").collect())

    counts = run_concurrently(
        spark,
        {name: partial(n_rows, step) for name, step in corpus_pipeline.STAGES[1:]},
    )
    assert counts == {
        "line_dedup": 4,
        "minhash_near_dedup": 3,
        "mix_sources": 2,
        "bpe_encoding": 4,
    }


def test_empty_tables_give_no_rows(spark, data_dir, tmp_path):
    for name in ("documents", "embeddings", "labels", "pages"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    jobs = [
        corpus_pipeline.run,
        queries.document_duplicates,
        queries.embedding_duplicates,
        queries.embedding_neighbours,
        queries.deduplicated_lines,
        queries.source_mix,
        queries.token_file_checksums,
        queries.encoding_digests,
        queries.page_and_document_languages,
        queries.document_quality,
        queries.document_token_counts,
        queries.personal_data,
        queries.tokenizer_alignment,
    ]

    def rows_of(job) -> list:
        return job(spark, str(tmp_path)).collect()

    assert not any(
        run_concurrently(
            spark, {job.__name__: partial(rows_of, job) for job in jobs}
        ).values()
    )
