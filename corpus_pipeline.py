"""Convert raw documents to token ids in training order: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages but
the last preserve their input columns, regardless of name; the last reads only ``doc_id`` and
``text``. See each stage's underlying operator for how it handles nulls, empty and long texts,
duplicate rows and empty tables. Ties are broken by the smaller ``doc_id``, and score and similarity
thresholds are inclusive.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractmark.llm import bpe
from tractmark.llm.line_duplicates import remove_duplicate_lines_and_fragments
from tractmark.llm.near_duplicates import drop_near_duplicates
from tractmark.llm.quality import drop_low_quality
from tractmark.llm.queries import WORD_TOKENIZER, read_table, source_curriculum
from tractmark.llm.tables import Workspace, with_row_numbers
from tractmark.llm.tokenizer import SharedTokenizer, tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are rejected by the co-trained classifier or contain no words."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update ``n_chars``.

    A document is dropped if it ends up blank or is reduced to a fragment of a near-duplicate, which
    the next stage could no longer detect.
    """
    deduped = remove_duplicate_lines_and_fragments(docs, copy_share=0.5)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled 0 to 3 times by the curriculum."""
    return source_curriculum(docs).in_training_order()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row to ``token_ids`` and assign its ``sequence_no`` in storage order."""
    tokenizer = SharedTokenizer(spark, tokenizer_path(WORD_TOKENIZER))
    encoded = bpe.encode(
        with_row_numbers(docs.select("doc_id", "text"), "sequence_no"), tokenizer
    )
    return encoded.selectExpr(
        "doc_id", "sequence_no", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output stays in shared storage until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with ExitStack() as stack:
        for stage_fn in intermediate_stages:
            with stack.pop_all():
                workspace = stack.enter_context(Workspace(spark))
                docs = workspace.stage(stage_fn(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))
