"""Queries that run the corpus operators with production settings, plus reference SQL for three of them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractmark.llm import bpe
from tractmark.llm.alignment import AlignedCorpus
from tractmark.llm.curriculum import Curriculum, assign_schedules_round_robin
from tractmark.llm.identifiers import IDENTIFIER_KINDS
from tractmark.llm.language import identify_languages, page_evidence, train_text_model
from tractmark.llm.line_duplicates import remove_duplicate_lines
from tractmark.llm.near_duplicates import near_duplicates
from tractmark.llm.quality import score_quality
from tractmark.llm.sanitise import REVEALING_TERM, sanitised_text, with_private_spans
from tractmark.llm.token_counts import (
    max_prefix_chars,
    prefix_token_count,
    with_prefix_counts,
)
from tractmark.llm.token_files import TokenFiles
from tractmark.llm.token_windows import SharedSentencePiece
from tractmark.llm.tokenizer import SharedTokenizer, tokenizer_path
from tractmark.llm.top_k import top_inner_products
from tractmark.llm.vector_duplicates import vector_duplicates
from tractmark.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 2048
# Weights at the start, middle and end of training. The schedules decay, peak and ramp up, averaging 5, 2 and 1.
SOURCE_SCHEDULES = ((7, 5, 3), (1, 3, 1), (0, 1, 2))


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def document_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicates(
        read_table(spark, input_dir, "documents"), shingle_words=3, threshold=0.85
    )


DOCUMENT_DUPLICATES_SQL = r"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
starts AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS start,
        concat_ws(' ', unnest(words), unnest(words[2:]), unnest(words[3:])) AS shingle
    FROM words),
shingles AS (SELECT DISTINCT doc_id, shingle FROM starts WHERE start <= greatest(n_words - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9."""
    return vector_duplicates(read_table(spark, input_dir, "embeddings"), threshold=0.9)


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return top_inner_products(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10, scale=1024
    )


EMBEDDING_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from each document the lines that are near-duplicates of an earlier line in the corpus."""
    return remove_duplicate_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def source_curriculum(documents: DataFrame) -> Curriculum:
    """Build a :data:`SOURCE_SCHEDULES` curriculum with a corpus-sized word budget and at most three epochs."""
    return Curriculum(
        documents,
        assign_schedules_round_robin(documents, SOURCE_SCHEDULES),
        budget=1.0,
        max_epochs=3,
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words the curriculum uses from each document, and its first position."""
    usage = source_curriculum(read_table(spark, input_dir, "documents")).usage()
    return usage.withColumn("first_position", F.get("positions", 0)).drop("positions")


SOURCE_TARGETS_SQL = r"""
WITH sizes AS (
    SELECT source,
        sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS source_size
    FROM documents GROUP BY source),
weighed AS (
    SELECT *, [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight FROM sizes),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM weighed WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT source, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM weighed
"""


def token_file_checksums(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back and return each document's offset and checksum."""
    files = TokenFiles(spark, output_dir or str(new_scratch_path(spark)))
    tokenizer = SharedTokenizer(spark, tokenizer_path(BYTE_TOKENIZER))
    files.write(
        read_table(spark, input_dir, "documents"), tokenizer, END_OF_DOCUMENT_ID
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def encoding_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and of the decoded text."""
    tokenizer = SharedTokenizer(spark, tokenizer_path(WORD_TOKENIZER))
    encoded = bpe.encode(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), tokenizer
    )
    ids = F.col("token_ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, tokenizer), 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def page_and_document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify the language of each web page and plain-text document, using a document's source as its host."""
    documents = read_table(spark, input_dir, "documents")
    pages = page_evidence(
        read_table(spark, input_dir, "pages").select("page_id", "url", "html")
    )
    plain_documents = documents.selectExpr("doc_id", "text", "source AS host")
    evidence = pages.unionByName(plain_documents, allowMissingColumns=True)
    return identify_languages(
        evidence, train_text_model(documents), keys=["doc_id", "page_id"]
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the quality of every document, training on the labelled ones."""
    return score_quality(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "labels"),
    )


def document_token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context, and how much of it fits."""
    tokenizer = SharedTokenizer(spark, tokenizer_path(WORD_TOKENIZER))
    return with_prefix_counts(
        read_table(spark, input_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        prefix_token_count().cast("long").alias("n_tokens"),
        (prefix_token_count() > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_chars(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's identifier and revealing-term spans, and a digest of its masked text."""
    annotated = with_private_spans(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    return annotated.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(*IDENTIFIER_KINDS), 256).alias("base_sha256"),
        format_spans(*IDENTIFIER_KINDS, REVEALING_TERM).alias("spans"),
        F.sha2(sanitised_text(), 256).alias("sanitised_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report corpus support for its links."""
    corpus = AlignedCorpus(
        read_table(spark, input_dir, "documents"),
        SharedTokenizer(spark, tokenizer_path(BYTE_TOKENIZER)),
        SharedSentencePiece(spark, tokenizer_path(PIECE_TOKENIZER)),
    )
    base_columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = F.when(F.col("n_groups") > 0, F.sha2(corpus.groups_text(), 256)).otherwise(
        ""
    )
    digests = corpus.rows.select("serial", *base_columns, digest.alias("groups_sha256"))
    with_support = digests.join(corpus.link_support(), "serial")
    return with_support.select(*base_columns, "n_best", "count_sum", "groups_sha256")
