"""Mask personal data and the terms that could be used to infer it (Sánchez and Batet, 2016).

Every identifier in the corpus is a protected entity, as is every name that the caller protects.
Let p(c) be the probability that a random corpus term occurs near entity c, and p(c | t) the same
probability given that the term is t. Then t reveals log p(c | t) / p(c) of the -log p(c) needed to
identify c, and this fraction is its *disclosure*. A surname that only occurs with one e-mail address
fully discloses it, as does a drug prescribed for only one disease; "the" discloses nothing.

A term that reaches the threshold is replaced by its most specific generalisation below the threshold,
or removed if there is none.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.llm.batches import as_bytes, apply_text_udf, slice_batches
from tractmark.llm.identifiers import Mention, find_mentions
from tractmark.llm.protected_names import ProtectedNames
from tractmark.llm.tables import (
    DOCUMENT_KEY_TYPE,
    Workspace,
    left_join_prefiltered,
    keyed_texts,
    packed,
    unpacked,
)
from tractmark.llm.terms import Terms
from tractmark.operators.joins import skew_join

REVEALING_TERM = "term"

_COUNT_BATCH_BYTES = 2 * 2**20
# Numbers are generalised by masking up to this many trailing digits, e.g. 021**.
_MASKED_DIGITS = 3
_MAX_BLOOM_FILTER_WORDS = 2**21


def with_private_spans(
    documents: DataFrame,
    threshold: float = 0.9,
    window: int = 12,
    min_support: int = 2,
    taxonomy: DataFrame | None = None,
    protected: ProtectedNames | None = None,
) -> DataFrame:
    """Add or replace ``spans`` with each text's identifiers and :func:`revealing_terms`, ordered by offset.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``replacement``.
    Identifiers of different kinds may overlap. Term spans never overlap or replace identifier spans.
    The ``protected`` names are treated as identifiers of their own kinds.

    Texts are never truncated. Null and empty texts have no spans. Duplicate rows are preserved and get
    the same spans, other columns are preserved regardless of name, and empty input gives empty output.
    """
    with Workspace(documents.sparkSession) as workspace:
        terms = revealing_terms(
            documents, threshold, window, min_support, taxonomy, protected
        )
        find_spans = partial(
            _find_candidate_spans, sieve=_build_bloom_filter(terms), protected=protected
        )
        schema = (
            f"doc {DOCUMENT_KEY_TYPE}, start long, end long, kind string, term string"
        )
        candidates = workspace.stage(
            keyed_texts(documents).mapInArrow(find_spans, schema)
        )
        identifiers = with_columns(
            candidates.filter("term IS NULL"), replacement="'[' || upper(kind) || ']'"
        )
        candidate_terms = candidates.filter("term IS NOT NULL")
        matched_terms = skew_join(
            candidate_terms, terms.select("term", "replacement"), "term", "doc, start"
        )
        spans_agg = aliased_columns(
            spans="sort_array(collect_set(struct(start, end, kind, replacement)))"
        )
        doc_spans = workspace.keep(
            identifiers.unionByName(matched_terms).groupBy("doc").agg(*spans_agg)
        )
    return unpacked(
        left_join_prefiltered(packed(documents), doc_spans, "doc"),
        spans=F.expr("coalesce(spans, array())"),
    )


def sanitised_text(text: str = "text", spans: str = "spans") -> Column:
    """Return the text with its spans replaced. Overlapping spans are merged, and null text stays null."""

    def sanitise_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(span_lists), 0)
        sanitised = map(
            _replace_spans,
            texts.filter(has_spans).to_pylist(),
            span_lists.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(sanitised, texts.type))

    return F.when(
        F.col(text).isNotNull(),
        apply_text_udf(sanitise_batch, "string", F.col(text), F.col(spans)),
    )


def revealing_terms(
    documents: DataFrame,
    threshold: float = 0.9,
    window: int = 12,
    min_support: int = 2,
    taxonomy: DataFrame | None = None,
    protected: ProtectedNames | None = None,
) -> DataFrame:
    """Return each ``term`` whose ``disclosure`` of any entity reaches ``threshold``, with its ``replacement``.

    Terms are lowercased alphanumeric runs. A term is near a mention if it is within ``window`` terms of
    it. Duplicated text adds no evidence: near a given entity, a term counts once per distinct context
    (its previous and next term), and it needs at least ``min_support`` such contexts to be scored.

    ``taxonomy`` has one row per ``term``, with a ``broader`` array of increasingly general words. Numbers
    not in the taxonomy have their trailing digits masked. A generalisation is scored over all the terms
    it covers, so one that covers no other term is rejected. If all are rejected, the replacement is empty.
    """
    texts = keyed_texts(documents).select("text")
    with Workspace(documents.sparkSession) as workspace:
        find_nearby_terms = partial(
            _terms_near_mentions, window=window, protected=protected
        )
        nearby_terms = texts.mapInArrow(
            find_nearby_terms, "entity long, term string, before string, after string"
        )
        contexts = nearby_terms.groupBy(
            "entity", "term", F.xxhash64("before", "after")
        ).count()
        pairs = contexts.groupBy("entity", "term").agg(
            *aliased_columns(n_near="sum(count)", n_wordings="count(*)")
        )
        pairs = workspace.stage(pairs)
        counts = (
            texts.mapInArrow(_count_terms, "term string, n long")
            .groupBy("term")
            .agg(*aliased_columns(n="sum(n)"))
        )
        vocabulary = workspace.stage(_with_generalisations(counts, taxonomy))
        disclosures = _compute_disclosures(pairs, vocabulary, min_support, workspace)
        revealing = disclosures.filter(f"disclosure >= {threshold}")
        revealing = workspace.stage(
            revealing.groupBy("term").agg(
                *aliased_columns(disclosure="max(disclosure)")
            )
        )

        candidates = revealing.join(vocabulary, "term").selectExpr(
            "term AS own", "disclosure", "posexplode_outer(broader) AS (level, term)"
        )
        rejected = revealing.selectExpr("term", "true AS refused")
        flagged = skew_join(
            workspace.stage(candidates), rejected, "term", "own", "left"
        )
        replacement_expr = (
            "coalesce(min_by(term, level) FILTER (WHERE refused IS NULL), '')"
        )
        replacements = flagged.groupBy("own", "disclosure").agg(
            *aliased_columns(replacement=replacement_expr)
        )
        return workspace.keep(replacements.withColumnRenamed("own", "term"))


def _with_generalisations(terms: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    prefix_lengths = (
        f"sequence(length(term) - 1, greatest(length(term) - {_MASKED_DIGITS}, 1), -1)"
    )
    masked_numbers = (
        f"transform({prefix_lengths}, n -> rpad(left(term, n), length(term), '*'))"
    )
    fallback_expr = f"if(term RLIKE '^[0-9]{{2,}}$', {masked_numbers}, array())"
    if taxonomy is None:
        return with_columns(terms, broader=fallback_expr)
    lookup = taxonomy.groupBy(F.lower("term").alias("term")).agg(
        *aliased_columns(listed="min(array_compact(broader))")
    )
    joined = terms.join(lookup, "term", "left")
    return with_columns(joined, broader=f"coalesce(listed, {fallback_expr})").drop(
        "listed"
    )


def _compute_disclosures(
    pairs: DataFrame, vocabulary: DataFrame, min_support: int, workspace: Workspace
) -> DataFrame:
    """Compute the disclosure of each entity by each nearby term or generalisation that meets ``min_support``."""
    expand_term_expr = "explode(array_union(array(term), broader))"
    generalisations = vocabulary.filter("size(broader) > 0").select("term", "broader")
    enriched_pairs = skew_join(pairs, generalisations, "term", "entity", "left")
    enriched_pairs = with_columns(enriched_pairs, broader="coalesce(broader, array())")
    supported_pairs = workspace.stage(
        with_columns(enriched_pairs, term=expand_term_expr)
        .groupBy("entity", "term")
        .agg(*aliased_columns(n_near="sum(n_near)", n_wordings="sum(n_wordings)"))
        .filter(f"n_wordings >= {min_support}")
    )
    entity_counts = pairs.groupBy("entity").agg(
        *aliased_columns(n_around="sum(n_near)")
    )
    term_counts = (
        with_columns(vocabulary, term=expand_term_expr)
        .groupBy("term")
        .agg(*aliased_columns(n="sum(n)"))
    )
    joined = skew_join(
        workspace.stage(skew_join(supported_pairs, entity_counts, "entity", "term")),
        term_counts,
        "term",
        "entity",
    )
    n_terms = vocabulary.agg(F.sum("n")).first()[0] or 1
    prior = f"n_around / {n_terms}L"
    posterior = "n_wordings / (n_wordings + n - n_near)"
    return joined.select(
        "term",
        *aliased_columns(disclosure=f"1 - try_divide(ln({posterior}), ln({prior}))"),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _COUNT_BATCH_BYTES):
        terms = Terms(batch["text"])
        yield pa.record_batch({"term": terms.distinct, "n": np.bincount(terms.index)})


def _find_mentions(
    texts: pa.Array, protected: ProtectedNames | None
) -> dict[int, list[Mention]]:
    mentions_by_row = find_mentions(texts)
    for row, mention in protected.find(texts) if protected else ():
        mentions_by_row.setdefault(row, []).append(mention)
    return mentions_by_row


def _terms_near_mentions(
    batches: Iterator[pa.RecordBatch], window: int, protected: ProtectedNames | None
) -> Iterator[pa.RecordBatch]:
    """Yield one row per entity and nearby term occurrence. Entities are represented by their hashes."""
    for batch in slice_batches(batches):
        if not (mentions_by_row := _find_mentions(batch["text"], protected)):
            continue
        terms, occurrences = Terms(batch["text"].take(list(mentions_by_row))), set()
        for row, mentions in enumerate(mentions_by_row.values()):
            text_range = terms.of_text(row)
            for mention in mentions:
                entity = (
                    xxhash.xxh3_64_intdigest(f"{mention.kind} {mention.value}".encode())
                    >> 1
                )
                overlap = terms.overlapping(row, mention)
                nearby = range(
                    max(overlap.start - window, text_range.start),
                    min(overlap.stop + window, text_range.stop),
                )
                occurrences.update(
                    (entity, i, max(i - 1, text_range[0]), min(i + 1, text_range[-1]))
                    for i in nearby
                )
        entities, *position_arrays = np.array(list(occurrences), np.int64).T
        columns = [
            entities,
            *(
                terms.distinct.take(terms.index[positions])
                for positions in position_arrays
            ),
        ]
        yield pa.record_batch(columns, ["entity", "term", "before", "after"])


def _build_bloom_filter(terms: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of term checksums, at most 16 MiB. A later join drops the false positives."""
    words = np.zeros(min(4 * terms.count() + 1, _MAX_BLOOM_FILTER_WORDS), np.int64)
    word_index = f"crc32(term) DIV 64 % {len(words)}"
    bit_mask = "shiftleft(1L, int(crc32(term) % 64))"
    nonzero_words = (
        terms.groupBy(*aliased_columns(word=word_index))
        .agg(*aliased_columns(bits=f"bit_or({bit_mask})"))
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(words)


def _find_candidate_spans(
    batches: Iterator[pa.RecordBatch],
    sieve: Broadcast,
    protected: ProtectedNames | None,
) -> Iterator[pa.RecordBatch]:
    """Yield a span for every mention, and for every term outside a mention that passes the Bloom filter."""
    column_names = ["doc", "start", "end", "kind", "term"]
    words = sieve.value
    for batch in slice_batches(batches, _COUNT_BATCH_BYTES):
        terms = Terms(batch["text"])
        checksums = np.fromiter(map(zlib.crc32, as_bytes(terms.distinct)), np.int64)
        is_candidate = (
            words[checksums // 64 % len(words)] >> checksums % 64 & 1
        ).astype(bool)[terms.index]
        mentions_by_row = _find_mentions(batch["text"], protected)
        mentions = [
            (row, mention)
            for row, row_mentions in mentions_by_row.items()
            for mention in row_mentions
        ]
        for row, mention in mentions:
            is_candidate[terms.overlapping(row, mention)] = False
        if mentions:
            rows, kinds, starts, ends, _ = map(
                list, zip(*((row, *mention) for row, mention in mentions))
            )
            null_terms = pa.nulls(len(rows), pa.string())
            yield pa.record_batch(
                [batch["doc"].take(rows), starts, ends, kinds, null_terms], column_names
            )
        rows, starts, ends = terms.places(np.flatnonzero(is_candidate))
        kinds = pa.repeat(REVEALING_TERM, len(rows))
        candidate_terms = terms.distinct.take(terms.index[is_candidate])
        yield pa.record_batch(
            [batch["doc"].take(rows), starts, ends, kinds, candidate_terms],
            column_names,
        )


def _replace_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
