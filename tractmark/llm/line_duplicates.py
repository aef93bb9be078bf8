"""Corpus-wide removal of exact and near-duplicate lines."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import evaluate_once, aliased_columns, with_columns
from tractmark.llm.minhash import (
    KeyPass,
    plan_shared_key_passes,
    compute_signatures,
    find_similarity_classes,
)
from tractmark.llm.shingles import Shingles, character_shingles
from tractmark.llm.tables import (
    DOCUMENT_KEY_TYPE,
    Workspace,
    left_join_prefiltered,
    keyed_texts,
    might_contain,
    packed,
    unpacked,
)
from tractmark.operators.joins import skew_join

_REMAINING_LINES_SQL = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
_CLEANED_TEXT_SQL = (
    rf"if(removed IS NULL, row.text, array_join({_REMAINING_LINES_SQL}, '\n'))"
)


@dataclass(frozen=True)
class LshBands:
    """LSH banding scheme with ``n_keys`` bands of ``key_hashes`` MinHash values each.

    The defaults give 99.8% recall for pairs with a similarity of 0.8, and 99.99% at 0.85.
    """

    n_keys: int = 20
    key_hashes: int = 6

    def turns(self, signatures: DataFrame, workspace: Workspace) -> list[KeyPass]:
        def assign_buckets(key_pass: KeyPass, df: DataFrame) -> DataFrame:
            return key_pass(df).withColumnRenamed("key", "group")

        return [
            partial(assign_buckets, keys)
            for keys in plan_shared_key_passes(signatures, self.n_keys, workspace)
        ]


@dataclass(frozen=True)
class _LineUnits:
    shingle_chars: int
    item_type = f"struct<doc: {DOCUMENT_KEY_TYPE}, line_no: int>"

    def split(self, documents: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        doc_lines = pc.split_pattern(documents["text"], "\n")
        lines = pc.ascii_trim_whitespace(doc_lines.flatten())
        doc_indices = doc_lines.value_parent_indices().to_numpy()
        line_numbers = (
            np.arange(len(lines), dtype=np.int32)
            - doc_lines.offsets.to_numpy()[doc_indices]
        )
        items = pa.StructArray.from_arrays(
            [documents["doc"].take(doc_indices), line_numbers], ["doc", "line_no"]
        )
        non_empty = pc.not_equal(lines, "")
        return items.filter(non_empty), lines.filter(non_empty)

    def shingles(self, texts: pa.Array) -> Shingles:
        return character_shingles(pc.ascii_trim_whitespace(texts), self.shingle_chars)

    def texts(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        candidate_docs = documents.filter(
            might_contain(items.select("item.doc"), "doc")
        )
        lines = candidate_docs.select(
            "doc", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "text")
        )
        return lines.selectExpr("struct(doc, line_no) AS item", "text").filter(
            might_contain(items, "item")
        )


def remove_duplicate_lines(
    documents: DataFrame,
    shingle_chars: int = 5,
    threshold: float = 0.8,
    bands: LshBands = LshBands(),
) -> DataFrame:
    """Return every row, with duplicate lines removed from ``text`` and counted in ``lines_removed``.

    Two lines are linked if their character shingle sets have a Jaccard similarity of at least ``threshold``,
    verified on the full sets. In each connected component, only the first line in corpus order is kept.

    Lines are split on line feeds and compared without truncation, after trimming ASCII whitespace and
    lowercasing A to Z. A line shorter than the shingle size is a single shingle. Blank lines and null
    texts are unchanged, and a text with all its lines removed becomes empty. Duplicate rows are treated
    as one document and get the same result. Other columns pass through, except that an existing
    ``lines_removed`` is overwritten. Empty input produces empty output.
    """
    with Workspace(documents.sparkSession) as workspace:
        dupes = _find_duplicate_lines(
            keyed_texts(documents),
            _LineUnits(shingle_chars),
            threshold,
            bands,
            workspace,
        )
        removals = workspace.keep(
            dupes.groupBy("item.doc").agg(
                *aliased_columns(removed="collect_set(item.line_no)")
            )
        )
    n_removed = F.expr("if(removed IS NULL, 0, size(removed))")
    return unpacked(
        _with_lines(documents, removals),
        text=F.expr(_CLEANED_TEXT_SQL),
        lines_removed=n_removed,
    )


def remove_duplicate_lines_and_fragments(
    documents: DataFrame,
    copy_share: float = 0.5,
    shingle_chars: int = 5,
    threshold: float = 0.8,
    bands: LshBands = LshBands(),
) -> DataFrame:
    """Deduplicate lines as in :func:`remove_duplicate_lines`, then drop rows left blank or as fragments.

    A text is a fragment of a near-duplicate if the lines removed as duplicates of a single earlier document
    exceed ``copy_share`` of the byte length of each of the two texts. A short text that only has boilerplate
    removed is kept. No columns are added.
    """
    texts = keyed_texts(documents)
    sizes = texts.selectExpr("doc AS origin", "octet_length(text) AS size").distinct()
    aggs = aliased_columns(
        removed="flatten(collect_list(lost))",
        origins="collect_list(struct(size, lost)) FILTER (WHERE origin != doc)",
    )
    with Workspace(documents.sparkSession) as workspace:
        dupes = _find_duplicate_lines(
            texts, _LineUnits(shingle_chars), threshold, bands, workspace
        )
        by_origin = dupes.groupBy(*aliased_columns(doc="item.doc", origin="first.doc"))
        removed_by_origin = workspace.stage(
            by_origin.agg(*aliased_columns(lost="collect_set(item.line_no)"))
        )
        removals = workspace.keep(
            skew_join(removed_by_origin, sizes, "origin", "doc")
            .groupBy("doc")
            .agg(*aggs)
        )
    removed_bytes = "reduce(origin.lost, 0L, (total, line_no) -> total + octet_length(lines[line_no]))"
    max_size = "greatest(origin.size, octet_length(row.text))"
    is_fragment = (
        f"exists(origins, origin -> {removed_bytes} > {copy_share!r}D * {max_size})"
    )
    cleaned_df = with_columns(
        _with_lines(documents, removals), text=evaluate_once(_CLEANED_TEXT_SQL)
    )
    filtered_df = cleaned_df.filter(
        rf"removed IS NULL OR text RLIKE '\\S' AND NOT {is_fragment}"
    )
    return unpacked(filtered_df, text=F.col("text"))


def _find_duplicate_lines(
    texts: DataFrame,
    line_units: _LineUnits,
    threshold: float,
    bands: LshBands,
    workspace: Workspace,
) -> DataFrame:
    """Return each duplicate line as ``item``, along with the ``first`` line of its connected component."""
    signatures = workspace.stage(compute_signatures(texts, line_units, bands))
    return find_similarity_classes(
        texts, signatures, line_units, bands, threshold, workspace
    ).filter("item != first")


def _with_lines(documents: DataFrame, removals: DataFrame) -> DataFrame:
    joined = left_join_prefiltered(packed(documents), removals, "doc")
    return with_columns(
        joined, lines=evaluate_once(r"if(removed IS NULL, NULL, split(row.text, '\n'))")
    )
