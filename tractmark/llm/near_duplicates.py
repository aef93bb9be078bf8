"""Near-duplicate document detection using MinHash with tensored banding (Christiani, 2019)."""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tractmark.functions.basics import array, aliased_columns, with_columns
from tractmark.llm.minhash import (
    KeyPass,
    plan_shared_key_passes,
    compute_signatures,
    find_similarity_classes,
)
from tractmark.llm.shingles import Shingles, word_shingles
from tractmark.llm.tables import (
    DOCUMENT_KEY_TYPE,
    Workspace,
    left_join_prefiltered,
    keyed_texts,
    might_contain,
    packed,
    unpacked,
)


class TensoredBanding:
    """LSH banding that keys each hash table on a pair of half keys, one from each of two collections.

    ``m`` half keys per collection give ``m * m`` tables from the MinHash values that ``m`` ordinary tables
    would need. ``m`` is the smallest size for which a pair at the threshold collides in no table with probability
    at most ``false_negative_rate``. At 0.85, that is 169 tables from 78 values instead of 1,014.
    """

    def __init__(
        self, threshold: float, false_negative_rate: float = 1e-5, half_hashes: int = 3
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        half_key_mismatch_prob = max(1 - threshold**half_hashes, false_negative_rate)
        self.collection_size = math.ceil(
            math.log(false_negative_rate / 2) / math.log(half_key_mismatch_prob)
        )
        self.n_keys = 2 * self.collection_size
        self.key_hashes = half_hashes

    def turns(self, signatures: DataFrame, workspace: Workspace) -> list[KeyPass]:
        """Plan the passes. One table per first half key runs first: these link most groups, saving work later."""
        size = self.collection_size

        def explode_buckets(
            key_pass: KeyPass, shifts: range, rows: DataFrame
        ) -> DataFrame:
            bucket_keys = array(
                f"xxhash64(key, keys[{size} + (place + {shift}) % {size}])"
                for shift in shifts
            )
            return with_columns(key_pass(rows), group=f"explode({bucket_keys})")

        # Skip first half keys that are unique to one document, since they cannot collide in any table.
        key_passes = plan_shared_key_passes(signatures, size, workspace)
        return [
            partial(explode_buckets, key_pass, shifts)
            for shifts in (range(1), range(1, size))
            for key_pass in key_passes
        ]


@dataclass(frozen=True)
class _DocumentUnits:
    shingle_words: int
    item_type = DOCUMENT_KEY_TYPE

    def split(self, documents: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        return documents["doc"], documents["text"]

    def shingles(self, texts: pa.Array) -> Shingles:
        return word_shingles(texts, self.shingle_words)

    def texts(self, documents: DataFrame, candidates: DataFrame) -> DataFrame:
        return documents.withColumnRenamed("doc", "item").filter(
            might_contain(candidates, "item")
        )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: TensoredBanding | None = None,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns, for every row, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether it is that document). Every link is verified on the full shingle sets.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle forms
    a single shingle; a text that is null or has no words has no shingles and matches nothing. Texts are
    never truncated. Duplicate rows get the same result, and a null id represents a component only if
    all its ids are null. Other columns are ignored, and empty input gives empty output.
    """
    with Workspace(documents.sparkSession) as workspace:
        signatures, classes = _find_duplicate_classes(
            documents, shingle_words, threshold, banding, workspace
        )
        rows = left_join_prefiltered(
            signatures.select("item", "n_shingles"), workspace.stage(classes), "item"
        )
        result_columns = aliased_columns(
            component_id="coalesce(first, item).doc_id",
            kept="coalesce(first, item) = item",
        )
        return workspace.keep(rows.select("item.doc_id", "n_shingles", *result_columns))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: TensoredBanding | None = None,
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their columns and one copy of each duplicate row.

    Rows with no words are always kept.
    """
    with Workspace(documents.sparkSession) as workspace:
        _, classes = _find_duplicate_classes(
            documents, shingle_words, threshold, banding, workspace
        )
        keep_flags = workspace.keep(
            classes.selectExpr("item AS doc", "item = first AS kept")
        )
    rows = packed(documents)
    maybe_duplicate = might_contain(keep_flags, "doc")
    flagged_rows = rows.filter(maybe_duplicate).join(keep_flags, "doc", "left")
    representatives = flagged_rows.filter("kept").dropDuplicates(["doc"])
    unique_rows = rows.filter(~maybe_duplicate).unionByName(
        flagged_rows.filter("kept IS NULL").drop("kept")
    )
    return unpacked(unique_rows.unionByName(representatives.drop("kept")))


def _find_duplicate_classes(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    banding: TensoredBanding | None,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    banding = banding or TensoredBanding(threshold)
    units = _DocumentUnits(shingle_words)
    texts = keyed_texts(documents)
    signatures = workspace.stage(
        compute_signatures(texts, units, banding, count_shingles=True)
    )
    non_empty = signatures.filter("n_shingles > 0")
    return (
        signatures,
        find_similarity_classes(
            texts, non_empty, units, banding, threshold, workspace
        ).distinct(),
    )
