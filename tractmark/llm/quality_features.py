"""Two feature views for document quality scoring: one from the text and one from the metadata.

* ``content``: byte and hashed word frequencies, word repetition rates, and the fraction of words
  that are unusual in prose.
* ``metadata``: source, language and declared length, and how typical they are for the source. These
  features do not depend on the text.

Every feature is in the range 0 to 1, quantized to 255 steps.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import array, aliased_columns, with_columns
from tractmark.llm.batches import (
    flatten,
    hashes32,
    lists_to_matrix,
    matrix_to_binaries,
    apply_text_udf,
    reduce_rows,
    offsets_to_row_indices,
    mix_bits,
    split_words,
)
from tractmark.llm.tables import Workspace, document_key
from tractmark.operators.joins import skew_join

_BYTE_BINS = 96
_WORD_BINS = 64
# Match words with no letters, consecutive capitals, a digit, or consecutive punctuation or symbols.
_UNUSUAL_WORD_PATTERNS = (r"^\PL+$", r"\p{Lu}{2}", r"\pN", r"[\pP\pS]{2}")
_SOURCE_BINS = 32
_LANGUAGE_BINS = 8
# Bin 0 is for unknown lengths; the rest are log2 bins of the declared length, starting at 16 characters.
_SIZE_BINS = 13
_CATEGORY_BINS = (_SOURCE_BINS, _LANGUAGE_BINS, _SIZE_BINS)
# A smaller scale regularizes the weights more strongly: a few labels say little about a whole source.
_METADATA_SCALE = 0.3
_SOURCE_PROFILE_EXPRS = (
    "least(log2(n_source) / 40, 1)",
    "n_language / n_source",
    f"mean_size / {_SIZE_BINS}",
    f"sqrt(greatest(mean_square - pow(mean_size, 2), 0)) / {_SIZE_BINS}",
    f"abs(size - mean_size) / {_SIZE_BINS}",
)

# The number of features in each view.
VIEW_DIMENSIONS = {
    "content": _BYTE_BINS + _WORD_BINS + 4 + len(_UNUSUAL_WORD_PATTERNS),
    "metadata": sum(_CATEGORY_BINS) + len(_SOURCE_PROFILE_EXPRS),
}


def extract_features(documents: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``doc`` key, both feature views and ``has_words``. Missing metadata is treated as null."""

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in documents.columns else F.lit(None)

    source, language = (
        F.xxhash64(col_or_null(name).cast("string")) for name in ("source", "lang")
    )
    length = col_or_null("n_chars").try_cast("long")
    size_bin = F.least(
        F.floor(F.log2(F.greatest(length, F.lit(16)))) - 3, F.lit(_SIZE_BINS - 1)
    )
    df = documents.select(
        document_key().alias("doc"),
        F.struct(
            source.alias("source"), F.pmod(language, _LANGUAGE_BINS).alias("language")
        ).alias("origin"),
        F.when(length.isNull(), 0).otherwise(size_bin).alias("size"),
        apply_text_udf(
            _content_features, "content binary, has_words boolean", F.col("text")
        ).alias("read"),
    )
    df = workspace.stage(df)
    categories = f"pmod(origin.source, {_SOURCE_BINS})", "origin.language", "size"
    quantized = (f"rint(255 * {expr})" for expr in _SOURCE_PROFILE_EXPRS)
    metadata = array(f"smallint({value})" for value in (*categories, *quantized))
    return skew_join(df, _compute_source_profiles(df), "origin", "doc").select(
        "doc", "read.*", *aliased_columns(metadata=metadata)
    )


def feature_matrix(rows: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Decode one view of the extracted features into a matrix, with a trailing bias column of ones."""
    if view == "content":
        encoded, _ = flatten(pa.chunked_array(rows[view]).combine_chunks())
        features = encoded.reshape(len(rows), VIEW_DIMENSIONS[view]) / 255
    else:
        encoded = lists_to_matrix(
            rows[view], len(_CATEGORY_BINS) + len(_SOURCE_PROFILE_EXPRS)
        )
        one_hot = [
            np.eye(n_bins)[bins] for n_bins, bins in zip(_CATEGORY_BINS, encoded.T)
        ]
        features = _METADATA_SCALE * np.column_stack(
            [*one_hot, encoded[:, len(_CATEGORY_BINS) :] / 255]
        )
    return np.column_stack([features, np.ones(len(rows))])


def _compute_source_profiles(df: DataFrame) -> DataFrame:
    """Count documents per source and language, and add each source's total count and size statistics."""
    aggregates = aliased_columns(
        n_language="count(*)", sizes="sum(size)", squares="sum(size * size)"
    )
    sum_over_source = "sum({}) OVER (PARTITION BY origin.source)".format
    return with_columns(
        df.groupBy("origin").agg(*aggregates),
        n_source=sum_over_source("n_language"),
        mean_size=f"{sum_over_source('sizes')} / {sum_over_source('n_language')}",
        mean_square=f"{sum_over_source('squares')} / {sum_over_source('n_language')}",
    )


def _content_features(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    features = np.column_stack(
        [_byte_frequencies(texts), *_word_features(words, offsets)]
    )
    encoded = matrix_to_binaries(np.rint(255 * features).astype(np.uint8))
    return pa.StructArray.from_arrays(
        [encoded, np.diff(offsets) > 0], ["content", "has_words"]
    )


def _byte_frequencies(texts: pa.Array) -> np.ndarray:
    """Return square-root byte frequencies. Control characters count as spaces; non-ASCII bytes share a bin."""
    data, offsets = flatten(texts)
    return _sqrt_bin_frequencies(
        data.clip(ord(" "), 127) - ord(" "), _BYTE_BINS, offsets
    )


def _word_features(words: pa.DictionaryArray, offsets: np.ndarray) -> list[np.ndarray]:
    row_indices = offsets_to_row_indices(offsets)
    word_counts = np.diff(offsets).clip(1)
    hashes = hashes32(words.dictionary)[words.indices.to_numpy()]
    lengths = pc.utf8_length(words.dictionary).to_numpy()[words.indices.to_numpy()]
    previous_hashes = np.roll(hashes, 1) * (np.diff(row_indices, prepend=-1) == 0)

    def fraction_per_row(mask: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, mask, offsets) / word_counts

    def flag_duplicates(values: np.ndarray) -> np.ndarray:
        return np.diff(np.sort(row_indices << 32 | values), prepend=-1) == 0

    def flag_matches(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(words.dictionary, pattern))[
            words.indices.to_numpy()
        ]

    return [
        _sqrt_bin_frequencies(hashes % _WORD_BINS, _WORD_BINS, offsets),
        fraction_per_row(hashes == previous_hashes),
        fraction_per_row(flag_duplicates(hashes)),
        fraction_per_row(flag_duplicates(mix_bits(previous_hashes) ^ hashes)),
        fraction_per_row(lengths <= 3),
        *(
            fraction_per_row(flag_matches(pattern))
            for pattern in _UNUSUAL_WORD_PATTERNS
        ),
    ]


def _sqrt_bin_frequencies(
    bins: np.ndarray, n_bins: int, offsets: np.ndarray
) -> np.ndarray:
    lengths = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(lengths)) * n_bins, lengths) + bins
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_bins).reshape(
        -1, n_bins
    )
    return np.sqrt(counts / lengths.clip(1)[:, None])
