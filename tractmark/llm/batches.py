"""Helpers for processing Arrow batches as flat NumPy arrays, in slices that bound task memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
# Added to each row's text size so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MiB to 8 MiB, unless the session already sets one.

    Several copies of a batch of long texts are held in memory outside the executor's heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(8 * 2**20))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices with about ``slice_bytes`` of text each. The texts must not be null."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``slice_bytes`` in its ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"], slice_bytes))


def apply_text_udf(
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *other_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function(texts, *other_columns)`` per slice as an Arrow UDF, treating null texts as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                function(*batch[rows].flatten())
                for rows in text_slices(batch.field(0), slice_bytes)
            )

    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it in every filter on its result.
    udf = F.arrow_udf(apply, result_type).asNondeterministic()
    return udf(F.struct(F.coalesce(text, F.lit("")), *other_columns))


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(values: pa.Array) -> list[bytes]:
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row's elements to one float with ``ufunc``. Empty rows produce 0."""
    non_empty = np.diff(offsets) > 0
    results = np.zeros(len(non_empty))
    results[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return results


def matrix_to_binaries(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a binary array with one value per row."""
    return split_at_offsets(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to a matrix with one row per list, zero-padded to ``width``."""
    values = pc.list_flatten(lists).to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the dictionary-encoded words with the row offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    return (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode(), offsets


def hashes32(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh32_intdigest, as_bytes(values)), np.uint32, len(values)
    )


def fingerprints(values: pa.Array) -> list[bytes]:
    """Return a 128-bit hash of each string, wide enough that collisions are negligible in any corpus."""
    return list(map(xxhash.xxh3_128_digest, as_bytes(values)))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned integers, so each output bit depends on all input bits."""
    n_bits = 8 * values.itemsize
    # The leading bits of the golden ratio's fractional part.
    multiplier = values.dtype.type(0x9E3779B97F4A7C15 >> (64 - n_bits) | 1)
    for _ in range(2):
        values = (values ^ (values >> n_bits // 2)) * multiplier
    return values ^ (values >> n_bits // 2)


def odd_constants(count: int, dtype: type, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom odd integers that are deterministic across machines."""
    return (
        mix_bits(
            np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
        ).astype(dtype)
        | 1
    )
