"""Word and character shingles, with MinHash signatures and exact Jaccard similarity."""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractmark.llm.batches import (
    flatten,
    hashes32,
    odd_constants,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix_bits,
    split_words,
)

_BITMAP_BITS = 2048
# Shingle hashes per block, sized to stay in the CPU cache while all hash functions are applied.
_CACHED_SHINGLES = 2**16


class Shingles:
    """The shingles of ``width`` symbols in a batch of texts. A shorter, non-empty text is a single shingle.

    Symbols are positive integers that uniquely identify a word or character within this batch.
    ``symbol_hashes`` maps them to values that are stable across batches; omit it if they already are.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        width: int,
        symbol_hashes: np.ndarray | None = None,
    ):
        lengths = np.diff(offsets)
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        self._symbols = (
            np.insert(symbols, np.repeat(offsets[1:], padding), 0)
            if padding.any()
            else symbols
        )
        self._symbol_hashes = symbol_hashes
        self._width = width
        self._inside_text = np.ones(len(self._symbols), bool)
        self._inside_text[
            np.cumsum(lengths + padding)[lengths > 0, None] - np.arange(1, width)
        ] = False
        self.offsets = lengths_to_offsets(np.maximum(lengths + padding - width + 1, 0))

    def minhashes(self, num_hashes: int) -> np.ndarray:
        """Return each text's MinHash signature of length ``num_hashes``, or zeros for an empty text."""
        hashes = self._hashes()
        non_empty = np.diff(self.offsets) > 0
        starts = np.unique(self.offsets)
        multipliers = odd_constants(num_hashes, np.uint32, seed=1)
        min_hashes = np.empty((num_hashes, len(starts) - 1), np.uint32)
        block_boundaries = np.flatnonzero(
            np.diff(starts[:-1] // _CACHED_SHINGLES, prepend=-1)
        )
        for first, last in pairwise([*block_boundaries, len(starts) - 1]):
            block = hashes[starts[first] : starts[last]]
            block_starts = starts[first:last] - starts[first]
            permuted = np.empty_like(block)
            for row, multiplier in zip(min_hashes[:, first:last], multipliers):
                np.minimum.reduceat(
                    np.multiply(block, multiplier, out=permuted), block_starts, out=row
                )
        signatures = np.zeros((num_hashes, len(non_empty)), np.uint32)
        signatures[:, non_empty] = mix_bits(min_hashes)
        return signatures

    def sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted, collision-free integer codes."""
        codes = self._codes()
        return [
            _unique_codes(codes[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of each text's distinct shingles. Hashes are stable across batches."""
        rows = offsets_to_row_indices(self.offsets)
        codes = self._codes()
        order = np.lexsort((codes, rows))
        is_new = (np.diff(rows, prepend=-1) != 0) | (
            np.diff(codes[order], prepend=-1) != 0
        )
        return rows[is_new], self._hashes(np.uint64)[order[is_new]]

    def similar(
        self, threshold: float
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return an exact predicate for whether text pairs have a Jaccard similarity of at least ``threshold``."""
        numerator, denominator = as_ratio(threshold)
        sets = self.sets()
        sizes = np.array([len(shingles) for shingles in sets])
        bits = np.zeros((len(sets), _BITMAP_BITS), bool)
        bits[
            offsets_to_row_indices(self.offsets), self._hashes() & _BITMAP_BITS - 1
        ] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_diff_size = (
                (sizes[left] + sizes[right])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            # The Hamming distance between two bitmaps is a lower bound on the size of the symmetric difference.
            hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            is_match = (
                np.maximum(hamming_distance, abs(sizes[left] - sizes[right]))
                <= max_diff_size
            )
            for pair in np.flatnonzero(is_match).tolist():
                symmetric_diff = np.setxor1d(
                    sets[left[pair]], sets[right[pair]], assume_unique=True
                )
                is_match[pair] = len(symmetric_diff) <= max_diff_size[pair]
            return is_match

        return is_similar

    def _codes(self) -> np.ndarray:
        base = int(self._symbols.max(initial=0)) + 1
        first, *rest = self._windows(self._symbols)
        codes, upper_bound = first.astype(np.int64), base
        for symbols in rest:
            if upper_bound * base >= 2**63:
                codes, upper_bound = np.unique(codes, return_inverse=True)[1], len(
                    codes
                )
            codes = codes * base + symbols
            upper_bound = upper_bound * base
        return codes[self._inside_text[: len(codes)]]

    def _hashes(self, dtype: type = np.uint32) -> np.ndarray:
        values = (
            self._symbols
            if self._symbol_hashes is None
            else self._symbol_hashes[self._symbols]
        )
        weights = odd_constants(self._width, dtype)
        sums = sum(
            symbols * weight for symbols, weight in zip(self._windows(values), weights)
        )
        return mix_bits(sums[self._inside_text[: len(sums)]])

    def _windows(self, values: np.ndarray) -> list[np.ndarray]:
        n_windows = max(len(values) - self._width + 1, 0)
        return [values[shift : shift + n_windows] for shift in range(self._width)]


def word_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build word shingles, splitting on ASCII whitespace and lowercasing ASCII letters."""
    words, offsets = split_words(pc.ascii_lower(texts))
    symbol_hashes = np.insert(hashes32(words.dictionary), 0, 0)
    return Shingles(words.indices.to_numpy() + 1, offsets, width, symbol_hashes)


def character_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of Unicode code points, lowercasing ASCII letters."""
    data, _ = flatten(pc.ascii_lower(texts))
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return Shingles(
        code_points + 1, lengths_to_offsets(pc.utf8_length(texts).to_numpy()), width
    )


def as_ratio(threshold: float) -> tuple[int, int]:
    """Return the numerator and denominator of the threshold's decimal form, so that ties compare exactly."""
    return Fraction(str(threshold)).limit_denominator(10**6).as_integer_ratio()


def _unique_codes(codes: np.ndarray) -> np.ndarray:
    codes.sort()
    is_new = np.ones(len(codes), bool)
    np.not_equal(codes[1:], codes[:-1], out=is_new[1:])
    return codes[is_new]
