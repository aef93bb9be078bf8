"""Binary quantization of randomly rotated vectors, with guaranteed bounds on inner products.

A code stores the sign bits of a vector after a random rotation. Rotating the signs back gives a
direction that approximates the vector's. The vector decomposes into its *alignment* times that
direction, plus an orthogonal *residual*. A query's inner product with the first component is computed
with popcounts, and the Cauchy-Schwarz inequality bounds its inner product with the second. The
rotation only tightens the bounds; their correctness does not depend on it.
"""

import math
from typing import NamedTuple

import numpy as np

# Intervals are widened by this fraction of the product of the two norms, far more than any floating-point error.
_ROUNDING_TOLERANCE = 1e-9
_QUERY_BIT_PLANES = 6


class Codes(NamedTuple):
    """Per vector: sign bits packed into 64-bit words, alignment, residual norm and back-rotated sign vector norm."""

    words: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray
    sign_lengths: np.ndarray


class IntervalCodes:
    """Encoder for vectors of dimension ``width``. Codes are padded to ``min_bits``, which tightens the bounds."""

    def __init__(self, width: int, min_bits: int = 256, seed: int = 0):
        self.width = width
        self.n_words = math.ceil(max(width, min_bits) / 64)
        self._rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(64 * self.n_words, width))
        )[0]

    def encode(self, vectors: np.ndarray) -> Codes:
        vectors = vectors.astype(float)
        sign_bits = vectors @ self._rotation.T > 0
        directions = np.where(sign_bits, 1.0, -1.0) @ self._rotation
        sign_lengths = np.linalg.norm(directions, axis=1)
        directions /= sign_lengths[:, None]
        alignments = (vectors * directions).sum(axis=1)
        residuals = np.linalg.norm(vectors - alignments[:, None] * directions, axis=1)
        return Codes(_pack_bits(sign_bits), alignments, residuals, sign_lengths)

    def intervals(
        self, codes: Codes, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product of ``query`` with each encoded vector, and its error bound."""
        query = query.astype(float)
        rotated = self._rotation @ query
        max_level = 2**_QUERY_BIT_PLANES - 1
        step = 2 * abs(rotated).max() / max_level
        levels = (
            np.rint(rotated / (step or 1) + max_level / 2)
            .clip(0, max_level)
            .astype(np.uint8)
        )
        quantized = (levels - max_level / 2) * step

        weighted_hamming = np.zeros(len(codes.words), np.int32)
        for plane in reversed(
            _pack_bits(levels >> np.arange(_QUERY_BIT_PLANES)[:, None] & 1)
        ):
            weighted_hamming *= 2
            for column, word in zip(codes.words.T, plane):
                weighted_hamming += np.bitwise_count(column ^ word)
        parallel = (
            step * (max_level * len(levels) / 2 - weighted_hamming) / codes.sign_lengths
        )

        # In the worst case, every query quantization error has the same sign as the code.
        quant_error = abs(rotated - quantized).sum() / codes.sign_lengths
        norm = np.linalg.norm(query)
        ortho = np.sqrt(
            (
                norm**2 * (1 + _ROUNDING_TOLERANCE)
                - np.square((abs(parallel) - quant_error).clip(0))
            ).clip(0)
        )
        bound = codes.alignments * quant_error + codes.residuals * ortho
        return codes.alignments * parallel, bound + _ROUNDING_TOLERANCE * norm * (
            codes.alignments + codes.residuals
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.astype(bool), axis=1).view(np.uint64)
