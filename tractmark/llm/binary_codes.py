"""One-bit quantization of randomly rotated vectors for unbiased cosine estimation (Gao and Long, 2024)."""

import math

import numpy as np


class BinaryCodes:
    """Quantizes unit vectors of dimension ``width`` to ``n_bits`` sign bits, zero-padding them to ``n_bits``."""

    def __init__(self, width: int, min_bits: int = 128, seed: int = 0):
        self.n_bits = 64 * math.ceil(max(width, min_bits) / 64)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(self.n_bits, width))
        )
        self._rotation = (q * np.sign(np.diag(r)) / math.sqrt(self.n_bits)).astype(
            np.float32
        )

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits and correction factor (its cosine with the sign vector)."""
        rotated = unit_vectors.astype(np.float32) @ self._rotation.T
        return np.packbits(rotated > 0, axis=1), abs(rotated).sum(axis=1)

    def estimates(
        self, codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Estimate the cosine similarity between each encoded vector and each of ``unit_vectors``."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return (
            signs
            @ self._rotation
            / factors[:, None]
            @ unit_vectors.astype(np.float32).T
        )

    def standard_errors(self, factors: np.ndarray, cosine: float) -> np.ndarray:
        """Return the standard error of each code's estimate when the true similarity is ``cosine``."""
        return (
            np.sqrt((1 - factors**2).clip(0) * (1 - cosine**2) / (self.n_bits - 1))
            / factors
        )
