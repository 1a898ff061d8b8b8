"""Shifted Hilbert curves over random projections of vectors (Liao et al., 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each with its own low-dimensional projection and bounding cube."""

    projections: np.ndarray
    corners: np.ndarray
    sides: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, n_curves: int, n_axes: int, seed: int) -> HilbertCurves:
        """Draw random orthogonal projections and shifts, and fit the bounding cubes to `sample`."""
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1]
        directions = rng.normal(size=(n_curves, n_dims, min(n_axes, n_dims)))
        projections = np.linalg.qr(directions).Q
        low, median, high = np.quantile(
            sample @ projections, [0.001, 0.5, 0.999], axis=1
        )
        spread = np.maximum(
            (high - low).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        # Random shifts let neighbours split by a cell boundary on one curve stay close on another.
        shifts = rng.uniform(-0.05, 0.05, median.shape) * spread
        return HilbertCurves(projections, median - spread + shifts, 2 * spread)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's index on each curve, clipping outliers to the bounding cube."""
        n_curves, _, n_axes = self.projections.shape
        bits = min(63 // n_axes, 31)
        normalized = (vectors @ self.projections - self.corners[:, None]) / self.sides[
            :, None
        ]
        cells = (
            (np.nan_to_num(normalized).clip(0, 1) * ((1 << bits) - 1))
            .round()
            .astype(np.int64)
        )
        return hilbert_keys(cells.reshape(-1, n_axes), bits).reshape(n_curves, -1).T


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates using Skilling's method (2004)."""
    axes = list(cells.T.copy())
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * is_bit_set
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code. Decode it with a running XOR.
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys
