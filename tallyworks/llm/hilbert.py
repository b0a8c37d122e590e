"""Hilbert curve sort keys for random projections of vectors."""

from dataclasses import dataclass

import numpy as np

# Maximum shift as a fraction of the data range. Shifting makes different curves separate different neighbours.
_MAX_SHIFT = 1 / 3


@dataclass(frozen=True)
class ShiftedCurves:
    """A set of `count` shifted Hilbert curves, each with its own `axes` random directions and 2^`bits` cells per axis."""

    count: int = 6
    axes: int = 16
    bits: int = 8
    seed: int = 0

    def keys(self, unit_vectors: np.ndarray, curve_idx: int) -> np.ndarray:
        """Return each vector's key on the given curve as a row of bytes."""
        rng = np.random.default_rng([self.seed, curve_idx])
        shift = rng.uniform(0, _MAX_SHIFT, self.axes)
        projected = unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], self.axes)
        )
        # Projections are standard normal, so the logistic function maps them to roughly uniform values in (0, 1).
        normalized = 1 / (1 + np.exp(-1.7 * projected))
        cells = (normalized + shift) / (1 + _MAX_SHIFT) * (1 << self.bits)
        return hilbert_keys(cells.astype(np.uint32), self.bits)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each grid cell's Hilbert index as a lexicographically sortable row of bytes (Skilling, 2004)."""
    axes = cells.T.copy()
    levels = range(bits - 1, 0, -1)
    for level in levels:
        low_bits_mask = np.uint32((1 << level) - 1)
        for axis in axes:
            invert_mask = ((axis >> level) & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for level in levels:
        axes ^= ((last_axis >> level) & 1) * np.uint32((1 << level) - 1)
    interleaved_bits = np.concatenate(
        [((axes >> level) & 1).astype(np.uint8) for level in (*levels, 0)]
    )
    return np.packbits(interleaved_bits.T, axis=1)
