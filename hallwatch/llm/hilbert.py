"""Hilbert curve indexing of vectors under random projections and shifts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_AXES = 10
_BITS_PER_AXIS = 6
_MAX_SHIFT = 1 / 3


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell (Skilling, 2004). The first dimension of `coords` is the axis."""
    axes = coords.astype(np.int16)
    bit_masks = [1 << level for level in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_reflected = (axis & mask) != 0
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_reflected, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for mask in bit_masks:
        axes ^= (last_axis & mask != 0) * np.int16(mask - 1)
    keys = np.zeros(axes.shape[1:], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """Hilbert curves, each with its own low-dimensional projection `directions`. Arrays are indexed by axis, curve."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> HilbertCurves:
        """Generate random projections and shifts, and standardise each axis on a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        num_dims = sample.shape[1]
        bases, _ = np.linalg.qr(
            rng.normal(size=(num_curves, max(num_dims, _NUM_AXES), _NUM_AXES))
        )
        directions = bases[:, :num_dims].transpose(2, 0, 1)
        projected = directions @ sample.T
        stddevs = np.maximum(projected.std(axis=2, keepdims=True), 1e-9)
        shifts = rng.uniform(0, _MAX_SHIFT, stddevs.shape)
        return cls(directions, projected.mean(axis=2, keepdims=True), stddevs, shifts)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the vectors' Hilbert keys, one row per curve. tanh spreads points about evenly over the unit cube."""
        scaled = (
            1
            + np.tanh((self.directions @ unit_vectors.T - self.centres) / self.spreads)
        ) / 2
        shifted = (scaled + self.shifts) / (1 + _MAX_SHIFT)
        return hilbert_keys(shifted * (1 << _BITS_PER_AXIS), _BITS_PER_AXIS)
