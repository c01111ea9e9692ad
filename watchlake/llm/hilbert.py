"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

AXES = 8
_BITS = 7


@dataclass(frozen=True)
class Curve:
    """A low-dimensional projection, centred and scaled to the data, with a grid shift."""

    projection: np.ndarray
    centre: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Curve":
        """Fit random projection axes biased towards the sample's high-variance directions."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        axes = (sample - centre).T @ rng.normal(size=(len(sample), AXES))
        std = ((sample - centre) @ axes).std(axis=0)
        return cls(axes / np.where(std > 0, std, 1), centre, rng.random(AXES))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's Hilbert index, using tanh to keep outliers within the grid."""
        normalized = (np.tanh((points - self.centre) @ self.projection / 2) + 1) / 2
        return hilbert_index(
            ((normalized + self.shift) * 2 ** (_BITS - 1)).astype(np.int64), _BITS
        )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates below ``2 ** bits``.

    From the coarsest level down, the lower bits are transformed to their cell's orientation. The
    interleaved result is the index's Gray code (Skilling, "Programming the Hilbert curve", 2004).
    """
    axes = cells.T.copy()
    gray = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * level_bit
            gray = gray << 1 | level_bit
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
