"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are bucketed into bands by size. Two similar sets differ in at most ``distance`` elements, as
given by the smaller set's band. Each band partitions the domain into groups of three parts, and a
set's signatures are its projections onto every pair of parts in a group. A group with no
differences yields three matching signatures and a group with one difference yields one, so similar
sets share at least ``2 * groups - distance`` signatures. Bands use 25% more groups than needed to
guarantee one shared signature, which allows each set's most frequent signatures to be dropped.
"""

import itertools

import numpy as np

from watchlake.llm.collisions import KeyBatch
from watchlake.llm.words import mix, lengths_to_offsets, concat_ranges

_PARTS = 3
_SUBSETS = list(itertools.combinations(range(_PARTS), _PARTS - 1))
_MAX_SET_SIZE = 2**31


class PartEnum:
    """Signature scheme for a Jaccard threshold of ``percent``. Arrays are indexed by size band."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 99:
            raise ValueError("The similarity must be from 50 to 99 percent.")
        upper_bounds = [100 // percent]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // percent)
        self.percent = percent
        self.tops = np.array(upper_bounds)
        self.distance = self.tops * (100 - percent) // percent
        self.groups = self.distance * 5 // 8 + 1
        self.signature_count = self.groups * len(_SUBSETS)
        self.least_shared = 2 * self.groups - self.distance

    def expected_signatures(self, total_elements: int) -> int:
        """Estimate the signature count from the total element count, assuming two bands per set."""
        return int(2 * total_elements * (self.signature_count[-1] / self.tops[-1]))

    def signatures(self, elements: np.ndarray, sizes: np.ndarray) -> KeyBatch:
        """Compute band-tagged signatures for concatenated sets of ascending 64-bit elements.

        Each set gets signatures for its own band and for the band of its smallest possible match.
        Bands that allow no differences are skipped, as exact duplicates are out of scope here.
        """
        size_bands = np.searchsorted(self.tops, sizes)
        lower_bands = np.searchsorted(self.tops, -(-sizes * self.percent // 100))
        rows = np.concatenate(
            [np.arange(len(sizes)), np.flatnonzero(lower_bands < size_bands)]
        )
        bands = np.concatenate([size_bands, lower_bands[lower_bands < size_bands]])
        is_eligible = (self.distance[bands] > 0) & (sizes[rows] > 0)
        rows = rows[is_eligible]
        bands = bands[is_eligible]

        set_elements = elements[
            concat_ranges(lengths_to_offsets(sizes)[rows], sizes[rows])
        ]
        part_sums = _part_sums(
            set_elements, sizes[rows], self.groups[bands] * _PARTS
        ).reshape(-1, _PARTS)
        projections = np.stack(
            [sum(part_sums[:, part] for part in subset) for subset in _SUBSETS], 1
        )
        counts = self.signature_count[bands]
        salts = mix(concat_ranges(bands << 40, counts).view(np.uint64))
        return KeyBatch(
            mix(projections.ravel() + salts), rows.repeat(counts), bands.repeat(counts)
        )


def _part_sums(
    elements: np.ndarray, sizes: np.ndarray, num_parts: np.ndarray
) -> np.ndarray:
    """For each set, split the domain into ``num_parts`` equal ranges and sum elements per range."""
    part_ids = (elements >> 33).view(np.int64) * num_parts.repeat(sizes) >> 31
    part_sizes = np.bincount(
        lengths_to_offsets(num_parts)[:-1].repeat(sizes) + part_ids,
        minlength=num_parts.sum(),
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), elements.cumsum()])
    return np.diff(prefix_sums[lengths_to_offsets(part_sizes)])
