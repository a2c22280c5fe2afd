"""Bags of word shingles and their BagMinHash signatures (Ertl, KDD 2018).

Each pair of a shingle and an integer weight level (1, 2, 3, ...) defines a Poisson process of rate
1, whose points are each assigned to one signature component. A bag's value for a component is the
earliest point across the levels its weights cover. Two bags match on a component if and only if
the earliest point of their union belongs to both, which happens with probability equal to their
weighted Jaccard similarity.

Levels are not enumerated individually. A range of levels is treated as one process with their
combined rate, and is bisected only when its next point is early enough to affect the signature.
All randomness comes from hashing the shingle and the range, so points are consistent across bags.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from veilspan.llm.arrays import (
    STRIDE,
    changes,
    combine_hashes,
    mix_bits,
    run_offsets,
    run_ids,
    run_positions,
    run_sums,
)
from veilspan.llm.words import Words

# With this margin on the coupon collector's bound, about 5% of bags need a longer time horizon.
_HORIZON_MARGIN = 3


@dataclass(frozen=True)
class Bags:
    """A batch of multisets. Bag ``i``'s distinct shingles are at ``offsets[i]:offsets[i + 1]``."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Bags:
        """Build a bag of word shingles for each text.

        A text with fewer than ``shingle_size`` words, even an empty one, produces one shingle.
        """
        words = Words.of(texts)
        # Zero-pad each text so that a short text's shingle doesn't extend into the next text.
        padded = np.zeros(len(words.hashes) + shingle_size * len(texts), np.uint64)
        padded[np.arange(len(words.hashes)) + shingle_size * run_ids(words.counts)] = (
            words.hashes
        )
        rolling_hashes = padded
        for shift in range(1, shingle_size):
            rolling_hashes = rolling_hashes[:-1] * STRIDE + padded[shift:]
        sizes = np.maximum(words.counts - shingle_size + 1, 1)
        text_starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
        shingles = mix_bits(
            rolling_hashes[np.repeat(text_starts, sizes) + run_positions(sizes)]
            + STRIDE
        )

        offsets = run_offsets(sizes)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = changes(shingles)
        is_first[offsets[:-1]] = True
        first_idx = np.flatnonzero(is_first)
        return cls(
            shingles[first_idx],
            np.diff(first_idx, append=len(shingles)),
            np.searchsorted(first_idx, offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return run_sums(self.weights, self.offsets)

    def occurrences(self) -> np.ndarray:
        """Expand the bags into sets by giving each occurrence of a shingle its own hash."""
        return combine_hashes(
            np.repeat(self.shingles, self.weights), run_positions(self.weights)
        )

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit digests for each bag."""
        entry_hashes = combine_hashes(self.shingles, self.weights)
        return run_sums(entry_hashes, self.offsets), run_sums(
            mix_bits(entry_hashes), self.offsets
        )

    def parities(self, n_words: int) -> np.ndarray:
        """Return a bitmap of ``n_words`` 64-bit words per bag; each occurrence toggles one bit."""
        word_indices, bit_indices = np.divmod(self.occurrences() % (64 * n_words), 64)
        bitmaps = np.zeros((len(self.offsets) - 1, n_words), np.uint64)
        np.bitwise_xor.at(
            bitmaps,
            (run_ids(self.sizes), word_indices.view(np.int64)),
            1 << bit_indices,
        )
        return bitmaps

    def similarities(self, other: Bags) -> np.ndarray:
        """Return the exact weighted Jaccard similarity of each bag to its counterpart in ``other``."""
        left_sets, right_sets = (
            np.split(bags.occurrences(), np.cumsum(bags.sizes)[:-1])
            for bags in (self, other)
        )
        intersection_sizes = np.array(
            [
                len(np.intersect1d(a, b, True))
                for a, b in zip(left_sets, right_sets, strict=True)
            ]
        )
        return intersection_sizes / (self.sizes + other.sizes - intersection_sizes)

    def signatures(self, size: int) -> np.ndarray:
        """Compute a signature with ``size`` components for each bag.

        Points are sampled up to a time horizon by which all components are likely to be filled.
        Bags with an empty component are resampled with the horizon doubled, so the result doesn't
        depend on the horizon.
        """
        entry_bag_ids = run_ids(np.diff(self.offsets))
        horizons = size * (math.log(size) + _HORIZON_MARGIN) / self.sizes
        min_times = np.full((len(horizons), size), np.inf)
        pending = slice(None)
        while len(entry_bag_ids[pending]):
            roots = _build_root_processes(
                entry_bag_ids[pending], self.shingles[pending], self.weights[pending]
            )
            for bag_ids, times, draws in _generate_points(
                _split_to_single_levels(roots, horizons), horizons
            ):
                np.minimum.at(
                    min_times.ravel(),
                    bag_ids * size + (draws % size).view(np.int64),
                    times,
                )
            pending = np.isinf(min_times).any(axis=1)[entry_bag_ids]
            horizons = 2 * horizons
        return min_times.view(np.uint64)


class _PoissonProcesses(NamedTuple):
    """Poisson processes over ``width`` levels each, of which the bag covers the first ``reach``."""

    bag: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    reach: np.ndarray
    time: np.ndarray

    def pick(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(column[indices] for column in self))

    @classmethod
    def joined(cls, parts: list[_PoissonProcesses]) -> _PoissonProcesses:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))


def _build_root_processes(
    bag_ids: np.ndarray, shingles: np.ndarray, weights: np.ndarray
) -> Iterator[_PoissonProcesses]:
    """Yield root processes for the level ranges (1, 2, 3-4, 5-8, ...) that each weight overlaps."""
    level_offset = 0
    while len(bag_ids):
        width = max(level_offset, 1)
        seeds = combine_hashes(shingles, np.array([level_offset + 1]))
        widths = np.broadcast_to(width, len(bag_ids))
        yield _PoissonProcesses(
            bag_ids,
            seeds,
            widths,
            weights - level_offset,
            _waiting_times(seeds) / width,
        )
        level_offset += width
        remaining = np.flatnonzero(weights > level_offset)
        bag_ids = bag_ids[remaining]
        shingles = shingles[remaining]
        weights = weights[remaining]


def _split_to_single_levels(
    roots: Iterator[_PoissonProcesses], horizons: np.ndarray
) -> _PoissonProcesses:
    """Bisect processes down to the single covered levels whose first point is within the horizon."""
    leaves, parts = [], roots
    while True:
        active = _PoissonProcesses.joined(
            [
                part.pick((part.time <= horizons[part.bag]) & (part.reach > 0))
                for part in parts
            ]
        )
        leaves.append(active.pick(active.width == 1))
        parents = active.pick(active.width > 1)
        if not len(parents.bag):
            return _PoissonProcesses.joined(leaves)
        # An unbiased seed bit selects the half that inherits the parent's point. The other half
        # samples a new waiting time starting from that point.
        parts, half_width, point_side = [], parents.width // 2, parents.seed & 1
        for side in (0, 1):
            seeds = combine_hashes(parents.seed, np.array([side + 1]))
            times = parents.time + np.where(
                point_side == side, 0, _waiting_times(seeds) / half_width
            )
            parts.append(
                _PoissonProcesses(
                    parents.bag,
                    seeds,
                    half_width,
                    parents.reach - side * half_width,
                    times,
                )
            )


def _generate_points(
    levels: _PoissonProcesses, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bag id, time and random draw of each point within the horizon.

    The number of points sampled per process doubles with each batch.
    """
    batch_size = 1
    while len(levels.bag):
        draws = combine_hashes(
            levels.seed, np.arange(batch_size, 2 * batch_size)[:, None]
        )
        times = np.cumsum(np.vstack([levels.time, _waiting_times(draws)]), axis=0)
        point_idx, level_idx = np.nonzero(times[:-1] <= horizons[levels.bag])
        yield levels.bag[level_idx], times[point_idx, level_idx], mix_bits(
            draws[point_idx, level_idx]
        )
        levels = levels._replace(time=times[-1]).pick(times[-1] <= horizons[levels.bag])
        batch_size *= 2


def _waiting_times(hashes: np.ndarray) -> np.ndarray:
    """Derive standard exponential variates from the high bits of the hashes."""
    return -np.log(((hashes >> 12).view(np.int64) + 0.5) * 2.0**-52)
