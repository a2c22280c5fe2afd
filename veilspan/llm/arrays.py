"""NumPy helpers for 64-bit hashes and ragged arrays (flat values plus offsets)."""

from collections.abc import Iterator

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. At least one input must already be hashed."""
    return mix_bits(
        first.astype(np.uint64, copy=False)
        + second.astype(np.uint64, copy=False) * STRIDE
    )


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each value: lengths 2, 0, 1 give 0, 0, 2."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each value's position within its run: lengths 2, 0, 1 give 0, 1, 0."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def batch_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into consecutive batches.

    Excluding its first item, the sizes in each batch sum to less than ``target_size``.
    """
    batch_starts = np.flatnonzero(changes(np.cumsum(sizes) // target_size))
    return np.split(np.arange(len(sizes)), batch_starts[1:])


class HashIndex:
    """Finds a fixed list of hashes in large arrays. A bitmap prefilter rejects most non-matches."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        prefix_bits = min(max(len(hashes).bit_length() + 6, 16), 24)
        self._shift = 64 - prefix_bits
        self._bitmap = np.zeros(2**prefix_bits, bool)
        self._bitmap[hashes >> self._shift] = True

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        """Return a membership mask that may have false positives but no false negatives."""
        return self._bitmap[(values >> self._shift).view(np.int64)]

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into ``values`` and the hash list."""
        (pairs,) = self.find_in_batches(values, np.iinfo(np.int64).max)
        return pairs

    def find_in_batches(
        self, values: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the same matches as ``find``, in batches of roughly ``batch_size`` pairs."""
        candidates = np.flatnonzero(self.may_hold(values))
        starts = np.searchsorted(self._sorted, values[candidates], "left")
        counts = np.searchsorted(self._sorted, values[candidates], "right") - starts
        for batch in batch_by_size(counts, batch_size):
            match_indices = np.repeat(starts[batch], counts[batch]) + run_positions(
                counts[batch]
            )
            yield np.repeat(candidates[batch], counts[batch]), self._order[
                match_indices
            ]
