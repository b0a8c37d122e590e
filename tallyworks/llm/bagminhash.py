"""Vectorized word shingling and BagMinHash signatures (Ertl, 2018) for batches of texts.

The probability that two signatures match in a given component equals the weighted Jaccard similarity of their bags
(multisets): the sum of the per-shingle minimum counts divided by the sum of the per-shingle maximum counts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Weights are integer counts. Level n covers the weight interval (n - 1, n].
_NUM_LEVELS = float(1 << 32)

# The increment and multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_POINTS_PER_BATCH = 1 << 16


class ShingleBags(NamedTuple):
    """Flattened arrays of each text's distinct shingle hashes and their counts, plus the number of entries per text."""

    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def starts(self) -> np.ndarray:
        """Return the start offset of each text's shingles."""
        return np.cumsum(self.sizes) - self.sizes


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash and count each text's shingles of `shingle_size` words. A shorter or empty text yields a single shingle."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    lengths = words.value_lengths().to_numpy()
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(lengths), shingle_size), 0)
    shingles = np.zeros(len(padded) - shingle_size, np.uint64)
    for i in range(shingle_size):
        shingles = splitmix64(shingles + padded[i : i + len(shingles)])
    starts = np.cumsum(lengths + shingle_size) - lengths - shingle_size
    counts = np.maximum(lengths - shingle_size + 1, 1)
    sorted_shingles = np.concatenate(
        [
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]
    )
    bag_offsets = np.cumsum(counts) - counts
    is_new = np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
    is_new[bag_offsets] = True
    unique_idx = np.flatnonzero(is_new)
    return ShingleBags(
        sorted_shingles[unique_idx],
        np.diff(unique_idx, append=len(sorted_shingles)),
        np.add.reduceat(is_new, bag_offsets),
    )


def compute_signatures(bags: ShingleBags, num_components: int) -> np.ndarray:
    """Return one signature row of `num_components` values per bag.

    Each (shingle, level) pair has a unit-rate Poisson process whose points are assigned to random components. A
    component's value is its earliest arrival time over the levels covered by the shingle counts. To avoid simulating
    every level, a single process represents all levels of a shingle and is split in two only while its next point
    could still lower a component. Each iteration advances all active processes together.
    """
    signatures = np.full((len(bags.sizes), num_components), np.inf)
    bag_ids = np.repeat(np.arange(len(bags.sizes)), bags.sizes)
    low = np.zeros(len(bags.shingles))
    active = _Processes(
        bag_ids,
        bags.counts,
        low,
        low + _NUM_LEVELS,
        bags.shingles,
        _exponential(bags.shingles) / _NUM_LEVELS,
    )
    while len(active.bag):
        is_single_level = active.high - active.low == 1
        groups = (
            _record_points(active.where(is_single_level), signatures),
            *_split_processes(active.where(~is_single_level)),
        )
        max_times = signatures.max(axis=1)
        remaining = [
            group.where(
                (group.low < group.weight) & (group.time < max_times[group.bag])
            )
            for group in groups
        ]
        active = _Processes(*map(np.concatenate, zip(*remaining)))
    # Cast to float32 to mask last-digit differences in logarithms across processors.
    return signatures.astype(np.float32)


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per signature and LSH band, seeded with the band number."""
    values = signatures.view(np.uint32).reshape(len(signatures), num_bands, -1)
    hashes = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(values.shape[2]):
        hashes = splitmix64(hashes + values[:, :, row])
    return hashes.view(np.int64)


def splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    state = (state ^ (state >> 30)) * _FIRST_MULTIPLIER
    state = (state ^ (state >> 27)) * _SECOND_MULTIPLIER
    return state ^ (state >> 31)


class _Processes(NamedTuple):
    """Poisson processes, each covering the levels (`low`, `high`] of one shingle, with their next arrival times.

    The RNG `state` depends on the shingle and the split path but not on the weight, so a shingle's process is
    identical across bags.
    """

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return (
            self
            if len(indices) == len(mask)
            else _Processes(*(column[indices] for column in self))
        )


def _split_processes(parents: _Processes) -> list[_Processes]:
    """Split each process into a lower and an upper child. One inherits the pending point; the other samples a new one.

    Nearly all counts are small, so the tree is unbalanced: it splits at 1, 2, 4 and so on before bisecting.
    """
    split_point = np.minimum(
        np.maximum(2 * parents.low, 1), (parents.low + parents.high) / 2
    )
    in_lower = (
        _uniform(parents.state + _SPLITMIX_INCREMENT) * (parents.high - parents.low)
        < split_point - parents.low
    )
    lower = parents._replace(
        high=split_point, state=splitmix64(parents.state ^ _FIRST_MULTIPLIER)
    )
    upper = parents._replace(
        low=split_point, state=splitmix64(parents.state ^ _SECOND_MULTIPLIER)
    )
    return [
        child._replace(
            time=child.time
            + needs_sample * _exponential(child.state) / (child.high - child.low)
        )
        for child, needs_sample in ((lower, ~in_lower), (upper, in_lower))
    ]


def _record_points(leaves: _Processes, signatures: np.ndarray) -> _Processes:
    """Advance single-level processes and update `signatures` in place. Small batches advance several points at once."""
    num_points = np.clip(
        _POINTS_PER_BATCH // max(1, len(leaves.bag)), 1, signatures.shape[1]
    )
    states = (
        leaves.state
        + _SPLITMIX_INCREMENT * np.arange(2 * num_points + 1, dtype=np.uint64)[:, None]
    )
    arrivals = np.cumsum(np.vstack([leaves.time, _exponential(states[2::2])]), axis=0)
    components = (_uniform(states[1::2]) * signatures.shape[1]).astype(np.int64)
    np.minimum.at(
        signatures.reshape(-1),
        (leaves.bag * signatures.shape[1] + components).ravel(),
        arrivals[:-1].ravel(),
    )
    return leaves._replace(state=states[-1], time=arrivals[-1])


def _uniform(state: np.ndarray) -> np.ndarray:
    return ((splitmix64(state) >> 12).view(np.int64) + 0.5) * 2.0**-52


def _exponential(state: np.ndarray) -> np.ndarray:
    return -np.log(_uniform(state))
