"""Matching statistics over a run-length compressed Burrows-Wheeler transform (BWT) sampled at run boundaries.

Implements the r-index of Gagie, Navarro and Prezza (2020). Patterns are streamed through it following Boucher et al.
(2021), vectorized across each batch.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Bytes are stored as their value plus one, reserving zero as the string terminator.
_END, _LETTERS = 0, 257


class Strings(NamedTuple):
    """Concatenated, terminated byte strings. Strings with different group ids (`families`) never match."""

    letters: np.ndarray
    lengths: np.ndarray
    families: np.ndarray

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        group_ids: np.ndarray,
    ) -> "Strings":
        """Build strings from slices of a byte array."""
        letters = (
            data.take(concat_ranges(starts, lengths + 1), mode="clip").astype(np.int16)
            + 1
        )
        letters[np.cumsum(lengths + 1) - 1] = _END
        return cls(letters, lengths, group_ids)

    def symbols(self) -> np.ndarray:
        """Return the letters mapped to a disjoint alphabet for each group."""
        return (
            np.repeat(self.families.astype(np.int64) * _LETTERS, self.lengths + 1)
            + self.letters
        )


class RunLengthIndex:
    """An r-index that stores five integers per BWT run and the text for measuring matches, but not the suffix array.

    Runs are sorted by (symbol, row), so one binary search finds the run at a row or the nearest runs of that symbol.
    """

    def __init__(self, strings: Strings):
        symbols = strings.symbols()
        text_positions = (build_suffix_array(symbols) - 1) % len(symbols)
        bwt = symbols[text_positions]
        run_starts = np.flatnonzero(np.append(True, bwt[1:] != bwt[:-1]))
        run_order = np.argsort(bwt[run_starts], kind="stable")
        run_lengths = np.diff(run_starts, append=len(symbols))[run_order]
        run_starts = run_starts[run_order]
        self._letters = strings.letters
        self._rows = len(symbols)
        self._lengths = run_lengths
        self._keys = bwt[run_starts] * self._rows + run_starts
        self._next_rows = np.cumsum(run_lengths) - run_lengths
        self._first_samples = text_positions[run_starts]
        self._last_samples = text_positions[run_starts + run_lengths - 1]

    @property
    def runs(self) -> int:
        """The index size in BWT runs, which scales with the strings' distinct content rather than their length."""
        return len(self._keys)

    def matching_statistics(self, patterns: Strings, max_length: int) -> np.ndarray:
        """Return the length of the longest indexed match at each position of `patterns`, capped at `max_length`.

        Each pattern is scanned backwards while tracking a BWT row of its longest match. If the row's symbol equals the
        next one read, the match is extended. Otherwise the best match is at that symbol's nearest run above or below.
        """
        text_windows = sliding_window_view(
            np.pad(self._letters, (0, max_length)), max_length
        )
        pattern_windows = sliding_window_view(
            np.pad(patterns.letters - (patterns.letters == _END), (0, max_length)),
            max_length,
        )
        symbols = patterns.symbols()
        statistics = np.zeros(len(patterns.letters), np.int32)
        positions = np.cumsum(patterns.lengths + 1) - 2
        rows = np.zeros(len(positions), np.int64)
        lengths = np.zeros(len(positions), np.int32)
        while len(positions):
            if not (is_active := patterns.letters[positions] != _END).all():
                positions = positions[is_active]
                rows = rows[is_active]
                lengths = lengths[is_active]
            current_symbols = symbols[positions]
            keys = current_symbols * self._rows + rows
            runs = self._keys.searchsorted(keys, "right") - 1
            run_offsets = keys - self._keys[runs]
            rows = self._next_rows[runs] + run_offsets
            lengths = lengths + 1
            mismatches = np.flatnonzero(
                (run_offsets < 0) | (run_offsets >= self._lengths[runs])
            )
            if len(mismatches):
                rows[mismatches], lengths[mismatches] = self._jump(
                    runs[mismatches],
                    current_symbols[mismatches],
                    pattern_windows[positions[mismatches]],
                    text_windows,
                )
            statistics[positions], positions = lengths, positions - 1
        return np.minimum(statistics, max_length)

    def _jump(
        self,
        prev_runs: np.ndarray,
        symbols: np.ndarray,
        pattern_windows: np.ndarray,
        text_windows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and length of the longer match: at the end of the previous run or the start of the next."""

        def compute_match_lengths(runs: np.ndarray, samples: np.ndarray) -> np.ndarray:
            # The first letters always match if the run has the symbol, so an argmax of 0 means there is no mismatch.
            first_mismatch = (text_windows[samples[runs]] != pattern_windows).argmax(
                axis=1
            )
            return np.where(
                first_mismatch, first_mismatch, pattern_windows.shape[1]
            ) * (self._keys[runs] // self._rows == symbols)

        next_runs = np.minimum(prev_runs + 1, self.runs - 1)
        prev_lengths = compute_match_lengths(prev_runs, self._last_samples)
        next_lengths = compute_match_lengths(next_runs, self._first_samples)
        rows = np.where(
            prev_lengths > next_lengths,
            self._next_rows[prev_runs] + self._lengths[prev_runs] - 1,
            self._next_rows[next_runs],
        )
        return rows, np.maximum(prev_lengths, next_lengths)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. Terminators sort by position."""
    suffix_array = np.argsort(symbols, kind="stable")
    ranks = np.empty(len(suffix_array), np.int64)
    tied_rows = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    is_bucket_start = np.append(True, keys[1:] != keys[:-1]) | (keys % _LETTERS == _END)
    prefix_length = 1
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        bucket_starts = np.maximum.accumulate(tied_rows * is_bucket_start)
        ranks[suffixes] = bucket_starts
        unresolved = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        tied_rows = tied_rows[unresolved]
        suffixes = suffixes[unresolved]
        keys = (
            bucket_starts[unresolved] * len(suffix_array)
            + ranks[suffixes + prefix_length]
        )
        key_order = np.argsort(keys, kind="stable")
        suffix_array[tied_rows], is_bucket_start, prefix_length = (
            suffixes[key_order],
            np.diff(keys[key_order], prepend=-1) != 0,
            2 * prefix_length,
        )
    return suffix_array


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
