"""Vectorized Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010).

The top four bits of a 64-bit word select how its 60 payload bits are divided among ids, with the first id in the
lowest bits. Words never span blocks of `BLOCK_IDS` ids, so each block can be decoded independently. Ids of `ESCAPE` or
more would use up most of a word, so they are encoded as `ESCAPE` and their values are stored separately.
"""

from typing import NamedTuple

import numpy as np

# Ids per word and bits per id for selectors 0 to 15.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

BLOCK_IDS = 512
ESCAPE = (1 << 20) - 1

_PAYLOAD_BITS = 60


class PackedIds(NamedTuple):
    """Encoded ids, with per-block counts of words and escaped values."""

    words: np.ndarray
    escapes: np.ndarray
    block_words: np.ndarray
    block_escapes: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode ids greedily, packing as many as fit into each word."""
    escape_positions = np.flatnonzero(ids >= ESCAPE)
    codes = np.minimum(ids, ESCAPE)
    selectors = _find_densest_selectors(codes)
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        selected_starts = starts[word_indices]
        selected_words = words[word_indices]
        for slot in range(COUNTS[selector]):
            selected_words |= codes[selected_starts + slot].astype(np.uint64) << (
                slot * WIDTHS[selector]
            )
        words[word_indices] = selected_words
    num_blocks = -(-len(ids) // BLOCK_IDS)
    return PackedIds(
        words,
        ids[escape_positions],
        *(
            np.bincount(positions // BLOCK_IDS, minlength=num_blocks)
            for positions in (starts, escape_positions)
        )
    )


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids of consecutive whole blocks from their words and escaped values."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = np.array(COUNTS)[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        selected_starts = starts[word_indices]
        selected_words = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            ids[selected_starts + slot] = (selected_words >> (slot * width)) & (
                (1 << width) - 1
            )
    ids[ids == ESCAPE] = escapes
    return ids


def _find_densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most ids into a word starting there.

    If a selector fits, so do all sparser ones. Each count is at most twice the next, so its sliding-window maximum
    can be computed from two overlapping windows of the next count.
    """
    padded = np.pad(
        codes, (0, -len(codes) % BLOCK_IDS), constant_values=np.iinfo(np.uint32).max
    )
    window_max = padded.reshape(-1, BLOCK_IDS)
    selectors = np.full(window_max.shape, len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        shift = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:, :-shift], window_max[:, shift:])
        fits = window_max < (1 << WIDTHS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(codes)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return word start positions. Each depends on the previous one, so the scan is vectorized across blocks."""
    counts = np.array(COUNTS)
    is_word_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + counts[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS != 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_word_start)
