"""Vectorized pre-tokenization and token count lookup for a byte-level BPE tokenizer.

The tokenizer splits text into contractions and runs of letters, digits, symbols or whitespace, where a run may include
one leading space. Merges never cross these boundaries, so a text's token count is the sum over its pre-tokens.
"""

import sys
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import PreTokenizer

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A table key is two 64-bit words: the bytes of the pre-token, and its length in the last byte.
LONGEST_KEY = 15

_UNSEEN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PreTokenSplitter:
    """Finds pre-token boundaries. New characters are classified by probing the tokenizer, to match its Unicode tables."""

    def __init__(self, pre_tokenizer: PreTokenizer):
        self._pre_tokenizer = pre_tokenizer
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token, given the `flatten_bytes` output for UTF-8 texts."""
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_classes = self._kinds_of(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True
        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:-1]
        )
        is_boundary[last_spaces] = True
        is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + step]]
                matches = matches[code_points[matches + step] == ord(letter)]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        return char_offsets[is_boundary[:-1]]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            split = self._pre_tokenizer.pre_tokenize_str
            matches = (
                char_class
                for char_class, example in _EXAMPLES.items()
                if len(split(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds[code_points]


class LengthTable(NamedTuple):
    """Open-addressing hash table of token counts per pre-token (17 bytes per slot). Stores full keys, so hits are exact."""

    low: np.ndarray
    high: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, token_counts: dict[bytes, int]) -> "LengthTable":
        """Build a table with a load factor of at most 0.5. Pre-tokens must not exceed `LONGEST_KEY` bytes."""
        capacity = 2 << max(len(token_counts) - 1, 0).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint8),
        )
        sizes = np.array([len(key) for key in token_counts], np.int64)
        low, high = _keys(
            np.frombuffer(b"".join(token_counts), np.uint8),
            np.cumsum(sizes) - sizes,
            sizes,
        )
        counts = np.array(list(token_counts.values()))
        pending = np.arange(len(sizes))
        slots = table._homes(low, high)
        while len(pending):
            unique_slots, first_idx = np.unique(slots, return_index=True)
            inserted = first_idx[table.tokens[unique_slots] == 0]
            for column, values in zip(table, (low, high, counts)):
                column[slots[inserted]] = values[pending[inserted]]
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % capacity
        return table

    def look_up(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the token count for each given slice of `data`, or 0 if it is not in the table."""
        result = np.zeros(len(starts), np.int64)
        pending = np.flatnonzero(sizes <= LONGEST_KEY)
        low, high = _keys(data, starts[pending], sizes[pending])
        slots = self._homes(low, high)
        while len(pending):
            hit = (self.low[slots] == low) & (self.high[slots] == high)
            counts = self.tokens[slots]
            result[pending] = counts * hit
            collided = np.flatnonzero(~hit & (counts > 0))
            pending = pending[collided]
            low = low[collided]
            high = high[collided]
            slots = (slots[collided] + 1) % len(self.low)
        return result

    def _homes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        hashes = low * _GOLDEN_RATIO
        hashes = (hashes ^ (hashes >> 32) ^ high) * _GOLDEN_RATIO
        return (hashes >> (65 - len(self.low).bit_length())).astype(np.int64)


def _keys(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    padded = np.pad(data, (0, 16))
    word_view = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    low = word_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
    high = word_view[starts + 8] & _LOW_BYTES[np.maximum(sizes - 8, 0)]
    return low, high | (sizes.astype(np.uint64) << 56)
