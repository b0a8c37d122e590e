"""Byte-pair encoding with a priority queue of adjacent symbols: the pair forming the top-scoring piece merges first.

Ties are broken by the leftmost pair. A symbol is a piece id or, for an out-of-vocabulary character,
`UNKNOWN` plus its code point.
"""

import heapq
import sys
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyworks.llm.workers import binary_array, flatten_bytes

UNKNOWN = 1 << 30

# Spans of up to this many characters store their merge candidates in matrix rows; longer spans each use a heap.
_MATRIX_WIDTH = 48

_NO_PIECE = np.iinfo(np.int32).max


class PairMerger:
    """Applies the BPE merges of a vocabulary, given as a mapping from piece to (id, score)."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]]):
        self._symbols = UNKNOWN + np.arange(sys.maxunicode + 1, dtype=np.int32)
        characters = sorted(set("".join(piece for piece in pieces if len(piece) > 1)))
        symbol_ids = {char: UNKNOWN + ord(char) for char in characters} | {
            piece: piece_id for piece, (piece_id, _) in pieces.items()
        }
        for char in (piece for piece in pieces if len(piece) == 1):
            self._symbols[ord(char)] = symbol_ids[char]

        sorted_scores = sorted({score for _, score in pieces.values()}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(sorted_scores)}
        self._joins = {
            symbol_ids[piece[:split]] << 32
            | symbol_ids[piece[split:]]: (ranks[score], piece_id)
            for piece, (piece_id, score) in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self._pairs = pd.Index(list(self._joins), np.int64)
        self._entries = np.array(
            [
                rank << 32 | piece_id
                for rank, piece_id in (*self._joins.values(), (_NO_PIECE, 0))
            ]
        )

        self._kinds = np.zeros(sys.maxunicode + 1, np.int32)
        self._kinds[list(map(ord, characters))] = 1 + np.arange(len(characters))
        self._adjoin = np.zeros((len(characters) + 1,) * 2, bool)
        for left, right in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
            self._adjoin[self._kinds[ord(left)], self._kinds[ord(right)]] = True

    def merge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged symbols of all texts as a flat array, with each text's start offset and the end offset.

        A merge cannot span two characters that are never adjacent in any piece. Texts are split into spans at those
        boundaries, and each distinct span is merged once.
        """
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
        text_offsets = np.cumsum([0, *map(len, texts)])
        char_ids = self._kinds.take(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._adjoin.take(
            char_ids[:-1] * len(self._adjoin) + char_ids[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = binary_array(code_points, boundaries).dictionary_encode()
        data, offsets = flatten_bytes(spans.dictionary)
        merged = self._merge_spans(
            self._symbols.take(data.view("<i4")), offsets // code_points.itemsize
        )
        data, offsets = flatten_bytes(merged.take(spans.indices))
        return (
            data.view(np.int32),
            offsets[np.searchsorted(boundaries, text_offsets)] // code_points.itemsize,
        )

    def _merge_spans(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each span's merged symbols. They are written at the span's start, and unused slots are dropped.

        Spans of equal length apply their best merge in one vectorized step, then move to the next shorter batch.
        """
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        output = np.full(len(symbols), -1, np.int32)
        for span in np.flatnonzero(lengths > _MATRIX_WIDTH):
            merged = self._merge_with_heap(
                symbols[offsets[span] : offsets[span + 1]].tolist()
            )
            output[starts[span] : starts[span] + len(merged)] = merged
        carryover = None
        for length in range(min(_MATRIX_WIDTH, lengths.max(initial=0)), 0, -1):
            row_starts = starts[lengths == length]
            rows = symbols[row_starts[:, None] + np.arange(length)]
            candidates = self._agenda_entries(rows[:, :-1], rows[:, 1:])
            if carryover:
                row_starts, rows, candidates = map(
                    np.concatenate, zip((row_starts, rows, candidates), carryover)
                )
            done = (
                candidates.min(axis=1, initial=self._entries[-1]) == self._entries[-1]
            )
            output[row_starts[done, None] + np.arange(length)] = rows[done]
            carryover = (
                None
                if done.all()
                else (
                    row_starts[~done],
                    *self._join_best(rows[~done], candidates[~done]),
                )
            )
        used = np.flatnonzero(output >= 0)
        return binary_array(output[used], np.searchsorted(used, offsets))

    def _agenda_entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each symbol pair's merge, packed with its rank in the high 32 bits and its piece id in the low 32."""
        pairs = left.astype(np.int64) << 32 | right
        return self._entries[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _join_best(
        self, rows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's best pair and update the candidates on either side of the new symbol."""
        row_idx = np.arange(len(rows))
        best = (candidates >> 32).argmin(axis=1)
        before_best = np.arange(candidates.shape[1]) < best[:, None]
        merged_ids = candidates[row_idx, best].astype(np.int32)
        rows = np.where(before_best, rows[:, :-1], rows[:, 1:])
        candidates = np.where(
            before_best[:, :-1], candidates[:, :-1], candidates[:, 1:]
        )
        rows[row_idx, best] = merged_ids
        for pos in (best - 1, best):
            valid = np.flatnonzero((pos >= 0) & (pos < candidates.shape[1]))
            candidates[valid, pos[valid]] = self._agenda_entries(
                rows[valid, pos[valid]], rows[valid, pos[valid] + 1]
            )
        return rows, candidates

    def _merge_with_heap(self, symbols: list[int | None]) -> list[int]:
        """Merge one span using a heap with lazy deletion: stale pairs are skipped when popped."""
        end, heap = len(symbols), []
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < end
                and (rule := self._joins.get(symbols[left] << 32 | symbols[right]))
            ):
                heapq.heappush(
                    heap, (rule[0], left, right, symbols[left], symbols[right], rule[1])
                )

        for left in range(end - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, *pair, merged_id = heapq.heappop(heap)
            if [symbols[left], symbols[right]] == pair:
                symbols[left], symbols[right] = merged_id, None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return [symbol for symbol in symbols if symbol is not None]
