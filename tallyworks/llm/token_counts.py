"""Exact token counts for a byte-level BPE tokenizer, without materializing tokens or shuffling.

Each pre-token's encoded length is looked up in a broadcast table of frequent pre-tokens, falling back to a per-worker
cache of tokenizer results.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyworks.functions.expressions import aliased_columns
from tallyworks.llm.corpus import TEXT_EXPR, bounded_sample
from tallyworks.llm.pre_tokens import LONGEST_KEY, LengthTable, PreTokenSplitter
from tallyworks.llm.workers import (
    BoundedCache,
    binary_array,
    flatten_bytes,
    broadcast_worker_state,
    slice_batches,
)


def build_length_table(
    docs: DataFrame,
    tokenizer_file: str,
    entries: int = 1 << 16,
    sample_size: int = 2_000,
) -> LengthTable:
    """Build a lookup table of the `entries` most frequent pre-tokens in a sample of `docs` (2 MB by default).

    The table's contents affect only the speed of `count_tokens`, never its result.
    """
    get_counter = broadcast_worker_state(
        docs.sparkSession, TokenCounter, _load_tokenizer_definition(tokenizer_file)
    )

    def find_frequent_pre_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for batch in slice_batches(batches):
            frequencies.update(get_counter().short_pre_tokens(batch["text"]))
            if len(frequencies) > 8 * entries:
                frequencies = Counter(dict(frequencies.most_common(2 * entries)))
        if top_pre_tokens := [
            pre_token for pre_token, _ in frequencies.most_common(entries)
        ]:
            yield pa.record_batch(
                {
                    "pre_token": top_pre_tokens,
                    "tokens": list(map(get_counter().encoded_length, top_pre_tokens)),
                }
            )

    sample = bounded_sample(
        _select_texts(docs), sample_size, "doc_id", "text"
    ).coalesce(1)
    encoded_lengths = sample.mapInArrow(
        find_frequent_pre_tokens, "pre_token binary, tokens long"
    ).toArrow()
    return LengthTable.of(
        dict(
            zip(
                encoded_lengths["pre_token"].to_pylist(),
                encoded_lengths["tokens"].to_pylist(),
            )
        )
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, length_table: LengthTable
) -> DataFrame:
    """Return doc_id, `n_bytes` in UTF-8 and `n_tokens` for each row of `docs` (doc_id, text).

    Counts match the `tokenizers` library with no tokens added and no truncation. A special token that appears in the
    text counts as one token, and null text has zero tokens. Null and duplicate doc_ids pass through. Other columns are
    ignored. Empty input gives no rows.
    """
    get_counter = broadcast_worker_state(
        docs.sparkSession,
        TokenCounter,
        _load_tokenizer_definition(tokenizer_file),
        *length_table,
    )

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = get_counter().count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return _select_texts(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Per-worker token counter backed by the broadcast `LengthTable` arrays, with a tokenizer and cache for misses."""

    def __init__(self, definition: str, *table_arrays: np.ndarray):
        self._tokenizer = Tokenizer.from_str(definition)
        self._splitter = PreTokenSplitter(self._tokenizer.pre_tokenizer)
        self._frequent = (
            LengthTable(*table_arrays) if table_arrays else LengthTable.of({})
        )
        self._others = BoundedCache(self.encoded_length)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._special = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        passages, list_offsets = self._between_special_tokens(texts)
        data, offsets = flatten_bytes(passages)
        starts = self._splitter.starts(data, offsets)
        token_counts = self._frequent.look_up(
            data, starts, np.diff(starts, append=len(data))
        )
        miss_indices = np.flatnonzero(token_counts == 0)
        missing_pre_tokens = (
            _split_at_offsets(data, starts)
            .take(miss_indices)
            .to_numpy(zero_copy_only=False)
        )
        token_counts[miss_indices] = list(
            map(self._others.__getitem__, missing_pre_tokens)
        )
        cumulative_counts = np.concatenate([[0], np.cumsum(token_counts)])[
            np.searchsorted(starts, offsets[list_offsets])
        ]
        special_token_counts = np.diff(list_offsets) - 1
        return np.diff(cumulative_counts) + special_token_counts

    def short_pre_tokens(self, texts: pa.Array) -> dict[bytes, int]:
        """Count the occurrences of each pre-token that is short enough to be a `LengthTable` key."""
        data, offsets = flatten_bytes(self._between_special_tokens(texts)[0])
        pre_tokens = _split_at_offsets(data, self._splitter.starts(data, offsets))
        values, counts = (
            pre_tokens.filter(pc.less_equal(pc.binary_length(pre_tokens), LONGEST_KEY))
            .value_counts()
            .flatten()
        )
        return dict(
            zip(values.to_numpy(zero_copy_only=False), counts.to_numpy().tolist())
        )

    def encoded_length(self, pre_token: bytes) -> int:
        """Return the number of tokens the tokenizer produces for one pre-token."""
        [(byte_level_text, _)] = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            pre_token.decode()
        )
        return len(self._tokenizer.model.tokenize(byte_level_text))

    def _between_special_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts on special tokens, returning the flattened passages and the list offsets delimiting each text."""
        if not self._special:
            return texts, np.arange(len(texts) + 1)
        passages = pc.split_pattern_regex(texts, self._special)
        return passages.flatten(), passages.offsets.to_numpy()


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*aliased_columns(doc_id="bigint(doc_id)", text=TEXT_EXPR))


def _split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return binary_array(data, np.append(starts, len(data)))


def _load_tokenizer_definition(tokenizer_file: str) -> str:
    """Read a tokenizer's JSON definition and validate that it splits text the same way as `PreTokenSplitter`."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_token_flags = (
        token[name]
        for token in config["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
    )
    if not is_byte_level or any(added_token_flags) or config["normalizer"]:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    return definition
