from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm.corpus import tokenizer_path
from tallyworks.llm.pre_tokens import LengthTable
from tallyworks.llm.token_counts import TokenCounter, count_tokens, build_length_table
from tallyworks.llm.workers import BoundedCache, flatten_bytes
from tests.llm.texts import bag, documents, make_edge_case_rows, get_physical_plan

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
COUNTER = TokenCounter(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
FRAGMENTS = st.sampled_from(
    [*"  ''\n\tstrevmld1!é\x1c\x85\xa0", "<|endoftext|>"]
) | st.characters(codec="utf-8")


def library_count(text: str | None) -> int:
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


def look_up_keys(table: LengthTable, keys: list[bytes]) -> list[int]:
    data, offsets = flatten_bytes(pa.array(keys, pa.binary()))
    return table.look_up(data, offsets[:-1], np.diff(offsets)).tolist()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1, max_size=5))
def test_counts_match_reference_tokenizer(texts):
    assert COUNTER.count(pa.array(texts)).tolist() == list(map(library_count, texts))


@settings(deadline=None)
@given(st.dictionaries(st.binary(min_size=1, max_size=15), st.integers(1, 15)))
def test_lookup_returns_stored_length_or_zero(lengths):
    lookup_keys = [*lengths, *(key + b"\0" for key in lengths), b"x" * 40]
    assert look_up_keys(LengthTable.of(lengths), lookup_keys) == [
        lengths.get(key, 0) for key in lookup_keys
    ]


def test_cache_stays_bounded():
    cache = BoundedCache(len, capacity=3)
    assert [cache["x" * n] for n in (1, 2, 3, 4, 5, 999)] == [1, 2, 3, 4, 5, 999]
    assert list(map(len, cache)) == [4, 5]


def test_counts_tokens_without_shuffle(spark):
    docs_df = documents(spark, make_edge_case_rows(), "n_tokens n_bytes")
    table = build_length_table(docs_df, TOKENIZER_PATH, entries=64)
    assert look_up_keys(table, [b" the", b" other"]) == [1, 0]
    counts_df = count_tokens(docs_df, TOKENIZER_PATH, table)
    assert bag(counts_df.collect()) == bag(
        (n, len((text or "").encode()), library_count(text))
        for n, text in make_edge_case_rows()
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []),
            TOKENIZER_PATH,
            build_length_table(documents(spark, []), TOKENIZER_PATH),
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []),
            tokenizer_path("word_bpe_49k.json"),
            LengthTable.of({}),
        )
