from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.corpus import tokenizer_path
from tallyworks.llm.pair_merging import UNKNOWN, PairMerger
from tallyworks.llm.pieces import (
    LibraryMismatch,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from tests.llm.texts import bag, documents, make_edge_case_rows

TOKENIZER_PATH = tokenizer_path("piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=TOKENIZER_PATH)
CODEC = PieceCodec(Path(TOKENIZER_PATH).read_bytes())
FRAGMENTS = st.sampled_from(
    [*"  ▁\nthein=-1", "tion" * 15, "=" * 50, " " * 19]
) | st.characters(codec="utf-8")


def reference_token_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_bos=True, add_eos=True)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("padding", [0, 100], ids=["matrix", "heap"])
def test_merges_highest_score_first_with_leftmost_tiebreak(padding):
    merger = PairMerger(
        {"a": (0, 0), "b": (1, 0), "ab": (2, -2), "bc": (3, -1), "aa": (4, -3)}
    )
    symbols, offsets = merger.merge(
        ["a" * padding + "abc", "", "a" * padding + "aaa", "c?"]
    )
    prefix = [4] * (padding // 2)
    expected = [
        [*prefix, 0, 3],
        [],
        [*prefix, 4, 0],
        [UNKNOWN + ord("c"), UNKNOWN + ord("?")],
    ]
    assert [row.tolist() for row in np.split(symbols, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_encode_matches_sentencepiece(texts):
    assert CODEC.encode(texts) == [packed(reference_token_ids(text)) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([0, 1, 2, 35, 259, 28_705]),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(ids):
    assert CODEC.decode([packed(ids)]) == [LIBRARY.decode(ids)]


@pytest.mark.parametrize("mark", [LIBRARY.bos_id(), LIBRARY.eos_id()])
def test_byte_tokens_do_not_combine_across_bos_or_eos(mark):
    # Synthetic case: a BOS or EOS token splits a two-byte UTF-8 character.
    lead, trail = LIBRARY.piece_to_id(["<0xC3>", "<0xA9>"])
    rows = [
        [mark, lead, trail, mark],
        [lead, mark, trail],
        [lead, trail, mark, lead, mark, mark, trail],
    ]
    assert CODEC.decode(list(map(packed, rows))) == [
        "é",
        "\ufffd\ufffd",
        "é\ufffd\ufffd",
    ]


def test_encode_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(CODEC, "_merger", PairMerger({"a": (5, 0)}))
    with pytest.raises(LibraryMismatch):
        CODEC.encode(["a"])


def test_document_encode_decode_round_trip(spark):
    encoded_df = encode_documents(
        documents(spark, make_edge_case_rows(), "ids decoded"), TOKENIZER_PATH
    )
    expected = [
        (doc_id, reference_token_ids(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert bag(encoded_df.collect()) == bag(
        (n, len(ids), packed(ids), LIBRARY.decode(ids)) for n, ids in expected
    )
    ids_df = spark.createDataFrame(
        [(1, packed(reference_token_ids("Two words"))), (None, None)],
        "doc_id long, ids binary",
    )
    assert bag(decode_documents(ids_df, TOKENIZER_PATH).collect()) == bag(
        [(1, "Two words"), (None, "")]
    )


def test_empty_input(spark):
    assert encode_documents(documents(spark, []), TOKENIZER_PATH).collect() == []
