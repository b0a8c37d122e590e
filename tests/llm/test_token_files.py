from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tallyworks.llm.corpus import tokenizer_path
from tallyworks.llm.simple8b import BLOCK_IDS, COUNTS, ESCAPE, WIDTHS, pack, unpack
from tallyworks.llm.token_files import (
    WordEncoder,
    encodes_words_independently,
    read_token_files,
    write_token_files,
)
from tallyworks.llm.token_format import DOCUMENT_DTYPE, TokenReader, TokenWriter
from tests.llm.texts import bag, documents, make_edge_case_rows, generate_prose

ID_RUNS = st.lists(
    st.tuples(st.integers(0, 32), st.sampled_from([1, 2, 9, 70, 300])), max_size=12
)


def ids_from_runs(runs: list[tuple[int, int]]) -> np.ndarray:
    """Generate random IDs for each (bits, length) run, ending the run with the maximum value for its bit width."""
    rng = np.random.default_rng(len(runs))
    values = [
        (*rng.integers(0, 1 << bits, length - 1), (1 << bits) - 1)
        for bits, length in runs
    ]
    return np.array(sum(values, ()), np.uint32)


def pack_words_greedily(ids: list[int]) -> list[int]:
    words = []
    while ids:
        selector = next(
            s
            for s, n in enumerate(COUNTS)
            if n <= len(ids) and max(ids[:n]) < 1 << WIDTHS[s]
        )
        chunk, ids = ids[: COUNTS[selector]], ids[COUNTS[selector] :]
        words.append(
            selector << 60
            | sum(value << slot * WIDTHS[selector] for slot, value in enumerate(chunk))
        )
    return words


@settings(deadline=None)
@given(ID_RUNS)
def test_packing_is_greedy_and_reversible(runs):
    ids = ids_from_runs(runs)
    packed = pack(ids)
    codes = np.minimum(ids, ESCAPE).tolist()
    blocks = [
        pack_words_greedily(codes[start : start + BLOCK_IDS])
        for start in range(0, len(ids), BLOCK_IDS)
    ]
    assert packed.words.tolist() == sum(blocks, [])
    assert packed.block_words.tolist() == list(map(len, blocks))
    assert unpack(packed.words, packed.escapes).tolist() == ids.tolist()


def test_word_encoder_matches_full_text_encoding_for_low_code_points():
    path = tokenizer_path("word_bpe_49k.json")
    text = " ".join(f"{c} A{c}{c}b, Σ{c}. .{c},. J{c}" for c in map(chr, range(0x600)))
    _, ids = WordEncoder(Path(path).read_text(encoding="utf-8"), 2)(
        pa.record_batch({"doc_id": [1], "text": [text]})
    )
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        2,
    ]


@pytest.mark.parametrize(
    ("steps", "added", "apart"),
    [
        ({}, [], True),
        ({}, ["<mark>"], True),
        ({"pre_tokenizer": pre_tokenizers.Whitespace()}, [], True),
        ({"pre_tokenizer": pre_tokenizers.WhitespaceSplit()}, [], False),
        (
            {
                "normalizer": normalizers.Sequence(
                    [normalizers.Replace("new york", "ny")]
                )
            },
            [],
            False,
        ),
        ({"normalizer": normalizers.Prepend("x")}, [], False),
        ({}, ["new york"], False),
        ({}, ["orkshir"], False),
        ({}, ["etc."], False),
    ],
)
def test_tokenizer_config_determines_per_word_encoding(steps, added, apart):
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    text = "In new york, yorkshire<mark> etc. It's 12."
    reference.add_tokens(added)
    for name, step in steps.items():
        setattr(reference, name, step)
    _, ids = WordEncoder(reference.to_str(), 2)(
        pa.record_batch({"doc_id": [1], "text": [text]})
    )
    assert encodes_words_independently(reference.to_str()) == apart
    assert ids.tolist() == [*reference.encode(text, add_special_tokens=False).ids, 2]


def test_reader_supports_range_reads():
    ids = ids_from_runs([(16, 700), (32, 9), (0, 300), (21, 70), (3, 600)])
    sink = pa.BufferOutputStream()
    writer = TokenWriter(sink)
    for chunk in np.split(ids, [5, 512, 1_400]):
        writer.add(np.array([(1, True, len(chunk))], DOCUMENT_DTYPE), chunk)
    writer.finish()
    buffer = sink.getvalue()
    reader = TokenReader(pa.BufferReader(buffer))
    assert reader.documents["n_tokens"].tolist() == [5, 507, 888, 279]
    for start, stop in (
        (0, len(ids)),
        (0, 0),
        (511, 513),
        (512, 1_024),
        (1_030, 1_679),
    ):
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="whole"):
        TokenReader(pa.BufferReader(buffer[:-1]))


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_store_reference_token_ids_in_doc_id_order(spark, tmp_path, tokenizer):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    rows = [(200 - n, generate_prose(n, 90)) for n in range(30)] + make_edge_case_rows()
    output_dir = tmp_path / "run{a}"
    write_token_files(
        documents(spark, rows, "file start ids"),
        tokenizer_path(tokenizer),
        str(output_dir),
        2,
        1_000,
    )
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    reference = Tokenizer.from_file(tokenizer_path(tokenizer))
    expected = (
        (doc_id, *reference.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in rows
    )
    assert bag((row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in actual) == bag(
        expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    assert all(len(row.ids) == 4 * row.n_tokens for row in actual)
    assert len(list((output_dir / "tokens").iterdir())) > 3


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        tokenizer_path("word_bpe_49k.json"),
        str(tmp_path / "run"),
        2,
    )
    assert read_token_files(spark, str(tmp_path / "run")).collect() == []
