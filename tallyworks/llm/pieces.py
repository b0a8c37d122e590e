"""SentencePiece encoding and decoding for BPE models, with every batch validated against the library."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyworks.functions.expressions import aliased_columns
from tallyworks.llm.corpus import TEXT_EXPR
from tallyworks.llm.pair_merging import UNKNOWN, PairMerger
from tallyworks.llm.workers import flatten_bytes, broadcast_worker_state, slice_batches

SPACE_MARK = "▁"

_ID_DTYPE = np.dtype("<u4")
_UNDECODED_BYTES = re.compile("[\udc80-\udcff]")


class LibraryMismatch(ValueError):
    """Raised when a result differs from the sentencepiece library's, as it will for models that are not plain BPE."""


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize `docs` (doc_id, text), returning doc_id, `n_tokens`, `ids` and the round-trip `decoded` text.

    `ids` are little-endian 32-bit integers and include the BOS and EOS ids; a null or empty text has only those.
    Texts are never truncated. Null and duplicate doc_ids pass through, duplicate texts within a batch are encoded
    once, other columns are ignored, and empty input gives an empty result.

    The library also encodes and decodes every text; any difference fails the job with `LibraryMismatch`.
    """
    get_codec = broadcast_worker_state(
        docs.sparkSession, PieceCodec, Path(model_file).read_bytes()
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            distinct = batch["text"].dictionary_encode()
            ids = get_codec().encode(distinct.dictionary.to_pylist())
            lengths = [len(row) // _ID_DTYPE.itemsize for row in ids]
            columns = {
                "n_tokens": lengths,
                "ids": ids,
                "decoded": get_codec().decode(ids),
            }
            yield pa.record_batch(columns).take(distinct.indices).add_column(
                0, "doc_id", batch["doc_id"]
            )

    schema = "doc_id long, n_tokens long, ids binary, decoded string"
    return docs.select(
        *aliased_columns(doc_id="bigint(doc_id)", text=TEXT_EXPR)
    ).mapInArrow(encode_batches, schema)


def decode_documents(encoded_docs: DataFrame, model_file: str) -> DataFrame:
    """Decode the `ids` produced by `encode_documents` into (doc_id, text). Null `ids` decode to an empty string."""
    get_codec = broadcast_worker_state(
        encoded_docs.sparkSession, PieceCodec, Path(model_file).read_bytes()
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            texts = get_codec().decode(batch["ids"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = encoded_docs.select(
        *aliased_columns(doc_id="bigint(doc_id)", ids="coalesce(ids, X'')")
    )
    return ids.mapInArrow(decode_batches, "doc_id long, text string")


class PieceCodec:
    """Per-worker encoder and decoder. The library loads the model and normalizes text; `PairMerger` applies merges."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                pieces[piece] = piece_id, processor.get_score(piece_id)
        self._merger = PairMerger(pieces)
        self._byte_ids = np.array([byte_ids[byte] for byte in sorted(byte_ids)])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._begin, self._end = (
            _pack_ids([token_id] if token_id >= 0 else [])
            for token_id in (processor.bos_id(), processor.eos_id())
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids, wrapped in the BOS and EOS ids."""
        symbols, offsets = self._merger.merge(list(map(self._library.normalize, texts)))
        encoded = [
            _pack_ids(self._without_unknowns(row))
            for row in np.split(symbols, offsets[1:-1])
        ]
        for text, ids in zip(texts, encoded):
            if ids != _pack_ids(self._library.encode(text)):
                raise LibraryMismatch(f"the library encodes {text[:200]!r} differently")
        return [self._begin + ids + self._end for ids in encoded]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """Decode each row of packed token ids. Invalid UTF-8 bytes are replaced with U+FFFD."""
        rows = [np.frombuffer(ids, _ID_DTYPE) for ids in encoded]
        texts = [self._decode(ids) for ids in rows]
        for ids, text in zip(rows, texts):
            if len(ids) and text != self._library.decode(ids.tolist()):
                raise LibraryMismatch(f"the library decodes {text[:200]!r} differently")
        return texts

    def _without_unknowns(self, symbols: np.ndarray) -> np.ndarray:
        """Apply byte fallback to unknown characters, or emit one UNK id per run if the model has no byte pieces."""
        is_unknown = symbols >= UNKNOWN
        if not is_unknown.any():
            return symbols
        if not len(self._byte_ids):
            return np.where(is_unknown, self._library.unk_id(), symbols)[
                ~(is_unknown & np.append(False, is_unknown[:-1]))
            ]
        utf8_chars = [
            chr(symbol - UNKNOWN).encode() for symbol in symbols[is_unknown].tolist()
        ]
        repeats = np.ones(len(symbols), np.int64)
        repeats[is_unknown] = list(map(len, utf8_chars))
        ids = np.repeat(symbols, repeats)
        ids[ids >= UNKNOWN] = self._byte_ids[
            np.frombuffer(b"".join(utf8_chars), np.uint8)
        ]
        return ids

    def _decode(self, ids: np.ndarray) -> str:
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        data, prefix, start = data.tobytes(), "", 0
        if data.startswith(b" "):
            # Normalization may have added the first piece's leading space; whether it is stripped depends on the model.
            first = int(np.searchsorted(offsets, 0, side="right")) - 1
            prefix = self._library.decode([int(ids[first])])
            start = offsets[first + 1]
        # Control tokens decode to nothing, but a multi-byte character must not span one.
        ends = offsets[1:]
        boundaries = [
            start,
            *ends[(ends == offsets[:-1]) & (ends > start)].tolist(),
            len(data),
        ]
        return prefix + "".join(
            _decode_utf8(data[begin:end]) for begin, end in pairwise(boundaries)
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTES.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return np.asarray(ids).astype(_ID_DTYPE).tobytes()
