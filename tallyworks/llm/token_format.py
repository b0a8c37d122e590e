"""Binary layout of a token file. All numbers are little-endian.

words      uint64          Simple-8b encoding of the concatenated token IDs of all documents
escapes    uint32          values of the escaped token IDs
blocks     int64 pairs     word and escape offsets of each block, followed by the totals
documents  DOCUMENT_DTYPE  doc_id and token count of each document
trailer    TRAILER_DTYPE   lengths of the four sections above, and the format name
"""

from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tallyworks.llm.simple8b import BLOCK_IDS, pack, unpack

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
TRAILER_DTYPE = np.dtype([("lengths", "<i8", 4), ("name", "S8")])
FORMAT_NAME = b"TOKS8B01"

_WORD_DTYPE = np.dtype("<u8")
_FOOTER_SECTIONS = (np.dtype("<u4"), np.dtype(("<i8", 2)), DOCUMENT_DTYPE)


class TokenWriter:
    """Streams token IDs to a file, buffering only the current partial block and the footer."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.n_documents = self.n_tokens = 0
        self._unwritten = np.empty(0, np.uint32)
        self._escapes = []
        self._block_sizes = [np.zeros((1, 2), np.int64)]
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append `DOCUMENT_DTYPE` entries and their token IDs."""
        self._documents.append(documents)
        self.n_documents += len(documents)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._unwritten, ids])
        full_blocks, self._unwritten = np.split(ids, [len(ids) - len(ids) % BLOCK_IDS])
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Flush the last block and write the footer."""
        self._write_blocks(self._unwritten)
        block_offsets = np.concatenate(self._block_sizes).cumsum(axis=0)
        sections = (
            np.concatenate(self._escapes),
            block_offsets,
            np.concatenate(self._documents),
        )
        for section, dtype in zip(sections, _FOOTER_SECTIONS):
            self.file.write(section.astype(dtype.base).tobytes())
        self.file.write(
            np.array(
                ([block_offsets[-1, 0], *map(len, sections)], FORMAT_NAME),
                TRAILER_DTYPE,
            ).tobytes()
        )

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed = pack(ids)
        self.file.write(packed.words.astype(_WORD_DTYPE).tobytes())
        self._escapes.append(packed.escapes)
        self._block_sizes.append(
            np.column_stack([packed.block_words, packed.block_escapes])
        )


class TokenReader:
    """Random-access token file reader that decodes only the blocks covering the requested range."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        trailer = file.read_at(
            TRAILER_DTYPE.itemsize, max(0, file.size() - TRAILER_DTYPE.itemsize)
        )
        if not trailer.endswith(FORMAT_NAME):
            raise ValueError("not a whole token file")
        n_words, *lengths = np.frombuffer(trailer, TRAILER_DTYPE)[0]["lengths"].tolist()
        offset = n_words * _WORD_DTYPE.itemsize
        sections = []
        for length, dtype in zip(lengths, _FOOTER_SECTIONS):
            sections.append(
                np.frombuffer(file.read_at(length * dtype.itemsize, offset), dtype)
            )
            offset += length * dtype.itemsize
        self._escapes, self._blocks, self.documents = sections

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions `start` (inclusive) to `stop` (exclusive)."""
        start_block = start // BLOCK_IDS
        end_block = -(-stop // BLOCK_IDS)
        (start_word, start_escape), (end_word, end_escape) = self._blocks[
            [start_block, end_block]
        ].tolist()
        words = np.frombuffer(
            self.file.read_at(
                (end_word - start_word) * _WORD_DTYPE.itemsize,
                start_word * _WORD_DTYPE.itemsize,
            ),
            _WORD_DTYPE,
        )
        return unpack(words, self._escapes[start_escape:end_escape])[
            start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS
        ]
