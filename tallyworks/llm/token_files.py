"""Store a corpus as a single stream of token IDs, ordered by doc_id, in Simple-8b files.

The output folder contains the data files in `tokens/` and a table listing them in `manifest/`. Files that are not in
the manifest are ignored.
"""

import json
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.llm.corpus import TEXT_EXPR
from tallyworks.llm.token_format import DOCUMENT_DTYPE, TokenReader, TokenWriter
from tallyworks.llm.workers import (
    SLICE_BYTES,
    BoundedCache,
    task_attempt_file_name,
    create_file,
    resolve_new_folder_uri,
    open_file,
    broadcast_worker_state,
    slice_batches,
    find_key_runs,
)
from tallyworks.sources.paths import literal_path, qualify_path

_ID_DTYPE = np.dtype("<u4")

# Tokenizer pipeline steps that encode a word independently of its neighbours. Only the relevant settings are listed.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_LEVEL_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

# Latin, Greek and Cyrillic code points. Letters in these scripts do not combine with one another.
_EUROPEAN_ALPHABETS = range(0x530)

# About 200 MB per worker.
_WORD_CACHE_SIZE = 1_300_000


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    eos_id: int,
    tokens_per_file: int = 1 << 28,
) -> None:
    """Tokenize each row of `docs` (doc_id, text) with a `tokenizers` file, append `eos_id`, and write to a new folder.

    Null or empty text is encoded as just `eos_id`. Null doc_ids sort first. Rows with duplicate doc_ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces an empty manifest. Files roll
    over soon after reaching `tokens_per_file`, always at a document boundary.
    """
    spark = docs.sparkSession
    folder = resolve_new_folder_uri(spark, folder)
    get_encoder = broadcast_worker_state(
        spark, WordEncoder, Path(tokenizer_file).read_text(encoding="utf-8"), eos_id
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(*aliased_columns(doc_id="bigint(doc_id)", text=TEXT_EXPR))
    manifest = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_files(
                batches, get_encoder(), folder, tokens_per_file
            ),
            "file string, n_documents long, n_tokens long",
        )
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its document count, token count and global token offset (`start`)."""
    manifest = spark.read.parquet(literal_path(f"{folder}/manifest"))
    return with_columns(manifest, start="sum(n_tokens) OVER (ORDER BY file) - n_tokens")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: doc_id, global token offset `start`, `n_tokens` and `ids` (little-endian uint32)."""
    manifest, folder = read_manifest(spark, folder), qualify_path(spark, folder)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        lambda batches: _read_files(batches, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def encodes_words_independently(tokenizer_json: str) -> bool:
    """Return whether encoding words and their trailing periods and commas separately matches encoding the full text.

    The tokenizer must drop whitespace and split between letters and punctuation. Returns False for any unrecognized
    pipeline step, or any added token that could span words or occur inside a plain word.
    """
    config = json.loads(tokenizer_json)

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config[component]
            else []
        )

    def all_supported(steps: list[dict], supported: tuple[dict, ...]) -> bool:
        return all(
            any(settings.items() <= step.items() for settings in supported)
            for step in steps
        )

    def is_safe_added_token(token: str) -> bool:
        return token.split() == [token] and any(
            c.isascii() and not c.isalpha() and c not in ".," for c in token
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all_supported(get_steps("normalizer", "normalizers"), _WORD_NORMALIZERS)
        and all_supported(pre_tokenizers[:1], _WORD_PRE_TOKENIZERS)
        and all_supported(pre_tokenizers[1:], _BYTE_LEVEL_PRE_TOKENIZERS)
        and all(
            is_safe_added_token(token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


class WordEncoder:
    """Encodes text as serialized token IDs, caching per word when `encodes_words_independently` is true.

    Normalization and pre-tokenization cost far more than merging in `tokenizers`, so their output is precomputed for
    each letter of the European alphabets. Words containing only those letters go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = array("I", [eos_id]).tobytes()
        self._words, self._merge = (
            BoundedCache(self._new_word, _WORD_CACHE_SIZE),
            self._tokenizer.model.tokenize,
        )
        self._spelling = dict(self._spelled_letters())
        self._encode = (
            self._by_word
            if encodes_words_independently(tokenizer_json)
            else self._whole
        )

    def __call__(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._encode(text) + self._end
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        documents = np.empty(len(encoded), DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["has_id"] = batch["doc_id"].is_valid()
        documents["n_tokens"] = [len(ids) // _ID_DTYPE.itemsize for ids in encoded]
        return documents, np.frombuffer(b"".join(encoded), np.uint32)

    def _by_word(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))

    def _new_word(self, word: bytes) -> bytes:
        stripped = word.rstrip(b".,")
        normalized_chars = list(map(self._spelling.get, stripped.decode()))
        if not normalized_chars or None in normalized_chars:
            return self._whole(word)
        if len(stripped) < len(word):
            return self._words[stripped] + self._words[word[len(stripped) :]]
        return array(
            "I", [token.id for token in self._merge("".join(normalized_chars))]
        ).tobytes()

    def _spelled_letters(self) -> Iterator[tuple[str, str]]:
        """Yield each letter that does not split a word, paired with its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for letter in filter(
            str.isalpha, map(chr, _EUROPEAN_ALPHABETS if pre_tokenizer else ())
        ):
            splits = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            if len(splits) == 1:
                yield letter, splits[0][0][1:-1]

    def _whole(self, text: bytes) -> bytes:
        return array(
            "I", self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        ).tobytes()


def _write_files(
    batches: Iterable[pa.RecordBatch],
    encoder: WordEncoder,
    folder: str,
    tokens_per_file: int,
) -> Iterator[pa.RecordBatch]:
    encoded_batches = map(encoder, slice_batches(batches))
    for file_index, first_batch in enumerate(encoded_batches):
        file_name = f"{task_attempt_file_name(file_index)}.s8b"
        with create_file(f"{folder}/tokens/{file_name}") as file:
            writer = TokenWriter(file)
            for documents, ids in chain([first_batch], encoded_batches):
                writer.add(documents, ids)
                if writer.n_tokens >= tokens_per_file:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/tokens/{entry['file']}") as file:
            yield from _documents(TokenReader(file), entry["start"])


def _documents(reader: TokenReader, file_start: int) -> Iterator[pa.RecordBatch]:
    offsets = np.concatenate([[0], np.cumsum(reader.documents["n_tokens"])])
    for start, stop in find_key_runs(offsets[:-1] * _ID_DTYPE.itemsize // SLICE_BYTES):
        documents = reader.documents[start:stop]
        ids = reader.ids(offsets[start], offsets[stop]).astype(_ID_DTYPE, copy=False)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": file_start + offsets[start:stop],
                "n_tokens": documents["n_tokens"].copy(),
                "ids": [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(
                        ids, offsets[start + 1 : stop] - offsets[start]
                    )
                ],
            }
        )
