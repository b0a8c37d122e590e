"""Compare each query with a naive reference implementation on the smallest sample dataset."""

import base64
import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyworks.llm import queries
from tallyworks.llm.corpus import tokenizer_path
from tests.llm.by_hand import apply_infilling, sha256, without_repeats
from tests.llm.test_near_duplicates import brute_force_classes
from tests.llm.test_quality import base_counts
from tests.llm.test_sharding import get_shard_sizes
from tests.llm.texts import bag, split_words
from tests.support import sample_folder

FOLDER = sample_folder("sf0.001")


def read_sorted_rows(table: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{FOLDER}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_row_counts(df, columns: str) -> Counter:
    return bag(df.select(columns.split()).collect())


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


DOCUMENTS = read_sorted_rows("documents", "doc_id", "text")
PAGES = read_sorted_rows("pages", "page_id", "url", "html")


def test_archived_pages(spark):
    first_ids, expected = {}, []
    for page_id, _, page in PAGES:
        first_id = first_ids.setdefault(page, page_id)
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest())
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(page.encode()), digest.decode(), *record_fields))
    columns = "page_id payload_bytes payload_digest record_type refers_to"
    assert collect_row_counts(queries.archived_pages(spark, FOLDER), columns) == bag(
        expected
    )


def test_packed_token_ids(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    start = 0
    expected = []
    for doc_id, text in DOCUMENTS:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert collect_row_counts(
        queries.packed_token_ids(spark, FOLDER), "doc_id start n_tokens ids_crc32"
    ) == bag(expected)


def test_document_token_counts(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    counts = [
        len(tokenizer.encode(text, add_special_tokens=False)) for _, text in DOCUMENTS
    ]
    expected = bag(
        (n, len(text.encode()), count, count > 512)
        for (n, text), count in zip(DOCUMENTS, counts)
    )
    assert (
        collect_row_counts(
            queries.document_token_counts(spark, FOLDER),
            "doc_id n_bytes n_tokens over_limit",
        )
        == expected
    )


def test_page_main_texts(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("</?b>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = bag(
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in PAGES
    )
    assert (
        collect_row_counts(
            queries.page_main_texts(spark, FOLDER), "page_id url text n_chars"
        )
        == expected
    )


def test_embedding_neighbours(spark):
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in read_sorted_rows("embeddings", "vec_id", "embedding")
    }
    actual = queries.embedding_neighbours(spark, FOLDER).collect()
    query_ids = [n for n in vectors if n % 20 == 0]
    nearest = {
        n: sorted(vectors.keys() - {n}, key=lambda other: -vectors[n] @ vectors[other])[
            :20
        ]
        for n in query_ids
    }
    assert sorted(row[:2] for row in actual) == [
        (n, rank) for n in query_ids for rank in range(1, 21)
    ]
    assert [row.score for row in actual] == pytest.approx(
        [vectors[r.query_id] @ vectors[r.vec_id] for r in actual]
    )
    assert sum(row.vec_id in nearest[row.query_id] for row in actual) >= 0.9 * len(
        actual
    )


def test_document_quality(spark):
    columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    )
    expected = bag((doc_id, *base_counts(text)[:-1]) for doc_id, text in DOCUMENTS)
    assert (
        collect_row_counts(queries.document_quality(spark, FOLDER), columns) == expected
    )


def test_near_duplicate_classes(spark):
    classes = collect_row_counts(
        queries.near_duplicate_classes(spark, FOLDER), "doc_id class_id"
    )
    assert classes == bag(brute_force_classes(DOCUMENTS))


def test_document_shards(spark):
    assignments = queries.document_shards(spark, FOLDER).collect()
    texts = dict(DOCUMENTS)
    expected = bag(
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for n, text in DOCUMENTS
    )
    assert bag((*row[:4], row.grown_shard) for row in assignments) == expected
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    sizes = get_shard_sizes(assignments)
    assert len(sizes) == 24 and max(sizes.values()) <= 1.01 * sizes.total() / 24 + max(
        row.size for row in assignments
    )


def test_piece_round_trip(spark):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    encoded = [
        (doc_id, tokenizer.encode(text, add_bos=True, add_eos=True))
        for doc_id, text in DOCUMENTS
    ]
    expected = bag(
        (n, len(ids), sha256(pack_token_ids(ids)), sha256(tokenizer.decode(ids)))
        for n, ids in encoded
    )
    assert (
        collect_row_counts(
            queries.piece_round_trip(spark, FOLDER),
            "doc_id n_tokens ids_sha256 decoded_sha256",
        )
        == expected
    )


def test_source_mix(spark):
    sizes = Counter()
    sampled = Counter()
    mixed = queries.source_mix(spark, FOLDER).collect()
    for source, text in read_sorted_rows("documents", "source", "text"):
        sizes[source] += len(split_words(text))
    weights, low, high = dict(zip(sizes, cycle((5, 2, 1)))), 0, 2 * sizes.total()
    while high - low > 1e-7:
        targets = {
            source: min(weights[source] * (low + high) / 2, 2 * size)
            for source, size in sizes.items()
        }
        low, high = (
            ((low + high) / 2, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, (low + high) / 2)
        )
    for row in mixed:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[s] - targets[s]) <= max(r.size for r in mixed if r.source == s) / 2
        for s in sizes
    )


def test_infilled_documents(spark):
    columns = "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256"
    expected = bag(
        row[:5] + row[6:]
        for row in (apply_infilling(*document) for document in DOCUMENTS)
    )
    assert (
        collect_row_counts(queries.infilled_documents(spark, FOLDER), columns)
        == expected
    )


def test_removed_repeats(spark):
    cleaned = without_repeats(DOCUMENTS)
    expected = bag(
        (n, size, size - len(deduped), len(spans), sha256(deduped))
        for n, size, spans, deduped in cleaned
    )
    columns = "doc_id n_bytes n_removed n_spans kept_sha256"
    assert (
        collect_row_counts(queries.removed_repeats(spark, FOLDER), columns) == expected
    )
