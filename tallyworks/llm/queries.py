"""Queries that run each operator with default settings on a full table from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.expressions import with_columns
from tallyworks.llm import (
    infilling,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    pieces,
    quality,
    repeated_spans,
    sharding,
    token_counts,
    token_files,
    web_archive,
)
from tallyworks.llm.corpus import read_corpus, tokenizer_path
from tallyworks.sources.folders import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive all pages as WARC, merge the capture index, and read back the records it points to."""
    archive_path = f"{resolve_output_folder(spark, output)}/web_archive"
    web_archive.write_archive(read_corpus(spark, folder, "pages"), archive_path)
    records = web_archive.read_records(
        web_archive.read_index(spark, archive_path), archive_path
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return records.select(*record_cols, "url_key", "position")


def packed_token_ids(
    spark: SparkSession, folder: str, output: str | None = None, eos_id: int = 2
) -> DataFrame:
    """Write all documents as Simple-8b token files, and read back each document's offset, length and checksum."""
    output_path = f"{resolve_output_folder(spark, output)}/token_files"
    docs = read_corpus(spark, folder, "documents")
    token_files.write_token_files(
        docs, tokenizer_path("word_bpe_49k.json"), output_path, eos_id
    )
    stored_docs = token_files.read_token_files(spark, output_path)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_token_counts(
    spark: SparkSession, folder: str, max_tokens: int = 512
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of `max_tokens`."""
    docs = read_corpus(spark, folder, "documents")
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    counts = token_counts.count_tokens(
        docs, tokenizer_file, token_counts.build_length_table(docs, tokenizer_file)
    )
    return with_columns(counts, over_limit=f"n_tokens > {max_tokens}")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, using weights trained on pages whose markup identifies the article."""
    pages = read_corpus(spark, folder, "pages")
    weights = main_text.learn_weights(main_text.label_by_markup(pages))
    return with_columns(
        main_text.extract_main_text(pages, weights), n_chars="bigint(length(text))"
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, query_modulus: int = 20
) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by `query_modulus`."""
    vectors = read_corpus(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where(f"vec_id % {query_modulus} = 0")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every document's quality metrics and `kept` flag, using language references fitted on the corpus."""
    docs = read_corpus(spark, folder, "documents")
    return quality.score_documents(docs, quality.fit_references(docs))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document with the smallest doc_id among its exact and near duplicates."""
    return near_duplicates.duplicate_classes(read_corpus(spark, folder, "documents"))


def document_shards(
    spark: SparkSession, folder: str, num_shards: int = 24
) -> DataFrame:
    """Assign every document a shard and slot, balancing shards by bytes and co-locating related texts."""
    docs = read_corpus(spark, folder, "documents")
    assignments = sharding.shard_documents(
        docs, num_shards, sharding.link_by_sentence(docs)
    )
    assignments = with_columns(assignments, law="'bytes'", grown_shard="int(NULL)")
    return assignments.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words that each document contributes to the default mix, including repeats."""
    sizes = mixing.measure_documents(read_corpus(spark, folder, "documents"))
    mixed = mixing.with_repeat_counts(sizes, plan_default_mix(sizes))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the SentencePiece model, and return digests of the ids and decoded text."""
    encoded = pieces.encode_documents(
        read_corpus(spark, folder, "documents"), tokenizer_path(PIECE_MODEL)
    )
    return with_columns(
        encoded, ids_sha256="sha2(ids, 256)", decoded_sha256="sha2(decoded, 256)"
    ).drop("ids", "decoded")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply fill-in-the-middle (FIM) to half of the documents, and return digests of each output and restored text."""
    return infilling.fill_in_middle(
        read_corpus(spark, folder, "documents"), with_output=False
    )


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and return counts and a digest of the remainder."""
    return repeated_spans.remove_repeated_spans(
        read_corpus(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def plan_default_mix(sizes: DataFrame) -> DataFrame:
    """Plan a mix with source weights cycling 5, 2, 1, a budget of 150% of the corpus, and at most two epochs per source."""
    return mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, (5, 2, 1)), budget_share=1.5, max_epochs=2
    )
