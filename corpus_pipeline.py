"""Prepare training tokens from raw documents: quality filtering, deduplication, source mixing and tokenization.

Each stage is a function of (spark, docs, sf_dir). Its output is written to Parquet and read back as the next stage's
input, which avoids recomputation and survives executor loss.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import mixing, near_duplicates, pieces, quality
from tallyworks.llm.corpus import read_corpus, tokenizer_path
from tallyworks.llm.queries import PIECE_MODEL, plan_default_mix
from tallyworks.sources.folders import resolve_output_folder
from tallyworks.sources.tables import store


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules.

    Null, empty and very short texts are dropped, and very long texts are evaluated without truncation. Duplicate rows
    get the same result. Documents with a null or rare language are evaluated on count-based rules only.
    """
    return quality.filter_by_quality(docs, quality.fit_references(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest doc_id in each cluster.

    Repeated rows count as duplicates, null and empty texts form one cluster, and very long texts are compared in full.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the default source mix, preserving doc_id.

    A null source is treated as its own source. Null and empty texts have zero weight, very long texts are never
    truncated, and duplicate rows are sampled the same number of times.
    """
    return mixing.mix_documents(docs, plan_default_mix(mixing.measure_documents(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, returning doc_id, n_tokens, SentencePiece IDs and the decoded text.

    Null and empty texts produce only the BOS and EOS IDs. Very long texts are encoded and decoded without truncation.
    """
    return pieces.encode_documents(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, write each output under its stage name, and return the last one.

    Extra columns reach the last stage unchanged, regardless of their names. Empty input produces empty tables.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    output = resolve_output_folder(spark, output)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
