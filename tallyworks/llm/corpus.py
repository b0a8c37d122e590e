"""Corpus table helpers and the word definition shared by all operators."""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.expressions import literal
from tallyworks.sources.paths import literal_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")

TEXT_EXPR = "coalesce(text, '')"

# Produces the same words as WORD_PATTERN, but is several times faster.
_NORMALIZED_WHITESPACE_EXPR = reduce(
    lambda expr, code: f"replace({expr}, char({code}), ' ')",
    range(0x09, 0x0E),
    TEXT_EXPR,
)
WORDS_EXPR = f"array_remove(split({_NORMALIZED_WHITESPACE_EXPR}, ' '), '')"

# SHA-256 truncated to 128 bits, used in place of the full text as a join or grouping key.
TEXT_DIGEST_EXPR = f"unhex(left(sha2({TEXT_EXPR}, 256), 32))"


def read_corpus(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) or `embeddings` (vec_id, embedding)."""
    return spark.read.parquet(literal_path(f"{corpus_dir}/{table_name}.parquet"))


def tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def bounded_sample(df: DataFrame, limit: int, *columns: str) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows for model fitting, selected by hashing `columns`."""
    row_hash = F.xxhash64(*columns)
    num_buckets = max(1, df.count() // (2 * limit))
    return (
        df.where(F.pmod(row_hash, F.lit(num_buckets)) == 0)
        .orderBy(row_hash)
        .limit(limit)
    )
