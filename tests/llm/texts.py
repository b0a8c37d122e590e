"""Synthetic text and small DataFrames for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces  all  round  ",
    "It's we'll they'VE 's ''t 'x'd '",
    "naïve café ΟΔΟΣ İ 日本語のテキスト 🙂🙃 \U0001e4d0\U00010d4a",
    "no\xa0break em\x85next\x1cfile​zero\x00nul�﻿",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <|startoftext|> <s></s><unk><0x41> ▁mark▁▁",
    "line\r\nline\r\n\n\nline\r\n 1234567890 3.14 ²½",
    "a" * 5_000,
    " " * 300 + "x",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    seed: int, n_words: int, stop_words: str = "the of and to a in is that it for"
) -> str:
    """Generate sentences of random words, about a third of which are stop words."""
    rng = random.Random(seed)
    stop_list = stop_words.split()

    def generate_word(position: int) -> str:
        random_word = "".join(rng.choices("etaoinshrdlu", k=rng.randint(5, 9)))
        word = (
            rng.choices(stop_list, [1 / n for n in range(1, 11)])[0]
            if rng.random() < 0.35
            else random_word
        )
        return {0: word.capitalize(), 11: word + "."}.get(position % 12, word)

    return " ".join(map(generate_word, range(n_words)))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: str = ""
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding `extra_columns` to test name collisions."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    return with_extra_columns(df, extra_columns)


def with_extra_columns(df: DataFrame, columns: str) -> DataFrame:
    """Add a literal string column for each space-separated name in `columns`."""
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in columns.split())
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with edge-case texts, a very long text, null IDs, and a duplicate row and ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_prose(0, 40_000)),
        (None, "no id"),
        (None, None),
        (4, "one"),
        (4, "other"),
    ]


def bag(rows: Iterable) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
