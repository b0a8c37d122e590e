import random
from collections import Counter

import numpy as np
import pytest

from tallyworks.llm.corpus import read_corpus
from tallyworks.llm.quality import (
    REFERENCE_SCHEMA,
    fit_references,
    filter_by_quality,
    score_documents,
)
from tests.llm.texts import (
    bag,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    split_words,
)
from tests.support import collect_by_key, sample_folder

FRENCH_STOP_WORDS = "de la le et les des en un du une"


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def jensen_shannon_distance(counts: list[int], q: list[float]) -> float:
    p, q = np.divide(counts, sum(counts)), np.array(q)
    return np.sqrt(
        sum(
            (pmf[pmf > 0] * np.log2(2 * pmf[pmf > 0] / (p + q)[pmf > 0])).sum()
            for pmf in (p, q)
        )
        / 2
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#b\t", " \n"], k=rng.randrange(60)))
        for _ in range(150)
    ]
    texts += [
        " ".join(["v w x y z"] * 2 + [f"n{n}" for n in range(n_unique)])
        for n_unique in (39, 40)
    ]
    texts += ["a b c d e a x c y e", "a b c d e a x c y e a b c d e"]
    rows = [*enumerate(texts, 100), *make_edge_case_rows(), (99, "again " * 30_000)]
    docs_df = documents(spark, rows, "words kept rest keys common_words")
    scored_df = score_documents(docs_df, spark.createDataFrame([], REFERENCE_SCHEMA))
    assert bag(row[:8] for row in scored_df.collect()) == bag(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )


def test_distances_match_jensen_shannon_formula(spark):
    english = ([0.7, 0.2, 0.05, 0.05, 0.0, 0.0, 0.0], ["the", "it's"], [0.2, 0.1, 0.7])
    french = ([0.5, 0.2, 0.1, 0.1, 0.1, 0.0, 0.0], ["é,"], [0.2, 0.8])
    text = "the é, The 12!\n€ " * 20
    rows = [
        (1, text, "en"),
        (2, text, None),
        (3, text, "xx"),
        (4, "too short to judge", "en"),
    ]
    references_df = spark.createDataFrame(
        [("en", *english), ("fr", *french)], REFERENCE_SCHEMA
    )
    scored = collect_by_key(
        score_documents(documents(spark, [*rows, (5, text, "fr")]), references_df),
        "doc_id",
    )
    class_counts = [6, 5, 1, 1, 2, 1, 1]
    assert scored[1][-2:] == pytest.approx(
        (
            jensen_shannon_distance(class_counts, english[0]),
            jensen_shannon_distance([1, 0, 4], english[2]),
        )
    )
    assert scored[5][-2:] == pytest.approx(
        (jensen_shannon_distance(class_counts, french[0]), 0), abs=1e-6
    )
    assert scored[2][-2:] == scored[3][-2:] == scored[4][-2:] == (None, None)


def test_filter_drops_low_quality_documents_and_preserves_columns(spark):
    clean = [(n, generate_prose(n, 12 + 9 * n), "en") for n in range(40)]
    clean += [
        (n, generate_prose(n, 200, FRENCH_STOP_WORDS), "fr") for n in range(40, 60)
    ]
    clean += [(None, generate_prose(70, 300, FRENCH_STOP_WORDS), None), clean[5]]
    words = generate_prose(80, 400).split()
    low_quality = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(w for w in words if len(w) > 4),
    ]
    low_quality += [None, "buy now " * 50]
    extra_columns = "document kept n_chars words symbols"
    docs_df = documents(spark, clean + list(enumerate(low_quality, 100)), extra_columns)
    references_df = fit_references(docs_df)
    assert [row.common_words[:2] for row in sorted(references_df.collect())] == [
        ["the", "of"],
        ["de", "la"],
    ]
    filtered_df = filter_by_quality(docs_df, references_df)
    assert filtered_df.columns == docs_df.columns
    assert bag(filtered_df.collect()) == bag(
        documents(spark, clean, extra_columns).collect()
    )
    assert not any(
        node in get_physical_plan(filtered_df)
        for node in ("- Exchange", "EvalPython", "Arrow")
    )


def test_keeps_clean_documents_across_many_low_resource_languages(spark):
    def make_stop_words(language_id: int) -> str:
        return " ".join(chr(0x4E00 + language_id) + letter for letter in "abcdefghij")

    rows = [
        (n, generate_prose(n, 120, make_stop_words(n % 210)), f"language {n % 210}")
        for n in range(2_100)
    ]
    rows += [(-n, generate_prose(n, 300, FRENCH_STOP_WORDS), "fr") for n in (1, 2, 3)]
    docs_df = documents(spark, [*rows, (9_999, generate_prose(1, 400), "language 99")])
    assert [
        row.doc_id
        for row in score_documents(docs_df, fit_references(docs_df))
        .where("NOT kept")
        .collect()
    ] == [9_999]


def test_predictions_match_held_out_labels(spark):
    docs_df, labels_df = (
        read_corpus(spark, sample_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    labeled_rows = (
        score_documents(docs_df, fit_references(docs_df))
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labeled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_empty_input(spark):
    references_df = fit_references(documents(spark, []))
    assert (
        references_df.collect()
        == score_documents(documents(spark, []), references_df).collect()
        == []
    )
