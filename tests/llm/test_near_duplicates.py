import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.functions.expressions import aliased_columns
from tallyworks.llm import near_duplicates
from tallyworks.llm.bagminhash import (
    ShingleBags,
    splitmix64,
    build_shingle_bags,
    compute_signatures,
)
from tallyworks.llm.components import connected_components, relabel
from tallyworks.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from tallyworks.sources.folders import working_tables
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.operators.test_joins import (
    ROW_COUNT,
    WITHOUT_ADAPTIVE_EXECUTION,
    make_skewed_df,
)
from tests.support import largest_share


def shingles_of(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    bags, labels = [shingles_of(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        small, large = sorted((bags[i], bags[j]), key=len)
        if (overlap := (small & large).total()) and 5 * overlap >= 4 * (
            small.total() + large.total() - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [n for (n, _), other in zip(rows, labels) if other == label and n is not None]
        for label in labels
    ]
    return [
        (doc_id, min(members, default=None))
        for (doc_id, _), members in zip(rows, member_ids)
    ]


def apply_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_shingle_counts_match_reference_implementation():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d e " * 4,
        "a b c d",
        "a b c d e",
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    counts = [
        sorted(part.tolist()) for part in np.split(bags.counts, bags.starts()[1:])
    ]
    assert counts == [sorted(shingles_of(text).values()) for text in texts]
    assert len(set(bags.shingles)) == len(set().union(*map(shingles_of, texts)))


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [10]),
        ([3, 20], [30, 7]),
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([1_000, 5], [777, 6]),
        ([2] * 500, [1, 3] * 250),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    num_trials, num_hashes = 200, 64
    shingles = splitmix64(np.arange(1, num_trials * len(one) + 1, dtype=np.uint64))

    def build_signatures(weights: list[int]) -> np.ndarray:
        counts = np.tile(weights, num_trials)
        sizes = np.full(num_trials, np.count_nonzero(weights))
        return compute_signatures(
            ShingleBags(shingles[counts > 0], counts[counts > 0], sizes), num_hashes
        )

    estimates = (build_signatures(one) == build_signatures(other)).mean(axis=1)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    variance = similarity * (1 - similarity) / num_hashes
    assert estimates.mean() == pytest.approx(
        similarity, abs=4 * np.sqrt(variance / num_trials)
    )
    assert estimates.var() == pytest.approx(variance, rel=0.4)


def test_signatures_are_independent_of_batching():
    texts = [generate_prose(n, 7 * n) * (1 + n % 3) for n in range(60)]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    for index in (0, 1, 29, 59):
        assert (
            compute_signatures(build_shingle_bags(pa.array([texts[index]]), 5), 160)
            == batch_signatures[index]
        ).all()


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1_000, n) for n in range(1_000, 1_300)]
        + [(7, 6), (5_000, 5_000)]
    )
    random.Random(0).shuffle(edges)
    with working_tables(spark) as materialize:
        labels = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), materialize
            ).collect()
        )
    assert labels == dict.fromkeys(range(301), labels[0]) | dict.fromkeys(
        range(1_000, 1_300), labels[1_000]
    )
    assert labels[0] <= 300 < labels[1_000]


def test_relabel_spreads_skewed_key_across_partitions(spark, configure):
    configure(WITHOUT_ADAPTIVE_EXECUTION)
    labels_df = spark.range(0, ROW_COUNT, 2).selectExpr(
        "id AS node", "-1 - id AS label"
    )
    relabelled_df = relabel(make_skewed_df(spark, "0"), "key", labels_df)
    assert largest_share(relabelled_df) < 0.1
    keys = (n if n % 3 else 0 for n in range(ROW_COUNT))
    assert dict(relabelled_df.collect()) == {
        n: key if key % 2 else -1 - key for n, key in enumerate(keys)
    }


def test_duplicate_classes_match_brute_force(spark):
    variants = [apply_edits(generate_prose(1, 120), n, n % 4) for n in range(90)]
    edit_chain = [generate_prose(2, 150)]
    for n in range(12):
        edit_chain.append(apply_edits(edit_chain[-1], n, 3))
    at_threshold = [
        " ".join(generate_prose(3, 104).split()[:length]) for length in (104, 84, 67)
    ]
    repeated_texts = [f"{generate_prose(4, 10)} " * repeats for repeats in (2, 20, 21)]
    rows = [
        *enumerate(variants + edit_chain + at_threshold + repeated_texts, 100),
        *make_edge_case_rows(),
        (None, edit_chain[3]),
    ]
    docs_df = documents(spark, rows, "node label digest class_id")
    assert bag(
        duplicate_classes(docs_df, SimilarityConfig(block_shingles=2_000)).collect()
    ) == bag(brute_force_classes(rows))


@pytest.fixture
def compared(monkeypatch) -> list[tuple[int, int, int]]:
    """Record (comparisons, possible pairs, probes in oversized buckets) for each pass over the buckets."""
    pass_metrics = []
    original_links = near_duplicates._links

    def links_spy(entries_df, *args):
        buckets_df = entries_df.groupBy("group").agg(
            *aliased_columns(members="count(*)", probers="count_if(probes)")
        )
        metric_exprs = (
            "sum(probers * members)",
            "sum(members * members)",
            "sum(IF(members > 32, probers, 0))",
        )
        pass_metrics.append(buckets_df.selectExpr(*metric_exprs).first())
        return original_links(entries_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return pass_metrics


def test_templated_pages_avoid_all_pairs_comparison(spark, compared):
    pages = [f"{generate_prose(1, 170)} {generate_prose(n, 30)}" for n in range(2, 402)]
    rows = list(enumerate(pages + [apply_edits(page, 0, 1) for page in pages[100:105]]))
    assert bag(duplicate_classes(documents(spark, rows)).collect()) == bag(
        brute_force_classes(rows)
    )
    # Small buckets are compared exhaustively; the oversized buckets caused by the shared template are skipped.
    comparisons, possible_pairs, oversized_bucket_probes = compared[1]
    assert (
        comparisons < 15 / len(rows) * possible_pairs and oversized_bucket_probes == 0
    )


def test_comparisons_scale_linearly_when_every_templated_page_has_a_near_duplicate(
    spark, compared
):
    for count in (150, 600):
        pages = [
            f"{generate_prose(1, 170)} {' '.join(f'page{n}word{k}' for k in range(30))}"
            for n in range(count)
        ]
        rows = list(enumerate(pages + [f"{page} again" for page in pages]))
        assert bag(duplicate_classes(documents(spark, rows)).collect()) == bag(
            (n, n % count) for n, _ in rows
        )
        assert compared[-1][0] <= 4 * len(rows)


def test_duplicate_classes_with_shared_passages_match_brute_force(spark):
    rng = random.Random(3)
    passages = [generate_prose(n, 6 + n % 25) for n in range(10, 70)]
    rows = [
        (
            n,
            " ".join(
                [generate_prose(1, 110), *rng.choices(passages, k=rng.randint(1, 4))]
            ),
        )
        for n in range(300)
    ]
    expected = brute_force_classes(rows)
    assert 30 < len({class_id for _, class_id in expected}) < 270
    assert bag(duplicate_classes(documents(spark, rows)).collect()) == bag(expected)


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    text = generate_prose(5, 200)
    extra_columns = "document keeper copy"
    unique_rows = [
        (2, text, None, None),
        (9, generate_prose(6, 200), "en", "web"),
        (None, generate_prose(7, 50), "en", "web"),
    ]
    duplicate_rows = [
        *unique_rows,
        (3, apply_edits(text, 1, 1), "en", "web"),
        (None, text, "en", "web"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, unique_rows + duplicate_rows, extra_columns)
    )
    assert bag(deduplicated_df.collect()) == bag(
        documents(spark, unique_rows, extra_columns).collect()
    )


def test_drop_near_duplicates_matches_brute_force(spark):
    unique_rows = [(n, generate_prose(n, 30)) for n in range(1_000, 1_600)]
    duplicate_rows = [(n, generate_prose(n // 2, 30)) for n in range(4_000, 4_400)]
    rows = [
        *unique_rows,
        *duplicate_rows,
        *[unique_rows[0]] * 50,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "page bit bits key class_rows")
    )
    class_ids = {class_id for _, class_id in brute_force_classes(rows)}
    assert bag(deduplicated_df.select("doc_id", "text").collect()) == bag(
        {row for row in rows if row[0] in class_ids}
    )


@pytest.mark.parametrize("operator", [duplicate_classes, drop_near_duplicates])
def test_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []
