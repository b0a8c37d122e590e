from collections import Counter

import pytest

from tallyworks.llm.mixing import (
    cyclic_weights,
    measure_documents,
    mix_documents,
    plan_mix,
    with_repeat_counts,
)
from tests.llm.texts import (
    bag,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.operators.test_joins import WITHOUT_ADAPTIVE_EXECUTION
from tests.support import largest_share


def sources(**word_counts: int) -> list[tuple]:
    """Generate ten-word document rows that add up to the given word count for each source."""
    source_names = [
        None if name == "null" else name
        for name, count in word_counts.items()
        for _ in range(count // 10)
    ]
    return [
        (n, generate_prose(n, 10), "en", name) for n, name in enumerate(source_names)
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    docs_df = documents(
        spark,
        sources(B=100, a=300, z=1_000, é=2_000, null=600),
        "size draw key repeats document",
    )
    sizes_df = measure_documents(docs_df)
    plan_df = plan_mix(
        sizes_df, cyclic_weights(sizes_df, (5, 2, 1)), budget_share=1.5, max_epochs=2
    )
    # Budget is 6,000 words. B and a are capped first; redistributing the other 5,200 caps null; z and é split 4,000.
    targets = {"B": 200, "a": 600, "z": 4_000 / 6, "é": 20_000 / 6, None: 1_200}
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        targets
    )
    mixed = mix_documents(docs_df, plan_df).collect()
    assert Counter(row.source for row in mixed) == {
        source: round(target / 10) for source, target in targets.items()
    }
    assert set(mixed) <= set(docs_df.collect()) and max(Counter(mixed).values()) == 2
    repeat_counts = {
        row.doc_id: row.repeats
        for row in with_repeat_counts(sizes_df, plan_df).collect()
        if row.repeats
    }
    assert Counter(row.doc_id for row in mixed) == repeat_counts


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, sources(a=1_000))
    weights_df = spark.createDataFrame([("a", 1)], "source string, weight int")

    def sample(df, seed):
        return bag(
            mix_documents(
                df, plan_mix(measure_documents(df, seed), weights_df, 0.3, 1), seed
            ).collect()
        )

    assert sample(docs_df, 1) == sample(docs_df.repartition(5), 1) != sample(docs_df, 2)


def test_budget_exceeding_all_caps_is_left_unallocated(spark):
    rows = [*sources(a=100, unweighted=100), (90, None, "en", "empty")]
    weights_df = spark.createDataFrame(
        [("a", 1), ("empty", 9), ("absent", 9)], "source string, weight int"
    )
    plan_df = plan_mix(
        measure_documents(documents(spark, rows)),
        weights_df,
        budget_share=9,
        max_epochs=2.5,
    )
    assert {row.source: row.target for row in plan_df.collect()} == {
        "a": 250,
        "unweighted": 0,
        "empty": 0,
    }


def test_skewed_source_is_spread_across_partitions(spark):
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(IF(id % 3 = 0, 0, id)) AS source"
    )
    sizes_df = measure_documents(docs_df)
    plan_df = plan_mix(
        sizes_df, cyclic_weights(sizes_df, (1,)), budget_share=1, max_epochs=1
    )
    for setting in WITHOUT_ADAPTIVE_EXECUTION.items():
        spark.conf.set(*setting)
    assert largest_share(mix_documents(docs_df, plan_df)) < 0.15
    assert bag(mix_documents(docs_df, plan_df).collect()) == bag(docs_df.collect())


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_every_row_is_accounted_for(spark, rows):
    sizes_df = measure_documents(documents(spark, rows))
    plan_df = plan_mix(sizes_df, cyclic_weights(sizes_df, (5, 2, 1)), 1.5, 2)
    planned_rows = with_repeat_counts(sizes_df, plan_df).collect()
    mixed_rows = mix_documents(documents(spark, rows), plan_df).collect()
    expected = bag(
        (row.doc_id, row.size) for row in planned_rows for _ in range(row.repeats)
    )
    assert (
        bag((row.doc_id, len(split_words(row.text))) for row in mixed_rows) == expected
    )
    assert bag((row.doc_id, row.size) for row in planned_rows) == bag(
        (n, len(split_words(text))) for n, text in rows
    )
    assert all(
        row.repeats in (1, 2) and row.target == pytest.approx(1.5 * row.source_size)
        for row in planned_rows
    )
