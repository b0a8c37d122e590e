import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyworks.operators import moments, reliability
from tests.support import collect_by_key

ITEMS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def answers() -> pd.DataFrame:
    """Generate synthetic responses with missing values for two groups. Item d is constant in the null group."""
    rng = np.random.default_rng(2)
    values = (
        (3 + rng.normal(size=(400, 1)) + rng.normal(size=(400, 4))).round().clip(1, 5)
    )
    values[:100, 3] = 3
    responses_pdf = pd.DataFrame(
        np.where(rng.random(values.shape) < 0.15, np.nan, values), columns=ITEMS
    )
    return responses_pdf.assign(g=[None] * 100 + ["varied"] * 300)


@pytest.fixture(scope="module")
def pairs(spark, answers):
    pair_sums_df = moments.compute_pair_sums(
        spark.createDataFrame(pa.Table.from_pandas(answers)).repartition(3),
        ITEMS,
        ["g"],
    )
    return moments.with_pair_statistics(
        moments.aggregate_pair_sums(pair_sums_df, ["g"])
    ).cache()


def cronbach_alpha(matrix: pd.DataFrame) -> float:
    return (
        len(matrix)
        / (len(matrix) - 1)
        * (1 - np.trace(matrix) / matrix.to_numpy().sum())
    )


def test_pairwise_statistics_match_pandas(answers, pairs):
    actual = collect_by_key(pairs, "g", "item_a", "item_b")
    for group, group_pdf in (
        (None, answers[ITEMS][:100]),
        ("varied", answers[ITEMS][100:]),
    ):
        for statistic, expected in (
            ("covariance", group_pdf.cov()),
            ("correlation", group_pdf.corr()),
        ):
            matrix = np.array(
                [[actual[group, a, b][statistic] for b in ITEMS] for a in ITEMS], float
            )
            np.testing.assert_allclose(matrix, expected, atol=1e-12)
            np.testing.assert_array_equal(matrix, matrix.T)
        pair = actual[group, "a", "b"]
        assert (pair.n, pair.group_rows) == (
            len(group_pdf[["a", "b"]].dropna()),
            len(group_pdf),
        )


def test_pair_sums_handle_many_groups_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    df = spark.range(3000, numPartitions=1).selectExpr("id % 1000 AS g", "id AS a")
    totals_df = moments.aggregate_pair_sums(
        moments.compute_pair_sums(df, ["a"], ["g"]), ["g"]
    )
    assert {row.g: (row.n, row.sum_a) for row in totals_df.collect()} == {
        g: (3, 3 * g + 3000) for g in range(1000)
    }


def test_scale_reliability_matches_formulas(answers, pairs):
    scale_stats = collect_by_key(
        reliability.compute_scale_reliability(pairs, ["g"]), "g"
    )
    group_pdf = answers[ITEMS][100:]
    correlations = group_pdf.corr().to_numpy()
    mean_r = correlations[np.triu_indices(4, 1)].mean()
    g6 = 1 - np.sum(1 / np.linalg.inv(correlations).diagonal()) / correlations.sum()
    expected = (
        4,
        cronbach_alpha(group_pdf.cov()),
        cronbach_alpha(group_pdf.corr()),
        mean_r,
        4 * mean_r / (1 - mean_r),
        g6,
    )
    assert scale_stats["varied"][1:] == pytest.approx(expected)
    assert scale_stats[None][2:] == pytest.approx(
        (cronbach_alpha(answers[ITEMS][:100].cov()), None, None, None, None)
    )


def test_alpha_if_item_dropped(answers, pairs):
    item_stats = collect_by_key(
        reliability.compute_item_statistics(pairs, ["g"]), "g", "item"
    )
    for group, group_pdf in (
        (None, answers[ITEMS[:3]][:100]),
        ("varied", answers[ITEMS[:3]][100:]),
    ):
        assert item_stats[group, "d"][-2:] == pytest.approx(
            (cronbach_alpha(group_pdf.cov()), cronbach_alpha(group_pdf.corr()))
        )
    assert (
        item_stats[None, "d"].item_total_r is None
        and item_stats[None, "a"].std_alpha_if_dropped is None
    )
