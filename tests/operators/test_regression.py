import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tallyworks.operators import regression
from tests.support import collect_by_key

MODEL = regression.LinearModel("y", ("a", "b", "a:b"))


def generate_rows(num_rows: int, seed: int = 0) -> list[tuple[int, int, int]]:
    rng = np.random.default_rng(seed)
    a = rng.integers(3, 21, num_rows)
    b = rng.integers(80, 290, num_rows)
    y = (0.3 * a + 0.02 * b + 0.001 * a * b + rng.normal(0, 4, num_rows)).astype(int)
    return list(zip(a.tolist(), b.tolist(), y.tolist()))


@pytest.mark.parametrize("kind", ["int", "double"])
def test_fit_matches_mllib(spark, kind):
    complete_rows = generate_rows(150) * 2
    df = spark.createDataFrame(
        [*complete_rows, (None, 1, 1), (1, 1, None)], "a int, b int, y int"
    )
    df = df.selectExpr(*(f"{kind}({column}) AS {column}" for column in "aby"))
    assembler = VectorAssembler(inputCols=["a", "b", "ab"], outputCol="features")
    features_df = assembler.transform(df.dropna().selectExpr("*", "a * b AS ab"))
    mllib_model = LinearRegression(labelCol="y", solver="normal").fit(features_df)
    expected = mllib_model.summary

    observations_df = regression.prepare_observations(df, MODEL)
    fits_df = regression.fit_linear(observations_df, MODEL)
    terms = collect_by_key(regression.coefficients(fits_df, MODEL), "term")
    ordered_terms = [terms[term] for term in (*MODEL.predictors, "intercept")]
    assert [row.estimate for row in ordered_terms] == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept]
    )
    assert [row.std_error for row in ordered_terms] == pytest.approx(
        expected.coefficientStandardErrors
    )
    assert [row.p_value for row in ordered_terms] == pytest.approx(expected.pValues)

    summary = regression.summarize_fits(observations_df, fits_df, MODEL).first()
    residuals = [row[0] for row in expected.residuals.collect()]
    assert (summary.n, summary.r_squared, summary.adj_r_squared) == pytest.approx(
        (300, expected.r2, expected.r2adj)
    )
    assert summary.f_value == pytest.approx(expected.r2 / 3 / ((1 - expected.r2) / 296))
    assert summary[-5:] == pytest.approx(
        np.quantile(residuals, [0, 0.25, 0.5, 0.75, 1])
    )


def test_skips_undersized_and_rank_deficient_groups(spark):
    constant_a_rows = [(12, b, y) for _, b, y in generate_rows(400)]
    groups = {
        None: generate_rows(5),
        "too few": generate_rows(4),
        "constant": constant_a_rows,
        "one exception": [*constant_a_rows, (13, 100, 5)],
        "two exceptions": [*constant_a_rows, (13, 100, 5), (13, 101, 6)],
        "perfect": [(a, b, a + b) for a, b, _ in generate_rows(9)],
    }
    rows = [(name, *row) for name in groups for row in groups[name]]
    df = spark.createDataFrame(rows, "g string, a int, b int, y int")
    observations_df = regression.prepare_observations(df, MODEL, ["g"])
    fits_df = regression.fit_linear(observations_df, MODEL, ["g"])
    summaries = collect_by_key(
        regression.summarize_fits(observations_df, fits_df, MODEL, ["g"]), "g"
    )
    assert set(summaries) == {None, "two exceptions", "perfect"}
    assert [
        summaries["perfect"][name] for name in ("r_squared", "resid_max", "p_value")
    ] == [1, 0, None]


def test_returns_no_fit_without_complete_rows(spark):
    observations_df = regression.prepare_observations(
        spark.createDataFrame([(1, 2, None)], "a int, b int, y int"), MODEL
    )
    assert (
        regression.summarize_fits(
            observations_df, regression.fit_linear(observations_df, MODEL), MODEL
        ).collect()
        == []
    )


def test_trend_line_is_null_for_constant_x(spark):
    df = spark.createDataFrame(
        [(1, 0, 1), (1, 2, 5), (1, 9, None), (2, 7, 1), (2, 7, 4)],
        "g int, x int, y int",
    )
    trend_lines = collect_by_key(regression.fit_trend_lines(df, ["g"], "x", "y"), "g")
    assert trend_lines == {
        1: (1, 2, 2, 1, 0, 2, 1, 5),
        2: (2, 2, None, None, 7, 7, None, None),
    }
