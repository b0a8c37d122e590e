"""Test the scorecard models, evaluating their performance on held-out data."""

from datetime import date

import pandas as pd
import pytest

from tallyworks.operators.scoring import (
    FeatureSpec,
    NumericFeature,
    Scorecard,
    compute_roc_auc,
    fit_scorecard,
    train_and_score,
)
from tallyworks.plans.applications.approval import (
    APPLICATION_FEATURES,
    label_applications,
)
from tallyworks.plans.applications.queries import approval_model
from tallyworks.plans.definitions import load_sql_definition
from tallyworks.plans.write_offs.queries import write_off_risk_model
from tallyworks.sources.tables import read_tables
from tests.support import assert_same_rows, run_sql, sample_folder


def rank_based_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_write_off_model_is_calibrated_and_matches_credit_score_auc(
    spark, awkward_folder, tmp_path
):
    folder = sample_folder("sf0.1")
    loans = pd.read_parquet(f"{folder}/loans.parquet")
    scores = (
        write_off_risk_model(spark, folder, str(tmp_path))
        .toPandas()
        .merge(loans, validate="1:1")
    )
    train = scores[scores.split == "train"]
    test = scores[(scores.split == "test") & scores.credit_score.notna()]
    written_off_ids = run_sql(load_sql_definition("write_off_attribution"), folder)[
        "loan_id"
    ].to_pylist()
    assert len(scores) == len(loans) and set(scores.loan_id[scores.label == 1]) == set(
        written_off_ids
    )
    assert (
        train.loan_date.max()
        < date(2018, 7, 1)
        <= test.loan_date.min()
        < test.loan_date.max()
        <= date(2019, 8, 14)
    )
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=1e-3)
    assert (
        rank_based_auc(test.label, test.probability)
        > rank_based_auc(test.label, -test.credit_score) - 0.01
    )

    predictions_df = write_off_risk_model(
        spark, awkward_folder, model=str(tmp_path / "write_off_model")
    )
    assert all(
        0 < row.probability < 1
        for row in predictions_df.select("probability").collect()
    )


def test_approval_model_outperforms_credit_score_and_is_deterministic(spark, tmp_path):
    folder = sample_folder("sf0.01")
    output_columns = ["app_id", "split", "label", "account_score"]
    labeled_df = label_applications(
        *read_tables(spark, folder, "applications", "credit_reports")
    )
    run = train_and_score(
        labeled_df.repartition(5),
        APPLICATION_FEATURES,
        output_columns,
        str(tmp_path / "model"),
    )
    test = run.scores.where("split = 'test'").toPandas()
    assert run.test_auc == pytest.approx(
        rank_based_auc(test.label, test.probability), abs=1e-12
    )
    non_null_pdf = test.dropna()
    assert rank_based_auc(
        non_null_pdf.label, non_null_pdf.probability
    ) > rank_based_auc(non_null_pdf.label, non_null_pdf.account_score)
    assert_same_rows(approval_model(spark, folder), run.scores, tolerance=0)
    assert_same_rows(
        approval_model(spark, folder, model=str(tmp_path / "model")),
        run.scores,
        tolerance=0,
    )


def test_edge_case_applications_are_all_scored(spark, awkward_folder):
    scores = approval_model(spark, awkward_folder).toPandas()
    train = scores[scores.split == "train"]
    assert len(scores) == len(pd.read_parquet(f"{awkward_folder}/applications.parquet"))
    assert scores.probability.between(0, 1).all()
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=1e-3)


@pytest.mark.parametrize(
    ("split", "label", "expected"), [("train", 0, 0), ("train", 1, 1), ("test", 1, 0.5)]
)
def test_single_class_or_empty_training_set_falls_back_to_base_rate(
    spark, tmp_path, split, label, expected
):
    df = spark.range(3).selectExpr("id", f"'{split}' AS split", f"{label} AS label")
    run = train_and_score(
        df,
        FeatureSpec((NumericFeature("id", 0, 9, 1, 1),)),
        ["id"],
        str(tmp_path / "model"),
    )
    assert [row.probability for row in run.scores.collect()] == pytest.approx(
        [expected] * 3, abs=1e-3
    )
    assert run.test_auc is None


def test_rarest_category_affects_score(spark):
    df = spark.range(1520).selectExpr(
        "id", "string(id div 50) AS level", "int(id >= 1500 OR id % 5 = 0) AS label"
    )
    scorecard = fit_scorecard(
        df, FeatureSpec((NumericFeature("id % 2", 0, 1, 0, 1),), ("level",))
    )
    scores = dict(scorecard.score(df).groupBy("level").avg("probability").collect())
    assert scores.pop("30") > 1.3 * max(scores.values())


def test_high_cardinality_feature_has_one_weight_per_category(spark):
    df = spark.range(15_000).selectExpr(
        "id", "string(nullif(id % 5000, 0)) AS level", "int(id % 2) AS label"
    )
    scorecard = fit_scorecard(
        df, FeatureSpec((NumericFeature("id div 5000", 0, 2, 1, 1),), ("level",))
    )
    assert sum(name.startswith("level:") for name in scorecard.weights) == 5000
    assert scorecard.score(df).where("(probability > 0.5) <> (label = 1)").isEmpty()


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    rows = [(1, 9e-6), (1, 1e-6), (0, 1e-6), (0, 9e-7)]
    assert (
        compute_roc_auc(spark.createDataFrame(rows, "label int, probability double"))
        == 0.875
    )


def test_load_rejects_sql_injected_into_saved_model(spark, tmp_path):
    # Simulate a tampered model by saving a SQL expression as a weight name.
    Scorecard(APPLICATION_FEATURES, {"intercept": 0.0, "raise_error('run')": 1.0}).save(
        spark, f"{tmp_path}/model"
    )
    with pytest.raises(ValueError, match="other features"):
        Scorecard.load(spark, f"{tmp_path}/model", APPLICATION_FEATURES)
