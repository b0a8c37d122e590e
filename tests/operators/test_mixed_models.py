"""Validate mixed model fits against a reference likelihood built from per-subject covariance blocks."""

import numpy as np
import pytest

from tallyworks.operators import mixed_models
from tallyworks.operators.repeated_measures import Factor, RepeatedMeasuresDesign
from tallyworks.plans.ratings.analysis import DESIGN, compute_mean_ratings
from tests.support import collect_by_key

FIXED_EFFECTS_MATRIX = np.array(list(DESIGN.terms.values()), float).T
TERMS = {"mean": 1, "drink": 4, "additive": 5, "interaction": 8}


def generate_scores(
    subject_sd: float, drink_sd: float, missing_rate: float
) -> np.ndarray:
    rng = np.random.default_rng(11)
    scores = (
        [60, 62, 58, 61, 50, 57, 45, 52]
        + rng.normal(0, subject_sd, (26, 1))
        + rng.normal(0, 5, (26, 8))
    )
    scores += np.repeat(rng.normal(0, drink_sd, (26, 4)), 2, axis=1)
    if not subject_sd:
        scores -= 0.5 * (scores.mean(axis=1, keepdims=True) - 55)
    return np.where(rng.random((26, 8)) < missing_rate, np.nan, scores.round())


def make_scores_df(spark, scores: np.ndarray):
    rows = [
        [None if np.isnan(score) else int(score) for score in row] for row in scores
    ] + [[None] * 8]
    return spark.createDataFrame(
        rows, ", ".join(f"{column} int" for column in DESIGN.columns)
    )


def dense_fit(
    scores: np.ndarray, num_terms: int, variances
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, fixed effects and their covariance matrix for the given variance components."""
    observed_mask = ~np.isnan(scores).ravel()
    subject_cov = (
        variances[0]
        + variances[1] * np.kron(np.eye(4), np.ones((2, 2)))
        + variances[2] * np.eye(8)
    )
    covariance = np.kron(np.eye(len(scores)), subject_cov)[
        np.ix_(observed_mask, observed_mask)
    ]
    design = np.tile(FIXED_EFFECTS_MATRIX[:, :num_terms], (len(scores), 1))[
        observed_mask
    ]
    outcome = scores.ravel()[observed_mask]
    precision = np.linalg.inv(covariance)
    effects_cov = np.linalg.pinv(design.T @ precision @ design)
    effects = effects_cov @ design.T @ precision @ outcome
    residuals = outcome - design @ effects
    return (
        -(
            np.linalg.slogdet(2 * np.pi * covariance)[1]
            + residuals @ precision @ residuals
        )
        / 2,
        effects,
        effects_cov,
    )


@pytest.mark.parametrize(
    ("subject_sd", "drink_sd", "missing"), [(6, 3, 0), (6, 3, 0.25), (0, 0, 0.1)]
)
def test_fits_maximize_likelihood(spark, subject_sd, drink_sd, missing):
    scores = generate_scores(subject_sd, drink_sd, missing)
    fits = collect_by_key(
        mixed_models.fit_mixed_models(make_scores_df(spark, scores), DESIGN), "model"
    )
    for model, num_terms in TERMS.items():
        fit = fits[model]
        assert (fit.subjects, fit.n, fit.df) == (
            26,
            np.sum(~np.isnan(scores)),
            num_terms + 4,
        )
        assert min(fit.variances) >= 0 and (fit.var_participant == 0) == (
            subject_sd == 0
        )
        assert fit.log_lik == pytest.approx(
            dense_fit(scores, num_terms, fit.variances)[0], rel=1e-12
        )
        for delta in (*np.eye(3) * 0.01, *np.eye(3) * -0.01):
            assert (
                dense_fit(scores, num_terms, np.maximum(fit.variances + delta, 0))[0]
                <= fit.log_lik + 1e-9
            )


def test_contrasts_and_likelihood_ratios_match_reference(spark):
    scores = generate_scores(6, 3, 0) + 1e8
    fits_df = mixed_models.fit_mixed_models(make_scores_df(spark, scores), DESIGN)
    fits = collect_by_key(fits_df, "model")
    contrasts = collect_by_key(
        mixed_models.compute_contrast_tests(fits_df, DESIGN), "term"
    )
    log_lik, effects, effects_cov = dense_fit(
        scores - 1e8, 8, fits["interaction"].variances
    )
    assert fits["interaction"].log_lik == pytest.approx(log_lik, rel=1e-12)
    assert [row.estimate for row in contrasts.values()] == pytest.approx(
        effects + 1e8 * np.eye(8)[0]
    )
    assert [row.std_error for row in contrasts.values()] == pytest.approx(
        np.sqrt(effects_cov.diagonal() * 208 / 200)
    )
    assert [row.df for row in contrasts.values()] == [
        100,
        75,
        75,
        75,
        100,
        100,
        100,
        100,
    ]

    comparisons = collect_by_key(
        mixed_models.compute_likelihood_ratio_tests(fits_df), "model"
    )
    assert [(row.baseline, row.df_diff) for row in comparisons.values()] == [
        ("mean", 3),
        ("drink", 1),
        ("additive", 3),
    ]
    assert comparisons["drink"].likelihood_ratio == pytest.approx(
        2 * (fits["drink"].log_lik - fits["mean"].log_lik)
    )


def test_statistics_are_null_without_scores(spark, caplog):
    null_scores_df = make_scores_df(spark, np.empty((0, 8)))
    fits_df = mixed_models.fit_mixed_models(null_scores_df, DESIGN)
    assert [(row.n, row.log_lik, row.bic) for row in fits_df.collect()] == [
        (0, None, None)
    ] * 4
    assert {
        row.p_value
        for row in mixed_models.compute_contrast_tests(fits_df, DESIGN).collect()
    } == {None}
    assert "did not converge" in caplog.text
    assert [row[2:] for row in compute_mean_ratings(null_scores_df).collect()] == [
        (0, *[None] * 6)
    ] * 14


def test_marginal_means_pool_all_non_null_scores(spark):
    scores = generate_scores(6, 3, 0.25)
    scores[:, 0] = [*range(11), *[np.nan] * 15]
    means = collect_by_key(
        compute_mean_ratings(make_scores_df(spark, scores)), "drink", "lights"
    )
    for key, columns in {
        ("0 Pints", "Dim"): [0],
        ("2 Pints", "all"): [2, 3],
        ("all", "Bright"): [1, 3, 5, 7],
    }.items():
        values = scores[:, columns][~np.isnan(scores[:, columns])]
        std_error = values.std(ddof=1) / len(values) ** 0.5
        assert means[key][2:6] == pytest.approx(
            (len(values), values.mean(), values.std(ddof=1), std_error)
        )
        assert means[key][7:] == pytest.approx(
            (values.mean() - std_error, values.mean() + std_error)
        )
    assert means["0 Pints", "Dim"].ci == pytest.approx(2.228138852)


def test_rejects_incomplete_design():
    with pytest.raises(ValueError, match="contrasts"):
        Factor("dose", ("low", "middle", "high"), {"linear": (-1, 0, 1)})
    with pytest.raises(ValueError, match="columns"):
        RepeatedMeasuresDesign("subject", DESIGN.outer, DESIGN.inner, ("only_one",))
