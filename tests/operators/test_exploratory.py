import numpy as np
import pytest

from tallyworks.operators import exploratory, factoring
from tests.operators.planted import (
    ITEMS,
    LOADINGS,
    make_pair_stats_df,
    implied_correlations,
)
from tests.support import collect_by_key

TRUE_CORRELATIONS = implied_correlations(LOADINGS)
SAMPLE_CORRELATIONS = np.corrcoef(
    np.random.default_rng(4).multivariate_normal(np.zeros(9), TRUE_CORRELATIONS, 300).T
)


def test_recovers_true_loadings(spark):
    undefined_correlations = np.where(np.eye(9) == 1, 1, np.nan)
    pair_stats_df = make_pair_stats_df(
        spark, {"planted": TRUE_CORRELATIONS, "undefined": undefined_correlations}, 500
    )
    fits_df = exploratory.fit_exploratory(pair_stats_df, ["batch"], "3")
    loadings_df = exploratory.build_loading_table(fits_df, ["batch"])
    loading_rows = collect_by_key(loadings_df, "item", "factor")
    recovered = [
        [loading_rows[item, factor].loading for factor in (1, 2, 3)] for item in ITEMS
    ]
    np.testing.assert_allclose(recovered, LOADINGS, atol=1e-7)
    assert loading_rows["a", 1][4:] == pytest.approx((0.81, 0.19, 1, 1.94, 1.94 / 9))
    salient = exploratory.filter_salient_loadings(
        loadings_df, ["batch"], cutoff=0.45
    ).collect()
    assert sorted(row.item for row in salient) == ITEMS[:8]
    assert {(row.is_primary, row.factor_count) for row in salient} == {(True, 1)}


def test_fit_indices_and_factor_scores_match_formulas(spark):
    fits_df = exploratory.fit_exploratory(
        make_pair_stats_df(spark, {"sample": 4 * SAMPLE_CORRELATIONS}, 300),
        ["batch"],
        "2",
    )
    loadings = np.array(fits_df.first().loadings)
    ratio = np.linalg.solve(implied_correlations(loadings), SAMPLE_CORRELATIONS)
    discrepancy = np.trace(ratio) - np.linalg.slogdet(ratio)[1] - 9
    corrected_n = 299 - 23 / 6 - 4 / 3
    baseline = -np.linalg.slogdet(SAMPLE_CORRELATIONS)[1] / 36
    indices = exploratory.compute_exploratory_fit_indices(fits_df, ["batch"]).first()
    assert (indices.df, indices.chi_square) == pytest.approx(
        (19, corrected_n * discrepancy)
    )
    assert indices.tli == pytest.approx(
        (baseline - discrepancy / 19) / (baseline - 1 / corrected_n)
    )
    assert indices.rmsr == pytest.approx(
        np.sqrt(
            np.sum((SAMPLE_CORRELATIONS - implied_correlations(loadings)) ** 2) / 72
        )
    )
    assert 0 < indices.rmsea_low < indices.rmsea < indices.rmsea_high

    responses = [
        (1, "sample", *range(9)),
        (2, "sample", None, *range(8)),
        (3, "other", *range(9)),
    ]
    responses_df = spark.createDataFrame(responses, ["id", "batch", *ITEMS])
    scores = exploratory.compute_factor_scores(
        responses_df, fits_df, "batch", ["id"], 3
    ).collect()
    assert scores == [
        pytest.approx(
            (
                1,
                "sample",
                *(np.arange(9) / 2 @ np.linalg.solve(SAMPLE_CORRELATIONS, loadings)),
                None,
            )
        )
    ]


def test_minres_matches_iterated_principal_axis_factoring():
    reduced_correlations = SAMPLE_CORRELATIONS.copy()
    for _ in range(3000):
        eigenvalues, eigenvectors = np.linalg.eigh(reduced_correlations)
        common_cov = eigenvectors[:, -3:] * eigenvalues[-3:] @ eigenvectors[:, -3:].T
        np.fill_diagonal(reduced_correlations, common_cov.diagonal())
    extraction = factoring.fit_minres(SAMPLE_CORRELATIONS, 3)
    assert extraction.converged
    np.testing.assert_allclose(
        extraction.loadings @ extraction.loadings.T, common_cov, atol=1e-7
    )


def test_communalities_are_capped_at_one(spark, caplog):
    correlations = implied_correlations(
        np.array([[1.15, 0.6, 0.5, 0.5, 0.4, 0.3, 0.3, 0.2, 0.2]]).T
    )
    fit = exploratory.fit_exploratory(
        make_pair_stats_df(spark, {"strong": correlations}, 500), ["batch"], "1"
    ).first()
    loadings = np.array(fit.loadings)
    descent_direction = (
        factoring.compute_off_diagonal_residuals(correlations, loadings) @ loadings
    ).ravel()
    assert fit.converged and loadings[0, 0] == pytest.approx(1)
    assert descent_direction[0] > 0 and descent_direction[1:] == pytest.approx(
        0, abs=1e-8
    )
    assert "communalities reached 1" in caplog.text


def test_varimax_maximizes_criterion_over_rotation_angles():
    loadings = factoring.fit_minres(SAMPLE_CORRELATIONS, 2).loadings

    def compute_criterion(rotated: np.ndarray) -> float:
        return np.var(
            rotated**2 / np.sum(rotated**2, axis=1, keepdims=True), axis=0
        ).sum()

    rotations = [
        np.array([[np.cos(a), -np.sin(a)], [np.sin(a), np.cos(a)]])
        for a in np.linspace(0, np.pi / 2, 2000)
    ]
    varimax_loadings, converged = factoring.varimax(loadings)
    assert converged and compute_criterion(varimax_loadings) >= max(
        compute_criterion(loadings @ rotation) for rotation in rotations
    )
    np.testing.assert_allclose(
        varimax_loadings @ varimax_loadings.T, loadings @ loadings.T, atol=1e-12
    )


def test_parallel_analysis_recovers_true_factor_count(spark):
    pair_stats_df = make_pair_stats_df(spark, {"planted": TRUE_CORRELATIONS}, 800)
    first_run, repeat_run, reseeded_run = (
        sorted(
            exploratory.run_parallel_analysis(
                pair_stats_df, ["batch"], seed=seed
            ).collect()
        )
        for seed in (1, 1, 2)
    )
    assert [row.retained for row in first_run] == [True] * 3 + [False] * 6
    assert [row.threshold for row in first_run] == sorted(
        (row.threshold for row in first_run), reverse=True
    )
    assert first_run == repeat_run != reseeded_run


@pytest.mark.parametrize("n", [5, 60])
def test_sampled_correlation_eigenvalues_match_random_normal_data(n):
    rng = np.random.default_rng(0)
    sampled = [
        np.linalg.eigvalsh(exploratory.sample_correlation_matrix(n, 9, rng))
        for _ in range(3000)
    ]
    expected = [
        np.linalg.eigvalsh(np.corrcoef(rng.normal(size=(9, n)))) for _ in range(3000)
    ]
    for quantile in (0.5, 0.95):
        np.testing.assert_allclose(
            np.quantile(sampled, quantile, 0),
            np.quantile(expected, quantile, 0),
            rtol=0.04,
            atol=1e-9,
        )


def test_varimax_reports_non_convergence(monkeypatch):
    loadings = factoring.fit_minres(SAMPLE_CORRELATIONS, 3).loadings
    monkeypatch.setattr(factoring, "_MAX_STEPS", 1)
    assert not factoring.varimax(loadings).settled


def test_simulated_and_observed_matrices_use_same_extraction():
    def compute_leading_eigenvalue(replicate: int, matrix: list | None = None) -> float:
        record = {
            "items": list(range(30)),
            "n": 4000,
            "replicate": replicate,
            "matrix": matrix,
        }
        return exploratory.reduced_spectrum(record, seed=7)["spectrum"][0]

    simulated = [compute_leading_eigenvalue(replicate) for replicate in range(1, 21)]
    matrices = (
        exploratory.sample_correlation_matrix(
            4000, 30, np.random.default_rng([7, n, 4000])
        )
        for n in range(1, 21)
    )
    assert simulated == [
        compute_leading_eigenvalue(0, matrix.ravel().tolist()) for matrix in matrices
    ]
    assert np.quantile(simulated, 0.95) == pytest.approx(0.314, abs=5e-4)
