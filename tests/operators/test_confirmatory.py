from dataclasses import replace

import numpy as np
import pytest

from tallyworks.operators import confirmatory
from tests.operators.planted import ITEMS, make_pair_stats_df
from tests.support import collect_by_key

SAMPLE_SIZE = 400
MODEL = confirmatory.FactorModel({"x": "abc", "y": "defa", "z": "ghi"})
MARKER_LOADINGS = [("loading", "x", "a"), ("loading", "y", "d"), ("loading", "z", "g")]

TRUE_PARAMETERS = {
    **{("loading", "x", item): loading for item, loading in zip("abc", (1, 0.9, 0.8))},
    **{("loading", "y", item): loading for item, loading in zip("def", (1, -0.6, 0.9))},
    **{("loading", "z", item): loading for item, loading in zip("ghi", (1, 0.8, 0.7))},
    **{
        ("covariance", a, b): 0.8 if a == b else 0.25
        for a in "xyz"
        for b in "xyz"
        if a <= b
    },
    **{("residual", item, item): 0.5 for item in ITEMS},
    ("loading", "y", "a"): 0.3,
}


def implied(params: dict) -> np.ndarray:
    loadings = np.array(
        [
            [params.get(("loading", factor, item), 0) for factor in "xyz"]
            for item in ITEMS
        ]
    )
    factor_cov = np.array(
        [[params["covariance", min(a, b), max(a, b)] for a in "xyz"] for b in "xyz"]
    )
    return loadings @ factor_cov @ loadings.T + np.diag(
        [params["residual", item, item] for item in ITEMS]
    )


def log_likelihood(fitted_cov: np.ndarray, observed: np.ndarray) -> float:
    return (
        -SAMPLE_SIZE
        / 2
        * (
            np.linalg.slogdet(2 * np.pi * fitted_cov)[1]
            + np.trace(np.linalg.solve(fitted_cov, observed))
        )
    )


def fit(spark, observed: np.ndarray, model: confirmatory.FactorModel = MODEL):
    """Fit the model to a covariance matrix with divisor N and return the fit and its parameter estimates."""
    pair_stats_df = make_pair_stats_df(
        spark, {"only": observed * SAMPLE_SIZE / (SAMPLE_SIZE - 1)}, SAMPLE_SIZE
    )
    fits_df = confirmatory.fit_confirmatory(pair_stats_df, ["batch"], lambda _: model)
    return fits_df, collect_by_key(
        confirmatory.get_parameter_estimates(fits_df, ["batch"]), "kind", "lhs", "rhs"
    )


def assert_local_maximum(
    params: dict, observed: np.ndarray, fixed_params: list
) -> None:
    max_log_lik = log_likelihood(implied(params), observed)
    for name in params.keys() - {*MARKER_LOADINGS, *fixed_params}:
        for delta in (-1e-4, 1e-4):
            assert (
                log_likelihood(implied(params | {name: params[name] + delta}), observed)
                < max_log_lik
            )


def test_recovers_true_parameters(spark):
    fits_df, estimates = fit(spark, implied(TRUE_PARAMETERS))
    assert {name: row.estimate for name, row in estimates.items()} == pytest.approx(
        TRUE_PARAMETERS
    )
    assert {estimates[name][5:8] for name in MARKER_LOADINGS} == {(None, None, None)}
    standardized = [
        estimates[name].standardized
        for name in (
            MARKER_LOADINGS[1],
            ("covariance", "x", "y"),
            ("residual", "d", "d"),
        )
    ]
    assert standardized == pytest.approx([np.sqrt(0.8 / 1.3), 0.25 / 0.8, 0.5 / 1.3])
    indices = confirmatory.compute_confirmatory_fit_indices(fits_df, ["batch"]).first()
    assert (
        indices.chi_square,
        indices.df,
        indices.cfi,
        indices.rmsea_high,
    ) == pytest.approx((0, 23, 1, 0), abs=1e-8)


def test_misspecified_model_maximizes_likelihood_with_expected_std_errors_and_indices(
    spark,
):
    true_cov = implied(TRUE_PARAMETERS | {("loading", "z", "b"): 0.4})
    observed = np.cov(
        np.random.default_rng(8)
        .multivariate_normal(np.zeros(9), true_cov, SAMPLE_SIZE)
        .T,
        ddof=0,
    )
    fits_df, estimates = fit(spark, observed)
    params = {name: row.estimate for name, row in estimates.items()}
    assert_local_maximum(params, observed, [])

    fitted_cov = implied(params)
    free_params = [name for name in params if name not in MARKER_LOADINGS]
    scaled_derivatives = [
        np.linalg.solve(
            fitted_cov, implied(params | {name: params[name] + 1e-7}) - fitted_cov
        )
        / 1e-7
        for name in free_params
    ]
    fisher_information = (
        SAMPLE_SIZE
        / 2
        * np.einsum("aij,bji->ab", scaled_derivatives, scaled_derivatives)
    )
    std_errors = np.sqrt(np.linalg.inv(fisher_information).diagonal())
    assert [estimates[name].std_error for name in free_params] == pytest.approx(
        std_errors, rel=1e-5
    )

    baseline_cov = np.diag(observed.diagonal())
    model_ll, saturated_ll, baseline_ll = (
        log_likelihood(matrix, observed)
        for matrix in (fitted_cov, observed, baseline_cov)
    )
    chi_square = 2 * (saturated_ll - model_ll)
    baseline_chi_square = 2 * (saturated_ll - baseline_ll)
    indices = confirmatory.compute_confirmatory_fit_indices(fits_df, ["batch"]).first()
    assert (indices.log_lik, indices.chi_square, indices.aic) == pytest.approx(
        (model_ll, chi_square, 44 - 2 * model_ll)
    )
    assert indices.cfi == pytest.approx(
        1 - (chi_square - 23) / (baseline_chi_square - 36)
    )
    assert indices.tli == pytest.approx(
        (baseline_chi_square / 36 - chi_square / 23) / (baseline_chi_square / 36 - 1)
    )
    std_residuals = (observed - fitted_cov) / np.sqrt(
        np.outer(observed.diagonal(), observed.diagonal())
    )
    assert indices.srmr == pytest.approx(
        np.sqrt(np.sum(np.tril(std_residuals) ** 2) / 45)
    )
    assert (
        indices.rmsea_low
        < indices.rmsea
        == pytest.approx(np.sqrt((chi_square - 23) / (23 * SAMPLE_SIZE)))
    )


def test_pooling_identical_groups_doubles_totals_and_preserves_fit_indices(spark):
    observed = implied(TRUE_PARAMETERS | {("loading", "z", "b"): 0.4})
    pair_stats_df = make_pair_stats_df(
        spark, {"one": observed, "two": observed}, SAMPLE_SIZE
    )
    fits_df = confirmatory.fit_confirmatory(pair_stats_df, ["batch"], lambda _: MODEL)
    single = confirmatory.compute_confirmatory_fit_indices(fits_df, []).first()
    pooled = confirmatory.compute_confirmatory_fit_indices(
        confirmatory.pool_fits(fits_df, []), []
    ).first()
    for names, multiplier in (
        (("n", "chi_square", "df", "log_lik", "aic"), 2),
        (("cfi", "tli", "srmr", "rmsea"), 1),
    ):
        assert [pooled[name] for name in names] == pytest.approx(
            [multiplier * single[name] for name in names]
        )


def test_non_negative_constraint_bounds_variance_at_zero(spark):
    variance_key = ("residual", "d", "d")
    observed = implied(TRUE_PARAMETERS | {variance_key: -0.1})
    assert fit(spark, observed)[1][variance_key].estimate == pytest.approx(-0.1)
    _, estimates = fit(spark, observed, replace(MODEL, non_negative=("d", "g")))
    bounded_params = {name: row.estimate for name, row in estimates.items()}
    assert bounded_params[variance_key] == 0
    assert_local_maximum(bounded_params, observed, [variance_key])


@pytest.mark.parametrize(
    ("observed", "model"),
    [
        (np.ones((9, 9)), MODEL),
        (
            implied(TRUE_PARAMETERS),
            confirmatory.FactorModel({"x": "abcdefgh", "y": "i"}),
        ),
    ],
    ids=["singular", "not identified"],
)
def test_model_without_unique_maximum_logs_non_convergence(
    spark, caplog, observed, model
):
    fits_df, estimates = fit(spark, observed, model)
    assert (
        estimates == {}
        and confirmatory.compute_confirmatory_fit_indices(fits_df, ["batch"])
        .first()
        .cfi
        is None
    )
    assert "did not converge" in caplog.text
