"""Confirmatory factor analysis (CFA) per group, using normal-theory maximum likelihood (Jöreskog 1969)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.functions.distributions import chi_square_sf, normal_two_sided_p_value
from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.functions.numbers import safe_sqrt
from tallyworks.operators.fitting import (
    DevianceEvaluation,
    fisher_scoring,
    fit_per_row,
    log_determinant,
    log_fit_warnings,
)
from tallyworks.operators.moments import pairs_to_matrices, matrix_of
from tallyworks.operators.rmsea import RMSEA_COLUMNS, rmsea, with_rmsea
from tallyworks.sources.folders import checkpoint

_NUM_STARTS = 4

# Steiger's (1998) multi-group correction of the RMSEA.
ROWS_PER_GROUP = "n / groups"

# Comparative fit index (CFI). The baseline is the independence model (uncorrelated items).
BASELINE_DF = "groups * p * (p - 1) / 2"
CFI = "IF(chi_square <= df, 1, 1 - (chi_square - df) / greatest(chi_square - df, baseline - baseline_df))"

_FIT_SCHEMA = """
    discrepancy double, log_det double, baseline_discrepancy double, srmr double, q int, df int,
    parameters array<struct<
        kind string, lhs string, rhs string, estimate double, std_error double, lhs_variance double, rhs_variance double
    >>
"""


@dataclass(frozen=True)
class FactorModel:
    """Specification of correlated factors and the items that load on each. Cross-loadings are allowed.

    Each factor's first item is its marker, with the loading fixed at 1. Residuals are uncorrelated, and residual
    variances are bounded at 0 only for the items in `non_negative`.
    """

    factors: Mapping[str, Sequence[str]]
    non_negative: tuple[str, ...] = ()

    @property
    def items(self) -> list[str]:
        return sorted({item for items in self.factors.values() for item in items})

    @property
    def parameters(self) -> list[tuple[str, str, str]]:
        """The (kind, lhs, rhs) tuple of every parameter, including fixed loadings."""
        return [
            *(
                ("loading", factor, item)
                for factor, items in self.factors.items()
                for item in items
            ),
            *(
                ("covariance", *pair)
                for pair in combinations_with_replacement(sorted(self.factors), 2)
            ),
            *(("residual", item, item) for item in self.items),
        ]


def fit_confirmatory(
    pairs: DataFrame, by: Sequence[str], model_for: Callable[[dict], FactorModel]
) -> DataFrame:
    """Fit a CFA model to each group in the output of `with_pair_statistics`.

    `pairs` must cover exactly the model's items and be computed from complete cases. `model_for` receives the group's
    columns. Fits without a unique maximum have null statistics and are logged.
    """
    matrices = pairs_to_matrices(
        pairs, by, "covariance * (n - 1) / nullif(n, 0)", n="max(n)"
    )
    fits = fit_per_row(
        with_columns(matrices, p="size(items)"),
        [*by, "n", "p"],
        partial(_fit_group, model_for=model_for),
        _FIT_SCHEMA,
    )
    fits = with_columns(checkpoint(fits), converged="discrepancy IS NOT NULL")
    log_fit_warnings(
        fits,
        "NOT converged",
        [*by, "n"],
        "confirmatory factor analysis did not converge",
    )
    return with_columns(fits, chi_square="n * discrepancy", groups="1")


def pool_fits(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Combine per-group fits of the same items into one multi-group fit with no shared parameters."""
    weighted_mean_columns = ("discrepancy", "log_det", "baseline_discrepancy", "srmr")
    agg_exprs = {
        **{
            name: f"IF(count({name}) = count(*), sum(n * {name}) / sum(n), NULL)"
            for name in weighted_mean_columns
        },
        **{name: f"int(sum({name}))" for name in ("q", "df", "groups")},
        "n": "sum(n)",
        "p": "max(p)",
    }
    return with_columns(
        fits.groupBy(*by).agg(*aliased_columns(**agg_exprs)),
        chi_square="n * discrepancy",
    )


def get_parameter_estimates(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per fit and parameter, with the standardized estimate and, for free parameters, a z-test."""
    standardized_expr = f"""CASE kind
        WHEN 'loading' THEN estimate * {safe_sqrt("lhs_variance / rhs_variance")}
        ELSE try_divide(estimate, {safe_sqrt("lhs_variance")} * {safe_sqrt("rhs_variance")})
    END"""
    return with_columns(
        fits.selectExpr(*by, "inline(parameters)"),
        z_value="try_divide(estimate, std_error)",
        p_value=normal_two_sided_p_value("z_value"),
        standardized=standardized_expr,
    ).drop("lhs_variance", "rhs_variance")


def compute_chi_square_tests(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute only the chi-square test and RMSEA for each fit."""
    test_results = with_columns(
        fits, p_value=chi_square_sf("chi_square", "df"), rmsea=rmsea(ROWS_PER_GROUP)
    )
    return test_results.selectExpr(*by, "n", "chi_square", "df", "p_value", "rmsea")


def compute_confirmatory_fit_indices(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the chi-square test, log-likelihood, AIC, BIC, CFI, TLI, SRMR and RMSEA for each fit."""
    index_exprs = {
        "p_value": chi_square_sf("chi_square", "df"),
        "log_lik": "-n / 2 * (p * ln(2 * pi()) + p + log_det + discrepancy)",
        "aic": "2 * q - 2 * log_lik",
        "bic": "q * ln(n) - 2 * log_lik",
        "cfi": CFI,
        "tli": "try_divide(baseline - baseline_df * try_divide(chi_square, df), baseline - baseline_df)",
        "srmr": "srmr",
    }
    with_baseline = with_columns(
        fits, baseline="n * baseline_discrepancy", baseline_df=BASELINE_DF
    )
    with_indices = with_columns(
        with_rmsea(with_baseline, ROWS_PER_GROUP), **index_exprs
    )
    return with_indices.selectExpr(
        *by, "n", "chi_square", "df", *index_exprs, *RMSEA_COLUMNS
    )


class CovarianceStructure:
    """Matrix representation of a model's parameter vector. Variables are ordered as items, then factors.

    Loadings are paths from a factor to an item. All other parameters are factor (co)variances or residual variances.
    """

    def __init__(self, model: FactorModel, observed: np.ndarray):
        self.observed, self.size = observed, len(observed)
        item_index = {item: i for i, item in enumerate(model.items)}
        factor_index = {factor: self.size + i for i, factor in enumerate(model.factors)}
        parameters = model.parameters
        self.variables = self.size + len(factor_index)
        self.lhs = np.array(
            [
                (item_index if kind == "residual" else factor_index)[lhs]
                for kind, lhs, _ in parameters
            ]
        )
        self.rhs = np.array(
            [
                (factor_index if kind == "covariance" else item_index)[rhs]
                for kind, _, rhs in parameters
            ]
        )
        self.is_path = (self.lhs >= self.size) & (self.rhs < self.size)
        self.is_factor_variance = (self.lhs >= self.size) & (self.lhs == self.rhs)
        self.is_marker = np.array(
            [
                kind == "loading" and rhs == model.factors[lhs][0]
                for kind, lhs, rhs in parameters
            ]
        )
        is_bounded = [
            kind == "residual" and item in model.non_negative
            for kind, item, _ in parameters
        ]
        self.lower = np.where(is_bounded, 0.0, -np.inf)

    def implied(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each variable's total effect on the items and the implied covariance matrix of all variables."""
        effects = np.eye(self.variables)
        exogenous_cov = np.zeros((self.variables, self.variables))
        is_path = self.is_path
        effects[self.rhs[is_path], self.lhs[is_path]] = values[is_path]
        exogenous_cov[self.lhs[~is_path], self.rhs[~is_path]] = exogenous_cov[
            self.rhs[~is_path], self.lhs[~is_path]
        ] = values[~is_path]
        return effects[: self.size], effects @ exogenous_cov @ effects.T

    def evaluate(
        self,
        values: np.ndarray,
        scatter: np.ndarray,
        free: np.ndarray | slice = slice(None),
    ) -> DevianceEvaluation:
        """Evaluate the deviance at `values` given the items' `scatter`, with derivatives for the `free` parameters."""
        lhs = self.lhs[free]
        rhs = self.rhs[free]
        is_path = self.is_path[free]
        effects, covariances = self.implied(values)
        fitted = covariances[: self.size, : self.size]
        log_det = log_determinant(fitted)
        precision = np.linalg.inv(fitted)
        # The derivative of the fitted matrix for each parameter is u v' + v u', using its columns of u and v.
        u = effects[:, rhs]
        v = np.where(
            is_path, covariances[: self.size, lhs], effects[:, lhs] / (1 + (lhs == rhs))
        )
        gradient = 2 * np.sum(
            u * ((precision - precision @ scatter @ precision) @ v), 0
        )
        cross_term = u.T @ precision @ v
        information = 2 * (
            (u.T @ precision @ u) * (v.T @ precision @ v) + cross_term * cross_term.T
        )
        return DevianceEvaluation(
            values[free], log_det + np.sum(precision * scatter), gradient, information
        )

    def maximize(
        self, start: np.ndarray, fixed: np.ndarray
    ) -> DevianceEvaluation | None:
        """Maximize the likelihood from `start`. The `fixed` parameters are held constant and included in the result."""
        values, free = start.copy(), ~fixed

        def evaluate(free_values: np.ndarray) -> DevianceEvaluation:
            values[free] = free_values
            return self.evaluate(values, self.observed, free)

        best = fisher_scoring(evaluate, start[free], self.lower[free])
        if best is None:
            return None
        values[free] = best.parameters
        return best._replace(parameters=values)

    def solve_from(self, initial_loadings: np.ndarray) -> DevianceEvaluation | None:
        """Fit the model starting from the given standardized loadings.

        The first pass fixes the factor variances at 1 so that a marker's loading can change sign. The second pass
        rescales each factor to its marker and refits.
        """
        variances = np.append(
            self.observed.diagonal(), np.ones(self.variables - self.size)
        )
        start = np.where(
            self.lhs == self.rhs,
            variances[self.rhs] / np.where(self.is_factor_variance, 1, 2),
            0,
        )
        start[self.is_path] = (initial_loadings * np.sqrt(variances[self.rhs]))[
            self.is_path
        ]
        unit_variance_fit = self.maximize(start, self.is_factor_variance)
        values = unit_variance_fit.parameters if unit_variance_fit else start
        scale = np.ones(self.variables)
        scale[self.lhs[self.is_marker]] = values[self.is_marker]
        rescaled = np.where(
            self.is_path,
            values / scale[self.lhs],
            values * scale[self.lhs] * scale[self.rhs],
        )
        return self.maximize(rescaled, self.is_marker)

    def solve(self) -> DevianceEvaluation | None:
        """Return the best fit from several seeded random starts, or None if there is no unique maximum."""
        initial_loadings = np.random.default_rng(0).uniform(
            0.1, 0.8, (_NUM_STARTS, len(self.lhs))
        )
        best = min(
            filter(None, map(self.solve_from, initial_loadings)),
            key=lambda fit: fit.deviance,
            default=None,
        )
        return (
            best
            if best and np.linalg.matrix_rank(best.information) == len(best.information)
            else None
        )


def _fit_group(group: dict, model_for: Callable[[dict], FactorModel]) -> dict:
    model = model_for(group)
    n = group["n"]
    num_items = group["p"]
    num_free = len(model.parameters) - len(model.factors)
    counts = {"q": num_free, "df": num_items * (num_items + 1) // 2 - num_free}
    if (
        group["matrix"] is None
        or np.linalg.matrix_rank(observed := matrix_of(group)) < num_items
    ):
        return counts

    structure = CovarianceStructure(model, observed)
    if (best := structure.solve()) is None:
        return counts

    covariances = structure.implied(best.parameters)[1]
    std_errors = np.full(len(model.parameters), None)
    std_errors[~structure.is_marker] = np.sqrt(
        np.linalg.inv(best.information).diagonal() * 2 / n
    )
    parameter_stats = zip(
        best.parameters,
        std_errors,
        covariances.diagonal()[structure.lhs],
        covariances.diagonal()[structure.rhs],
    )
    std_devs = np.sqrt(observed.diagonal())
    residuals = (observed - covariances[:num_items, :num_items]) / np.outer(
        std_devs, std_devs
    )
    log_det = log_determinant(observed)
    return counts | {
        "parameters": [
            (*names, *values)
            for names, values in zip(model.parameters, parameter_stats)
        ],
        "discrepancy": max(best.deviance - log_det - num_items, 0.0),
        "log_det": log_det,
        "baseline_discrepancy": 2 * np.log(std_devs).sum() - log_det,
        "srmr": np.sqrt(np.mean(residuals[np.tril_indices(num_items)] ** 2)),
    }
