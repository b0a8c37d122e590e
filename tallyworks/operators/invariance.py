"""Measurement invariance (Meredith 1993): multi-group factor models with increasingly strict equality constraints."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.functions.distributions import chi_square_sf
from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.operators.confirmatory import (
    BASELINE_DF,
    CFI,
    ROWS_PER_GROUP,
    FactorModel,
    CovarianceStructure,
)
from tallyworks.operators.fitting import (
    DevianceEvaluation,
    fisher_scoring,
    fit_per_row,
    log_determinant,
    log_fit_warnings,
)
from tallyworks.operators.moments import pairs_to_matrices, matrix_of
from tallyworks.operators.rmsea import rmsea
from tallyworks.sources.folders import checkpoint

INVARIANCE_LEVELS = ("configural", "metric", "scalar")

_FITS_SCHEMA = (
    "baseline double, levels array<struct<level string, chi_square double, df int>>"
)


def compute_invariance_tests(
    pairs: DataFrame,
    by: Sequence[str],
    group: str,
    model_for: Callable[[dict], FactorModel],
) -> DataFrame:
    """Fit a multi-group model per `by` key and invariance level, and test each level against the previous one.

    'configural' shares no parameters between groups and 'metric' shares the loadings. 'scalar' also shares the
    intercepts and frees the factor means of all groups but the first.

    `group` should have low cardinality, and the groups' models may differ only in their bounds. `pairs` has the same
    requirements as in `fit_confirmatory`. Fits without a unique maximum are logged, and dependent statistics are null.
    """
    means_expr = "sort_array(collect_list(struct(item_a, mean_a)) FILTER (WHERE item_a = item_b)).mean_a"
    matrices = pairs_to_matrices(
        pairs,
        [*by, group],
        "covariance * (n - 1) / nullif(n, 0)",
        n="max(n)",
        means=means_expr,
    )
    members_expr = f"sort_array(collect_list(struct({group}, n, items, matrix, means)))"
    studies = matrices.groupBy(*by).agg(
        *aliased_columns(
            members=members_expr, n="sum(n)", groups="count(*)", p="max(size(items))"
        )
    )
    fits = fit_per_row(
        studies,
        [*by, "n", "groups", "p"],
        partial(_fit_levels, model_for=model_for),
        _FITS_SCHEMA,
    )
    levels = (
        checkpoint(fits)
        .selectExpr("*", "posexplode(levels) AS (place, fit)")
        .select("*", "fit.*")
    )
    log_fit_warnings(
        levels,
        "chi_square IS NULL",
        [*by, "level", "n"],
        "an invariance model did not converge",
    )
    stat_exprs = {
        "cfi": f"IF(chi_square IS NULL, NULL, {CFI})",
        "rmsea": rmsea(ROWS_PER_GROUP),
        "chi_square_diff": "chi_square - get(levels, place - 1).chi_square",
        "df_diff": "df - get(levels, place - 1).df",
        "p_value": chi_square_sf("chi_square_diff", "df_diff"),
    }
    return with_columns(levels, baseline_df=BASELINE_DF, **stat_exprs).select(
        *by, "level", "n", "chi_square", "df", *stat_exprs
    )


class _JointModel:
    """Multi-group model at one invariance level.

    Values are stored as one row per group: covariance structure parameters, then intercepts, then factor means.
    """

    def __init__(
        self,
        level: str,
        structures: Sequence[CovarianceStructure],
        means: np.ndarray,
        shares: np.ndarray,
    ):
        self.structures = structures
        self.means = means
        self.shares = shares
        reference = structures[0]
        is_scalar = level == "scalar"
        is_item = np.arange(reference.variables) < reference.size
        is_shared = np.append(
            reference.is_path & (level != "configural"), is_item & is_scalar
        )
        self.free = np.tile(
            np.append(~reference.is_marker, is_item), (len(structures), 1)
        )
        self.free[1:, -reference.variables :] |= is_scalar
        flat_indices = np.arange(self.free.size).reshape(self.free.shape)
        self.slots = np.unique(
            np.where(is_shared, flat_indices[0], flat_indices)[self.free],
            return_inverse=True,
        )[1]
        lower_bounds = np.array(
            [
                np.append(structure.lower, np.full(reference.variables, -np.inf))
                for structure in structures
            ]
        )
        self.lower = self._per_slot(lower_bounds)

    def best_of(self, starts: Sequence[np.ndarray]) -> DevianceEvaluation | None:
        """Return the highest unique maximum reached from `starts`, or None. Its `parameters` have one row per group."""
        return min(
            filter(None, map(self._maximize, starts)),
            key=lambda fit: fit.deviance,
            default=None,
        )

    def _per_slot(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.slots, values[self.free]) / np.bincount(self.slots)

    def _maximize(self, start: np.ndarray) -> DevianceEvaluation | None:
        values, num_free = start.copy(), len(self.lower)
        slots_by_group = np.split(self.slots, np.cumsum(self.free.sum(axis=1))[:-1])

        def evaluate(parameters: np.ndarray) -> DevianceEvaluation:
            values[self.free] = parameters[self.slots]
            deviance = 0.0
            gradient = np.zeros(num_free)
            information = np.zeros((num_free, num_free))
            for group, (weight, free, slots) in enumerate(
                zip(self.shares, self.free, slots_by_group)
            ):
                group_eval = _evaluate_with_means(
                    self.structures[group], self.means[group], values[group]
                )
                deviance += weight * group_eval.deviance
                gradient[slots] += weight * group_eval.gradient[free]
                information[np.ix_(slots, slots)] += (
                    weight * group_eval.information[np.ix_(free, free)]
                )
            return DevianceEvaluation(parameters, deviance, gradient, information)

        best = fisher_scoring(
            evaluate, np.maximum(self._per_slot(start), self.lower), self.lower
        )
        if best is None or np.linalg.matrix_rank(best.information) < num_free:
            return None
        values[self.free] = best.parameters[self.slots]
        return best._replace(parameters=values)


def _evaluate_with_means(
    structure: CovarianceStructure, means: np.ndarray, values: np.ndarray
) -> DevianceEvaluation:
    """Evaluate one group's deviance, adding the outer product of the mean residuals to the observed covariances."""
    parameters, mean_parameters = np.split(values, [-structure.variables])
    effects, covariances = structure.implied(parameters)
    residuals = means - effects @ mean_parameters
    precision = np.linalg.inv(covariances[: structure.size, : structure.size])
    cov_eval = structure.evaluate(
        parameters, structure.observed + np.outer(residuals, residuals)
    )
    jacobian = np.hstack(
        [
            effects[:, structure.rhs]
            * mean_parameters[structure.lhs]
            * structure.is_path,
            effects,
        ]
    )
    gradient = (
        np.pad(cov_eval.gradient, (0, structure.variables))
        - 2 * jacobian.T @ precision @ residuals
    )
    information = (
        np.pad(cov_eval.information, (0, structure.variables))
        + 2 * jacobian.T @ precision @ jacobian
    )
    return DevianceEvaluation(values, cov_eval.deviance, gradient, information)


def _fit_levels(study: dict, model_for: Callable[[dict], FactorModel]) -> dict:
    groups = study["members"]
    num_items = study["p"]
    n = study["n"]
    models = [model_for(study | group) for group in groups]
    dofs = _degrees_of_freedom(models[0], len(groups))
    if any(
        group["matrix"] is None or np.linalg.matrix_rank(matrix_of(group)) < num_items
        for group in groups
    ):
        return {
            "levels": [
                (level, None, dof) for level, dof in zip(INVARIANCE_LEVELS, dofs)
            ]
        }

    matrices = np.array([*map(matrix_of, groups)])
    means = np.array([group["means"] for group in groups])
    shares = np.array([group["n"] for group in groups]) / n
    log_det = shares @ log_determinant(matrices)
    fits = _fit_nested_models(models, matrices, means, shares)
    chi_squares = [
        fit and n * max(fit.deviance - log_det - num_items, 0.0) for fit in fits
    ]
    baseline = n * (
        shares @ np.log(matrices.diagonal(axis1=1, axis2=2)).sum(axis=1) - log_det
    )
    return {
        "baseline": baseline,
        "levels": list(zip(INVARIANCE_LEVELS, chi_squares, dofs)),
    }


def _fit_nested_models(
    models: Sequence[FactorModel],
    matrices: np.ndarray,
    means: np.ndarray,
    shares: np.ndarray,
) -> list[DevianceEvaluation | None]:
    """Fit each invariance level, initializing shared loadings from the per-group and pooled-covariance fits."""
    structures = list(map(CovarianceStructure, models, matrices))
    configural, metric, scalar = (
        _JointModel(level, structures, means, shares) for level in INVARIANCE_LEVELS
    )
    group_fits = [structure.solve() for structure in structures]
    pooled_fit = CovarianceStructure(models[0], np.average(matrices, 0, shares)).solve()

    def build_start_values(fits: Sequence[DevianceEvaluation]) -> np.ndarray:
        return np.hstack(
            [
                [fit.parameters for fit in fits],
                means,
                np.zeros((len(models), len(models[0].factors))),
            ]
        )

    starts = [
        build_start_values([fit] * len(models))
        for fit in (pooled_fit, *group_fits)
        if fit
    ]
    fits = [
        configural.best_of([build_start_values(group_fits)] if all(group_fits) else []),
        metric.best_of(starts),
    ]
    fits.append(scalar.best_of([*starts, fits[1].parameters] if fits[1] else starts))
    for i, joint_model in ((1, metric), (0, configural)):
        # If a more constrained level fits better, this one converged to a local maximum and needs refitting.
        better_starts = [
            fit.parameters
            for fit in fits[i + 1 :]
            if fit and fits[i] and _has_lower_deviance(fit, fits[i])
        ]
        if better_starts:
            fits[i] = joint_model.best_of(better_starts)
    return fits


def _has_lower_deviance(fit: DevianceEvaluation, other: DevianceEvaluation) -> bool:
    return fit.deviance < other.deviance - 1e-12


def _degrees_of_freedom(model: FactorModel, num_groups: int) -> tuple[int, int, int]:
    num_items = len(model.items)
    num_factors = len(model.factors)
    configural = num_groups * (
        num_items * (num_items + 1) // 2 - len(model.parameters) + num_factors
    )
    metric = configural + (num_groups - 1) * (
        sum(map(len, model.factors.values())) - num_factors
    )
    return configural, metric, metric + (num_groups - 1) * (num_items - num_factors)
