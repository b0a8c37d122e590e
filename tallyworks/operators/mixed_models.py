"""Nested random-intercept models for a repeated-measures design, fitted by full maximum likelihood.

Subjects missing the same conditions share a covariance matrix. The likelihood therefore needs only the cross-product
sums per missingness pattern, computed in one aggregation. Complete data is the special case of a single pattern.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.functions.distributions import (
    chi_square_sf,
    zero_if_negligible,
    t_two_sided_p_value,
)
from tallyworks.functions.expressions import (
    array_of,
    with_columns,
    is_in,
    literal,
    aliased_columns,
)
from tallyworks.operators.fitting import (
    DevianceEvaluation,
    fisher_scoring,
    fit_per_row,
    log_determinant,
    log_fit_warnings,
)
from tallyworks.operators.moments import cross_products_expr, to_symmetric_matrix
from tallyworks.operators.repeated_measures import RepeatedMeasuresDesign
from tallyworks.sources.folders import checkpoint

# Subject, outer level, inner level and residual. With one score per condition the last two are not separately
# identifiable and are reported as one, but both count as parameters.
NUM_VARIANCE_PARAMETERS = 4


def fit_mixed_models(wide_df: DataFrame, design: RepeatedMeasuresDesign) -> DataFrame:
    """Fit four models to all scores in `wide_df`: intercept only, outer factor, both factors, and their interaction.

    Each has random intercepts per subject and per outer level within subject. A model that does not converge has null
    statistics and is logged.
    """
    num_outer = len(design.outer.levels)
    num_inner = len(design.inner.levels)
    term_counts = {
        "mean": 1,
        design.outer.name: num_outer,
        "additive": num_outer + num_inner - 1,
        "interaction": num_outer * num_inner,
    }
    stack_args = ", ".join(
        f"{literal(model)}, {num_terms}" for model, num_terms in term_counts.items()
    )

    # Center on an arbitrary observed score so that the sums do not lose precision when the scores are large.
    sample_row = (
        wide_df.selectExpr(f"double(coalesce({', '.join(design.columns)}))")
        .dropna()
        .first()
    )
    origin = sample_row[0] if sample_row else 0.0
    centered_scores = [
        f"coalesce({column} - {literal(origin)}, 0)" for column in design.columns
    ]
    observed_bitmask = " + ".join(
        f"IF({column} IS NULL, 0, {1 << i}L)" for i, column in enumerate(design.columns)
    )
    patterns_df = wide_df.groupBy(*aliased_columns(seen=observed_bitmask)).agg(
        *aliased_columns(
            subjects="count(*)", sums=cross_products_expr(["1D", *centered_scores])
        )
    )
    summary_df = patterns_df.where("seen > 0").agg(
        *aliased_columns(
            patterns="sort_array(collect_list(struct(seen, sums)))",
            n="coalesce(sum(subjects * bit_count(seen)), 0)",
            subjects="coalesce(sum(subjects), 0)",
        )
    )
    fits_df = checkpoint(
        fit_per_row(
            summary_df.selectExpr(
                "*", f"stack({len(term_counts)}, {stack_args}) AS (model, terms)"
            ),
            ["model", "terms", "subjects", "n"],
            partial(_fit_model, design=design, origin=origin),
            "variances array<double>, log_lik double, estimates array<double>, estimate_variances array<double>",
        )
    )
    fits_df = with_columns(fits_df, converged="log_lik IS NOT NULL")
    log_fit_warnings(
        fits_df, "NOT converged", ["model", "n"], "mixed model did not converge"
    )
    return with_columns(
        fits_df,
        df=f"terms + {NUM_VARIANCE_PARAMETERS}",
        **{
            name: f"variances[{i}]"
            for i, name in enumerate(get_variance_columns(design))
        },
        aic="2 * df - 2 * log_lik",
        bic="df * ln(n) - 2 * log_lik",
    )


def get_variance_columns(design: RepeatedMeasuresDesign) -> list[str]:
    """Return the names of the three variance component columns produced by `fit_mixed_models`."""
    return [f"var_{design.subject}", f"var_{design.outer.name}", "var_residual"]


def compute_likelihood_ratio_tests(fits_df: DataFrame) -> DataFrame:
    """Test each model except the smallest against the next smaller nested model."""
    sorted_models_df = fits_df.agg(
        *aliased_columns(
            models="sort_array(collect_list(struct(df, model, log_lik, aic, bic)))"
        )
    )
    comparisons_df = sorted_models_df.selectExpr(
        "models", "posexplode(models) AS (place, larger)"
    ).where("place > 0")
    return with_columns(comparisons_df, smaller="models[place - 1]").select(
        *aliased_columns(
            model="larger.model",
            baseline="smaller.model",
            df_diff="larger.df - smaller.df",
            likelihood_ratio="IF(larger.log_lik < smaller.log_lik, 0, 2 * (larger.log_lik - smaller.log_lik))",
            p_value=zero_if_negligible(chi_square_sf("likelihood_ratio", "df_diff")),
            aic_diff="larger.aic - smaller.aic",
            bic_diff="larger.bic - smaller.bic",
        )
    )


def compute_contrast_tests(
    fits_df: DataFrame, design: RepeatedMeasuresDesign
) -> DataFrame:
    """Run a t-test for each planned contrast of the interaction model, fitted to subjects with complete data.

    A term's degrees of freedom are those of the level at which it varies (Pinheiro and Bates 2000, section 2.4.2).
    """
    num_outer = len(design.outer.levels)
    num_inner = len(design.inner.levels)
    dof_per_subject = f"IF({is_in('term', design.outer.contrasts)}, {num_outer - 1}, {num_outer * (num_inner - 1)})"
    interaction_df = fits_df.where("model = 'interaction'").drop("df")
    return interaction_df.selectExpr(
        "*", f"posexplode({array_of(design.terms)}) AS (place, term)"
    ).select(
        "term",
        *aliased_columns(
            estimate="estimates[place]",
            std_error="sqrt(estimate_variances[place] * try_divide(n, n - terms))",
            df=f"(nullif(subjects, 0) - 1) * {dof_per_subject}",
            t_value="try_divide(estimate, std_error)",
            p_value=zero_if_negligible(t_two_sided_p_value("t_value", "df")),
        ),
    )


def _fit_model(summary: dict, design: RepeatedMeasuresDesign, origin: float) -> dict:
    """Fit the three variances by Fisher scoring, profiling out the fixed effects by generalized least squares."""
    if not summary["patterns"]:
        return {}
    num_cells, n = len(design.columns), summary["n"]
    sums = np.array(
        [to_symmetric_matrix(pattern["sums"]) for pattern in summary["patterns"]]
    )
    subject_counts = sums[:, :1, :1]
    totals = sums[:, 1:, :1]
    products = sums[:, 1:, 1:]
    observed = np.array(
        [
            [pattern["seen"] >> cell & 1 for cell in range(num_cells)]
            for pattern in summary["patterns"]
        ],
        bool,
    )
    both_observed = observed[:, :, None] & observed[:, None, :]
    design_matrix = np.array(list(design.terms.values())[: summary["terms"]], float).T
    outer_level = np.arange(num_cells) // len(design.inner.levels)
    covariance_basis = np.array(
        [
            np.ones((num_cells, num_cells)),
            outer_level[:, None] == outer_level,
            np.eye(num_cells),
        ]
    )

    def solve_gls(variances: np.ndarray) -> tuple[np.ndarray, ...]:
        covariance = np.where(
            both_observed,
            np.tensordot(variances, covariance_basis, 1),
            np.eye(num_cells),
        )
        log_dets = log_determinant(covariance)
        weights = np.linalg.inv(covariance) * both_observed
        estimate_cov = np.linalg.pinv(
            design_matrix.T @ (subject_counts * weights).sum(0) @ design_matrix,
            1e-12,
            hermitian=True,
        )
        return (
            log_dets,
            weights,
            estimate_cov,
            estimate_cov @ design_matrix.T @ (weights @ totals).sum(0),
        )

    def evaluate_deviance(variances: np.ndarray) -> DevianceEvaluation:
        log_dets, weights, _, estimates = solve_gls(variances)
        means = design_matrix @ estimates
        residual_products = (
            products
            - totals @ means.T
            - means @ totals.transpose(0, 2, 1)
            + subject_counts * (means @ means.T)
        )
        deviance = (
            n * np.log(2 * np.pi)
            + subject_counts.ravel() @ log_dets
            + np.sum(weights * residual_products)
        )
        gradient = np.tensordot(
            covariance_basis,
            (subject_counts * weights - weights @ residual_products @ weights).sum(0),
        )
        weighted_basis = weights @ covariance_basis[:, None]
        information = np.einsum(
            "kpij,lpji->kl", subject_counts * weighted_basis, weighted_basis
        )
        return DevianceEvaluation(variances, deviance, gradient, information)

    total_variance = np.einsum("pii->", products) / n - (totals.sum() / n) ** 2
    optimum = fisher_scoring(
        evaluate_deviance, np.full(3, total_variance / 3), np.zeros(3)
    )
    if optimum is None:
        return {}
    _, _, estimate_cov, estimates = solve_gls(optimum.parameters)
    estimates[0] += origin
    return {
        "variances": optimum.parameters.tolist(),
        "log_lik": -optimum.deviance / 2,
        "estimates": estimates.ravel().tolist(),
        "estimate_variances": estimate_cov.diagonal().tolist(),
    }
