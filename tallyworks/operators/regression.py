"""Ordinary least squares, for the whole table or per group."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallyworks.functions.distributions import (
    f_sf,
    zero_if_negligible,
    t_two_sided_p_value,
)
from tallyworks.functions.expressions import array_of, with_columns, aliased_columns
from tallyworks.operators.fitting import fit_per_row
from tallyworks.operators.joins import with_group_stats
from tallyworks.operators.moments import cross_products_expr, to_symmetric_matrix
from tallyworks.operators.quantiles import (
    QUARTILE_POSITIONS,
    compute_order_statistics,
    count_by_values,
)
from tallyworks.sources.folders import checkpoint

# With floating-point input, a term is collinear if earlier terms leave less than this fraction of its sum of squares
# unexplained.
_COLLINEARITY_TOLERANCE = Fraction(1, 10**12)


@dataclass(frozen=True)
class LinearModel:
    """A regression of `outcome` on an intercept and `predictors`, where 'a:b' is the product of two columns."""

    outcome: str
    predictors: tuple[str, ...]

    @property
    def terms(self) -> tuple[str, ...]:
        return ("intercept", *self.predictors)

    @property
    def columns(self) -> list[str]:
        return sorted(
            {
                self.outcome,
                *(column for term in self.predictors for column in term.split(":")),
            }
        )

    def design(self, sql_type: str) -> list[str]:
        """Return a SQL expression for each design matrix column, computed in `sql_type`."""
        return [
            " * ".join(f"CAST({part} AS {sql_type})" for part in term.split(":"))
            for term in ("1", *self.predictors)
        ]


def prepare_observations(
    df: DataFrame, model: LinearModel, by: Sequence[str] = ()
) -> DataFrame:
    """Return checkpointed value counts of rows with no missing model columns. This is the only scan of the table."""
    return checkpoint(
        count_by_values(df.dropna(subset=model.columns), *by, *model.columns)
    )


def fit_linear(
    observations_df: DataFrame, model: LinearModel, by: Sequence[str] = ()
) -> DataFrame:
    """Fit the model to each group of `prepare_observations` output.

    Groups with collinear terms or no more rows than terms are omitted. Integer columns are summed and solved without
    rounding, so the collinearity check is exact and nearly collinear groups still get accurate coefficients.
    """
    all_integral = all(
        isinstance(observations_df.schema[column].dataType, IntegralType)
        for column in model.columns
    )
    sql_type = "DECIMAL(38, 0)" if all_integral else "DOUBLE"
    products_expr = cross_products_expr(
        [*model.design(sql_type), f"CAST({model.outcome} AS {sql_type})"],
        weight="copies",
    )
    sums_df = observations_df.groupBy(*by).agg(
        *aliased_columns(
            n="sum(copies)", products=f"CAST({products_expr} AS ARRAY<STRING>)"
        )
    )
    fits_df = fit_per_row(
        sums_df.where(f"n > {len(model.terms)}"),
        [*by, "n"],
        partial(
            _solve_least_squares,
            tolerance=0 if all_integral else _COLLINEARITY_TOLERANCE,
        ),
        "estimates array<double>, variance_factors array<double>, ss_model double, ss_residual double",
    )
    return with_columns(
        checkpoint(fits_df.where("estimates IS NOT NULL")),
        df=f"n - {len(model.terms)}",
        r_squared="try_divide(ss_model, ss_model + ss_residual)",
        residual_se="sqrt(ss_residual / df)",
    )


def coefficients(fits_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return one row per fit and `term`, with the term's estimate, standard error and two-sided t-test."""
    return with_columns(
        fits_df.selectExpr(
            "*", f"posexplode({array_of(model.terms)}) AS (place, term)"
        ),
        estimate="estimates[place]",
        std_error="residual_se * sqrt(variance_factors[place])",
        t_value="try_divide(estimate, std_error)",
        p_value=zero_if_negligible(t_two_sided_p_value("t_value", "df")),
    )


def summarize_fits(
    observations_df: DataFrame,
    fits_df: DataFrame,
    model: LinearModel,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each fit's R-squared, overall F-test, and exact residual min, max and quartiles."""
    num_predictors = len(model.predictors)
    fitted_expr = " + ".join(
        f"estimates[{i}] * {term}" for i, term in enumerate(model.design("DOUBLE"))
    )
    residuals_df = with_group_stats(
        observations_df, fits_df.select(*by, "estimates"), by
    ).selectExpr(*by, "copies", f"{model.outcome} - ({fitted_expr}) AS residual")
    positions = dict(
        zip(
            ("resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max"),
            QUARTILE_POSITIONS.values(),
        )
    )
    quantiles_df = compute_order_statistics(
        residuals_df, by, "residual", positions
    ).select(*by, *positions)
    return with_columns(
        with_group_stats(fits_df, quantiles_df, by),
        adj_r_squared="1 - (1 - r_squared) * (n - 1) / df",
        f_value=f"try_divide(ss_model / {num_predictors}, ss_residual / df)",
        p_value=zero_if_negligible(f_sf("f_value", f"{num_predictors}", "df")),
    ).selectExpr(
        *by,
        "n",
        "r_squared",
        "adj_r_squared",
        "residual_se",
        "f_value",
        "p_value",
        *positions,
    )


def fit_trend_lines(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Return the least-squares line of `y` on `x` and its endpoints per group. The line is null if `x` is constant."""
    agg_exprs = aliased_columns(
        n="count(*)",
        slope=f"regr_slope({y}, {x})",
        intercept=f"regr_intercept({y}, {x})",
        x_min=f"min({x})",
        x_max=f"max({x})",
    )
    fits_df = df.dropna(subset=[x, y]).groupBy(*by).agg(*agg_exprs)
    return with_columns(
        fits_df,
        y_at_min="intercept + slope * x_min",
        y_at_max="intercept + slope * x_max",
    )


def _solve_least_squares(group: dict, tolerance: Fraction) -> dict:
    """Solve OLS by applying the sweep operator (Goodnight 1979) to the cross-product matrix in rational arithmetic."""
    matrix = to_symmetric_matrix([Fraction(entry) for entry in group["products"]])
    sums_of_squares = matrix.diagonal().copy()
    rss_by_step = []
    for k in range(len(matrix) - 1):
        pivot, column = matrix[k, k], matrix[k].copy()
        if pivot <= tolerance * sums_of_squares[k]:
            return {}
        matrix -= np.outer(column, column) / pivot
        matrix[k] = matrix[:, k] = column / pivot
        matrix[k, k] = -1 / pivot
        rss_by_step.append(max(matrix[-1, -1], 0))
    return {
        "estimates": [float(estimate) for estimate in matrix[-1, :-1]],
        "variance_factors": [float(-entry) for entry in matrix.diagonal()[:-1]],
        "ss_model": float(rss_by_step[0] - rss_by_step[-1]),
        "ss_residual": float(rss_by_step[-1]),
    }
