"""Root mean square error of approximation (RMSEA) for fits with `chi_square` and `df` columns."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.distributions import solve_noncentrality
from tallyworks.functions.expressions import with_columns
from tallyworks.functions.numbers import safe_sqrt

RMSEA_COLUMNS = ("rmsea", "rmsea_low", "rmsea_high")


def rmsea(
    sample_size: str, noncentrality: str = "IF(chi_square < df, 0, chi_square - df)"
) -> str:
    """Build a SQL expression for RMSEA from the sample size and the chi-square noncentrality parameter."""
    return safe_sqrt(f"try_divide({noncentrality}, df * ({sample_size}))")


def with_rmsea(fits_df: DataFrame, sample_size: str) -> DataFrame:
    """Add `RMSEA_COLUMNS`: the estimate and its 90% confidence interval."""
    bounds_df = fits_df.withColumns(
        {
            "rmsea_low": _estimate_noncentrality(0.95),
            "rmsea_high": _estimate_noncentrality(0.05),
        }
    )
    return with_columns(
        bounds_df,
        rmsea=rmsea(sample_size),
        **{bound: rmsea(sample_size, bound) for bound in RMSEA_COLUMNS[1:]},
    )


def _estimate_noncentrality(percentile: float) -> Column:
    @F.pandas_udf("double")
    def noncentrality_udf(chi_square: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series(
            [solve_noncentrality(*fit, percentile) for fit in zip(chi_square, dof)],
            dtype=float,
        )

    return noncentrality_udf("chi_square", "df")
