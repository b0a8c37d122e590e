"""Descriptive statistics, outlier detection and the mood regression. Outliers are flagged but never excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.bands import range_label
from tallyworks.functions.expressions import with_columns
from tallyworks.operators import regression
from tallyworks.operators.quantiles import (
    FENCES,
    HINGE_POSITIONS,
    QUARTILE_POSITIONS,
    compute_order_statistics,
    count_by_values,
)
from tallyworks.operators.reshape import melt, union_by_name
from tallyworks.sources.tables import create_local_table

MOOD_MODEL = regression.LinearModel("phq9_sum", ("credits", "pi_sum", "credits:pi_sum"))

VARIABLES = ("credits", "pi_sum", "phq9_sum")
OUTLIER_VARIABLES = ("credits", "pi_sum")

# Inclusive credit range for each course-load band. Other values, including 17, are labelled 'NA'.
COURSE_LOAD_BANDS = {
    "very low credits": (4, 9),
    "low credits": (10, 14),
    "medium credits": (15, 16),
    "high credits": (18, 20),
}

COEFFICIENT_STATS = ("estimate", "std_error", "t_value", "p_value")


def summarize_distributions(scores: DataFrame) -> DataFrame:
    """Compute each variable's count, missing count, mean, range, exact quartiles and hinges in a single pass."""
    value_counts = count_by_values(
        melt(scores, [], VARIABLES, "variable", "value", "INT"), "variable", "value"
    )
    zero_counts = with_columns(
        create_local_table(scores.sparkSession, zip(VARIABLES), "variable string"),
        copies="0",
    )
    return compute_order_statistics(
        union_by_name([value_counts, zero_counts]),
        ["variable"],
        "value",
        QUARTILE_POSITIONS | HINGE_POSITIONS,
        few_groups=True,
    )


def select_descriptive_stats(distribution_stats: DataFrame) -> DataFrame:
    """Select the descriptive statistics from the output of `summarize_distributions`, omitting the hinges."""
    return distribution_stats.selectExpr(
        "variable",
        "n",
        "missing",
        "mean",
        *(f"double({name}) AS {name}" for name in QUARTILE_POSITIONS),
    )


def find_outliers(scores: DataFrame, distribution_stats: DataFrame) -> DataFrame:
    """Return one row per response and screened variable whose value is outside the box-plot fences.

    `distribution_stats` is the output of `summarize_distributions`.
    """
    long_scores = melt(
        scores, ["response_id"], OUTLIER_VARIABLES, "variable", "value", "INT"
    )
    fences = distribution_stats.selectExpr(
        "variable", *(f"double({fence}) AS {name}" for name, fence in FENCES.items())
    )
    # Safe to broadcast: `fences` has one row per variable.
    outliers = long_scores.join(F.broadcast(fences), "variable").where(
        "value < lower_fence OR value > upper_fence"
    )
    return outliers.selectExpr(
        "variable", "response_id", "value", "lower_fence", "upper_fence"
    )


def fit_trends_by_course_load(scores: DataFrame) -> DataFrame:
    """Fit a trend line of mood against perfectionism for each course-load band."""
    banded_scores = with_columns(
        scores.where("credits IS NOT NULL"),
        load_band=range_label("credits", COURSE_LOAD_BANDS, "NA"),
    )
    return regression.fit_trend_lines(
        banded_scores, ["load_band"], x="pi_sum", y="phq9_sum"
    )
