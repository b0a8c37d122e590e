"""Entry points for the individual sections of the regression study."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.regression import (
    coefficients,
    fit_linear,
    summarize_fits,
    prepare_observations,
)
from tallyworks.plans.students import analysis
from tallyworks.plans.students.analysis import MOOD_MODEL, COEFFICIENT_STATS
from tallyworks.sources.tables import read_table


def student_descriptives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, range, exact quartiles and missing count of course load, perfectionism and mood."""
    return analysis.select_descriptive_stats(
        analysis.summarize_distributions(read_table(spark, folder, "student_scores"))
    )


def student_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses whose course load or perfectionism is outside the box-plot fences."""
    scores = read_table(spark, folder, "student_scores")
    return analysis.find_outliers(scores, analysis.summarize_distributions(scores))


def regression_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Regress mood on course load, perfectionism and their interaction, and return the coefficients with t-tests."""
    fits = fit_linear(
        prepare_observations(read_table(spark, folder, "student_scores"), MOOD_MODEL),
        MOOD_MODEL,
    )
    return coefficients(fits, MOOD_MODEL).selectExpr("term", *COEFFICIENT_STATS)


def regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return goodness-of-fit and residual statistics for the mood regression."""
    observations = prepare_observations(
        read_table(spark, folder, "student_scores"), MOOD_MODEL
    )
    return summarize_fits(
        observations, fit_linear(observations, MOOD_MODEL), MOOD_MODEL
    )


def regression_by_campus(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the mood regression for each campus with enough responses and variation to estimate it."""
    observations = prepare_observations(
        read_table(spark, folder, "student_scores"), MOOD_MODEL, ["campus"]
    )
    fits = fit_linear(observations, MOOD_MODEL, ["campus"])
    return coefficients(fits, MOOD_MODEL).selectExpr(
        "campus", "term", "n", *COEFFICIENT_STATS, "r_squared"
    )


def credit_load_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a trend line of mood against perfectionism per course-load band, for use in the interaction plot."""
    return analysis.fit_trends_by_course_load(
        read_table(spark, folder, "student_scores")
    )
