"""Entry points for the individual sections of the repeated-measures study."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.mixed_models import (
    compute_contrast_tests,
    fit_mixed_models,
    compute_likelihood_ratio_tests,
)
from tallyworks.operators.repeated_measures import to_long
from tallyworks.plans.ratings.analysis import (
    DESIGN,
    MODEL_STAT_COLUMNS,
    fit_complete_participants,
    compute_mean_ratings,
)
from tallyworks.sources.tables import read_table


def ratings_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the ratings to one row per participant and condition, with factor labels and planned contrast codes."""
    return to_long(read_table(spark, folder, "rating_trials"), DESIGN)


def ratings_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean rating, standard error and confidence interval width by drink, by lighting and by both."""
    return compute_mean_ratings(read_table(spark, folder, "rating_trials"))


def mixed_model_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Fit four nested random-intercept models to the participants with complete ratings."""
    return fit_complete_participants(
        read_table(spark, folder, "rating_trials")
    ).selectExpr("model", *MODEL_STAT_COLUMNS)


def mixed_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Run likelihood-ratio tests of drink, lighting and their interaction, comparing each model to the previous one."""
    return compute_likelihood_ratio_tests(
        fit_complete_participants(read_table(spark, folder, "rating_trials"))
    )


def mixed_model_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate and test the planned contrasts in the full model."""
    return compute_contrast_tests(
        fit_complete_participants(read_table(spark, folder, "rating_trials")), DESIGN
    )


def mixed_model_unbalanced(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the four models to all ratings, including those of participants with missing conditions."""
    fits = fit_mixed_models(read_table(spark, folder, "rating_trials"), DESIGN)
    return fits.selectExpr("model", "subjects AS participants", *MODEL_STAT_COLUMNS)
