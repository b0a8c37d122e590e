"""Design and result tables for the rating experiment."""

from pyspark.sql import DataFrame

from tallyworks.operators.anova import marginal_means
from tallyworks.operators.mixed_models import fit_mixed_models, get_variance_columns
from tallyworks.operators.repeated_measures import (
    Factor,
    RepeatedMeasuresDesign,
    summarize_conditions,
)
from tallyworks.sources.schemas import RATING_TRIALS

# Planned contrasts: any alcohol vs. none, two pints vs. more, four vs. six, and dim vs. bright.
DRINK_FACTOR = Factor(
    "drink",
    ("0 Pints", "2 Pints", "4 Pints", "6 Pints"),
    {"alcvno": (-3, 1, 1, 1), "twov46": (0, -2, 1, 1), "fourv6": (0, 0, -1, 1)},
)
LIGHTS_FACTOR = Factor("lights", ("Dim", "Bright"), {"dimvbright": (-1, 1)})
DESIGN = RepeatedMeasuresDesign(
    "participant", DRINK_FACTOR, LIGHTS_FACTOR, tuple(RATING_TRIALS.names[1:])
)

MODEL_STAT_COLUMNS = ("n", "df", *get_variance_columns(DESIGN), "log_lik", "aic", "bic")


def compute_mean_ratings(trials: DataFrame) -> DataFrame:
    """Compute means and error bars from all non-null ratings, by drink, by lighting and by both."""
    factors = [DRINK_FACTOR.name, LIGHTS_FACTOR.name]
    return marginal_means(summarize_conditions(trials, DESIGN), factors).fillna(
        "all", factors
    )


def fit_complete_participants(trials: DataFrame) -> DataFrame:
    """Fit the four mixed models to complete cases (participants with all eight ratings)."""
    return fit_mixed_models(trials.dropna(subset=list(DESIGN.columns)), DESIGN)
