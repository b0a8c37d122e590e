"""End-to-end pipeline for the repeated-measures study, from the wide export to stored result tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.mixed_models import (
    compute_contrast_tests,
    compute_likelihood_ratio_tests,
)
from tallyworks.operators.repeated_measures import to_long
from tallyworks.plans.ratings.analysis import (
    DESIGN,
    MODEL_STAT_COLUMNS,
    fit_complete_participants,
    compute_mean_ratings,
)
from tallyworks.plans.results import combine_results, store_results
from tallyworks.sources.delimited import read_delimited
from tallyworks.sources.schemas import RATING_TRIALS
from tallyworks.sources.tables import store

log = logging.getLogger(__name__)

SECTION_KEYS = {
    "ratings_summary": ["drink", "lights"],
    "mixed_model_fits": ["model"],
    "mixed_model_comparison": ["model"],
    "mixed_model_effects": ["term"],
}


def run_repeated_measures_study(
    spark: SparkSession, export: str, output: str, long_table: bool = False
) -> DataFrame:
    """Write each section's table under `output` and return the combined statistics in long format.

    The tab-separated export is parsed once, into the `trials` table. Summaries use all ratings. The models exclude
    participants with a missing rating; the excluded count is logged and stored in `participants`. The long-format
    ratings table has eight times as many rows and no section reads it, so it is written only if `long_table` is set.
    """
    trials = store(
        read_delimited(spark, export, RATING_TRIALS, separator="\t"), f"{output}/trials"
    )
    fits = fit_complete_participants(trials)
    is_incomplete = " OR ".join(f"{column} IS NULL" for column in DESIGN.columns)
    sections = {
        "ratings_summary": compute_mean_ratings(trials),
        "mixed_model_fits": fits.selectExpr("model", *MODEL_STAT_COLUMNS),
        "mixed_model_comparison": compute_likelihood_ratio_tests(fits),
        "mixed_model_effects": compute_contrast_tests(fits, DESIGN),
        "participants": trials.selectExpr(
            "count(*) AS enrolled", f"count_if({is_incomplete}) AS left_out"
        ),
    }
    if long_table:
        sections["ratings_long"] = to_long(trials, DESIGN)
    results = store_results(spark, sections, output)
    participant_counts = results["participants"].first()
    log.info(
        "the models leave out %d of %d participants",
        participant_counts.left_out,
        participant_counts.enrolled,
    )
    return combine_results(results, SECTION_KEYS)
