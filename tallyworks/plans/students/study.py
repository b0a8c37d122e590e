"""End-to-end pipeline for the regression study, from the export to stored result tables."""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.expressions import literal, aliased_columns
from tallyworks.operators import regression
from tallyworks.operators.concurrency import run_concurrently
from tallyworks.operators.fitting import warm_up_python_worker
from tallyworks.operators.reshape import melt
from tallyworks.plans.results import combine_results
from tallyworks.plans.students import analysis
from tallyworks.plans.students.analysis import (
    MOOD_MODEL,
    OUTLIER_VARIABLES,
    COEFFICIENT_STATS,
)
from tallyworks.plans.students.export import read_export
from tallyworks.sources.tables import store

SECTION_KEYS = {
    "student_descriptives": ["variable"],
    "student_outliers": ["variable"],
    "regression_coefficients": ["term"],
    "regression_fit": [],
    "credit_load_trend_lines": ["load_band"],
}


def run_regression_study(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Write each section's table under `output` and return the combined statistics in long format.

    The wide CSV export is parsed once, into the narrow `scores` table that the sections read. The stored
    `student_outliers` table lists the flagged responses; the returned table contains only their counts.
    """
    results, _ = run_concurrently(
        spark,
        lambda: _write_sections(spark, export, output),
        lambda: warm_up_python_worker(spark),
    )
    count_exprs = aliased_columns(
        **{name: f"count_if(variable = {literal(name)})" for name in OUTLIER_VARIABLES}
    )
    outlier_counts = melt(
        results["student_outliers"].agg(*count_exprs),
        [],
        OUTLIER_VARIABLES,
        "variable",
        "count",
        "BIGINT",
    )
    return combine_results(results | {"student_outliers": outlier_counts}, SECTION_KEYS)


def _write_sections(
    spark: SparkSession, export: str, output: str
) -> dict[str, DataFrame]:
    """Write the sections concurrently, each as soon as its inputs are ready. Return them in `SECTION_KEYS` order."""
    scores = store(read_export(spark, export).drop("remarks"), f"{output}/scores")

    def write_concurrently(**builders: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(
            spark,
            *(
                lambda n=name: store(builders[n](), f"{output}/{n}")
                for name in builders
            ),
        )

    def write_descriptives_and_outliers() -> list[DataFrame]:
        distribution_stats = store(
            analysis.summarize_distributions(scores), f"{output}/distributions"
        )
        return write_concurrently(
            student_descriptives=lambda: analysis.select_descriptive_stats(
                distribution_stats
            ),
            student_outliers=lambda: analysis.find_outliers(scores, distribution_stats),
        )

    def write_regression() -> list[DataFrame]:
        observations = regression.prepare_observations(scores, MOOD_MODEL)
        fits = regression.fit_linear(observations, MOOD_MODEL)
        return write_concurrently(
            regression_coefficients=lambda: regression.coefficients(
                fits, MOOD_MODEL
            ).selectExpr("term", *COEFFICIENT_STATS),
            regression_fit=lambda: regression.summarize_fits(
                observations, fits, MOOD_MODEL
            ),
        )

    def write_trend_lines() -> list[DataFrame]:
        return write_concurrently(
            credit_load_trend_lines=lambda: analysis.fit_trends_by_course_load(scores)
        )

    return dict(
        zip(
            SECTION_KEYS,
            chain(
                *run_concurrently(
                    spark,
                    write_descriptives_and_outliers,
                    write_regression,
                    write_trend_lines,
                )
            ),
        )
    )
