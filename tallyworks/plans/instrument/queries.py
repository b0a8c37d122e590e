"""Entry points for the instrument study and its sections. Studies write to a new shared folder if `output` is omitted."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import anova, confirmatory, exploratory, reliability
from tallyworks.plans.instrument import respondents, structure
from tallyworks.plans.instrument.answers import (
    compute_response_sums,
    compute_cohort_pair_stats,
    compute_scale_pair_stats,
)
from tallyworks.plans.instrument.design import INSTRUMENT, TREATED, Instrument
from tallyworks.plans.instrument.study import run_discovery_study, run_validation_study
from tallyworks.sources.folders import resolve_output_folder
from tallyworks.sources.tables import read_table, store


def scale_validation_study(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    instrument: Instrument = INSTRUMENT,
) -> DataFrame:
    """Run reliability, factor and treatment analyses per cohort, using the given factor counts and item sets."""
    return run_validation_study(
        _read_responses(spark, folder), instrument, resolve_output_folder(spark, output)
    )


def scale_discovery_study(
    spark: SparkSession, folder: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Run the validation study with factor counts and item sets inferred from the data."""
    return run_discovery_study(
        _read_responses(spark, folder),
        INSTRUMENT,
        resolve_output_folder(spark, output),
        seed,
    )


def item_response_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response distribution and missing rate for each cohort and item."""
    return respondents.compute_response_distribution(
        _read_responses(spark, folder), INSTRUMENT
    )


def composite_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each respondent's scores on their cohort's composites."""
    return respondents.score_composites(_read_responses(spark, folder), INSTRUMENT)


def composite_anova(spark: SparkSession, folder: str) -> DataFrame:
    """Compare treated and untreated respondents on each composite using ANOVA, with group means and effect sizes."""
    return respondents.compute_treatment_differences(
        composite_scores(spark, folder), INSTRUMENT
    )


def composite_group_contrasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each composite's untreated mean and treatment effect as regression coefficients, with t-tests."""
    summaries = respondents.summarize_status_groups(
        composite_scores(spark, folder), INSTRUMENT
    )
    return anova.treatment_contrasts(summaries, ["cohort", "composite"], "status_group")


def survey_item_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's covariance and correlation matrices, using pairwise-complete observations."""
    return compute_cohort_pair_stats(
        _load_response_sums(spark, folder), INSTRUMENT
    ).selectExpr(
        "cohort",
        "item_a",
        "item_b",
        "n",
        "mean_a",
        "mean_b",
        "covariance",
        "correlation",
    )


def scale_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Return Cronbach's alpha and related statistics for each cohort and scale."""
    return reliability.compute_scale_reliability(
        compute_scale_pair_stats(_load_response_sums(spark, folder), INSTRUMENT),
        ["cohort", "scale"],
    )


def scale_item_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return item statistics for each scale, including the scale's reliability if the item is dropped."""
    item_stats = reliability.compute_item_statistics(
        compute_scale_pair_stats(_load_response_sums(spark, folder), INSTRUMENT),
        ["cohort", "scale"],
    )
    return item_stats.selectExpr("cohort", "item", "* EXCEPT (cohort, item)")


def parallel_analysis(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Compare each cohort's eigenvalues with those of random data to determine how many factors to retain."""
    return exploratory.run_parallel_analysis(
        compute_cohort_pair_stats(_load_response_sums(spark, folder), INSTRUMENT),
        ["cohort"],
        seed=seed,
    )


def efa_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's rotated EFA loadings, communalities and variance explained."""
    return exploratory.build_loading_table(
        structure.explore(_load_response_sums(spark, folder), INSTRUMENT), ["cohort"]
    )


def efa_salient_loadings(
    spark: SparkSession, folder: str, cutoff: float = exploratory.SALIENT_LOADING
) -> DataFrame:
    """Return the salient item loadings for each EFA factor, including cross-loadings."""
    return exploratory.filter_salient_loadings(
        efa_loadings(spark, folder), ["cohort"], cutoff
    )


def efa_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return fit indices for each cohort's EFA model."""
    return exploratory.compute_exploratory_fit_indices(
        structure.explore(_load_response_sums(spark, folder), INSTRUMENT), ["cohort"]
    )


def efa_factor_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return EFA factor scores for respondents with complete responses, using their cohort's model."""
    fits = structure.explore(_load_response_sums(spark, folder), INSTRUMENT)
    max_factors = max(cohort.factor_count for cohort in INSTRUMENT.values())
    return exploratory.compute_factor_scores(
        _read_responses(spark, folder), fits, "cohort", ["respondent_id"], max_factors
    )


def cfa_established_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's CFA parameter estimates for the three established scales."""
    return confirmatory.get_parameter_estimates(
        structure.confirm(
            _load_response_sums(spark, folder), INSTRUMENT, ["established"]
        ),
        ["cohort"],
    )


def cfa_exploratory_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's CFA parameter estimates for the exploratory model, including cross-loadings."""
    return confirmatory.get_parameter_estimates(
        structure.confirm(
            _load_response_sums(spark, folder), INSTRUMENT, ["exploratory"]
        ),
        ["cohort"],
    )


def cfa_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return CFA fit indices for the established and exploratory models."""
    fits = structure.confirm(_load_response_sums(spark, folder), INSTRUMENT)
    return confirmatory.compute_confirmatory_fit_indices(fits, ["cohort", "model"])


def cfa_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fit of the exploratory and established models."""
    return structure.compare_models(cfa_fit(spark, folder), INSTRUMENT)


def cfa_multigroup_fit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Test the exploratory model's fit in both status groups and write their parameter estimates under `output`."""
    fits = structure.confirm_per_group(_load_response_sums(spark, folder), INSTRUMENT)
    estimates = confirmatory.get_parameter_estimates(fits, ["cohort", "status_group"])
    store(estimates, f"{resolve_output_folder(spark, output)}/cfa_multigroup_estimates")
    return structure.summarize_multigroup_fit(fits)


def cfa_multigroup_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Return all fit indices for each cohort's two-group model, including the RMSEA confidence interval."""
    pooled_fits = confirmatory.pool_fits(
        structure.confirm_per_group(_load_response_sums(spark, folder), INSTRUMENT),
        ["cohort"],
    )
    return confirmatory.compute_confirmatory_fit_indices(pooled_fits, ["cohort"])


def cfa_multigroup_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exploratory model's parameter estimates per status group, to show where the groups differ."""
    fits = structure.confirm_per_group(_load_response_sums(spark, folder), INSTRUMENT)
    return confirmatory.get_parameter_estimates(fits, ["cohort", "status_group"])


def measurement_invariance_study(spark: SparkSession, folder: str) -> DataFrame:
    """Test measurement invariance across the status groups, a prerequisite for comparing their scores."""
    return structure.compute_group_invariance(
        _load_response_sums(spark, folder), INSTRUMENT
    ).orderBy("cohort", "df")


def cfa_bounded_estimates(
    spark: SparkSession, folder: str, cohort: int = 2, status_group: int = TREATED
) -> DataFrame:
    """Compare one group's estimates with and without non-negativity constraints on residual variances."""
    group_responses = _read_responses(spark, folder).where(
        f"cohort = {cohort} AND status_group = {status_group}"
    )
    return structure.compare_bounded_estimates(
        compute_response_sums(group_responses, INSTRUMENT),
        INSTRUMENT,
        cohort,
        status_group,
    )


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_responses")


def _load_response_sums(spark: SparkSession, folder: str) -> DataFrame:
    return compute_response_sums(_read_responses(spark, folder), INSTRUMENT)
