"""Exploratory (EFA), confirmatory (CFA) and multigroup factor analysis of the instrument."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tallyworks.functions.distributions import chi_square_sf, zero_if_negligible
from tallyworks.functions.expressions import with_columns, is_in, aliased_columns
from tallyworks.operators.confirmatory import (
    FactorModel,
    compute_chi_square_tests,
    get_parameter_estimates,
    fit_confirmatory,
    pool_fits,
)
from tallyworks.operators.exploratory import fit_exploratory
from tallyworks.operators.invariance import compute_invariance_tests
from tallyworks.plans.instrument.answers import (
    compute_cohort_pair_stats,
    compute_model_pair_stats,
)
from tallyworks.plans.instrument.design import Instrument, cohort_case_expr

MODELS = ("established", "exploratory")


def explore(sums: DataFrame, instrument: Instrument) -> DataFrame:
    """Fit an EFA model for each cohort from `compute_response_sums` output."""
    factor_count_expr = cohort_case_expr(
        {
            cohort_id: str(cohort.factor_count)
            for cohort_id, cohort in instrument.items()
        }
    )
    return fit_exploratory(
        compute_cohort_pair_stats(sums, instrument), ["cohort"], factor_count_expr
    )


def confirm(
    sums: DataFrame, instrument: Instrument, models: Sequence[str] = MODELS
) -> DataFrame:
    """Fit the named CFA models for each cohort from `compute_response_sums` output."""
    pair_stats = compute_model_pair_stats(sums, instrument).where(
        is_in("model", models)
    )
    return fit_confirmatory(
        pair_stats,
        ["cohort", "model"],
        lambda key: instrument[key["cohort"]].models[key["model"]],
    )


def confirm_per_group(sums: DataFrame, instrument: Instrument) -> DataFrame:
    """Run a separate CFA of the exploratory model for each status group, applying that group's bounds."""
    pair_stats = compute_model_pair_stats(
        sums, instrument, per_status_group=True
    ).where("model = 'exploratory'")
    return fit_confirmatory(
        pair_stats,
        ["cohort", "status_group"],
        lambda key: _build_group_model(instrument, key, True),
    )


def compute_group_invariance(sums: DataFrame, instrument: Instrument) -> DataFrame:
    """Test the `confirm_per_group` model for configural, metric (loadings) and scalar (also intercepts) invariance."""
    pair_stats = compute_model_pair_stats(
        sums, instrument, per_status_group=True
    ).where("model = 'exploratory'")
    return compute_invariance_tests(
        pair_stats,
        ["cohort"],
        "status_group",
        lambda key: _build_group_model(instrument, key, True),
    )


def compare_models(fit_indices: DataFrame, instrument: Instrument) -> DataFrame:
    """Subtract the exploratory model's fit indices from the established model's for each cohort.

    The models are not nested, so the chi-square difference test is descriptive only. The p-value is null when their
    item sets differ.
    """
    comparable_cohorts = [
        cohort_id
        for cohort_id, cohort in instrument.items()
        if set(cohort.items) == set(FactorModel(cohort.factors).items)
    ]
    diff_exprs = {
        f"{index}_diff": " - ".join(
            f"max({index}) FILTER (WHERE model = '{model}')" for model in MODELS
        )
        for index in ("chi_square", "df", "aic", "bic")
    }
    comparison = fit_indices.groupBy("cohort").agg(
        *aliased_columns(same_items=is_in("cohort", comparable_cohorts), **diff_exprs)
    )
    return with_columns(
        comparison,
        p_value=f"IF(same_items, {zero_if_negligible(chi_square_sf('chi_square_diff', 'df_diff'))}, NULL)",
    )


def summarize_multigroup_fit(group_fits: DataFrame) -> DataFrame:
    """Return the chi-square test and RMSEA for each status group and for the pooled fit (scope 'total')."""
    scoped_fits = with_columns(
        group_fits, scope="explode(array(string(status_group), 'total'))"
    )
    return compute_chi_square_tests(
        pool_fits(scoped_fits, ["cohort", "scope"]), ["cohort", "scope"]
    )


def compare_bounded_estimates(
    sums: DataFrame, instrument: Instrument, cohort: int, status_group: int
) -> DataFrame:
    """Estimate each parameter of one group's exploratory model with and without that group's bounds."""
    pair_stats = compute_model_pair_stats(
        sums, instrument, per_status_group=True
    ).where(
        f"model = 'exploratory' AND cohort = {cohort} AND status_group = {status_group}"
    )
    fits = fit_confirmatory(
        with_columns(pair_stats, bounded="explode(array(false, true))"),
        ["cohort", "status_group", "bounded"],
        lambda key: _build_group_model(instrument, key, key["bounded"]),
    )
    estimate_aggs = aliased_columns(
        free_estimate="max(IF(bounded, NULL, estimate))",
        bounded_estimate="max(IF(bounded, estimate, NULL))",
    )
    return (
        get_parameter_estimates(fits, ["bounded"])
        .groupBy("kind", "lhs", "rhs")
        .agg(*estimate_aggs)
    )


def _build_group_model(
    instrument: Instrument, group_key: dict, bounded: bool
) -> FactorModel:
    cohort = instrument[group_key["cohort"]]
    bounds = cohort.non_negative.get(group_key["status_group"], ()) if bounded else ()
    return replace(cohort.models["exploratory"], non_negative=bounds)
