"""End-to-end validation study, with item sets either predefined or inferred from the data.

The responses are scanned twice: once to compute the sums shared by all reliability statistics and factor models,
and once to score the composites.
"""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row

from tallyworks.operators import confirmatory, exploratory, reliability
from tallyworks.operators.concurrency import run_concurrently
from tallyworks.operators.moments import aggregate_pair_sums
from tallyworks.plans.instrument import respondents, structure
from tallyworks.plans.instrument.answers import (
    STRATUM_COLUMNS,
    compute_response_sums,
    compute_cohort_pair_stats,
    compute_scale_pair_stats,
)
from tallyworks.plans.instrument.design import Cohort, Instrument
from tallyworks.plans.results import combine_results, store_results
from tallyworks.sources.folders import checkpoint

log = logging.getLogger(__name__)

SECTION_KEYS = {
    "scale_reliability": ["cohort", "scale"],
    "efa_fit": ["cohort"],
    "efa_salient_loadings": ["cohort", "item", "factor"],
    "cfa_fit": ["cohort", "model"],
    "cfa_comparison": ["cohort"],
    "cfa_multigroup_fit": ["cohort", "scope"],
    "composite_anova": ["cohort", "composite"],
}

# A factor is identified only if at least this many items have their primary loading on it.
MIN_ITEMS_PER_FACTOR = 2


def run_validation_study(
    responses: DataFrame, instrument: Instrument, output: str
) -> DataFrame:
    """Write all result tables under `output` and return the main tables' metrics in long format."""
    results = _store_results(
        responses,
        _checkpoint_response_sums(responses, instrument),
        instrument,
        output,
        seed=0,
    )
    return combine_results(
        results, {name: keys for name, keys in SECTION_KEYS.items() if name in results}
    )


def run_discovery_study(
    responses: DataFrame, instrument: Instrument, output: str, seed: int = 0
) -> DataFrame:
    """Run the validation study with an inferred factor structure, using only the instrument's established scales.

    The result also includes the parallel analysis used to select the number of factors.
    """
    inferred_instrument = discover_structure(
        _checkpoint_response_sums(responses, instrument), instrument, seed
    )
    results = _store_results(
        responses,
        _checkpoint_response_sums(responses, inferred_instrument),
        inferred_instrument,
        output,
        seed,
    )
    section_keys = {"parallel_analysis": ["cohort", "position"], **SECTION_KEYS}
    return combine_results(
        results, {name: keys for name, keys in section_keys.items() if name in results}
    )


def discover_structure(
    sums: DataFrame, instrument: Instrument, seed: int = 0
) -> Instrument:
    """Return the instrument with factor counts from parallel analysis and item sets from the salient loadings.

    Collects at most one row per cohort, item and factor to the driver.
    """
    eigenvalues = exploratory.run_parallel_analysis(
        compute_cohort_pair_stats(sums, instrument), ["cohort"], seed=seed
    )
    factor_counts = dict(
        eigenvalues.where("retained").groupBy("cohort").count().collect()
    )
    efa_instrument = {
        cohort_id: replace(cohort, factor_count=factor_counts.get(cohort_id, 0))
        for cohort_id, cohort in instrument.items()
    }
    loadings = exploratory.build_loading_table(
        structure.explore(sums, efa_instrument), ["cohort"]
    )
    salient_loadings = exploratory.filter_salient_loadings(
        loadings, ["cohort"]
    ).collect()
    inferred_instrument = {
        cohort_id: _with_item_sets(
            cohort, [row for row in salient_loadings if row.cohort == cohort_id]
        )
        for cohort_id, cohort in efa_instrument.items()
    }
    for cohort_id, cohort in inferred_instrument.items():
        log.info(
            "cohort %d: %d factors retained, with item sets %s",
            cohort_id,
            cohort.factor_count,
            cohort.factors,
        )
    return inferred_instrument


def _with_item_sets(cohort: Cohort, salient_loadings: list[Row]) -> Cohort:
    """Return the cohort with factor and composite item sets derived from the salient loadings.

    A factor's marker is its strongest primary item among those with the fewest cross-loadings. Composites exclude
    reverse-keyed items.
    """
    factors, composites = {}, {}
    for factor_id in range(1, cohort.factor_count + 1):
        rows = [row for row in salient_loadings if row.factor == factor_id]
        rows.sort(
            key=lambda row: (
                not row.is_primary,
                row.factor_count,
                -abs(row.loading),
                row.item,
            )
        )
        if sum(row.is_primary for row in rows) >= MIN_ITEMS_PER_FACTOR:
            factors[f"f{factor_id}"] = tuple(row.item for row in rows)
            composites[f"f{factor_id}"] = tuple(
                row.item for row in rows if row.loading * rows[0].loading > 0
            )
    return replace(cohort, factors=factors, composites=composites, non_negative={})


def _checkpoint_response_sums(
    responses: DataFrame, instrument: Instrument
) -> DataFrame:
    return checkpoint(
        aggregate_pair_sums(
            compute_response_sums(responses, instrument), STRATUM_COLUMNS
        )
    )


def _store_results(
    responses: DataFrame,
    sums: DataFrame,
    instrument: Instrument,
    output: str,
    seed: int,
) -> dict[str, DataFrame]:
    spark = responses.sparkSession
    scale_pair_stats = compute_scale_pair_stats(sums, instrument)
    fit_functions = (structure.explore, structure.confirm, structure.confirm_per_group)
    efa_fits, cfa_fits, group_fits = run_concurrently(
        spark, *(partial(fit, sums, instrument) for fit in fit_functions)
    )
    loadings = exploratory.build_loading_table(efa_fits, ["cohort"])
    fit_indices = confirmatory.compute_confirmatory_fit_indices(
        cfa_fits, ["cohort", "model"]
    )
    tables = {
        "composite_scores": respondents.score_composites(responses, instrument),
        "parallel_analysis": exploratory.run_parallel_analysis(
            compute_cohort_pair_stats(sums, instrument), ["cohort"], seed=seed
        ),
        "scale_reliability": reliability.compute_scale_reliability(
            scale_pair_stats, ["cohort", "scale"]
        ),
        "scale_item_analysis": reliability.compute_item_statistics(
            scale_pair_stats, ["cohort", "scale"]
        ),
        "efa_loadings": loadings,
        "efa_salient_loadings": exploratory.filter_salient_loadings(
            loadings, ["cohort"]
        ),
        "efa_fit": exploratory.compute_exploratory_fit_indices(efa_fits, ["cohort"]),
        "cfa_estimates": confirmatory.get_parameter_estimates(
            cfa_fits, ["cohort", "model"]
        ),
        "cfa_fit": fit_indices,
        "cfa_comparison": structure.compare_models(fit_indices, instrument),
        "cfa_multigroup_estimates": confirmatory.get_parameter_estimates(
            group_fits, ["cohort", "status_group"]
        ),
        "cfa_multigroup_fit": structure.summarize_multigroup_fit(group_fits),
    }
    results = store_results(spark, tables, output)
    if respondents.get_composite_names(instrument):
        differences = respondents.compute_treatment_differences(
            results["composite_scores"], instrument
        )
        results |= store_results(spark, {"composite_anova": differences}, output)
    return results
