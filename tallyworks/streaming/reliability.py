"""Incremental scale reliability over a stream of survey responses."""

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import aliased_columns
from tallyworks.operators.moments import with_pair_statistics, aggregate_pair_sums
from tallyworks.operators.reliability import ALPHA_AGGREGATES
from tallyworks.plans.instrument.answers import (
    compute_response_sums,
    get_scale_items,
    filter_to_item_sets,
)
from tallyworks.plans.instrument.design import Instrument
from tallyworks.sources.tables import create_local_table

_SCALE_KEYS = ["cohort", "scale"]


def compute_running_scale_sums(
    responses_df: DataFrame, instrument: Instrument
) -> DataFrame:
    """Compute sums per cohort, scale and item pair. Streaming state does not grow with the number of respondents."""
    scale_items = get_scale_items(instrument)
    sums_df = filter_to_item_sets(
        compute_response_sums(responses_df, instrument, scale_items),
        scale_items,
        "scale",
    )
    return aggregate_pair_sums(
        sums_df, _SCALE_KEYS, complete="sum(IF(is_complete, group_rows, 0))"
    )


def compute_current_reliability(
    sums_df: DataFrame, instrument: Instrument
) -> DataFrame:
    """Compute respondents, completions and both alphas per cohort and scale from `compute_running_scale_sums`."""
    aggregates = aliased_columns(
        respondents="max(group_rows)",
        complete="bigint(max(complete))",
        **ALPHA_AGGREGATES
    )
    scales = [
        (cohort_id, scale)
        for cohort_id, cohort in instrument.items()
        for scale in cohort.scales
    ]
    all_scales_df = create_local_table(
        sums_df.sparkSession, scales, "cohort int, scale string"
    )
    metrics_df = with_pair_statistics(sums_df).groupBy(*_SCALE_KEYS).agg(*aggregates)
    return all_scales_df.join(metrics_df, _SCALE_KEYS, "left").fillna(
        0, ["respondents", "complete"]
    )
