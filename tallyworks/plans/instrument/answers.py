"""Single-pass aggregation of responses into the sufficient statistics for all of the study's covariance matrices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.expressions import array_of, with_columns, is_in
from tallyworks.operators.moments import (
    with_pair_statistics,
    compute_pair_sums,
    aggregate_pair_sums,
)
from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.instrument.design import (
    STATUS_GROUPS,
    Instrument,
    ItemSets,
    get_all_items,
    cohort_case_expr,
)
from tallyworks.sources.tables import create_local_table

CohortItemSets = Mapping[int, ItemSets]

# Responses are stratified by cohort, status group and a bitmask of fully answered item sets (one bit per set).
STRATUM_COLUMNS = ("cohort", "status_group", "completed")


def get_scale_items(instrument: Instrument) -> CohortItemSets:
    """Return the items in each cohort's scales."""
    return {cohort_id: cohort.scales for cohort_id, cohort in instrument.items()}


def get_model_items(instrument: Instrument) -> CohortItemSets:
    """Return the items in each cohort's confirmatory models."""
    return {
        cohort_id: {name: model.items for name, model in cohort.models.items()}
        for cohort_id, cohort in instrument.items()
    }


def compute_response_sums(
    responses: DataFrame,
    instrument: Instrument,
    item_sets: CohortItemSets | None = None,
) -> DataFrame:
    """Compute pair sums per stratum for the instrument's cohorts. `item_sets` defaults to confirmatory model items."""
    bitmask_exprs = {
        cohort_id: " + ".join(
            f"IF({_all_answered_expr(items)}, {1 << bit}, 0)"
            for bit, items in enumerate(cohort_sets.values())
        )
        for cohort_id, cohort_sets in (item_sets or get_model_items(instrument)).items()
    }
    stratified = with_columns(
        responses.where(is_in("cohort", instrument)),
        status_group=f"IF({is_in('status_group', STATUS_GROUPS)}, status_group, NULL)",
        completed=cohort_case_expr(bitmask_exprs),
    )
    return compute_pair_sums(stratified, get_all_items(instrument), STRATUM_COLUMNS)


def filter_to_item_sets(
    pair_sums: DataFrame, item_sets: CohortItemSets, label_column: str
) -> DataFrame:
    """Keep pair sums whose items both belong to an item set, with the set's name in `label_column`.

    `is_complete` flags strata that answered the whole set, provided `compute_response_sums` used the same item sets.
    """
    # Broadcast the item set table, which is only a few rows of configuration.
    matched_pairs = pair_sums.join(
        F.broadcast(
            _build_item_set_table(pair_sums.sparkSession, item_sets, label_column)
        ),
        "cohort",
    ).where("array_contains(members, item_a) AND array_contains(members, item_b)")
    return with_columns(matched_pairs, is_complete="bit_get(completed, bit) = 1").drop(
        "members", "bit"
    )


def compute_cohort_pair_stats(
    pair_sums: DataFrame, instrument: Instrument
) -> DataFrame:
    """Compute pair statistics per cohort, using pairwise deletion for missing answers."""
    item_sets = {
        cohort_id: {"all": cohort.items} for cohort_id, cohort in instrument.items()
    }
    return _compute_pairwise_stats(pair_sums, item_sets, ["cohort"])


def compute_scale_pair_stats(pair_sums: DataFrame, instrument: Instrument) -> DataFrame:
    """Compute pair statistics per cohort and scale, using pairwise deletion for missing answers."""
    return _compute_pairwise_stats(
        pair_sums, get_scale_items(instrument), ["cohort", "scale"]
    )


def compute_model_pair_stats(
    pair_sums: DataFrame, instrument: Instrument, per_status_group: bool = False
) -> DataFrame:
    """Compute pair statistics per cohort and confirmatory model, using listwise deletion over the model's items."""
    item_sets = get_model_items(instrument)
    group_columns = ["cohort", "model"]
    complete_sums = filter_to_item_sets(pair_sums, item_sets, "model").where(
        "is_complete"
    )
    placeholders = _build_placeholder_matrices(
        pair_sums.sparkSession, item_sets, "model"
    )
    if per_status_group:
        group_columns.append("status_group")
        complete_sums = complete_sums.where("status_group IS NOT NULL")
        placeholders = with_columns(
            placeholders, status_group=f"explode({array_of(STATUS_GROUPS)})"
        )
    return with_pair_statistics(
        aggregate_pair_sums(union_by_name([complete_sums, placeholders]), group_columns)
    )


def _compute_pairwise_stats(
    pair_sums: DataFrame, scales: CohortItemSets, group_columns: Sequence[str]
) -> DataFrame:
    placeholders = _build_placeholder_matrices(pair_sums.sparkSession, scales, "scale")
    return with_pair_statistics(
        aggregate_pair_sums(
            union_by_name(
                [filter_to_item_sets(pair_sums, scales, "scale"), placeholders]
            ),
            group_columns,
        )
    )


def _build_placeholder_matrices(
    spark: SparkSession, item_sets: CohortItemSets, label_column: str
) -> DataFrame:
    """Build a placeholder row per item pair in each set, so cohorts with no respondents still get rows of nulls."""
    exploded = _build_item_set_table(spark, item_sets, label_column).selectExpr(
        "*", "explode(members) AS item_a"
    )
    return exploded.selectExpr(
        "cohort", label_column, "item_a", "explode(members) AS item_b"
    )


def _build_item_set_table(
    spark: SparkSession, item_sets: CohortItemSets, label_column: str
) -> DataFrame:
    rows = [
        (cohort_id, label, bit, list(items))
        for cohort_id, cohort_sets in item_sets.items()
        for bit, (label, items) in enumerate(cohort_sets.items())
    ]
    return create_local_table(
        spark,
        rows,
        f"cohort int, {label_column} string, bit int, members array<string>",
    )


def _all_answered_expr(items: Sequence[str]) -> str:
    return " AND ".join(f"{item} IS NOT NULL" for item in items)
