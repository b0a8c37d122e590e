"""Response distributions, composite scores and comparisons of treated and untreated respondents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import (
    array_of,
    with_columns,
    is_in,
    aliased_columns,
)
from tallyworks.operators.anova import anova_table, summarize_levels
from tallyworks.operators.reshape import melt, union_by_name
from tallyworks.plans.instrument.design import (
    STATUS_GROUPS,
    Instrument,
    get_all_items,
    cohort_case_expr,
)
from tallyworks.sources.tables import create_local_table


def compute_response_distribution(
    responses: DataFrame, instrument: Instrument
) -> DataFrame:
    """Return the respondent count, share of non-null answers and item missing rate per cohort, item and answer."""
    items = get_all_items(instrument)
    answers = responses.where(is_in("cohort", instrument)).selectExpr(
        "cohort", f"posexplode(array({', '.join(items)})) AS (place, answer)"
    )
    counts = answers.groupBy("cohort", "place", "answer").agg(
        *aliased_columns(respondents="count(*)")
    )
    is_cohort_item = cohort_case_expr(
        {
            cohort_id: is_in("item", cohort.items)
            for cohort_id, cohort in instrument.items()
        }
    )
    item_window = "OVER (PARTITION BY cohort, item)"
    shares = with_columns(
        with_columns(counts, item=f"{array_of(items)}[place]").where(is_cohort_item),
        share=f"try_divide(respondents, sum(IF(answer IS NULL, 0, respondents)) {item_window})",
        missing_share=f"sum(IF(answer IS NULL, respondents, 0)) {item_window} / sum(respondents) {item_window}",
    )
    non_null_answers = shares.where("answer IS NOT NULL")
    return non_null_answers.selectExpr(
        "cohort", "item", "answer", "respondents", "share", "missing_share"
    )


def get_composite_names(instrument: Instrument) -> list[str]:
    """Return the distinct composite names across all cohorts."""
    return list(
        dict.fromkeys(
            name for cohort in instrument.values() for name in cohort.composites
        )
    )


def score_composites(responses: DataFrame, instrument: Instrument) -> DataFrame:
    """Score each respondent on their cohort's composites as the item mean, or null if any item is missing."""
    mean_exprs = {
        name: cohort_case_expr(
            {
                cohort_id: _item_mean_expr(c.composites[name])
                for cohort_id, c in instrument.items()
                if name in c.composites
            }
        )
        for name in get_composite_names(instrument)
    }
    cohort_responses = responses.where(is_in("cohort", instrument))
    return cohort_responses.select(
        "respondent_id", "cohort", "status_group", *aliased_columns(**mean_exprs)
    )


def summarize_status_groups(scores: DataFrame, instrument: Instrument) -> DataFrame:
    """Apply `summarize_levels` to `score_composites` output for both status groups, per cohort and composite."""
    group_scores = scores.where(is_in("status_group", STATUS_GROUPS))
    long_scores = melt(
        group_scores,
        ["cohort", "status_group"],
        get_composite_names(instrument),
        "composite",
        "score",
        "DOUBLE",
    )
    return summarize_levels(
        long_scores, ["cohort", "composite"], "status_group", "score"
    )


def compute_treatment_differences(
    scores: DataFrame, instrument: Instrument
) -> DataFrame:
    """Compute group means, their difference and ANOVA results per cohort and composite from `score_composites` output."""
    composite_keys = [
        (cohort_id, name)
        for cohort_id, cohort in instrument.items()
        for name in cohort.composites
    ]
    all_composites = create_local_table(
        scores.sparkSession, composite_keys, "cohort int, composite string"
    )
    group_aggs = {
        **{
            f"n_{group}": f"coalesce(max(n) FILTER (WHERE status_group = {group}), 0)"
            for group in STATUS_GROUPS
        },
        **{
            f"mean_{group}": f"max(mean) FILTER (WHERE status_group = {group})"
            for group in STATUS_GROUPS
        },
    }
    summaries = union_by_name(
        [summarize_status_groups(scores, instrument), all_composites]
    )
    anova_results = anova_table(summaries, ["cohort", "composite"], **group_aggs)
    return anova_results.selectExpr(
        "cohort",
        "composite",
        *group_aggs,
        "mean_2 - mean_1 AS difference",
        "sqrt(try_divide(ss_within, n - 2) * (try_divide(1, n_1) + try_divide(1, n_2))) AS std_error",
        "ss_between",
        "ss_within",
        "f_value",
        "p_value",
        "eta_squared",
    )


def _item_mean_expr(items: Sequence[str]) -> str:
    return f"({' + '.join(f'double({item})' for item in items)}) / {len(items)}"
