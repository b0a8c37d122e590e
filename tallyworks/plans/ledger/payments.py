"""Summary statistics for bank payments."""

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.operators.quantiles import (
    HINGE_POSITIONS,
    count_by_values,
    with_box_plot_stats,
)

# A KLL sketch of this size has a normalized rank error below 0.04%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_000

# A theta sketch of 2^14 hashes has a relative standard error of 0.8%, and is exact below that many loans.
DISTINCT_SKETCH_BITS = 14

SKETCHES_PER_MERGE = 500

# Scale amounts by 10,000 and subtract this offset before sketching, so any positive amount fits a signed 64-bit integer.
_SKETCH_OFFSET = 1 << 63


def compute_outliers_by_loan(bank: DataFrame) -> DataFrame:
    """Compute exact box plot statistics and low and high outlier counts for each loan's payments.

    Most payments on a loan have the same amount, so pre-aggregating by amount reduces the data before sorting.
    """
    amount_counts = count_by_values(
        bank.where("loan_id IS NOT NULL AND amt_paid > 0"), "loan_id", "amt_paid"
    )
    amounts_with_stats = with_box_plot_stats(amount_counts, ["loan_id"], "amt_paid")
    return amounts_with_stats.groupBy("loan_id").agg(
        *aliased_columns(
            n="sum(copies)",
            **{name: f"max(double({name}))" for name in HINGE_POSITIONS},
            low_outliers="sum(IF(amt_paid < lower_fence, copies, 0))",
            high_outliers="sum(IF(amt_paid > upper_fence, copies, 0))",
        )
    )


def compute_monthly_quartiles(bank: DataFrame) -> DataFrame:
    """Compute each month's exact payment count and range, with approximate quartiles from a mergeable KLL sketch."""
    partial_aggs = _preaggregate_by_month(
        bank,
        n="count(*)",
        minimum="min(amt_paid)",
        maximum="max(amt_paid)",
        sketch=f"kll_sketch_agg_bigint(bigint(amt_paid * 10000 - {_SKETCH_OFFSET}), {QUANTILE_SKETCH_SIZE})",
    )
    merged_sketch = f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE})"
    decode_amount = f"CAST(({{}} + {_SKETCH_OFFSET}) * 0.0001 AS DECIMAL(19, 4))".format
    quartiles = {
        name: decode_amount(
            f"kll_sketch_get_quantile_bigint({merged_sketch}, {probability}D)"
        )
        for name, probability in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    }
    return partial_aggs.groupBy("month").agg(
        *aliased_columns(
            n="sum(n)", minimum="min(minimum)", **quartiles, maximum="max(maximum)"
        )
    )


def paying_loans(bank: DataFrame) -> DataFrame:
    """Return the payment count and approximate distinct count of paying loans per month, per year and overall.

    Sketches are built once per month, then unioned to produce the yearly and overall rollups.
    """
    partial_aggs = _preaggregate_by_month(
        bank.where("loan_id IS NOT NULL"),
        payments="count(*)",
        sketch=f"theta_sketch_agg(loan_id, {DISTINCT_SKETCH_BITS})",
    )
    merge_exprs = aliased_columns(
        payments="sum(payments)",
        sketch=f"theta_union_agg(sketch, {DISTINCT_SKETCH_BITS})",
    )
    period_labels = "date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'"
    monthly_sketches = with_columns(
        partial_aggs.groupBy("month").agg(*merge_exprs),
        period=f"explode(array({period_labels}))",
    )
    period_sketches = monthly_sketches.groupBy("period").agg(*merge_exprs)
    return period_sketches.selectExpr(
        "period", "payments", "theta_sketch_estimate(sketch) AS paying_loans"
    )


def _preaggregate_by_month(bank: DataFrame, **aggregates: str) -> DataFrame:
    """Pre-aggregate payments by month and partition ID range, so no single task merges all of a large month's sketches."""
    payments = with_columns(
        bank.where("trans_date IS NOT NULL AND amt_paid > 0").select(
            "loan_id", "trans_date", "amt_paid"
        ),
        month="trunc(trans_date, 'month')",
        part=f"spark_partition_id() div {SKETCHES_PER_MERGE}",
    )
    return payments.groupBy("month", "part").agg(*aliased_columns(**aggregates))
