"""Exact quantiles and box plots per group, computed from value counts without a full sort.

Values are first counted in coarse range buckets. Cumulative counts identify the buckets that contain a target rank,
and only those are split into finer buckets, until each holds a single value. The data type determines the number of
steps, so the query plan is independent of data size and no task sorts more than one bucket's sub-buckets.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType

from tallyworks.functions.expressions import with_columns, aliased_columns, summarize
from tallyworks.operators.joins import MAX_SPLIT_KEYS, lookup_join
from tallyworks.sources.folders import checkpoint

# 1-based positions among a group's n ascending values. Fractional positions interpolate between adjacent values.
QUARTILE_POSITIONS = {
    "minimum": "1",
    "q1": "1 + (n - 1) / 4",
    "median": "(n + 1) / 2",
    "q3": "1 + 3 * (n - 1) / 4",
    "maximum": "n",
}
HINGE_POSITIONS = {
    "lower_hinge": "((n + 3) div 2) / 2",
    "median": "(n + 1) / 2",
    "upper_hinge": "n + 1 - ((n + 3) div 2) / 2",
}
FENCES = {
    "lower_fence": "lower_hinge - 1.5 * (upper_hinge - lower_hinge)",
    "upper_fence": "upper_hinge + 1.5 * (upper_hinge - lower_hinge)",
}

# Bits or decimal digits resolved per step, which limits each bucket to a few million sub-buckets.
_STEP_BITS, _STEP_DIGITS = 21, 6


def count_by_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of `columns`, with their row counts in `copies`."""
    return df.groupBy(*columns).agg(*aliased_columns(copies="count(*)"))


def compute_order_statistics(
    tallies: DataFrame,
    by: Sequence[str],
    value: str,
    positions: Mapping[str, str],
    few_groups: bool = False,
) -> DataFrame:
    """Compute `n`, `missing`, `mean` and the value at each position, per group of `count_by_values` output.

    Positions must be multiples of 0.25. Set `few_groups` only if the number of groups does not grow with the table.
    The selected buckets are then broadcast, and only counts are shuffled.
    """
    few_groups, summary_cols = few_groups or not by, ("n", "missing", "mean")
    is_target_bucket = " OR ".join(
        [
            "n = 0",
            *(f"{_rank_overlap_expr(position)} > 0" for position in positions.values()),
        ]
    )

    def count_by_bucket(
        df: DataFrame, keys: Sequence[str], bucket_expr: str, **extra_aggs: str
    ) -> DataFrame:
        count_expr = f"sum(IF({value} IS NULL, 0, copies))"
        counts_df = df.groupBy(*keys, *aliased_columns(_range=bucket_expr)).agg(
            *aliased_columns(_count=count_expr, **extra_aggs)
        )
        return counts_df.coalesce(1) if few_groups else counts_df

    bucket_exprs = _range_bucket_exprs(value, tallies.schema[value].dataType)
    partition_clause = f"PARTITION BY {', '.join(by) or '0'}"
    buckets_df = count_by_bucket(
        tallies,
        by,
        bucket_exprs[0],
        _all="sum(copies)",
        _sum=f"sum(double({value}) * copies)",
    ).selectExpr(
        *by,
        "_range",
        "_count",
        f"sum(_count) OVER ({partition_clause} ORDER BY _range) - _count AS _below",
        f"sum(_count) OVER ({partition_clause}) AS n",
        f"sum(_all - _count) OVER ({partition_clause}) AS missing",
        f"try_divide(sum(_sum) OVER ({partition_clause}), sum(_count) OVER ({partition_clause})) AS mean",
    )
    for coarse_expr, fine_expr in pairwise(bucket_exprs):
        format_join_key = f"struct({', '.join([*by, '{} AS range'])}) AS _within".format
        target_buckets_df = buckets_df.where(is_target_bucket).selectExpr(
            format_join_key("_range"), "_below AS _before", *summary_cols
        )
        values_df = tallies.selectExpr(format_join_key(coarse_expr), value, "copies")
        if few_groups:
            matched_df = values_df.join(target_buckets_df.hint("broadcast"), "_within")
        else:
            matched_df = lookup_join(values_df, target_buckets_df, "_within", "inner")
        buckets_df = count_by_bucket(
            matched_df, ["_within", "_before", *summary_cols], fine_expr
        ).selectExpr(
            *(f"_within.{name}" for name in by),
            "_range",
            "_count",
            "_before + sum(_count) OVER (PARTITION BY _within ORDER BY _range) - _count AS _below",
            *summary_cols,
        )
    return summarize(
        buckets_df,
        by,
        **{name: f"max({name})" for name in summary_cols},
        **_quantile_exprs(positions, "_range"),
    )


def describe(
    tallies: DataFrame, by: Sequence[str], value: str, few_groups: bool = False
) -> DataFrame:
    """Compute count, null count, mean, min, max and linearly interpolated quartiles per group from value counts."""
    stats_df = compute_order_statistics(
        tallies, by, value, QUARTILE_POSITIONS, few_groups
    )
    return with_columns(
        stats_df, **{name: f"double({name})" for name in QUARTILE_POSITIONS}
    )


def box_plot(
    tallies: DataFrame, by: Sequence[str], value: str, few_groups: bool = False
) -> DataFrame:
    """Compute Tukey's hinges, the median and the outlier fences per group from value counts."""
    return with_columns(
        compute_order_statistics(tallies, by, value, HINGE_POSITIONS, few_groups).drop(
            "missing", "mean"
        ),
        **FENCES,
    )


def with_box_plot_stats(
    tallies: DataFrame,
    by: Sequence[str],
    value: str,
    task_values: int = 1 << _STEP_BITS,
) -> DataFrame:
    """Add the group's `box_plot` statistics to each row of `count_by_values` output.

    A group with at most `task_values` distinct values is no larger than one bucket, so a single task sorts it as part
    of the window shuffle. Larger groups stay distributed and use bucket refinement. This is limited to the
    `MAX_SPLIT_KEYS` largest, which covers every group with more than 1/10,000 of the rows.
    """
    keyed_df = checkpoint(
        with_columns(tallies, _key=f"struct({', '.join(by) or 'copies >= 0'})")
    )
    large_group_sizes_df = summarize(keyed_df, ["_key"], _values="count(*)").where(
        f"_values > {task_values}"
    )
    output_cols = (value, *by, "copies", "n", *HINGE_POSITIONS, *FENCES)
    if large_group_sizes_df.isEmpty():
        return _with_windowed_box_plot_stats(keyed_df, by, value).selectExpr(
            *output_cols
        )
    skewed_keys_df = checkpoint(
        large_group_sizes_df.orderBy(F.desc("_values"), "_key").limit(MAX_SPLIT_KEYS)
    ).hint("broadcast")
    skewed_df, remaining_df = (
        keyed_df.join(skewed_keys_df, "_key", how) for how in ("left_semi", "left_anti")
    )
    skewed_stats_df = skewed_df.join(
        box_plot(skewed_df, ["_key"], value).hint("broadcast"), "_key"
    )
    return (
        _with_windowed_box_plot_stats(remaining_df, by, value)
        .selectExpr(*output_cols)
        .union(skewed_stats_df.selectExpr(*output_cols))
    )


def _with_windowed_box_plot_stats(
    tallies: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(by) or '0'}"
    count_expr = f"IF({value} IS NULL, 0, copies)"
    ranked_df = with_columns(
        tallies,
        _count=count_expr,
        _below=f"sum({count_expr}) OVER ({partition_clause} ORDER BY {value} ROWS UNBOUNDED PRECEDING) - {count_expr}",
        n=f"sum({count_expr}) OVER ({partition_clause} ORDER BY {value} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    hinge_exprs = {
        name: f"{expr} OVER ({partition_clause})"
        for name, expr in _quantile_exprs(HINGE_POSITIONS, value).items()
    }
    return with_columns(with_columns(ranked_df, **hinge_exprs), **FENCES)


def _quantile_exprs(positions: Mapping[str, str], value: str) -> dict[str, str]:
    """Build an aggregate expression for the interpolated value at each position.

    Each distinct value covers a rank interval between 0 and n. The value at position p is the mean over the interval
    [p - 1, p], which reduces to a weighted sum that is exact for integers and decimals.
    """
    format_weighted_sum = (
        "sum(IF({0} > 0, {1} * CAST({0} AS DECIMAL(3, 2)), NULL))".format
    )
    return {
        name: format_weighted_sum(_rank_overlap_expr(position), value)
        for name, position in positions.items()
    }


def _rank_overlap_expr(position: str) -> str:
    return f"least({position}, _below + _count) - greatest({position} - 1, _below)"


def _range_bucket_exprs(value: str, data_type: DataType) -> list[str]:
    """Return bucket expressions that are non-decreasing in `value`, from coarsest to finest, ending with `value`."""
    if isinstance(data_type, DecimalType):
        scales = range(
            data_type.scale - _STEP_DIGITS,
            data_type.scale - data_type.precision + 1,
            -_STEP_DIGITS,
        )
        return [*(f"floor({value}, {scale})" for scale in reversed(scales)), value]
    if isinstance(data_type, IntegralType):
        shifts = (2, 1) if isinstance(data_type, LongType) else (1,)
        return [
            *(f"shiftright(bigint({value}), {shift * _STEP_BITS})" for shift in shifts),
            value,
        ]
    # The logarithm approximates the exponent and leading bits of a double. Infinity and NaN share the highest bucket.
    magnitude = (
        f"floor(least(log2(abs({value})) + 1075, 2100) * {1 << 52 - _STEP_BITS})"
    )
    fine_expr = f"CASE WHEN {value} = 0 THEN 0 WHEN {value} < 0 THEN -{magnitude} WHEN {value} > 0 THEN {magnitude} END"
    return [f"shiftright({fine_expr}, {_STEP_BITS})", fine_expr, value]
