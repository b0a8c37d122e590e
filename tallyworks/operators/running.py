"""Skew-resistant running aggregates over groups of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.sources.folders import checkpoint, limit_partitions

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_INDEX_BITS = 33

_POSITION_IF_NOT_NULL = "IF({0} IS NULL, NULL, _place)"


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate of an expression, with SQL templates for merging a group's results across partitions.

    In the templates, `{0}` is the column that holds the expression and `{1}` is the result from other partitions.
    """

    expression: str
    aggregate: str
    slice_total: str
    combined: str
    earlier_rows_only: bool = True


def sum_preceding(expression: str) -> WindowAggregate:
    """Build an aggregate for the sum over the group's preceding rows, or 0 if there are none."""
    return WindowAggregate(
        expression, "sum({0})", "sum({0})", "coalesce({1}, 0) + coalesce({0}, 0)"
    )


def first_preceding(expression: str) -> WindowAggregate:
    """Build an aggregate for the first non-null value among the group's preceding rows."""
    return WindowAggregate(
        expression,
        "first({0}, true)",
        f"min_by({{0}}, {_POSITION_IF_NOT_NULL})",
        "coalesce({1}, {0})",
    )


def last_preceding(expression: str) -> WindowAggregate:
    """Build an aggregate for the last non-null value among the group's preceding rows."""
    return WindowAggregate(
        expression,
        "last({0}, true)",
        f"max_by({{0}}, {_POSITION_IF_NOT_NULL})",
        "coalesce({0}, {1})",
    )


def group_sum(expression: str) -> WindowAggregate:
    """Build an aggregate for the sum over the whole group."""
    return WindowAggregate(
        expression,
        "sum({0})",
        "sum({0})",
        "coalesce({1}, {0})",
        earlier_rows_only=False,
    )


def with_window_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    tasks: int | None = None,
    /,
    **figures: WindowAggregate,
) -> DataFrame:
    """Add window aggregates per group without sending a large group to a single task.

    The table is range-partitioned evenly, so a large group spans many partitions, and the windows run within each.
    Only a group that starts a partition can span several, so the state carried between partitions is at most two rows
    per partition, and is broadcast. Partition boundaries are sampled; the checkpoint keeps them stable across reuse.
    If `tasks` limits the task count, several range partitions may share a task.
    """
    values_df = with_columns(
        rows, **{name: agg.expression for name, agg in figures.items()}
    )
    sorted_df = values_df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _place"
    )
    partitioned_df = checkpoint(limit_partitions(tasks, indexed_df))
    partitioned_df = with_columns(
        partitioned_df, _group=f"struct({', '.join(by) or '_slice >= 0'})"
    )
    boundary_groups_df = partitioned_df.where(
        f"_place = shiftleft(bigint(_slice), {_ROW_INDEX_BITS})"
    ).select("_group")
    partition_totals_df = (
        partitioned_df.join(F.broadcast(boundary_groups_df), "_group", "left_semi")
        .groupBy("_group", "_slice")
        .agg(
            *aliased_columns(
                **{name: agg.slice_total.format(name) for name, agg in figures.items()}
            )
        )
    )
    carryover_df = _apply_windows(
        partition_totals_df.coalesce(1), ["_group"], ["_slice"], figures
    ).selectExpr("_group", "_slice", f"struct({', '.join(figures)}) AS _carried")
    local_aggs_df = _apply_windows(
        partitioned_df, ["_group", "_slice"], ["_place"], figures
    )
    return with_columns(
        local_aggs_df.join(F.broadcast(carryover_df), ["_group", "_slice"], "left"),
        **{
            name: agg.combined.format(name, f"_carried.{name}")
            for name, agg in figures.items()
        },
    ).selectExpr(*values_df.columns)


def _apply_windows(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence,
    figures: Mapping[str, WindowAggregate],
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return rows.withColumns(
        {
            name: F.expr(agg.aggregate.format(name)).over(
                preceding_window if agg.earlier_rows_only else group_window
            )
            for name, agg in figures.items()
        }
    )
