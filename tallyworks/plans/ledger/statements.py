"""The ledgers over time: running statements, restated month ends and ranked adjustments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.expressions import (
    array_of,
    with_columns,
    is_in,
    aliased_columns,
    summarize,
)
from tallyworks.functions.numbers import cast_ledger_money
from tallyworks.operators.joins import MAX_SPLIT_KEYS, with_group_stats
from tallyworks.operators.running import sum_preceding, with_window_aggregates
from tallyworks.plans.ledger.totals import closing_month_expr

ENTRIES_PER_TASK = 500_000


def split_by_loan(entries: DataFrame) -> list[DataFrame]:
    """`entries`, which are counted, in parts that have no loan in common and are laid out for `running_statement`.

    Most loans have one entry a day, so a task that summed their days as it read them would hold its whole split.
    They are dealt out whole instead, about `ENTRIES_PER_TASK` entries to a task, which then needs no further shuffle.
    Loans with more entries than that do shrink to their days, so the largest `MAX_SPLIT_KEYS` of them are a second
    part that stays where it is read. Any others are dealt out with the rest.
    """
    loans = summarize(entries, ["loan_id"], size="count(*)")
    marked = with_columns(
        loans, crowded=f"IF(size > {ENTRIES_PER_TASK}, loan_id, NULL)"
    )
    sizes = summarize(marked, ["crowded"], size="sum(size)")
    crowded = dict(
        sizes.orderBy(F.isnotnull("crowded"), F.desc("size"))
        .limit(1 + MAX_SPLIT_KEYS)
        .collect()
    )
    ordinary_entries = crowded.pop(None, 0)
    is_crowded = is_in("loan_id", crowded)
    tasks = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        1 + ordinary_entries // ENTRIES_PER_TASK,
    )
    ordinary = entries.where(f"{is_crowded} IS NOT TRUE").repartition(tasks, "loan_id")
    return [ordinary, entries.where(is_crowded)] if crowded else [ordinary]


def running_statement(entries: DataFrame) -> DataFrame:
    """One line per loan and day with entries: the day's net, the running total and the days since the last line.

    Days are summed first, so the window over even the busiest loan holds one row per calendar day.
    """
    days = entries.groupBy("loan_id", "trans_date").agg(
        *aliased_columns(row_count="count(*)", day_net=cast_ledger_money("sum(net)"))
    )
    by_day = "PARTITION BY loan_id ORDER BY trans_date"
    return with_columns(
        days,
        paid_to_date=f"sum(day_net) OVER ({by_day} ROWS UNBOUNDED PRECEDING)",
        days_since_previous=f"datediff(trans_date, lag(trans_date) OVER ({by_day}))",
    )


def compute_month_end_restatements(
    entries: DataFrame, closes: Sequence[date]
) -> DataFrame:
    """Per month end and loan with entries posted after it: the amount paid as then known and as known now.

    An entry is late for the month ends from the one it belongs to until the one by which it was posted. Entries are
    summed by that pair of months, and only loans with a late pair are repeated for each month end.
    """
    months = with_columns(
        entries,
        belongs_to=closing_month_expr("trans_date", min(closes)),
        posted_by=closing_month_expr("date(posted_at)", min(closes)),
    )
    sums = months.groupBy("loan_id", "belongs_to", "posted_by").agg(
        *aliased_columns(row_count="count(*)", net="sum(net)")
    )
    return (
        with_columns(
            sums,
            ever_late="bool_or(posted_by > belongs_to) OVER (PARTITION BY loan_id)",
        )
        .where("ever_late")
        .selectExpr("*", f"explode({array_of(closes)}) AS date")
        .where("belongs_to <= date")
        .groupBy("date", "loan_id")
        .agg(
            *aliased_columns(
                late_rows="sum(IF(posted_by > date, row_count, 0))",
                paid_as_known=cast_ledger_money("sum(IF(posted_by > date, 0, net))"),
                paid_restated=cast_ledger_money("sum(net)"),
            )
        )
        .where("late_rows > 0")
        .selectExpr(
            "*", f"{cast_ledger_money('paid_restated - paid_as_known')} AS difference"
        )
    )


def with_loan_recency(adjustments: DataFrame) -> DataFrame:
    """Add `loan_rank`, which numbers the loan ids of each business from the highest, a missing id last."""
    pair = ["business_id", "loan_id"]
    loans = adjustments.select(*pair).distinct()
    ranks = with_window_aggregates(
        loans,
        ["business_id"],
        [F.desc_nulls_last("loan_id")],
        higher_ids=sum_preceding("1"),
    )
    return with_group_stats(
        adjustments, ranks.selectExpr(*pair, "int(higher_ids + 1) AS loan_rank"), pair
    )
