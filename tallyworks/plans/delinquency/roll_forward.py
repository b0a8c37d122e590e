"""Month-end roll-forward of loan balances from opening to closing."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, literal, aliased_columns
from tallyworks.functions.numbers import cast_ledger_money
from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.delinquency.positions import LoanBook, compute_month_end_histories
from tallyworks.plans.ledger.totals import NET_AMOUNT, filter_eligible_adjustments
from tallyworks.sources.tables import store

log = logging.getLogger(__name__)

PAYMENT_COLUMNS = ("bank_paid", "written_off", "other_adjustments")
AMOUNT_COLUMNS = (
    "opening_balance",
    "entered",
    "forwarded",
    *PAYMENT_COLUMNS,
    "residual",
    "closing_balance",
)


def close_months(book: LoanBook, close_dates: Sequence[date], output: str) -> DataFrame:
    """Write loan movements to `<output>/loan_movements`, log months that do not reconcile, and return the totals."""
    movements = store(
        compute_loan_movements(book, close_dates), f"{output}/loan_movements"
    )
    for row in (
        movements.where("movement <> 'closed' AND residual <> 0")
        .groupBy("date")
        .count()
        .collect()
    ):
        log.warning(
            "the month ending %s does not reconcile for %d loans",
            row.date,
            row["count"],
        )
    aggregations = aliased_columns(
        loan_count="count(*)", **{column: f"sum({column})" for column in AMOUNT_COLUMNS}
    )
    return movements.groupBy("date", "movement").agg(*aggregations)


def compute_loan_movements(book: LoanBook, close_dates: Sequence[date]) -> DataFrame:
    """For each month end after the first, return one row per loan active at that or the previous month end.

    `residual` is the unreconciled difference. It should be zero, except for a closed loan's remaining balance.
    """
    loan_window = "OVER (PARTITION BY loan_id ORDER BY as_of)"
    histories = compute_month_end_histories(book, close_dates).selectExpr(
        "*",
        "as_of AS date",
        f"lag(is_active, 1, false) {loan_window} AS was_active",
        f"lag(loan_balance) {loan_window} AS balance_before",
        f"lag(adjusted_owed) {loan_window} AS owed_before",
        f"lag(ledger_paid, 1, 0) {loan_window} AS paid_before",
    )
    active_months = histories.where(
        f"(is_active OR was_active) AND date > {literal(min(close_dates))}"
    )
    movement_expr = """CASE
        WHEN was_active THEN IF(is_active, 'continuing', 'closed')
        ELSE IF(last_day(loan_date) = date, 'new', 'reopened')
    END"""
    amount_exprs = {
        "opening_balance": "IF(was_active, balance_before, 0)",
        "entered": f"IF(was_active, 0, {cast_ledger_money('adjusted_owed')} - paid_before)",
        "forwarded": "IF(was_active, owed_before - adjusted_owed, 0)",
        **{column: column for column in PAYMENT_COLUMNS},
        "closing_balance": "IF(is_active, loan_balance, 0)",
    }
    movements = with_columns(
        active_months.join(
            _aggregate_monthly_payments(book, close_dates), ["loan_id", "date"], "left"
        ),
        movement=movement_expr,
        **{
            name: cast_ledger_money(f"coalesce({expr}, 0)")
            for name, expr in amount_exprs.items()
        },
    )
    residual_expr = " - ".join(
        ("opening_balance + entered", "forwarded", *PAYMENT_COLUMNS, "closing_balance")
    )
    return with_columns(movements, residual=residual_expr).select(
        "date", "loan_id", "movement", *AMOUNT_COLUMNS
    )


def _aggregate_monthly_payments(
    book: LoanBook, close_dates: Sequence[date]
) -> DataFrame:
    """Sum payments per loan and month directly from the ledgers, as an independent check on the balances."""
    is_write_off = f"trans_code = {book.policy.write_off_code}"
    adjustment_columns = aliased_columns(
        written_off=f"IF({is_write_off}, {NET_AMOUNT}, 0)",
        other_adjustments=f"IF({is_write_off}, 0, {NET_AMOUNT})",
    )
    adjustments = filter_eligible_adjustments(
        book.adjustments, None, book.policy
    ).select("loan_id", "trans_date", *adjustment_columns)
    entries = union_by_name(
        [
            book.bank.selectExpr("loan_id", "trans_date", f"{NET_AMOUNT} AS bank_paid"),
            adjustments,
        ]
    )
    entries_in_range = entries.where(
        f"trans_date > {literal(min(close_dates))} AND trans_date <= {literal(max(close_dates))}"
    )
    aggregations = aliased_columns(
        **{column: f"sum({column})" for column in PAYMENT_COLUMNS}
    )
    return entries_in_range.groupBy(
        "loan_id", *aliased_columns(date="last_day(trans_date)")
    ).agg(*aggregations)
