"""Loan positions as of a date: amount owed, amount paid and active status.

A position contains the loan's columns plus:

* `as_of`, `adjusted_owed` and `first_bank_date`;
* `ledger_paid`, the net total of eligible ledger entries, and `loan_balance`, the outstanding balance;
* `converted`, and `paid_to_date`, which equals `ledger_paid` but is recalculated for converted loans.
  Conversions do not affect the balance, so they do not affect whether a loan is active.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import month_end
from tallyworks.functions.expressions import array_of, with_columns, is_in, literal
from tallyworks.functions.numbers import cast_ledger_money
from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.delinquency.schedules import SCHEDULE_SCHEMA
from tallyworks.plans.ledger.totals import (
    compute_adjustment_totals,
    compute_bank_totals,
    closing_month_expr,
)
from tallyworks.plans.loans.owed import (
    get_latest_loans,
    filter_serviced_loans,
    with_adjusted_owed,
)
from tallyworks.plans.policy import STANDARD_POLICY, Policy
from tallyworks.sources.database import Database
from tallyworks.sources.schemas import (
    ADJUSTMENTS,
    BANK_TRANSACTIONS,
    LOANS,
    drop_fields,
)
from tallyworks.sources.tables import read_tables
from tallyworks.sources.warehouse import Warehouse

_INPUT_TABLES = ("loans", "bank_transactions", "adjustments")
_NET_COLUMNS = ("bank_net", "adjustment_net", "converted_net")


@dataclass(frozen=True)
class LoanBook:
    """Loans with their bank and adjustment ledgers and servicing policy.

    Renegotiated terms come from the `schedules` table if provided, otherwise from the policy.
    """

    loans: DataFrame
    bank: DataFrame
    adjustments: DataFrame
    policy: Policy = STANDARD_POLICY
    schedules: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, policy: Policy = STANDARD_POLICY
    ) -> "LoanBook":
        """Load the loan book from a data folder."""
        return cls(*read_tables(spark, folder, *_INPUT_TABLES), policy)

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, policy: Policy = STANDARD_POLICY
    ) -> "LoanBook":
        """Load the current loan book from the warehouse, including staff-maintained renegotiations in `schedules`."""
        return cls(
            *map(warehouse.read, _INPUT_TABLES),
            policy,
            warehouse.read("schedules", SCHEDULE_SCHEMA),
        )

    @classmethod
    def from_database(
        cls, database: Database, policy: Policy = STANDARD_POLICY
    ) -> "LoanBook":
        """Load the loan book from a database. Ledger reads are partitioned by date range and run in parallel."""
        return cls(
            database.read("loans", LOANS, split_by="loan_id"),
            database.read(
                "bank_transactions",
                drop_fields(BANK_TRANSACTIONS, "posted_at"),
                split_by="trans_date",
            ),
            database.read(
                "adjustments",
                drop_fields(ADJUSTMENTS, "posted_at", "memo"),
                split_by="trans_date",
            ),
            policy,
        )


def positions(book: LoanBook, as_of: date) -> DataFrame:
    """Compute each serviced loan's position. All three joins are one-to-one on `loan_id` and share one shuffle."""
    loans = filter_serviced_loans(book.loans, book.policy)
    joined = (
        loans.join(
            get_latest_loans(loans, as_of).selectExpr("loan_id", "true AS is_newest"),
            "loan_id",
            "left",
        )
        .join(compute_bank_totals(book.bank, as_of), "loan_id", "left")
        .join(
            compute_adjustment_totals(book.adjustments, as_of, book.policy),
            "loan_id",
            "left",
        )
    )
    return _with_balance(with_columns(joined, as_of=literal(as_of)))


def compute_active_positions(book: LoanBook, as_of: date) -> DataFrame:
    """Return positions for loans originated by `as_of` whose daily payment and balance exceed the policy minimums."""
    return positions(book, as_of).where(_is_active_expr(book.policy))


def compute_month_end_positions(
    book: LoanBook, close_dates: Sequence[date]
) -> DataFrame:
    """Return the equivalent of `compute_active_positions` for each month end, scanning the ledgers once.

    A position changes only in months with loan activity, and most loans have none in the range. Positions are
    computed once per change, and only active ones are exploded to the month ends they cover.
    """
    return _explode_month_ends(
        _build_position_intervals(book, close_dates).where(
            _is_active_expr(book.policy)
        ),
        close_dates,
    )


def compute_month_end_histories(
    book: LoanBook, close_dates: Sequence[date]
) -> DataFrame:
    """Return month-end positions, with an `is_active` flag, for loans active on any of `close_dates`."""
    intervals = with_columns(
        _build_position_intervals(book, close_dates),
        is_active=f"({_is_active_expr(book.policy)}) IS TRUE",
    )
    ever_active = with_columns(
        intervals, followed="bool_or(is_active) OVER (PARTITION BY loan_id)"
    ).where("followed")
    return _explode_month_ends(ever_active.drop("followed"), close_dates)


def get_excluded_loans(book: LoanBook, as_of: date) -> DataFrame:
    """Return each inactive loan with its first matching exclusion reason, plus its balance if paid off or overpaid."""
    policy = book.policy
    reason_expr = f"""CASE
        WHEN loan_date IS NULL THEN 'no_date'
        WHEN loan_date > as_of THEN 'not_started'
        WHEN daily_payment IS NULL OR daily_payment <= {policy.minimum_payment} THEN 'no_payment'
        WHEN adjusted_owed IS NULL THEN 'owed_unknown'
        WHEN loan_balance > {policy.minimum_balance} THEN NULL
        WHEN loan_balance < 0 THEN 'overpaid'
        ELSE 'paid_off'
    END"""
    inactive = (
        with_columns(positions(book, as_of), reason=reason_expr)
        .where("reason IS NOT NULL")
        .selectExpr(
            "loan_id",
            "reason",
            "IF(reason IN ('overpaid', 'paid_off'), loan_balance, NULL) AS loan_balance",
        )
    )
    excluded = book.loans.where(is_in("loan_id", policy.excluded_loans))
    return union_by_name(
        [inactive, excluded.selectExpr("loan_id", "'excluded_id' AS reason")]
    )


def _with_balance(loans: DataFrame) -> DataFrame:
    converted_paid_expr = (
        "coalesce(bank_net + converted_net, bank_net, converted_net, ledger_paid)"
    )
    return with_columns(
        with_adjusted_owed(loans, "is_newest"),
        converted="converted IS TRUE",
        ledger_paid=cast_ledger_money(
            "coalesce(bank_net, 0) + coalesce(adjustment_net, 0)"
        ),
        loan_balance=f"{cast_ledger_money('adjusted_owed')} - ledger_paid",
        paid_to_date=cast_ledger_money(
            f"IF(converted, {converted_paid_expr}, ledger_paid)"
        ),
    ).drop("is_newest", *_NET_COLUMNS)


def _is_active_expr(policy: Policy) -> str:
    payment_condition = f"daily_payment > {policy.minimum_payment}"
    return f"loan_date <= as_of AND {payment_condition} AND loan_balance > {policy.minimum_balance}"


def _build_position_intervals(book: LoanBook, close_dates: Sequence[date]) -> DataFrame:
    """Build one row per position change, valid from month end `as_of` until `next_change` (exclusive)."""
    if not close_dates or any(
        close_date != month_end(close_date) for close_date in close_dates
    ):
        raise ValueError(
            f"expected one or more month ends, not {[str(close_date) for close_date in close_dates]}"
        )
    loans = filter_serviced_loans(book.loans, book.policy)
    loan_window = "OVER (PARTITION BY loan_id ORDER BY month)"
    intervals = _compute_monthly_changes(book, loans, close_dates).selectExpr(
        "loan_id",
        "month AS as_of",
        f"lead(month, 1, {literal(date.max)}) {loan_window} AS next_change",
        f"sum(becomes_newest) {loan_window} = 1 AS is_newest",
        f"min(first_bank_date) {loan_window} AS first_bank_date",
        *(f"sum({column}) {loan_window} AS {column}" for column in _NET_COLUMNS),
        "bool_or(converted) OVER (PARTITION BY loan_id) AS converted",
    )
    return _with_balance(loans.join(intervals.where("as_of < next_change"), "loan_id"))


def _explode_month_ends(intervals: DataFrame, close_dates: Sequence[date]) -> DataFrame:
    dates_in_interval = f"filter({array_of(close_dates)}, close -> close >= as_of AND close < next_change)"
    return with_columns(intervals, as_of=f"explode({dates_in_interval})").drop(
        "next_change"
    )


def _compute_monthly_changes(
    book: LoanBook, loans: DataFrame, close_dates: Sequence[date]
) -> DataFrame:
    """Return events per loan and month: origination, ledger totals, and changes to a business's latest loan.

    Events before the date range are bucketed into its first month, so each loan or business has few rows per month.
    """
    first_close = min(close_dates)
    last_close = max(close_dates)
    originations = with_columns(
        loans, month=closing_month_expr("loan_date", first_close)
    )
    latest_loans = with_columns(
        get_latest_loans(originations, last_close, "month"),
        successor="lead(month) OVER (PARTITION BY business_id ORDER BY month)",
    )
    month_expr = f"IF(trans_date > {literal(last_close)}, NULL, {closing_month_expr('trans_date', first_close)})"
    latest_loan_changes = latest_loans.selectExpr(
        "loan_id", "stack(2, month, 1, successor, -1) AS (month, becomes_newest)"
    )
    return union_by_name(
        [
            originations.select("loan_id", "month"),
            latest_loan_changes.where("month IS NOT NULL"),
            compute_bank_totals(
                with_columns(book.bank, month=month_expr), last_close, "month"
            ),
            compute_adjustment_totals(
                with_columns(book.adjustments, month=month_expr),
                last_close,
                book.policy,
                "month",
            ),
        ]
    )
