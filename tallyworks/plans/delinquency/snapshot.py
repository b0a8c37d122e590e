"""Output schemas and builders for the published delinquency snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, literal
from tallyworks.plans.delinquency.arrears import with_arrears
from tallyworks.plans.delinquency.positions import (
    LoanBook,
    compute_active_positions,
    compute_month_end_positions,
)
from tallyworks.plans.loans.profile import RISK_BANDS
from tallyworks.sources.schemas import (
    DATE,
    ID,
    INTEGER,
    LEDGER_TOTAL,
    MONEY,
    MONEY_TOTAL,
    REAL,
    TEXT,
    schema_of,
)

SNAPSHOT_SCHEMA = schema_of(
    loan_id=ID,
    business_id=ID,
    loan_date=DATE,
    first_transaction=DATE,
    first_bank_date=DATE,
    loan_amt=MONEY,
    loan_term=REAL,
    amt_owed=MONEY,
    carried_in_balance=MONEY,
    refinance_fee=MONEY,
    forwarded_balance=MONEY,
    adjusted_owed=MONEY_TOTAL,
    paid_to_date=LEDGER_TOTAL,
    loan_balance=LEDGER_TOTAL,
    daily_payment=MONEY,
    days_passed=INTEGER,
    weeks_passed=INTEGER,
    expected_amount=MONEY_TOTAL,
    delinquent_amount=LEDGER_TOTAL,
    calendar_days=REAL,
    delinquent_payments=REAL,
    payment_schedule=TEXT,
    delinquency_band=TEXT,
    **dict.fromkeys(RISK_BANDS, TEXT),
    credit_score=INTEGER,
    credit_score2=INTEGER,
    years_in_business=REAL,
    annual_revenue=MONEY,
    app_type=TEXT,
    industry1=TEXT,
    industry2=TEXT,
    industry3=TEXT,
    industry4=TEXT,
    rep_type=TEXT,
    date=DATE,
    remaining_term=REAL,
    expected_payments=INTEGER,
    paid_payments=REAL,
)

MONTH_END_SCHEMA = schema_of(
    date=DATE,
    loan_id=ID,
    adjusted_owed=MONEY_TOTAL,
    paid_to_date=LEDGER_TOTAL,
    loan_balance=LEDGER_TOTAL,
    delinquent_amount=LEDGER_TOTAL,
    calendar_days=REAL,
    delinquency_band=TEXT,
)


def compute_balances(book: LoanBook, as_of: date) -> DataFrame:
    """Return each active loan's amount owed, amount paid and outstanding balance, without conversion adjustments."""
    return compute_active_positions(book, as_of).selectExpr(
        "loan_id",
        "business_id",
        "daily_payment",
        "adjusted_owed",
        "ledger_paid AS paid_to_date",
        "loan_balance",
    )


def compute_arrears(book: LoanBook, as_of: date) -> DataFrame:
    """Return active loans with all arrears metrics, including intermediate columns. Spark prunes unused columns."""
    return with_arrears(
        compute_active_positions(book, as_of), book.policy, as_of, book.schedules
    )


def build_snapshot(
    book: LoanBook, as_of: date, snapshot_date: date | None = None
) -> DataFrame:
    """Build a snapshot of balance, arrears and risk bands per active loan, dated `snapshot_date` (default `as_of`)."""
    return with_columns(
        compute_arrears(book, as_of), date=literal(snapshot_date or as_of), **RISK_BANDS
    ).selectExpr(*SNAPSHOT_SCHEMA.names)


def compute_month_end_arrears(book: LoanBook, close_dates: Sequence[date]) -> DataFrame:
    """Return the equivalent of `compute_arrears` for each month end in `close_dates`."""
    return with_arrears(
        compute_month_end_positions(book, close_dates),
        book.policy,
        max(close_dates),
        book.schedules,
    )


def build_month_end_snapshots(book: LoanBook, close_dates: Sequence[date]) -> DataFrame:
    """Build balance and arrears snapshots for each month end in `close_dates`."""
    return (
        compute_month_end_arrears(book, close_dates)
        .withColumnRenamed("as_of", "date")
        .selectExpr(*MONTH_END_SCHEMA.names)
    )
