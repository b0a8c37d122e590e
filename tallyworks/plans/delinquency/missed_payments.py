"""Missed payment streaks (consecutive unpaid business days) on daily loans, for the collections team."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.business_days import business_days_between
from tallyworks.functions.dates import federal_holidays
from tallyworks.functions.expressions import with_columns, literal, aliased_columns
from tallyworks.plans.delinquency.positions import LoanBook
from tallyworks.plans.delinquency.snapshot import compute_arrears
from tallyworks.plans.ledger.days import build_calendar_table
from tallyworks.plans.ledger.totals import NET_AMOUNT


def compute_missed_payment_streaks(book: LoanBook, as_of: date) -> DataFrame:
    """Compute the number of missed payment days and the longest and current streaks for each active daily loan.

    Uses gaps and islands to avoid generating a row per due date: paid days are indexed back from `as_of` in business
    days, and each gap is a streak. Each loan's window partition is bounded at one row per business day.
    """
    daily_loans = (
        compute_arrears(book, as_of)
        .select("loan_id", "days_passed")
        .where("days_passed > 0")
    )
    gaps = with_columns(
        daily_loans.join(
            _get_paid_days(book.bank, book.policy.earliest_start, as_of),
            "loan_id",
            "left",
        ),
        missed_after="days_back - lag(days_back, 1, 0) OVER (PARTITION BY loan_id ORDER BY days_back) - 1",
    )
    return gaps.groupBy("loan_id", "days_passed").agg(
        *aliased_columns(
            missed_days="int(days_passed - count(days_back))",
            longest_streak="greatest(max(missed_after), days_passed - coalesce(max(days_back), 0))",
            current_streak="coalesce(min(days_back) - 1, days_passed)",
        )
    )


def _get_paid_days(
    bank_transactions: DataFrame, start_date: date, as_of: date
) -> DataFrame:
    """Return each loan's business days with a positive net payment. `days_back` is 1 for the latest business day."""
    days_back = business_days_between(
        "day", literal(as_of), federal_holidays(start_date, as_of)
    )
    business_calendar = build_calendar_table(
        bank_transactions.sparkSession, start_date, as_of
    ).where("is_business_day")
    # Safe to broadcast: the calendar has one row per day in the range, regardless of ledger size.
    indexed_calendar = F.broadcast(
        business_calendar.selectExpr("day AS trans_date", f"{days_back} AS days_back")
    )
    return (
        bank_transactions.where(
            f"trans_date BETWEEN {literal(start_date)} AND {literal(as_of)}"
        )
        .join(indexed_calendar, "trans_date")
        .groupBy("loan_id", "days_back")
        .agg(*aliased_columns(net=f"sum({NET_AMOUNT})"))
        .where("net > 0")
        .drop("net")
    )
