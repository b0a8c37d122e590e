"""Entry points for delinquency reports and jobs. Jobs write to a new shared folder if `output` is not given."""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import month_ends
from tallyworks.plans.delinquency import portfolio
from tallyworks.plans.delinquency.allowance import estimate_allowance
from tallyworks.plans.delinquency.arrears import with_approx_days_past_due
from tallyworks.plans.delinquency.forecast import forecast_weekly_receipts
from tallyworks.plans.delinquency.missed_payments import compute_missed_payment_streaks
from tallyworks.plans.delinquency.positions import (
    LoanBook,
    compute_active_positions,
    get_excluded_loans,
)
from tallyworks.plans.delinquency.renegotiations import compute_schedule_impact
from tallyworks.plans.delinquency.roll_forward import close_months
from tallyworks.plans.delinquency.schedules import SCHEDULE_SCHEMA
from tallyworks.plans.delinquency.settlement import settle_instalments
from tallyworks.plans.delinquency.snapshot import (
    compute_arrears,
    compute_balances,
    compute_month_end_arrears,
    build_month_end_snapshots,
    build_snapshot,
)
from tallyworks.plans.policy import AS_OF, EXTRACT_DAY, FIRST_MONTH, LAST_MONTH
from tallyworks.sources.database import Database, embedded_database
from tallyworks.sources.folders import checkpoint, resolve_output_folder
from tallyworks.sources.paths import literal_path
from tallyworks.sources.schemas import conform_to_schema


def run_renegotiation_impact(
    spark: SparkSession, folder: str, schedules: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the impact of a Parquet table of renegotiated schedules on each active loan's arrears and aging band."""
    book = LoanBook.read(spark, folder)
    schedules_df = spark.read.parquet(literal_path(schedules))
    return compute_schedule_impact(
        compute_arrears(book, as_of),
        conform_to_schema(schedules_df, SCHEDULE_SCHEMA),
        book.policy,
    )


def portfolio_roll_forward(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Reconcile each month's opening and closing balance through lending, refinancing, payments and write-offs."""
    return close_months(
        LoanBook.read(spark, folder),
        month_ends(first_month, last_month),
        resolve_output_folder(spark, output),
    )


def active_loan_balances(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the outstanding balance of each active loan."""
    return compute_balances(LoanBook.read(spark, folder), as_of)


def loan_exclusion_audit(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the exclusion reason for each loan omitted from the snapshot."""
    return get_excluded_loans(LoanBook.read(spark, folder), as_of)


def converted_loan_paid(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the amount paid on each active converted loan, before and after excluding conversion entries."""
    converted = compute_active_positions(LoanBook.read(spark, folder), as_of).where(
        "converted"
    )
    return converted.selectExpr("loan_id", "ledger_paid AS paid_before", "paid_to_date")


def loan_periods_elapsed(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the business days or weekly due dates since each active loan entered repayment."""
    return compute_arrears(LoanBook.read(spark, folder), as_of).selectExpr(
        "loan_id",
        "payment_schedule",
        "first_bank_date",
        "start_date",
        "days_passed",
        "weeks_passed",
    )


def loan_expected_amount(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each active loan's cumulative amount due under its original or renegotiated schedule."""
    return compute_arrears(LoanBook.read(spark, folder), as_of).selectExpr(
        "loan_id", "overridden", "scheduled_amount", "expected_amount"
    )


def loan_arrears(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each active loan's arrears or prepayment, as an amount and as a number of payments."""
    return compute_arrears(LoanBook.read(spark, folder), as_of).selectExpr(
        "loan_id",
        "adjusted_owed",
        "paid_to_date",
        "expected_amount",
        "signed_amount",
        "delinquent_amount",
        "delinquent_payments",
        "expected_payments",
        "paid_payments",
    )


def loan_days_delinquent(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each active loan's calendar days past due and aging band."""
    return compute_arrears(LoanBook.read(spark, folder), as_of).selectExpr(
        "loan_id", "minutes_behind", "calendar_days", "delinquency_band"
    )


def days_delinquent_shortcut(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return approximate days past due and the error against the exact value."""
    return with_approx_days_past_due(
        compute_arrears(LoanBook.read(spark, folder), as_of)
    ).selectExpr("loan_id", "quick_days", "quick_band", "error_days", "same_band")


def loan_remaining_term(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each active loan's remaining term in months."""
    return compute_arrears(LoanBook.read(spark, folder), as_of).selectExpr(
        "loan_id", "months_elapsed", "payments_left", "days_left", "remaining_term"
    )


def missed_payment_streaks(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return missed payments for each active daily loan, with the longest and current streaks."""
    return compute_missed_payment_streaks(LoanBook.read(spark, folder), as_of)


def delinquency_aging_summary(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the aging report: loan count, balance and arrears per delinquency band."""
    return portfolio.build_aging_report(
        build_snapshot(LoanBook.read(spark, folder), as_of)
    ).drop("date")


def delinquency_by_segment(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the share of the balance that is 30+ days past due, per borrower segment."""
    return portfolio.compute_delinquency_by_segment(
        build_snapshot(LoanBook.read(spark, folder), as_of)
    )


def industry_exposure_rollup(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up balance and arrears to every level of the industry hierarchy."""
    return portfolio.compute_industry_exposure(
        build_snapshot(LoanBook.read(spark, folder), as_of)
    )


def arrears_anova_by_segment(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the variance in days past due explained by each borrower attribute."""
    return portfolio.compute_days_past_due_anova(
        build_snapshot(LoanBook.read(spark, folder), as_of)
    )


def arrears_segment_contrasts(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each segment's days past due with the reference (first) segment of the same borrower attribute."""
    return portfolio.compute_days_past_due_contrasts(
        build_snapshot(LoanBook.read(spark, folder), as_of)
    )


def collections_forecast(
    spark: SparkSession, folder: str, as_of: date = AS_OF, weeks: int = 13
) -> DataFrame:
    """Forecast the receipts due in each upcoming week, grouped by current delinquency status."""
    return forecast_weekly_receipts(LoanBook.read(spark, folder), as_of, weeks)


def delinquency_vintages(
    spark: SparkSession,
    folder: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Return the share of the balance that is 30+ days past due, by origination month and months on book."""
    close_dates = month_ends(first_month, last_month)
    return portfolio.compute_delinquency_by_vintage(
        compute_month_end_arrears(LoanBook.read(spark, folder), close_dates)
    )


def delinquency_roll_rates(
    spark: SparkSession,
    folder: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute month-over-month roll rates between delinquency bands."""
    close_dates = month_ends(first_month, last_month)
    return portfolio.compute_roll_rates(
        build_month_end_snapshots(LoanBook.read(spark, folder), close_dates),
        close_dates[-1],
    )


def loan_loss_allowance(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = AS_OF,
    months: int = 12,
    horizon: int = 12,
) -> DataFrame:
    """Estimate each active loan's expected write-off within `horizon` months, using a lookback of `months`."""
    return estimate_allowance(
        LoanBook.read(spark, folder),
        as_of,
        months,
        horizon,
        resolve_output_folder(spark, output),
    )


def instalment_settlement(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the settlement date, days late and unpaid amount for each instalment of each active loan."""
    return settle_instalments(LoanBook.read(spark, folder), as_of)
