"""Entry points for queries over the ledgers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import month_ends
from tallyworks.functions.expressions import aliased_columns
from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.ledger import payments, statements
from tallyworks.plans.ledger.audit import audit_ledgers
from tallyworks.plans.ledger.days import build_calendar_table
from tallyworks.plans.ledger.maintenance import compact_ledger
from tallyworks.plans.ledger.totals import (
    filter_eligible_adjustments,
    get_eligible_entries,
    paid_to_date,
)
from tallyworks.plans.policy import (
    AS_OF,
    FIRST_MONTH,
    LAST_MONTH,
    STANDARD_POLICY,
    Policy,
)
from tallyworks.sources.batches import AppendTable
from tallyworks.sources.schemas import BANK_TRANSACTIONS
from tallyworks.sources.tables import (
    bucketed_by_loan,
    read_by_loan,
    read_table,
    read_tables,
)

LEDGER_TABLES = ("bank_transactions", "adjustments")


def loan_paid_to_date(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return each loan's net amount paid through the bank and adjustments, and its first bank transaction date."""
    return paid_to_date(*read_tables(spark, folder, *LEDGER_TABLES), as_of, policy)


def loan_running_paid(
    spark: SparkSession, folder: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each loan's daily net amount and running total across both ledgers."""
    entry_dfs = [
        get_eligible_entries(*ledgers, None, policy)
        for ledgers in read_by_loan(spark, folder, *LEDGER_TABLES)
    ]
    if not bucketed_by_loan(spark, folder, *LEDGER_TABLES):
        entry_dfs = statements.split_by_loan(union_by_name(entry_dfs))
    return union_by_name(map(statements.running_statement, entry_dfs))


def late_posting_restatement(
    spark: SparkSession,
    folder: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return month-end paid-to-date amounts restated because of late-posted entries."""
    close_dates = month_ends(first_month, last_month)
    entries = get_eligible_entries(
        *read_tables(spark, folder, *LEDGER_TABLES), close_dates[-1], policy
    )
    return statements.compute_month_end_restatements(entries, close_dates)


def adjustment_loan_ranks(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return each eligible adjustment with its loan's recency rank within the business."""
    amounts = aliased_columns(
        amt_paid="coalesce(amt_paid, 0)", amt_charged="coalesce(amt_charged, 0)"
    )
    eligible_adjustments = filter_eligible_adjustments(
        read_table(spark, folder, "adjustments"), as_of, policy
    )
    return statements.with_loan_recency(
        eligible_adjustments.select("business_id", "loan_id", "trans_code", *amounts)
    )


def business_calendar(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2009, 1, 1),
    last_day: date = date(2021, 12, 31),
) -> DataFrame:
    """Return the date dimension of holidays, business days and reporting dates, with daily bank transaction counts."""
    bank = read_table(spark, folder, "bank_transactions")
    daily_counts = (
        bank.selectExpr("trans_date AS day")
        .groupBy("day")
        .agg(*aliased_columns(bank_rows="count(*)"))
    )
    return (
        build_calendar_table(spark, first_day, last_day)
        .join(daily_counts, "day", "left")
        .fillna(0, ["bank_rows"])
    )


def ledger_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each ledger's unmatched loan IDs, missing dates, anomalous amounts, late postings and duplicate rows."""
    ledgers = {name: read_table(spark, folder, name) for name in LEDGER_TABLES}
    return audit_ledgers(ledgers, read_table(spark, folder, "loans"))


def payment_outliers_by_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Return box plot statistics and outlier counts for each loan's payments."""
    return payments.compute_outliers_by_loan(
        read_table(spark, folder, "bank_transactions")
    )


def approx_payment_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate monthly quartiles of payment amounts in a single pass over the bank ledger."""
    return payments.compute_monthly_quartiles(
        read_table(spark, folder, "bank_transactions")
    )


def approx_paying_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of loans with payments per month, per year and overall."""
    return payments.paying_loans(read_table(spark, folder, "bank_transactions"))


def run_ledger_compaction(spark: SparkSession, table: str) -> DataFrame:
    """Compact the small files of a stored bank ledger, such as `bank_landing/ledger`, and return row and file counts."""
    return compact_ledger(AppendTable(spark, table, BANK_TRANSACTIONS))


def run_ledger_publication(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Register a stored bank ledger in the catalog as `name`. The entry reflects later batches and compactions."""
    return AppendTable(spark, table, BANK_TRANSACTIONS).publish(name)
