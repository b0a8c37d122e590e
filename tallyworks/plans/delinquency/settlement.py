"""Allocate each active loan's payments to its instalments, oldest first (FIFO).

An instalment is settled on the first date from which cumulative payments always cover it, so a returned payment
reopens it. The suffix minimum of cumulative payments is non-decreasing, so each date settles a contiguous range of
instalments. These ranges are exploded from daily totals, which avoids joining instalments to payments.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import federal_holidays
from tallyworks.functions.expressions import with_columns, literal, summarize
from tallyworks.functions.numbers import ceil_divide, cast_ledger_money, cast_money
from tallyworks.operators.joins import lookup_join
from tallyworks.plans.delinquency.arrears import INSTALMENT, IS_WEEKLY
from tallyworks.plans.delinquency.positions import LoanBook
from tallyworks.plans.delinquency.snapshot import compute_arrears
from tallyworks.plans.ledger.totals import get_eligible_entries
from tallyworks.sources.folders import materialize
from tallyworks.sources.tables import create_local_table


def settle_instalments(book: LoanBook, as_of: date) -> DataFrame:
    """Return the amount due, unpaid amount and settlement date per active loan and instalment due by `as_of`.

    Uses the loan's original schedule, capped at the amount owed. `days_late` is measured to the settlement date, or
    to `as_of` if unsettled, and is negative for an early payment.
    """
    terms = materialize(_get_repayment_terms(book, as_of))
    entries = get_eligible_entries(
        book.bank, book.adjustments, as_of, book.policy
    ).select("loan_id", "trans_date", "net")
    # Most ledger entries belong to closed loans. Pre-aggregate to one row per loan and day to limit skew.
    active_entries = lookup_join(
        entries, terms.select("loan_id"), "loan_id", "left_semi"
    )
    daily_totals = summarize(
        active_entries, ["loan_id", "trans_date"], net="sum(net)"
    ).join(terms, "loan_id")
    business_day_offsets = _build_business_day_offsets(
        book.loans.sparkSession, book.policy.earliest_start, as_of
    )
    instalments = with_columns(
        _explode_instalments(daily_totals), later="periods - instalment"
    ).join(business_day_offsets.hint("broadcast"), "later", "left")
    return instalments.selectExpr(
        "loan_id",
        "instalment",
        "IF(weekly, date_add(start_date, 7 * (instalment - 1)), business_day) AS due_date",
        f"{cast_money(f'{_cumulative_due_expr("instalment")} - {_cumulative_due_expr("instalment - 1")}')} AS amount_due",
        f"least(greatest({_cumulative_due_expr('instalment')} - paid_now, 0), {cast_ledger_money('amount_due')}) AS unpaid_amount",
        "settled_date",
        f"datediff(coalesce(settled_date, {literal(as_of)}), due_date) AS days_late",
    )


def _get_repayment_terms(book: LoanBook, as_of: date) -> DataFrame:
    """Return terms for loans with payments due, including elapsed `periods` and the count of non-zero `instalments`."""
    return (
        compute_arrears(book, as_of)
        .where("adjusted_owed > 0 AND expected_payments > 0")
        .selectExpr(
            "loan_id",
            "start_date",
            "adjusted_owed",
            "expected_payments AS periods",
            f"{IS_WEEKLY} AS weekly",
            f"{INSTALMENT} AS payment",
            f"int(least(periods, {ceil_divide('adjusted_owed', 'payment')})) AS instalments",
        )
    )


def _cumulative_due_expr(instalment: str) -> str:
    return cast_ledger_money(f"least(({instalment}) * payment, adjusted_owed)")


def _explode_instalments(daily_totals: DataFrame) -> DataFrame:
    """Explode each day into the instalments it permanently settles; a loan's last day also emits unsettled ones."""
    asc_window, desc_window = (
        f"OVER (PARTITION BY loan_id ORDER BY trans_date {direction})"
        for direction in ("ASC", "DESC")
    )
    running_totals = with_columns(
        daily_totals,
        paid=f"sum(net) {asc_window}",
        paid_now="sum(net) OVER (PARTITION BY loan_id)",
    )
    settled_count_expr = f"IF(secured >= {_cumulative_due_expr('instalments')}, instalments, int(greatest(secured, 0) div payment))"
    settled_counts = with_columns(
        with_columns(running_totals, secured=f"min(paid) {desc_window}"),
        settled=settled_count_expr,
    )
    instalment_ranges = with_columns(
        settled_counts,
        first=f"lead(settled, 1, 0) {desc_window} + 1",
        last=f"IF(row_number() {desc_window} = 1, instalments, settled)",
    )
    exploded = with_columns(
        instalment_ranges.where("first <= last"),
        instalment="explode(sequence(first, last))",
    )
    return with_columns(
        exploded, settled_date="IF(instalment <= settled, trans_date, NULL)"
    )


def _build_business_day_offsets(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build a lookup table of each `business_day` and the number of `later` business days through `end_date`."""
    holidays = set(federal_holidays(start_date, end_date))
    calendar_days = (
        end_date - timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    business_days = (
        day for day in calendar_days if day.weekday() < 5 and day not in holidays
    )
    return create_local_table(
        spark, enumerate(business_days), "later int, business_day date"
    )
