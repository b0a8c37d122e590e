"""Weekly forecast of scheduled receipts from active loans."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import (
    array_of,
    with_columns,
    literal,
    aliased_columns,
)
from tallyworks.functions.numbers import cast_ledger_money
from tallyworks.plans.delinquency.arrears import with_expected_amount
from tallyworks.plans.delinquency.positions import LoanBook
from tallyworks.plans.delinquency.snapshot import compute_arrears

_SCHEDULE_COLUMNS = (
    "loan_id",
    "payment_schedule",
    "daily_payment",
    "start_date AS first_bank_date",
    "adjusted_owed",
)


def forecast_weekly_receipts(book: LoanBook, as_of: date, weeks: int) -> DataFrame:
    """Forecast the amount falling due in each week after `as_of`, grouped by current delinquency band.

    Each schedule is projected assuming no further payments, accounting for holidays, renegotiated terms and final
    instalments. Existing arrears are not counted again, and prepayments are applied first. A loan with no bank
    transactions yet starts on its planned first payment date, and is excluded only if that date is missing.
    """
    week_end_dates = [as_of + timedelta(weeks=week) for week in range(weeks + 1)]
    loan_weeks = compute_arrears(book, as_of).selectExpr(
        *_SCHEDULE_COLUMNS,
        "paid_to_date",
        "delinquency_band",
        f"explode({array_of(week_end_dates)}) AS as_of",
    )
    totals = (
        with_expected_amount(loan_weeks, book.policy, week_end_dates[-1])
        .groupBy(*aliased_columns(week_ending="as_of"), "delinquency_band")
        .agg(
            *aliased_columns(
                covered=f"sum(greatest({cast_ledger_money('expected_amount')}, paid_to_date))"
            )
        )
    )
    band_window = "OVER (PARTITION BY delinquency_band ORDER BY week_ending)"
    forecast = with_columns(
        totals,
        due=f"covered - lag(covered) {band_window}",
        due_so_far=f"covered - first(covered) {band_window}",
    )
    return forecast.where(f"week_ending > {literal(as_of)}").drop("covered")
