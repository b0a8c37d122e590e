"""Delinquency metrics derived from active loan positions. Every metric is a row-level expression."""

from datetime import date

from pyspark.sql import DataFrame

from tallyworks.functions import business_days
from tallyworks.functions.bands import DELINQUENCY
from tallyworks.functions.dates import federal_holidays
from tallyworks.functions.expressions import with_columns, is_in, literal
from tallyworks.functions.numbers import (
    divide_half_even,
    cast_ledger_money,
    cast_money,
    nan_to_null,
    ratio,
)
from tallyworks.functions.text import parse_iso_date
from tallyworks.plans.delinquency.schedules import with_agreed_amount
from tallyworks.plans.policy import Policy, Renegotiation

PAYMENTS_PER_WEEK = 5

IS_WEEKLY = "payment_schedule <=> 'weekly'"
INSTALMENT = f"daily_payment * IF({IS_WEEKLY}, {PAYMENTS_PER_WEEK}, 1)"

_STANDARD_AMOUNT_DUE = f"{INSTALMENT} * expected_payments"


def with_arrears(
    active_positions: DataFrame,
    policy: Policy,
    latest_as_of: date,
    schedules: DataFrame | None = None,
) -> DataFrame:
    """Add all delinquency metrics to active positions, which must not be dated after `latest_as_of`.

    If `schedules` is provided, it replaces the policy as the source of renegotiated terms.
    """
    cleaned = with_columns(
        active_positions,
        payment_schedule="lower(payment_schedule)",
        first_transaction=parse_iso_date("first_transaction"),
        loan_term=nan_to_null("loan_term"),
        years_in_business=nan_to_null("years_in_business"),
    )
    with_start_date = with_columns(
        cleaned, start_date="coalesce(first_bank_date, first_transaction)"
    )
    with_periods = with_columns(
        with_start_date,
        **_elapsed_period_exprs(policy, latest_as_of),
        overridden=_is_renegotiated_expr(policy),
    )
    scheduled_expr = _scheduled_amount_expr(policy)
    if schedules is not None:
        with_periods = with_agreed_amount(with_periods, schedules)
        scheduled_expr = f"IF(renegotiated, agreed_amount, {_STANDARD_AMOUNT_DUE})"
    return with_columns(
        with_amount_due(with_periods, scheduled_expr, policy), **_remaining_term_exprs()
    )


def with_amount_due(loans: DataFrame, scheduled_expr: str, policy: Policy) -> DataFrame:
    """Set the amount due by `as_of` from `scheduled_expr`, then derive the shortfall, days past due and band."""
    shortfall_exprs = _shortfall_exprs(policy)
    past_due_exprs = _days_past_due_exprs()
    arrears = with_columns(
        with_columns(
            _cap_expected_amount(loans, scheduled_expr).drop(
                *shortfall_exprs, *past_due_exprs
            ),
            **shortfall_exprs,
        ),
        **past_due_exprs,
    )
    # explode() blocks predicate pushdown: a band filter would inline the above into each branch and stall planning.
    return with_columns(
        arrears,
        delinquency_band=f"explode(array({DELINQUENCY.label('calendar_days')}))",
    )


def with_expected_amount(
    loans: DataFrame, policy: Policy, latest_as_of: date
) -> DataFrame:
    """Add the elapsed periods and the amount due by each row's `as_of`. `payment_schedule` must be lowercase."""
    return _cap_expected_amount(
        with_columns(loans, **_elapsed_period_exprs(policy, latest_as_of)),
        _scheduled_amount_expr(policy),
    )


def with_approx_days_past_due(arrears: DataFrame) -> DataFrame:
    """Add approximate days past due, ignoring the day of the week, and compare it with `calendar_days`."""
    return with_columns(
        arrears,
        quick_days=business_days.calendar_days_to_repay(
            "delinquent_amount", "daily_payment"
        ),
        quick_band=DELINQUENCY.label("quick_days"),
        error_days="quick_days - calendar_days",
        same_band="quick_band <=> delinquency_band",
    )


def _elapsed_period_exprs(policy: Policy, latest_as_of: date) -> dict[str, str]:
    """Build expressions counting due dates since the first bank transaction: business days, or weeks for weekly loans."""
    has_started = f"first_bank_date >= {literal(policy.earliest_start)}"
    holidays = federal_holidays(policy.earliest_start, latest_as_of)
    days = business_days.business_days_between("first_bank_date", "as_of", holidays)
    weeks = business_days.count_weekly_dates("first_bank_date", "as_of")
    return {
        "days_passed": f"IF({has_started}, IF({IS_WEEKLY}, NULL, {days}), 0)",
        "weeks_passed": f"IF({has_started}, IF({IS_WEEKLY}, {weeks}, NULL), 0)",
        "expected_payments": "coalesce(days_passed, weeks_passed)",
    }


def _is_renegotiated_expr(policy: Policy) -> str:
    return is_in("loan_id", sorted({terms.loan_id for terms in policy.renegotiations}))


def _scheduled_amount_expr(policy: Policy) -> str:
    """Build the expression for the amount scheduled to date, applying any renegotiated terms in the policy."""
    when_clauses = " ".join(map(_renegotiation_when_clause, policy.renegotiations))
    return (
        f"CASE {when_clauses} ELSE {_STANDARD_AMOUNT_DUE} END"
        if when_clauses
        else _STANDARD_AMOUNT_DUE
    )


def _cap_expected_amount(loans: DataFrame, scheduled_expr: str) -> DataFrame:
    """Add `scheduled_amount`, and `expected_amount` as that amount capped at `adjusted_owed`."""
    with_scheduled = with_columns(loans, scheduled_amount=cast_money(scheduled_expr))
    return with_columns(
        with_scheduled,
        expected_amount="IF(scheduled_amount > adjusted_owed, adjusted_owed, scheduled_amount)",
    )


def _renegotiation_when_clause(terms: Renegotiation) -> str:
    periods = "days_passed"
    if terms.weekly_from:
        periods = business_days.count_weekly_dates(literal(terms.weekly_from), "as_of")
    is_effective = "true" if terms.through is None else f"{periods} <= {terms.through}"
    amount_due = f"{terms.base} + {terms.rate} * bigint({periods} - {terms.offset})"
    return f"WHEN loan_id = {terms.loan_id} AND {is_effective} THEN {amount_due}"


def _shortfall_exprs(policy: Policy) -> dict[str, str]:
    """Build expressions for the amount past due and its equivalent in daily payments, even for weekly loans."""
    return {
        "signed_amount": f"{cast_ledger_money('coalesce(expected_amount, adjusted_owed)')} - paid_to_date",
        "delinquent_amount": (
            "signed_amount" if policy.show_prepayment else "greatest(signed_amount, 0)"
        ),
        "delinquent_payments": ratio("delinquent_amount", "daily_payment"),
        "paid_payments": ratio("paid_to_date", INSTALMENT),
    }


def _days_past_due_exprs() -> dict[str, str]:
    """Build expressions converting overdue payments to calendar days. Arrears within the current week span no weekend.

    `minutes_behind` = 1 is the snapshots' legacy sentinel for unknown days past due, and maps to no band.
    """
    return {
        "minutes_behind": divide_half_even(
            f"delinquent_amount * {business_days.MINUTES_PER_DAY}", "daily_payment"
        ),
        "calendar_days": f"""CASE
            WHEN minutes_behind = 1 THEN NULL
            WHEN delinquent_amount < 0.001 * daily_payment THEN 0D
            WHEN delinquent_amount <= {business_days.iso_day_of_week("as_of")} * daily_payment THEN delinquent_payments
            ELSE {business_days.weekday_minutes_to_calendar_days("minutes_behind", "as_of")}
        END""",
    }


def _remaining_term_exprs() -> dict[str, str]:
    """Build expressions for the remaining term in months. Past maturity, use the unpaid payments at 30 days a month."""
    unpaid_amount = f"{cast_ledger_money('adjusted_owed')} - paid_to_date"
    return {
        "months_elapsed": business_days.mean_months_between("loan_date", "as_of"),
        "payments_left": ratio(unpaid_amount, "daily_payment"),
        "days_left": business_days.calendar_days_to_repay(
            unpaid_amount, "daily_payment"
        ),
        "remaining_term": "IF(loan_term < months_elapsed, days_left / 30, loan_term - months_elapsed)",
    }
