"""Table-driven renegotiated schedules, a scalable alternative to listing them in the policy."""

from pyspark.sql import DataFrame

from tallyworks.functions.business_days import count_weekly_dates
from tallyworks.functions.expressions import with_columns, summarize
from tallyworks.sources.schemas import DATE, ID, INTEGER, MONEY_TOTAL, schema_of

# Each step sets the cumulative amount due at period n to `base + rate * (n - offset)`, through `last_period`
# (open-ended if null). Periods are weekly from `weekly_start` if set; otherwise they follow the loan's schedule.
SCHEDULE_SCHEMA = schema_of(
    loan_id=ID,
    base=MONEY_TOTAL,
    rate=MONEY_TOTAL,
    offset=INTEGER,
    last_period=INTEGER,
    weekly_start=DATE,
)


def with_agreed_amount(loans: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add a `renegotiated` flag and the `agreed_amount` due by `as_of` under each loan's effective schedule step.

    The effective step is the first to end at or after the loan's current period. The amount is null if there is none.
    """
    step_struct = "struct(last_period IS NULL AS endless, last_period, base, rate, offset, weekly_start)"
    steps_by_loan = summarize(
        schedules.where("loan_id IS NOT NULL"),
        ["loan_id"],
        steps=f"sort_array(collect_set({step_struct}))",
    )
    # Loans with a policy override have terms agreed in business days, regardless of their payment schedule.
    default_period_expr = "IF(overridden, days_passed, expected_payments)"
    period_expr = f"IF(s.weekly_start IS NULL, {default_period_expr}, {count_weekly_dates('s.weekly_start', 'as_of')})"
    unexpired_steps_expr = (
        f"filter(steps, s -> s.endless OR {period_expr} <= s.last_period)"
    )
    amount_due_expr = f"get(transform({unexpired_steps_expr}, s -> s.base + s.rate * ({period_expr} - s.offset)), 0)"
    joined = loans.join(steps_by_loan, "loan_id", "left")
    return with_columns(
        joined, renegotiated="steps IS NOT NULL", agreed_amount=amount_due_expr
    ).drop("steps")
