"""The amount owed on a loan, adjusted for balances transferred in and out by refinancing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.expressions import (
    with_columns,
    flag,
    literal,
    aliased_columns,
    not_in,
)
from tallyworks.functions.numbers import cast_money
from tallyworks.operators.running import sum_preceding, with_window_aggregates
from tallyworks.plans.policy import Policy

OWED_COMPONENTS = (
    "amt_owed",
    "refinance_fee",
    "carried_in_balance",
    "refinance_interest",
    "forwarded_balance",
)


def adjusted_owed(interest: str = "refinance_interest") -> str:
    """Return SQL for the amount owed plus refinance fee, interest and carried-in balance, minus forwarded balance."""
    return cast_money(
        f"amt_owed + refinance_fee + carried_in_balance + {interest} - forwarded_balance"
    )


def filter_serviced_loans(loans: DataFrame, policy: Policy) -> DataFrame:
    """Filter out the loans excluded by the policy."""
    return loans.where(not_in("loan_id", policy.excluded_loans))


def get_latest_loans(loans: DataFrame, as_of: date, *extra_keys: str) -> DataFrame:
    """Return each business's latest `loan_id` on or before `as_of`. Loans with a null `business_id` form one group.

    Uses an aggregate instead of a ranking window so that each task shuffles only one row per business.
    """
    started_loans = loans.where(f"loan_date <= {literal(as_of)}")
    return started_loans.groupBy("business_id", *extra_keys).agg(
        *aliased_columns(loan_id="max(struct(loan_date, loan_id)).loan_id")
    )


def with_adjusted_owed(loans: DataFrame, is_newest: str) -> DataFrame:
    """Add `adjusted_owed`. The latest loan's `forwarded_balance` is set to 0, as its stored value is only a quote."""
    corrected_loans = with_columns(
        loans, forwarded_balance=f"IF({is_newest}, 0, forwarded_balance)"
    )
    return with_columns(corrected_loans, adjusted_owed=adjusted_owed())


def with_loan_rank(loans: DataFrame, as_of: date) -> DataFrame:
    """Add `loan_rank`: 1 for a business's latest loan on or before `as_of`, null for later and undated loans."""
    has_started = f"loan_date <= {literal(as_of)}"
    newest_first = [F.desc("loan_date"), F.desc("loan_id")]
    ranked = with_window_aggregates(
        loans,
        ["business_id"],
        newest_first,
        newer_loans=sum_preceding(flag(has_started)),
    )
    return with_columns(
        ranked, loan_rank=f"IF({has_started}, int(newer_loans + 1), NULL)"
    ).drop("newer_loans")
