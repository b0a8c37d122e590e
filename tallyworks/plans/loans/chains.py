"""Refinance chains: sequences of loans in which each loan refinances the previous one."""

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import aliased_columns
from tallyworks.functions.numbers import cast_money
from tallyworks.operators.running import (
    first_preceding,
    last_preceding,
    sum_preceding,
    with_window_aggregates,
)

_OLDEST_FIRST = ("loan_date", "loan_id")
_CARRIES_BALANCE = "coalesce(carried_in_balance > 0, false)"


def build_refinance_chains(loans: DataFrame) -> DataFrame:
    """Return each loan with the loan it refinances, its chain's root loan and the cumulative amount lent.

    Loans without a business or a date are excluded. A loan refinances its business's previous loan if its carried-in
    balance is positive. `balance_gap` is the carried-in balance minus the previous loan's forwarded balance, and
    should be 0. Chains consist of consecutive loans, so two window passes resolve chains of any length.
    """
    dated_loans = loans.where(
        "business_id IS NOT NULL AND loan_date IS NOT NULL"
    ).selectExpr(
        "loan_id",
        "business_id",
        "loan_date",
        "loan_amt",
        "carried_in_balance",
        "forwarded_balance",
    )
    windowed_loans = with_window_aggregates(
        dated_loans,
        ["business_id"],
        _OLDEST_FIRST,
        previous=last_preceding("struct(loan_id, forwarded_balance)"),
        first_loan_id=first_preceding("loan_id"),
        fresh_loan_id=last_preceding(f"IF({_CARRIES_BALANCE}, NULL, loan_id)"),
    )
    linked_loans = windowed_loans.select(
        "loan_id",
        "business_id",
        "loan_date",
        *aliased_columns(
            lent="coalesce(loan_amt, 0)",
            previous_loan_id=f"IF({_CARRIES_BALANCE}, previous.loan_id, NULL)",
            root_loan_id=f"IF({_CARRIES_BALANCE}, coalesce(fresh_loan_id, first_loan_id, loan_id), loan_id)",
            balance_gap=cast_money(
                f"IF({_CARRIES_BALANCE}, carried_in_balance - previous.forwarded_balance, NULL)"
            ),
        ),
    )
    running_totals = {"depth": sum_preceding("1"), "lent_before": sum_preceding("lent")}
    chains = with_window_aggregates(
        linked_loans, ["business_id", "root_loan_id"], _OLDEST_FIRST, **running_totals
    )
    return chains.selectExpr(
        "loan_id",
        "business_id",
        "previous_loan_id",
        "root_loan_id",
        "int(depth) AS depth",
        f"{cast_money('lent_before + lent')} AS chain_lent",
        "balance_gap",
    )
