"""Paid-to-date totals per loan.

The bank ledger is by far the largest table. It is scanned once with the date predicate pushed down, and partially
aggregated to one row per loan in each task before the shuffle. It is aggregated separately from the adjustments so
that its rows need only one decimal sum; both results are partitioned by loan and join without another shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import literal, aliased_columns, not_in
from tallyworks.functions.numbers import cast_ledger_money
from tallyworks.plans.policy import Policy

NET_AMOUNT = "coalesce(amt_paid, 0) - coalesce(amt_charged, 0)"


def _date_filter_expr(as_of: date | None) -> str:
    return f"trans_date <= {literal(as_of)}" if as_of else "trans_date IS NOT NULL"


def filter_eligible_adjustments(
    adjustments: DataFrame, as_of: date | None, policy: Policy
) -> DataFrame:
    """Return the adjustments that qualify as payments or charges, up to `as_of` if provided."""
    return adjustments.where(
        f"{_date_filter_expr(as_of)} AND {not_in('trans_code', policy.refinance_codes)}"
    )


def get_eligible_entries(
    bank: DataFrame, adjustments: DataFrame, as_of: date | None, policy: Policy
) -> DataFrame:
    """Union the eligible rows of both ledgers (batch or streaming), adding `net` and, for bank rows, `bank_date`."""
    common_columns = ("loan_id", "trans_date", "posted_at", f"{NET_AMOUNT} AS net")
    return (
        bank.where(_date_filter_expr(as_of))
        .selectExpr(*common_columns, "trans_date AS bank_date")
        .unionByName(
            filter_eligible_adjustments(adjustments, as_of, policy).selectExpr(
                *common_columns
            ),
            allowMissingColumns=True,
        )
        .where("loan_id IS NOT NULL")
    )


def compute_bank_totals(bank: DataFrame, as_of: date, *extra_keys: str) -> DataFrame:
    """Compute `bank_net` and `first_bank_date` up to `as_of`, grouped by loan and any `extra_keys`."""
    eligible_entries = bank.where(f"loan_id IS NOT NULL AND {_date_filter_expr(as_of)}")
    return eligible_entries.groupBy("loan_id", *extra_keys).agg(
        *aliased_columns(
            bank_net=f"sum({NET_AMOUNT})", first_bank_date="min(trans_date)"
        )
    )


def compute_adjustment_totals(
    adjustments: DataFrame, as_of: date, policy: Policy, *extra_keys: str
) -> DataFrame:
    """Compute each loan's net adjustments up to `as_of` under both the standard and converted loan rules.

    `converted` flags loans with a conversion entry on any date. `adjustment_net` and `converted_net` are null when
    they have no eligible rows.
    """

    def sum_net_excluding(codes: tuple[int, ...]) -> str:
        return f"sum({NET_AMOUNT}) FILTER (WHERE {_date_filter_expr(as_of)} AND {not_in('trans_code', codes)})"

    aggregates = aliased_columns(
        adjustment_net=sum_net_excluding(policy.refinance_codes),
        converted_net=sum_net_excluding(policy.conversion_entry_codes),
        converted=f"bool_or(trans_code <=> {policy.conversion_code})",
    )
    return (
        adjustments.where("loan_id IS NOT NULL")
        .groupBy("loan_id", *extra_keys)
        .agg(*aggregates)
    )


def paid_to_date(
    bank: DataFrame, adjustments: DataFrame, as_of: date, policy: Policy
) -> DataFrame:
    """Compute net paid per ledger and in total for each loan ID with eligible rows, even if not in the loans table."""
    eligible_adjustments = filter_eligible_adjustments(adjustments, as_of, policy)
    joined_totals = compute_bank_totals(bank, as_of).join(
        compute_adjustment_totals(eligible_adjustments, as_of, policy),
        "loan_id",
        "full",
    )
    amounts = aliased_columns(
        bank_net=cast_ledger_money("coalesce(bank_net, 0)"),
        adjustment_net=cast_ledger_money("coalesce(adjustment_net, 0)"),
        paid_to_date=cast_ledger_money(
            "coalesce(bank_net, 0) + coalesce(adjustment_net, 0)"
        ),
    )
    return joined_totals.select("loan_id", *amounts, "first_bank_date")


def closing_month_expr(date_expr: str, first_close_date: date) -> str:
    """Build a SQL expression for the first month end on or after `date_expr`, no earlier than `first_close_date`."""
    return f"IF({date_expr} < {literal(first_close_date)}, {literal(first_close_date)}, last_day({date_expr}))"
