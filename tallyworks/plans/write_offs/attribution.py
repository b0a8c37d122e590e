"""Attribute write-offs, which are booked at the business level, to each business's latest loan."""

from pyspark.sql import DataFrame

from tallyworks.functions.business_days import calendar_months_between
from tallyworks.functions.expressions import with_columns, aliased_columns, summarize
from tallyworks.functions.numbers import cast_money, ratio
from tallyworks.functions.relations import Rows
from tallyworks.operators.joins import lookup_join
from tallyworks.plans.policy import STANDARD_POLICY, Policy

_WRITE_OFF_TOTAL_AGG = {"write_off_amt": cast_money("sum(amount)")}


def attribute_write_offs(
    loans: DataFrame, adjustments: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the latest loan and total write-off for each business with a non-zero net write-off.

    Loans tied on the latest date each carry the full total, so summing it double-counts where `tied_loans` > 1.
    """
    totals = summarize(
        _get_write_offs(adjustments, policy), ["business_id"], **_WRITE_OFF_TOTAL_AGG
    )
    attributed = _join_latest_loan_dates(
        loans, _get_latest_loan_dates(loans).join(totals, "business_id"), "inner"
    )
    return attributed.selectExpr(
        "loan_id", "business_id", "loan_date", "write_off_amt", "tied_loans"
    )


def with_write_offs(
    df: Rows, loans: Rows, adjustments: Rows, policy: Policy = STANDARD_POLICY
) -> Rows:
    """Add `write_off_amt` to the loans in `df` made on their business's latest loan date. Other loans get null."""
    write_offs = _get_write_offs(adjustments, policy).selectExpr(
        "business_id", "NULL", "amount"
    )
    combined = (
        loans.selectExpr("business_id", "loan_date", "NULL AS amount")
        .union(write_offs)
        .where("business_id IS NOT NULL")
    )
    business_totals = summarize(
        combined, ["business_id"], loan_date="max(loan_date)", **_WRITE_OFF_TOTAL_AGG
    )
    return _join_latest_loan_dates(df, business_totals, "left")


def get_write_off_dates(
    loans: DataFrame, adjustments: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each attributed loan whose business has a dated write-off, with the earliest as `written_off_from`."""
    write_offs = adjustments.where(
        f"trans_code = {policy.write_off_code} AND trans_date IS NOT NULL"
    )
    first_dates = summarize(
        write_offs, ["business_id"], written_off_from="min(trans_date)"
    )
    attributed = attribute_write_offs(loans, adjustments, policy)
    return lookup_join(attributed, first_dates, "business_id", "inner").select(
        "loan_id", "written_off_from"
    )


def compute_vintage_curves(
    loans: DataFrame, adjustments: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Aggregate write-offs by vintage (the month of the business's latest loan) and months on book.

    The loss rate is the cumulative write-off divided by the total amount lent in the vintage month.
    """
    vintage_expr = "trunc(loan_date, 'month')"
    monthly_write_offs = (
        with_columns(
            _get_write_offs(adjustments, policy).where("trans_date IS NOT NULL"),
            month="trunc(trans_date, 'month')",
        )
        .groupBy("business_id", "month")
        .agg(*aliased_columns(amount="sum(amount)"))
    )
    aged_write_offs = with_columns(
        monthly_write_offs.join(
            loans.groupBy("business_id").agg(
                *aliased_columns(vintage=f"max({vintage_expr})")
            ),
            "business_id",
        ),
        age_months=calendar_months_between("vintage", "month"),
    )
    losses = aged_write_offs.groupBy("vintage", "age_months").agg(
        *aliased_columns(write_off_amt=cast_money("sum(amount)"))
    )
    originations = (
        with_columns(loans, vintage=vintage_expr)
        .groupBy("vintage")
        .agg(*aliased_columns(lent=cast_money("coalesce(sum(loan_amt), 0)")))
    )
    curves = with_columns(
        losses.join(originations, "vintage"),
        cumulative_amt="sum(write_off_amt) OVER (PARTITION BY vintage ORDER BY age_months)",
    )
    loss_rate = aliased_columns(loss_rate=ratio("cumulative_amt", "lent"))
    return curves.select(
        "vintage", "age_months", "write_off_amt", "cumulative_amt", "lent", *loss_rate
    )


def _join_latest_loan_dates(df: Rows, business_totals: Rows, how: str) -> Rows:
    join_key = "struct(business_id, loan_date)"
    written_off = business_totals.where("write_off_amt <> 0 AND loan_date IS NOT NULL")
    lookup_df = with_columns(written_off, _day=join_key).drop(
        "business_id", "loan_date"
    )
    return lookup_join(with_columns(df, _day=join_key), lookup_df, "_day", how).drop(
        "_day"
    )


def _get_write_offs(adjustments: Rows, policy: Policy) -> Rows:
    """Return write-off transactions, each rounded to whole cents to match the booked amount."""
    write_offs = adjustments.where(
        f"trans_code = {policy.write_off_code} AND amt_paid IS NOT NULL"
    )
    return write_offs.selectExpr(
        "business_id", "trans_date", "round(amt_paid, 2) AS amount"
    )


def _get_latest_loan_dates(loans: DataFrame) -> DataFrame:
    """Return each business's latest `loan_date` and the number of loans on that date as `tied_loans`."""
    daily_counts = (
        loans.where("loan_date IS NOT NULL")
        .groupBy("business_id", "loan_date")
        .agg(*aliased_columns(loans="count(*)"))
    )
    return daily_counts.groupBy("business_id").agg(
        *aliased_columns(
            tied_loans="max_by(loans, loan_date)", loan_date="max(loan_date)"
        )
    )
