"""Portfolio summaries of computed or stored delinquency snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyworks.functions.business_days import calendar_months_between
from tallyworks.functions.expressions import with_columns, literal, aliased_columns
from tallyworks.functions.numbers import ratio
from tallyworks.operators.anova import (
    anova_table,
    summarize_levels,
    treatment_contrasts,
)
from tallyworks.operators.reshape import explode_dimensions, union_by_name
from tallyworks.sources.tables import create_local_table

LATE_THRESHOLD_DAYS = 30

INDUSTRY_LEVELS = ("industry1", "industry2", "industry3", "industry4")

SEGMENT_DIMENSIONS = (
    "revenue_band",
    "revenue_band_coarse",
    "years_in_business_band",
    "credit_score_band",
    "credit_score2_band",
    "app_type",
    "rep_type",
    "payment_schedule",
)

BORROWER_DIMENSIONS = (
    "industry1",
    "credit_score_band",
    "revenue_band",
    "years_in_business_band",
    "app_type",
    "rep_type",
)

_DELINQUENCY_BAND = "coalesce(delinquency_band, 'unbanded')"
_EXPOSURE_AGGREGATES = {"loan_count": "count(*)", "loan_balance": "sum(loan_balance)"}
_ARREARS_AGGREGATES = {"delinquent_amount": "sum(delinquent_amount)"}


def build_aging_report(snapshot: DataFrame) -> DataFrame:
    """Aggregate loan count, balance, arrears and share of total balance by date and delinquency band."""
    grouped = with_columns(snapshot, delinquency_band=_DELINQUENCY_BAND).groupBy(
        "date", "delinquency_band"
    )
    totals = grouped.agg(
        *aliased_columns(
            **_EXPOSURE_AGGREGATES,
            **_ARREARS_AGGREGATES,
            avg_calendar_days="avg(calendar_days)",
        )
    )
    by_date = totals.groupBy("date").agg(
        *aliased_columns(whole="sum(loan_balance)", bands="collect_list(struct(*))")
    )
    balance_share = aliased_columns(balance_share=ratio("loan_balance", "whole"))
    with_date_total = by_date.selectExpr("whole", "inline(bands)")
    return with_date_total.select(
        "date",
        "delinquency_band",
        *_EXPOSURE_AGGREGATES,
        *_ARREARS_AGGREGATES,
        *balance_share,
        "avg_calendar_days",
    )


def compute_delinquency_by_segment(
    snapshot: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Aggregate count and balance per dimension value, for all loans and those at least `LATE_THRESHOLD_DAYS` past due."""
    return _aggregate_delinquency(
        explode_dimensions(snapshot, dimensions, ["loan_balance", "calendar_days"]),
        "dimension",
        "segment",
    )


def compute_delinquency_by_vintage(month_end_arrears: DataFrame) -> DataFrame:
    """Aggregate delinquency metrics by origination month and months on book, to compare loans at the same age."""
    with_vintage = with_columns(
        month_end_arrears,
        vintage="trunc(loan_date, 'month')",
        age_months=calendar_months_between("loan_date", "as_of"),
    )
    return _aggregate_delinquency(with_vintage, "vintage", "age_months")


def compute_industry_exposure(snapshot: DataFrame) -> DataFrame:
    """Roll up loan count, business count, balance and arrears over the industry hierarchy. `depth` 0 is the grand total."""
    depth = " + ".join(f"1 - grouping({level})" for level in INDUSTRY_LEVELS)
    totals = snapshot.rollup(*INDUSTRY_LEVELS).agg(
        *aliased_columns(
            depth=f"int({depth})",
            business_count="count(DISTINCT business_id)",
            **_EXPOSURE_AGGREGATES,
            **_ARREARS_AGGREGATES,
        )
    )
    return totals.selectExpr(
        "depth",
        *INDUSTRY_LEVELS,
        "loan_count",
        "business_count",
        "loan_balance",
        *_ARREARS_AGGREGATES,
    )


def compute_roll_rates(
    month_end_snapshots: DataFrame, last_month_end: date
) -> DataFrame:
    """Compute month-over-month roll rates between bands. Loans that are no longer active roll to 'closed'."""
    loan_window = "OVER (PARTITION BY loan_id ORDER BY date)"
    transitions = month_end_snapshots.selectExpr(
        "date AS from_date",
        f"{_DELINQUENCY_BAND} AS from_band",
        f"IF(lead(date) {loan_window} = last_day(date + 1), lead({_DELINQUENCY_BAND}) {loan_window}, 'closed') AS to_band",
        "loan_balance",
    ).where(f"from_date < {literal(last_month_end)}")
    totals = transitions.groupBy("from_date", "from_band", "to_band").agg(
        *aliased_columns(**_EXPOSURE_AGGREGATES)
    )
    return with_columns(
        totals,
        roll_rate="loan_count / sum(loan_count) OVER (PARTITION BY from_date, from_band)",
    )


def compute_days_past_due_anova(
    snapshot: DataFrame, dimensions: Sequence[str] = BORROWER_DIMENSIONS
) -> DataFrame:
    """Run a one-way ANOVA of days past due for each borrower dimension, in a single pass over the snapshot."""
    all_dimensions = create_local_table(
        snapshot.sparkSession, zip(dimensions), "dimension string"
    )
    return anova_table(
        union_by_name(
            [_summarize_days_past_due_by_segment(snapshot, dimensions), all_dimensions]
        ),
        ["dimension"],
    )


def compute_days_past_due_contrasts(
    snapshot: DataFrame, dimensions: Sequence[str] = BORROWER_DIMENSIONS
) -> DataFrame:
    """Test each segment's mean days past due against the first (reference) segment of its borrower dimension."""
    return treatment_contrasts(
        _summarize_days_past_due_by_segment(snapshot, dimensions),
        ["dimension"],
        "segment",
    )


def _aggregate_delinquency(loans: DataFrame, *group_columns: str) -> DataFrame:
    is_late = f"calendar_days >= {LATE_THRESHOLD_DAYS}"
    totals = aliased_columns(
        **_EXPOSURE_AGGREGATES,
        late_loans=f"count_if({is_late})",
        late_balance=f"sum(IF({is_late}, loan_balance, 0))",
    )
    return with_columns(
        loans.groupBy(*group_columns).agg(*totals),
        late_share=ratio("late_balance", "loan_balance"),
    )


def _summarize_days_past_due_by_segment(
    snapshot: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    return summarize_levels(
        explode_dimensions(snapshot, dimensions, ["calendar_days"]),
        ["dimension"],
        "segment",
        "calendar_days",
    )
