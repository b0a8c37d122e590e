"""Sales representative scorecards and leaderboards over a trailing window.

Representatives are grouped by name, so those who share a name are merged. An application counts once per resulting
loan, or once if it has no loans.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import (
    array_of,
    days_before,
    with_columns,
    flag,
    is_in,
    literal,
    summarize,
)
from tallyworks.functions.numbers import cast_money, ratio
from tallyworks.functions.relations import Rows
from tallyworks.operators.ranking import get_top_n_per_group
from tallyworks.operators.reshape import melt

# Values as spelled in the source sales system: the rep type for agency staff, post-approval statuses and
# post-underwriting stages.
OUTSOURCED = "Outsouced"
APPROVED_STATUSES = (
    "Sold",
    "Accept",
    "Offered",
    "Did not sell",
    "Customer Reject",
    "Close Reject",
)
UNDERWRITTEN_STAGES = ("Underwritten", "Deal Made", "Loan", "Offered")

WINDOW_DAYS = 90
LEADERBOARD_METRICS = ("funded_per_app", "avg_loan", "approval_rate", "app_count")

_TOTAL_COLUMNS = ("app_count", "approvals", "funded_amt", "funded_loans")


def get_sold_applications(
    applications: Rows, representatives: Rows, rep_type: str = OUTSOURCED
) -> Rows:
    """Return the applications sold by representatives of `rep_type`, with `rep_name` and outcome flags."""
    outcomes = applications.selectExpr(
        "app_id",
        "rep_id",
        "outsourced_group",
        "application_date",
        f"{flag(is_in('status', APPROVED_STATUSES))} AS approval_count",
        f"{flag(is_in('process_stage', UNDERWRITTEN_STAGES))} AS underwritten",
    )
    matching_reps = representatives.where(f"rep_type = {literal(rep_type)}").selectExpr(
        "rep_id", "rep_name"
    )
    return outcomes.join(matching_reps, "rep_id").drop("rep_id")


def aggregate_funding_by_application(loans: Rows) -> Rows:
    """Return each application's loan count, count of loans with a non-null amount and total funded amount."""
    aggregations = {
        "loan_count": "count(*)",
        "funded_loans": "count(loan_amt)",
        "funded_amt": "sum(loan_amt)",
    }
    return summarize(loans, ["app_id"], **aggregations)


def build_current_scorecard(
    sold_applications: Rows, loans: Rows, today: date | None
) -> Rows:
    """Compute each representative's metrics for applications dated on or after `today` minus `WINDOW_DAYS`."""
    recent_apps = sold_applications.where(
        f"application_date >= {days_before(today, WINDOW_DAYS)}"
    )
    return _compute_scorecard(_entries(recent_apps, loans), ["rep_name"])


def compute_historical_scorecards(
    sold_applications: DataFrame, loans: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute scorecards over the `WINDOW_DAYS` before each date, aggregating by day before exploding into windows."""
    start_date = literal(min(dates) - timedelta(WINDOW_DAYS))
    apps_in_range = sold_applications.where(
        f"application_date >= {start_date} AND application_date < {literal(max(dates))}"
    )
    daily_totals = _aggregate_totals(
        with_columns(_entries(apps_in_range, loans), day="date(application_date)"),
        ["rep_name", "day"],
    )
    window_end_dates = f"filter({array_of(dates)}, date -> datediff(date, day) BETWEEN 1 AND {WINDOW_DAYS})"
    return _compute_scorecard(
        with_columns(daily_totals, date=f"explode({window_end_dates})"),
        ["date", "rep_name"],
    )


def build_leaderboards(
    scorecards: Rows, by: Sequence[str] = (), places: int = 10
) -> Rows:
    """Return the top representatives for each of `LEADERBOARD_METRICS`, ranked on the displayed scorecard values."""
    metrics = melt(
        scorecards, [*by, "rep_name"], LEADERBOARD_METRICS, "board", "metric", "DOUBLE"
    )
    ranked = get_top_n_per_group(metrics, [*by, "board"], "metric", "rep_name", places)
    return ranked.selectExpr(*by, "board", "place", "rep_name", "metric")


def _entries(sold_applications: Rows, loans: Rows) -> Rows:
    apps_with_funding = sold_applications.join(
        aggregate_funding_by_application(loans), "app_id", "left"
    )
    return with_columns(
        apps_with_funding,
        app_count="coalesce(loan_count, 1)",
        approvals="approval_count * app_count",
    )


def _aggregate_totals(df: Rows, by: Sequence[str]) -> Rows:
    return summarize(df, by, **{name: f"sum({name})" for name in _TOTAL_COLUMNS})


def _compute_scorecard(df: Rows, by: Sequence[str]) -> Rows:
    percent_rounded_half_up = "(200 * approvals + app_count) div (2 * app_count)"
    return _aggregate_totals(df, by).selectExpr(
        *by,
        "app_count",
        "approvals",
        f"CAST(({percent_rounded_half_up}) * 0.01 AS DECIMAL(3, 2)) AS approval_rate",
        f"{cast_money('funded_amt')} AS funded_amt",
        f"{ratio('funded_amt', 'funded_loans')} AS avg_loan",
        "funded_amt div app_count AS funded_per_app",
    )
