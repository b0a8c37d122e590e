"""Industry rankings by application count. Counts use the account's own industry and include test accounts."""

from datetime import date

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import (
    days_before,
    with_columns,
    literal,
    aliased_columns,
    summarize,
)
from tallyworks.functions.relations import Rows
from tallyworks.operators.ranking import get_top_n_per_group
from tallyworks.plans.applications.rules import IS_APPROVED, IS_REPORTED

PERIODS = ("overall", "last_day")


def summarize_top_industries(
    applications: Rows,
    accounts: Rows,
    industries: Rows,
    today: date | None,
    places: int = 10,
) -> Rows:
    """Return one row with the top major groups `overall` and yesterday (`last_day`), plus the `latest_day` in the data.

    All three are computed in one pass, pre-aggregating before each join so that join keys are unique. Each array
    holds (industry2, app_count) entries sorted by count descending, then by industry code with nulls last.
    """
    yesterday = days_before(today, 1)
    period_filters = dict(
        zip(PERIODS, (IS_REPORTED, f"date(application_date) = {yesterday}"))
    )
    counts = {
        period: f"count_if({predicate})" for period, predicate in period_filters.items()
    }
    totals = {period: f"sum({period})" for period in PERIODS} | {
        "latest": "max(latest)"
    }
    filtered = applications.where(f"{IS_REPORTED} OR application_date >= {yesterday}")
    by_account = summarize(
        filtered, ["account_id"], **counts, latest="max(application_date)"
    )
    by_code = summarize(
        by_account.join(_select_account_industry(accounts), "account_id", "left"),
        ["industry4"],
        **totals,
    )
    major_groups = industries.selectExpr("industry4", "industry2", "true AS listed")
    # A single partition is enough: there is now one row per industry code, regardless of application volume.
    by_group = summarize(
        by_code.join(major_groups, "industry4", "left").coalesce(1),
        ["listed", "industry2"],
        **totals,
    )

    def top_industries_expr(period: str) -> str:
        entry = f"struct(-{period} AS place, industry2 IS NULL AS unnamed, industry2, {period} AS app_count)"
        return f"slice(sort_array(collect_list(IF(listed AND {period} > 0, {entry}, NULL))), 1, {places})"

    return summarize(
        by_group,
        [],
        **{period: top_industries_expr(period) for period in PERIODS},
        latest_day="date(max(latest))",
    )


def get_top_industries(
    applications: DataFrame,
    accounts: DataFrame,
    industries: DataFrame,
    today: date,
    places: int = 10,
) -> DataFrame:
    """Explode the two rankings from `summarize_top_industries` into one row per period and rank."""
    stack_args = ", ".join(f"{literal(period)}, {period}" for period in PERIODS)
    return (
        summarize_top_industries(applications, accounts, industries, today, places)
        .selectExpr(f"stack({len(PERIODS)}, {stack_args}) AS (period, entries)")
        .selectExpr("period", "posexplode(entries) AS (ahead, entry)")
        .selectExpr(
            "period", "ahead + 1 AS place", "entry.industry2", "entry.app_count"
        )
    )


def compute_daily_counts(
    applications: DataFrame, accounts: DataFrame, industries: DataFrame
) -> DataFrame:
    """Count applications and approvals per day and major group, pre-aggregating by account and day to limit join skew."""
    daily_account_counts = (
        applications.where(IS_REPORTED)
        .groupBy("account_id", *aliased_columns(day="date(application_date)"))
        .agg(
            *aliased_columns(app_count="count(*)", approved=f"count_if({IS_APPROVED})")
        )
    )
    account_industries = _select_account_industry(accounts).join(
        industries.select("industry4", "industry2"), "industry4"
    )
    totals = aliased_columns(app_count="sum(app_count)", approved="sum(approved)")
    return (
        daily_account_counts.join(account_industries, "account_id")
        .groupBy("day", "industry2")
        .agg(*totals)
    )


def compute_daily_ranks(daily_counts: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top groups from `compute_daily_counts`, with their previous day's rank, if any."""
    industry_window = "OVER (PARTITION BY industry2 ORDER BY day)"
    ranked = with_columns(
        get_top_n_per_group(daily_counts, ["day"], "app_count", "industry2", places),
        previous_place=f"IF(lag(day) {industry_window} = date_sub(day, 1), lag(place) {industry_window}, NULL)",
    )
    return ranked.selectExpr("day", "place", "industry2", "app_count", "previous_place")


def _select_account_industry(accounts: Rows) -> Rows:
    return accounts.selectExpr("account_id", "industry_id AS industry4")
