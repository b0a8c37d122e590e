"""The daily applications report and its funnel."""

from datetime import date

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, flag, aliased_columns
from tallyworks.functions.numbers import cast_money
from tallyworks.functions.relations import Rows
from tallyworks.functions.text import format_code_label
from tallyworks.operators.joins import salted_join, lookup_join
from tallyworks.plans.applications import rules
from tallyworks.plans.applications.industries import summarize_top_industries
from tallyworks.plans.loans.profile import BLENDED_SCORE

REPORT_TABLES = (
    "applications",
    "accounts",
    "representatives",
    "industries",
    "credit_reports",
    "loans",
)

REPORT_COLUMNS = (
    f"{format_code_label('industry2', 'industry2_major_group')} AS industry2",
    f"{flag('array_contains(headlines.overall.industry2, industry2)')} AS top10_industry_overall",
    f"{flag('array_contains(headlines.last_day.industry2, industry2)')} AS top10_industry_last_day",
    "0 AS top5_industry",
    "app_id",
    "years_in_business",
    "annual_revenue",
    "app_type",
    "rep_type",
    "avg_credit_score",
    "approval_count",
    "IF(funded, loan_id, NULL) AS loan_id",
    "loan_amt",
    "application_date",
    f"{flag('date(application_date) = headlines.latest_day')} AS is_today",
    "bankrupt",
    "process_id",
)


def filter_valid_accounts(accounts: Rows, representatives: Rows) -> Rows:
    """Filter out test accounts and those with a null business name, and add the sales channel as `rep_type`."""
    valid_accounts = accounts.where(rules.IS_VALID_BUSINESS).selectExpr(
        "account_id", "prospect_industry_id", "rep_id"
    )
    return valid_accounts.join(representatives, "rep_id", "left").selectExpr(
        "account_id",
        "prospect_industry_id AS industry4",
        f"{rules.SALES_CHANNEL} AS rep_type",
    )


def build_account_profiles(
    accounts: Rows, representatives: Rows, industries: Rows, credit_reports: Rows
) -> Rows:
    """Return valid accounts with their prospect industry: one row per credit report, or one row if there is none."""
    valid_accounts = filter_valid_accounts(accounts, representatives).join(
        industries, "industry4", "left"
    )
    profiles = valid_accounts.selectExpr(
        "account_id", "rep_type", "industry2", "industry2_major_group"
    )
    scores = credit_reports.where("account_id IS NOT NULL").selectExpr(
        "account_id", "credit_score", "credit_score2"
    )
    joined = salted_join(
        profiles, scores, "account_id", crowded="right", left_id="account_id"
    )
    return joined.selectExpr(*profiles.columns, f"{BLENDED_SCORE} AS avg_credit_score")


def build_application_report(
    applications: Rows,
    accounts: Rows,
    representatives: Rows,
    industries: Rows,
    credit_reports: Rows,
    loans: Rows,
    today: date | None,
) -> Rows:
    """Clean the reporting period's applications and return one row per match in `build_account_profiles`."""
    cleaned = applications.where(rules.IS_REPORTED).selectExpr(
        "app_id",
        "account_id",
        "loan_id",
        "application_date",
        "annual_revenue",
        "process_id",
        f"IF(years_in_business <= {rules.MAX_YEARS_IN_BUSINESS}, years_in_business, NULL) AS years_in_business",
        f"{rules.APP_TYPE} AS app_type",
        f"{flag(rules.IS_APPROVED)} AS approval_count",
        f"{flag(rules.IS_BANKRUPT)} AS bankrupt",
    )
    profiles = build_account_profiles(
        accounts, representatives, industries, credit_reports
    )
    # Broadcast join the single-row summary, since a subquery would only start after all other stages finish.
    industry_summary = summarize_top_industries(
        applications, accounts, industries, today
    )
    industry_summary = industry_summary.selectExpr(
        "struct(*) AS headlines", "latest_day IS NOT NULL AS dated"
    ).hint("broadcast")
    enriched = with_columns(
        _with_account_and_loan(cleaned, profiles, loans, "both"),
        dated="application_date IS NOT NULL",
    )
    return enriched.join(industry_summary, "dated", "left").selectExpr(*REPORT_COLUMNS)


def compute_daily_funnel(
    applications: DataFrame, valid_accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Aggregate applications, approvals and funding for valid accounts by day, application type and sales channel."""
    reported = applications.where(rules.IS_REPORTED).selectExpr(
        "app_id",
        "application_date",
        "account_id",
        "loan_id",
        "app_status",
        "bankrupt",
        f"{rules.APP_TYPE} AS app_type",
    )
    enriched = _with_account_and_loan(
        reported, valid_accounts.select("account_id", "rep_type"), loans
    )
    return enriched.groupBy(
        *aliased_columns(day="date(application_date)"), "app_type", "rep_type"
    ).agg(
        *aliased_columns(
            app_count="count(*)",
            approved=f"count_if({rules.IS_APPROVED})",
            bankrupt=f"count_if({rules.IS_BANKRUPT})",
            funded="count(funded)",
            funded_amt=cast_money("coalesce(sum(loan_amt), 0)"),
            approval_rate=f"count_if({rules.IS_APPROVED}) / count(*)",
        )
    )


def _with_account_and_loan(
    applications: Rows, accounts: Rows, loans: Rows, skewed_side: str = "left"
) -> Rows:
    """Inner join applications to accounts, adding the loan amount for those that are `funded`."""
    loan_amounts = loans.selectExpr("loan_id", "loan_amt", "true AS funded")
    return lookup_join(
        lookup_join(applications, loan_amounts, "loan_id"),
        accounts,
        "account_id",
        "inner",
        skewed_side,
    )
