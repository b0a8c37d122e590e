"""The write-off report and its dashboard aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.functions.numbers import cast_money
from tallyworks.functions.relations import Rows
from tallyworks.functions.text import format_code_label
from tallyworks.operators.joins import salted_join, lookup_join
from tallyworks.operators.reshape import explode_dimensions
from tallyworks.plans.loans.owed import adjusted_owed
from tallyworks.plans.loans.profile import with_credit_bands, with_effective_terms
from tallyworks.plans.write_offs.attribution import with_write_offs

REPORT_TABLES = ("loans", "adjustments", "accounts", "industries", "credit_reports")

REPORT_COLUMNS = (
    "loan_id",
    "loan_date",
    "loan_amt",
    "adjusted_owed",
    "write_off",
    "write_off_amt",
    "industry1",
    "industry2",
    "term_months",
    "credit_band",
    "credit_rank",
    "loan_amt_band",
    "loan_amt_rank",
    "term_band",
    "term_rank",
    "month_rank",
)

LOAN_DIMENSIONS = ("loan_amt_band", "term_band", "industry1", "month_rank")


def build_write_off_report(
    loans: Rows,
    adjustments: Rows,
    accounts: Rows,
    industries: Rows,
    credit_reports: Rows,
) -> Rows:
    """Build the report with one row per contracted loan and credit report. Loans with no credit report appear once."""
    contracted_loans = get_contracted_loans(loans, adjustments, accounts, industries)
    scores = credit_reports.where("loan_id IS NOT NULL").selectExpr(
        "loan_id", "credit_score", "credit_score2"
    )
    loans_with_scores = salted_join(
        contracted_loans, scores, "loan_id", crowded="right", left_id="loan_id"
    )
    return with_credit_bands(loans_with_scores).selectExpr(*REPORT_COLUMNS)


def get_contracted_loans(
    loans: Rows, adjustments: Rows, accounts: Rows, industries: Rows
) -> Rows:
    """Return one row per loan with a business, an opening balance and a prospect record, written off or not."""
    loan_details = with_effective_terms(
        loans.where("business_id IS NOT NULL")
    ).selectExpr(
        "loan_id",
        "account_id",
        "business_id",
        "loan_date",
        "loan_amt",
        "term_months",
        "term_band",
        "term_rank",
        "loan_amt_band",
        "loan_amt_rank",
        f"{adjusted_owed(interest='coalesce(refinance_interest, 0)')} AS adjusted_owed",
    )
    prospects = accounts.where("prospect_id IS NOT NULL").selectExpr(
        "account_id", "prospect_industry_id AS industry4"
    )
    loans_with_industry = lookup_join(
        loan_details,
        prospects.join(industries, "industry4", "left"),
        "account_id",
        "inner",
    )
    return with_columns(
        with_write_offs(loans_with_industry, loans, adjustments),
        write_off="IF(write_off_amt IS NULL, NULL, 1)",
        industry1=format_code_label("industry1", "industry1_division"),
        industry2=format_code_label("industry2", "industry2_major_group"),
        month_rank="month(loan_date)",
    )


def compute_rates_by_segment(
    contracted_loans: DataFrame,
    credit_reports: DataFrame,
    dimensions: Sequence[str] = LOAN_DIMENSIONS,
) -> DataFrame:
    """Compute the share of loans written off per credit band and per value of each other dimension.

    A loan is counted once per distinct credit band in its reports, and once in every other dimension. The reports
    are first aggregated to a small set of bands per loan, which avoids having to deduplicate the loans.
    """
    reports_by_loan = with_credit_bands(credit_reports).groupBy("loan_id")
    bands = reports_by_loan.agg(
        *aliased_columns(bands="collect_set(struct(credit_band))")
    )
    loans_with_bands = contracted_loans.join(bands, "loan_id", "left").selectExpr(
        "*", "posexplode_outer(bands) AS (copy, band)"
    )
    segments = explode_dimensions(
        with_columns(loans_with_bands, credit_band="band.credit_band"),
        ["credit_band", *dimensions],
        ["copy", "write_off", "loan_amt"],
    )
    return (
        segments.where("dimension = 'credit_band' OR coalesce(copy, 0) = 0")
        .groupBy("dimension", "segment")
        .agg(
            *aliased_columns(
                loan_count="count(*)",
                written_off="count(write_off)",
                write_off_rate="count(write_off) / count(*)",
                lent=cast_money("coalesce(sum(loan_amt), 0)"),
                lent_written_off=cast_money(
                    "coalesce(sum(loan_amt) FILTER (WHERE write_off = 1), 0)"
                ),
            )
        )
    )
