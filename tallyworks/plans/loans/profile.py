"""Risk, term and amount bands for loans and borrowers."""

from tallyworks.functions import bands
from tallyworks.functions.expressions import with_columns
from tallyworks.functions.numbers import ceil_divide, finite_or_null, truncated_mean
from tallyworks.functions.relations import Rows

BUSINESS_DAYS_PER_MONTH = 21

RISK_BANDS = {
    "revenue_band": bands.REVENUE.label("annual_revenue"),
    "revenue_band_coarse": bands.REVENUE_COARSE.label("annual_revenue"),
    "years_in_business_band": bands.YEARS_IN_BUSINESS.label("years_in_business"),
    "credit_score_band": bands.CREDIT_SCORE.label("credit_score"),
    "credit_score2_band": bands.CREDIT_SCORE.label("credit_score2"),
}

BLENDED_SCORE = truncated_mean("credit_score", "credit_score2")


def with_effective_terms(loans: Rows) -> Rows:
    """Add the payoff term in whole months and the term and amount bands, dropping loans with a null opening balance.

    Falls back to the stated term when the daily payment is zero or the opening balance is negative.
    """
    stated_term = f"ceil({finite_or_null('loan_term')})"
    implied_term = ceil_divide(
        "beginning_amt_owed", f"{BUSINESS_DAYS_PER_MONTH} * nullif(daily_payment, 0)"
    )
    return with_columns(
        loans.where("beginning_amt_owed IS NOT NULL"),
        term_months=f"IF(daily_payment = 0 OR beginning_amt_owed < 0, {stated_term}, {implied_term})",
        term_band=bands.TERM_MONTHS.label("term_months"),
        term_rank=bands.TERM_MONTHS.rank("term_months"),
        # Legacy reports had no band for exactly 19 months.
        term_band_as_written="IF(term_months = 19, NULL, term_band)",
        loan_amt_band=bands.LOAN_AMOUNT.label("loan_amt"),
        loan_amt_rank=bands.LOAN_AMOUNT.rank("loan_amt", descending=True),
    )


def with_credit_bands(credit_reports: Rows) -> Rows:
    """Add the truncated mean of the two bureau scores, its band and rank, and its legacy report band."""
    return with_columns(
        credit_reports,
        avg_credit_score=BLENDED_SCORE,
        credit_band=bands.CREDIT_SCORE.label("avg_credit_score"),
        credit_rank=bands.CREDIT_SCORE.rank("avg_credit_score"),
        credit_band_as_written=bands.CREDIT_SCORE_SHIFTED.label("avg_credit_score"),
    )
