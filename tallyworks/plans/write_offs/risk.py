"""Features and labels for the write-off risk model, which trains on loans old enough to have a known outcome."""

from datetime import date

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, flag, literal
from tallyworks.operators.scoring import FeatureSpec, NumericFeature
from tallyworks.plans.write_offs.attribution import attribute_write_offs

TEST_FROM = date(2018, 7, 1)
TEST_THROUGH = date(2019, 8, 14)

# Use only features known at origination. Out-of-range values are placeholders, such as a score of 999 or a
# founding year entered as an age, and are treated as missing.
LOAN_FEATURES = FeatureSpec(
    measures=(
        NumericFeature("credit_score", low=300, high=900, typical=650, unit=70),
        NumericFeature("credit_score2", low=300, high=900, typical=650, unit=140),
        NumericFeature("log1p(years_in_business)", low=0, high=6, typical=2, unit=2),
        NumericFeature("ln(annual_revenue)", low=5, high=25, typical=13, unit=3),
        NumericFeature("ln(loan_amt)", low=5, high=20, typical=11, unit=3),
        NumericFeature("loan_term", low=0, high=120, typical=12, unit=12),
    ),
    categories=("lower(trim(payment_schedule))", "app_type", "rep_type", "industry1"),
)


def label_and_split_loans(
    loans: DataFrame,
    adjustments: DataFrame,
    test_start_date: date = TEST_FROM,
    test_end_date: date = TEST_THROUGH,
) -> DataFrame:
    """Add a write-off `label` and a date-based `split`: train before the test period, test within it, else score."""
    written_off = attribute_write_offs(loans, adjustments).selectExpr(
        "loan_id", "true AS written_off"
    )
    split_expr = f"""CASE
        WHEN loan_date < {literal(test_start_date)} THEN 'train'
        WHEN loan_date <= {literal(test_end_date)} THEN 'test'
        ELSE 'score'
    END"""
    return with_columns(
        loans.join(written_off, "loan_id", "left"),
        split=split_expr,
        label=flag("written_off"),
    )
