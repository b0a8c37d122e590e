"""Streaming sink tables under an output folder. They can be read while their stream is running."""

from pyspark.sql import SparkSession

from tallyworks.sources.batches import KeyedTable
from tallyworks.sources.schemas import (
    COUNT,
    DATE,
    ID,
    INTEGER,
    LEDGER_TOTAL,
    MONEY,
    REAL,
    TEXT,
    schema_of,
)
from tallyworks.streaming.ledger import LandingTables


def bank_landing(spark: SparkSession, output: str) -> LandingTables:
    """Return the tables of accepted and quarantined bank transactions."""
    return LandingTables(spark, f"{output}/bank_landing")


def paid_to_date(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of paid-to-date totals per loan."""
    schema = schema_of(
        loan_id=ID,
        row_count=COUNT,
        paid_to_date=LEDGER_TOTAL,
        first_bank_date=DATE,
        last_bank_date=DATE,
    )
    return KeyedTable(spark, f"{output}/live_paid_to_date", schema, ["loan_id"])


def offer_summary(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each application's best offer and latest product."""
    schema = schema_of(
        app_id=ID, offer_count=COUNT, offer_amt=MONEY, standardized_product_tier=TEXT
    )
    return KeyedTable(spark, f"{output}/live_offer_summary", schema, ["app_id"])


def industry_daily_counts(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of application and approval counts per day and industry."""
    schema = schema_of(day=DATE, industry2=TEXT, app_count=COUNT, approved=COUNT)
    return KeyedTable(
        spark, f"{output}/live_industry_daily_counts", schema, ["day", "industry2"]
    )


def scale_reliability(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of respondent counts and alphas per cohort and scale."""
    schema = schema_of(
        cohort=INTEGER,
        scale=TEXT,
        respondents=COUNT,
        complete=COUNT,
        raw_alpha=REAL,
        std_alpha=REAL,
    )
    return KeyedTable(
        spark, f"{output}/live_scale_reliability", schema, ["cohort", "scale"]
    )
