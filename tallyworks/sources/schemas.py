"""Declared schemas of the input tables.

Only a table's primary key is assumed to be non-null and unique. Any other column may be null, and foreign keys may
have no matching row. Timestamps have no time zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INTEGER = IntegerType()
REAL = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
LEDGER_MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(38, 2)
LEDGER_TOTAL = DecimalType(38, 4)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from `df` by name and cast them to its types. Fails if a column is missing."""
    return df.selectExpr(*schema.names).to(schema)


def numbered_columns(prefix: str, count: int) -> tuple[str, ...]:
    """Return questionnaire item column names: `prefix` followed by 1 to `count`."""
    return tuple(f"{prefix}{number}" for number in range(1, count + 1))


LOANS = schema_of(
    loan_id=ID,
    business_id=ID,
    account_id=ID,
    app_id=ID,
    loan_date=DATE,
    first_transaction=TEXT,
    last_transaction=TEXT,
    loan_amt=MONEY,
    loan_term=REAL,
    amt_owed=MONEY,
    refinance_fee=MONEY,
    carried_in_balance=MONEY,
    refinance_interest=MONEY,
    forwarded_balance=MONEY,
    beginning_amt_owed=MONEY,
    daily_payment=MONEY,
    payment_schedule=TEXT,
    annual_revenue=MONEY,
    years_in_business=REAL,
    credit_score=INTEGER,
    credit_score2=INTEGER,
    app_type=TEXT,
    rep_type=TEXT,
    industry1=TEXT,
    industry2=TEXT,
    industry3=TEXT,
    industry4=TEXT,
)

BANK_TRANSACTIONS = schema_of(
    loan_id=ID,
    trans_date=DATE,
    amt_paid=LEDGER_MONEY,
    amt_charged=LEDGER_MONEY,
    posted_at=TIMESTAMP,
)

ADJUSTMENTS = schema_of(
    business_id=ID,
    loan_id=ID,
    trans_date=DATE,
    trans_code=INTEGER,
    amt_paid=LEDGER_MONEY,
    amt_charged=LEDGER_MONEY,
    posted_at=TIMESTAMP,
    memo=TEXT,
)

ACCOUNTS = schema_of(
    account_id=ID,
    prospect_id=ID,
    industry_id=TEXT,
    prospect_industry_id=TEXT,
    rep_id=ID,
    business_name=TEXT,
)

APPLICATIONS = schema_of(
    app_id=ID,
    account_id=ID,
    loan_id=ID,
    rep_id=ID,
    application_date=TIMESTAMP,
    years_in_business=REAL,
    annual_revenue=MONEY,
    app_type=TEXT,
    app_status=INTEGER,
    status=TEXT,
    process_stage=TEXT,
    outsourced_group=TEXT,
    bankrupt=INTEGER,
    process_id=ID,
)

OFFERS = schema_of(app_id=ID, offer_amt=MONEY, product_tier=TEXT, rnk_lastoffer=INTEGER)

CREDIT_REPORTS = schema_of(
    account_id=ID, loan_id=ID, credit_score=INTEGER, credit_score2=INTEGER
)

INDUSTRIES = schema_of(
    industry4=TEXT,
    industry3=TEXT,
    industry2=TEXT,
    industry2_major_group=TEXT,
    industry1=TEXT,
    industry1_division=TEXT,
)

REPRESENTATIVES = schema_of(rep_id=ID, rep_name=TEXT, last_name=TEXT, rep_type=TEXT)

STUDENT_SCORES = schema_of(
    response_id=ID,
    credits=INTEGER,
    **dict.fromkeys(numbered_columns("phq_", 9), INTEGER),
    phq9_sum=INTEGER,
    **dict.fromkeys(numbered_columns("pi_", 59), INTEGER),
    pi_sum=INTEGER,
    campus=TEXT,
    remarks=TEXT,
)

RATING_TRIALS = schema_of(
    participant=ID,
    **{
        f"{lighting}_{pints}": INTEGER
        for pints in (0, 2, 4, 6)
        for lighting in ("dim", "bright")
    },
)

SURVEY_RESPONSES = schema_of(
    respondent_id=ID,
    cohort=INTEGER,
    status_group=INTEGER,
    **dict.fromkeys(
        numbered_columns("p", 7)
        + numbered_columns("s", 14)
        + numbered_columns("n", 10),
        INTEGER,
    ),
)

TABLES = {
    "loans": LOANS,
    "bank_transactions": BANK_TRANSACTIONS,
    "adjustments": ADJUSTMENTS,
    "accounts": ACCOUNTS,
    "applications": APPLICATIONS,
    "offers": OFFERS,
    "credit_reports": CREDIT_REPORTS,
    "industries": INDUSTRIES,
    "representatives": REPRESENTATIVES,
    "student_scores": STUDENT_SCORES,
    "rating_trials": RATING_TRIALS,
    "survey_responses": SURVEY_RESPONSES,
}
