"""Synthetic edge-case data: nulls, ties, duplicates, orphaned foreign keys, NaN and malformed strings."""

import random
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from tallyworks.sources.schemas import RATING_TRIALS, SURVEY_RESPONSES, TABLES
from tests.support import add_table_file, sample_folder

FIRST_ID = 70_000_000

LOAN_IDS = range(FIRST_ID, FIRST_ID + 150)
ACCOUNT_IDS = range(FIRST_ID, FIRST_ID + 40)
APPLICATION_IDS = range(FIRST_ID, FIRST_ID + 300)
BUSINESS_IDS = range(FIRST_ID, FIRST_ID + 25)
REPRESENTATIVE_IDS = range(FIRST_ID, FIRST_ID + 20)

DATES = [
    "2010-12-31",
    "2011-01-01",
    "2019-08-31",
    "2019-09-01",
    "2020-02-29",
    "2020-07-03",
    "2020-07-31",
    "2020-08-07",
    "2020-08-08",
    "2020-08-10",
    "2020-08-12",
    "2020-08-13",
    "2020-08-14",
    "2020-08-15",
]
TIMESTAMPS = [
    "2017-12-31 23:59:59",
    "2018-01-01 00:00:00",
    "2020-05-19 23:59:59",
    "2020-05-20 00:00:00",
    "2020-07-31 23:59:59",
    "2020-08-01 00:00:00",
    "2020-08-17 00:00:00",
    "2020-08-17 23:59:59",
    "2020-08-18 00:00:00",
    "2020-09-30 12:00:00",
]
AMOUNTS = [
    "0",
    "0.0050",
    "-0.0050",
    "0.0694",
    "33.3300",
    "100",
    "100",
    "-100",
    "144",
    "500",
    "1234.5678",
]
LOAN_AMOUNTS = [
    "-1",
    "0",
    "49999.99",
    "50000",
    "100000",
    "349999.99",
    "350000",
    "849999.99",
    "850000",
]
CREDIT_SCORES = [-3, 0, 399, 400, 401, 450, 700, 701, 850, 851, 899, 900, 2**31 - 1]
YEARS_IN_BUSINESS = [
    nan,
    inf,
    -inf,
    -1.0,
    0.0,
    0.5,
    9.0,
    9.5,
    49.5,
    99.0,
    99.5,
    400.0,
    2016.0,
]
REVENUES = ["-5", "119999.99", "120000", "175000", "200000", "10000000"]
INDUSTRY_CODES = ["X001", "X002", "X003", "x001", "X001 ", ""]
PLANNED_DATE_STRINGS = [
    "2020-02-29",
    "2019-02-29",
    "2020-1-5",
    "0000-00-00",
    "0000-01-01",
    " 2020-01-05",
    "2020-01-05\n",
    "N/A",
    "",
]

# Primary key values for each table, or a row count if the table has no primary key.
ROWS_BY_TABLE = {
    "loans": LOAN_IDS,
    "bank_transactions": 1500,
    "adjustments": 400,
    "accounts": ACCOUNT_IDS,
    "applications": APPLICATION_IDS,
    "offers": 500,
    "credit_reports": 200,
    "industries": INDUSTRY_CODES[:4],
    "representatives": REPRESENTATIVE_IDS,
    "student_scores": LOAN_IDS,
    "rating_trials": ACCOUNT_IDS,
    "survey_responses": ACCOUNT_IDS,
}

# Candidate values to sample for the remaining columns.
COLUMN_VALUES = {
    "loans": {
        "business_id": BUSINESS_IDS,
        "account_id": [*ACCOUNT_IDS, -1],
        "app_id": APPLICATION_IDS[:60],
        "loan_date": DATES,
        "first_transaction": PLANNED_DATE_STRINGS,
        "last_transaction": PLANNED_DATE_STRINGS,
        "loan_amt": LOAN_AMOUNTS,
        "loan_term": [nan, inf, -0.5, -2.0, 0.0, 3.0, 18.2, 19.0, 19.1],
        "amt_owed": ["1", "1.01", "1666.50", "39900"],
        "refinance_fee": ["0", "10"],
        "carried_in_balance": ["0", "-5", "250", "250"],
        "refinance_interest": ["0", "2.50"],
        "forwarded_balance": ["0", "250"],
        "beginning_amt_owed": ["-1", "0", "2100", "39900", "39900.01"],
        "daily_payment": ["-100", "0", "1", "1.01", "33.33", "100", "100", "144"],
        "payment_schedule": ["Daily", "daily", "WEEKLY", "weekly", " weekly", ""],
        "annual_revenue": REVENUES,
        "years_in_business": YEARS_IN_BUSINESS,
        "credit_score": CREDIT_SCORES,
        "credit_score2": CREDIT_SCORES,
        "app_type": ["New", "new", ""],
        "rep_type": ["Outside", "O'Neil \\ Co"],
        **dict.fromkeys(("industry1", "industry2", "industry3", "industry4"), "AB"),
    },
    "bank_transactions": {
        "loan_id": [*LOAN_IDS, 27, 56, 99, -1],
        "trans_date": DATES,
        "amt_paid": AMOUNTS,
        "amt_charged": AMOUNTS[:6],
    },
    "adjustments": {
        "business_id": [*BUSINESS_IDS, -1],
        "loan_id": [*LOAN_IDS, -2],
        "trans_date": DATES,
        "amt_paid": AMOUNTS,
        "trans_code": [4, 15, 18, 34, 81, 81, 91, 97],
        "amt_charged": AMOUNTS[:6],
        "memo": ["", 'a "note"\nin two lines'],
    },
    "accounts": {
        "prospect_id": [1],
        "industry_id": INDUSTRY_CODES,
        "prospect_industry_id": INDUSTRY_CODES,
        "rep_id": [*REPRESENTATIVE_IDS, -1],
        "business_name": ["TEST", "tEsT", " test", "", "Café", "Bakery"],
    },
    "applications": {
        "account_id": [*ACCOUNT_IDS, -1],
        "loan_id": [*LOAN_IDS[:5], -1],
        "rep_id": [*REPRESENTATIVE_IDS, -1],
        "application_date": TIMESTAMPS,
        "years_in_business": YEARS_IN_BUSINESS,
        "annual_revenue": REVENUES,
        "app_type": ["New", "new", "Resubmitted", "O'Neil \\ ${x}"],
        "app_status": [1, 5, 24],
        "bankrupt": [0, 1, 2],
        "status": ["Sold", "sold", "Sold ", "Close Reject"],
        "process_stage": ["Loan", "loan"],
        "process_id": [1, 2],
    },
    "offers": {
        "app_id": [*APPLICATION_IDS[:200], -1],
        "offer_amt": LOAN_AMOUNTS,
        "rnk_lastoffer": [1, 1, 2],
        "product_tier": [
            "Amber Tier - 12",
            "Tier Jade",
            "Tier 6 - Jade",
            "12",
            "",
            "Frontier",
            "élan-plus",
            "a/b\tc",
        ],
    },
    "credit_reports": {
        "account_id": ACCOUNT_IDS,
        "loan_id": LOAN_IDS,
        "credit_score": CREDIT_SCORES,
        "credit_score2": CREDIT_SCORES,
    },
    "industries": {
        "industry2": ["Z", "é"],
        "industry2_major_group": ["Bakers"],
        "industry1": ["X"],
    },
    "representatives": {
        "rep_name": ["Ada", "ada", "Émile", "Zed", ""],
        "last_name": ["Outside", "outside"],
        "rep_type": ["Outsouced", "Outsouced", "Outsourced"],
    },
    "student_scores": {
        "credits": [-1, 3, 4, 9, 10, 17, 20, 21, 120],
        "pi_sum": [0, 150, 151, 999],
        "phq9_sum": range(28),
        "campus": ["", "North", "north"],
        "remarks": ["", "NA", ' a, "b" \\\n\tc 🙂 '],
    },
    "rating_trials": dict.fromkeys(RATING_TRIALS.names[1:], range(101)),
    "survey_responses": {
        "status_group": [1, 2, 9],
        **dict.fromkeys(SURVEY_RESPONSES.names[3:], range(7)),
    },
}

# Columns that are never null.
NON_NULL_COLUMN_VALUES = {"posted_at": TIMESTAMPS, "cohort": [1, 2, 3]}

NULL_FRACTION = 0.06


def write_edge_case_data(folder: Path) -> None:
    """Write each table as two files: the smallest sample dataset and the generated edge-case rows."""
    rng = random.Random(7)
    for name, choices in COLUMN_VALUES.items():
        ids, columns = ROWS_BY_TABLE[name], TABLES[name].names
        rows = (
            [{} for _ in range(ids)]
            if isinstance(ids, int)
            else [{columns[0]: key} for key in ids]
        )
        for row in rows:
            row |= {
                column: rng.choice(values)
                for column, values in choices.items()
                if rng.random() > NULL_FRACTION
            }
            row |= {
                column: rng.choice(values)
                for column, values in NON_NULL_COLUMN_VALUES.items()
                if column in columns
            }
        duplicates = (
            rows[:20] if isinstance(ids, int) or name == "student_scores" else []
        )
        add_table_file(
            folder, name, pq.read_table(f"{sample_folder('sf0.001')}/{name}.parquet")
        )
        add_table_file(folder, name, rows + duplicates)
