"""Test the ledger audit's counts on edge cases and the plan properties that limit task memory usage."""

import re

import pytest

from tallyworks.plans.ledger.audit import audit_ledgers
from tallyworks.plans.ledger.queries import ledger_quality_audit
from tests.support import records, table


def get_audit_findings(
    spark, transactions: list[tuple], loans: list[tuple]
) -> dict[str, int]:
    """Return the row count for each audit check that matches at least one bank transaction."""
    bank_df = table(
        spark,
        "bank_transactions",
        *records("loan_id trans_date amt_paid amt_charged", *transactions),
    )
    counts = audit_ledgers(
        {"bank": bank_df}, table(spark, "loans", *records("loan_id loan_date", *loans))
    ).collect()
    assert len(counts) == 10 and all(row.row_count is not None for row in counts)
    return {row.check_name: row.row_count for row in counts if row.row_count}


@pytest.fixture
def plan(spark, awkward_folder, configure, capsys) -> str:
    """Return the audit's physical plan, simulating a loans table too large to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    ledger_quality_audit(spark, awkward_folder).explain()
    return capsys.readouterr().out


def test_deduplicated_rows_are_not_reaggregated_or_sorted(plan):
    grouping_keys = re.findall(r"Aggregate\(keys=\[([^\]]+)\]", plan)
    assert grouping_keys and all("posted_at" in keys for keys in grouping_keys)
    assert (
        len(re.findall("ShuffledHashJoin.*BuildRight", plan)) == 2
        and "Sort" not in plan
    )


def test_amounts_are_grouped_as_18_digit_decimals(plan):
    assert (
        len(re.findall(r"try_cast\(amt_\w+#\d+ as decimal\(18,4\)\) AS amt_", plan))
        == 4
    )


def test_19_digit_amounts_remain_distinct_and_are_audited(spark):
    max_19 = "999999999999999.9999"
    min_19 = "100000000000000"
    max_18 = "99999999999999.9999"
    amounts = [
        (max_19, None),
        (max_19, None),
        (min_19, None),
        (None, min_19),
        (min_19, 1),
        (min_19, -1),
        (f"-{min_19}", None),
    ]
    transactions = [
        (1, "2020-03-15", *pair)
        for pair in [*amounts, (max_18, None), (None, None), (None, None)]
    ]
    findings = get_audit_findings(spark, transactions, [(1, "2020-03-15")])
    assert findings == {
        "all": 10,
        "no_amount": 2,
        "negative_amount": 2,
        "fraction_of_cent": 3,
        "repeated": 2,
    }


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_null_keys_unmatched_keys_and_loan_date_boundaries(spark, configure, adaptive):
    configure(
        {
            "spark.sql.adaptive.enabled": adaptive,
            "spark.tallyworks.join.stripeRows": "2",
        }
    )
    days = (
        "2020-02-29",
        "2020-03-14",
        "2020-03-14",
        "2020-03-15",
        "2020-03-31",
        "2020-04-01",
        None,
    )
    transactions = [(loan_id, day, 5) for loan_id in (1, 2, 3, None) for day in days]
    findings = get_audit_findings(
        spark, transactions, [(1, "2020-03-15"), (2, None), (None, "2021-01-01")]
    )
    assert findings == {
        "all": 28,
        "null_loan": 7,
        "unknown_loan": 7,
        "null_date": 4,
        "before_loan": 3,
        "repeated": 4,
    }


def test_duplicate_loan_id_double_counts_transactions(spark):
    findings = get_audit_findings(
        spark, [(1, "2020-03-14", 5)] * 2, [(1, "2020-03-15"), (1, "2020-03-01")]
    )
    assert findings == {"all": 4, "before_loan": 2, "repeated": 2}


def test_empty_tables(spark):
    assert get_audit_findings(spark, [], [(1, "2020-03-15")]) == {}
    assert get_audit_findings(spark, [(1, "2020-03-14")], []) == {
        "all": 1,
        "unknown_loan": 1,
        "no_amount": 1,
    }
