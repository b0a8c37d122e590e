"""Compare sketch estimates with exact results on inputs that exceed the sketch capacity."""

import numpy as np
import pytest

from tallyworks.plans.ledger import payments
from tallyworks.sources.tables import read_table
from tests.support import collect_by_key, table


@pytest.fixture(autouse=True)
def merge_in_several_parts(monkeypatch):
    monkeypatch.setattr(payments, "SKETCHES_PER_MERGE", 2)


@pytest.fixture(scope="module")
def bank(spark, awkward_folder):
    synthetic_df = spark.range(200_000, numPartitions=5).selectExpr(
        "id div 2 AS loan_id",
        "date_add(DATE '2019-12-15', int(id % 31)) AS trans_date",
        "CAST(exp(pmod(hash(id), 100000) / 10000) AS DECIMAL(19, 4)) AS amt_paid",
    )
    return read_table(spark, awkward_folder, "bank_transactions").unionByName(
        synthetic_df, allowMissingColumns=True
    )


@pytest.fixture(scope="module")
def paid(bank):
    valid_df = bank.where("amt_paid > 0 AND trans_date IS NOT NULL")
    return (
        valid_df.selectExpr(
            "loan_id", "double(amt_paid) amount", "left(trans_date, 7) month"
        )
        .toArrow()
        .to_pandas()
    )


def test_quartiles_are_input_values_within_rank_error(bank, paid):
    quartiles = {
        str(month)[:7]: row
        for month, row in collect_by_key(
            payments.compute_monthly_quartiles(bank), "month"
        ).items()
    }
    assert quartiles.keys() == set(paid.month)
    for month, amounts in paid.groupby("month").amount:
        row, sorted_amounts = quartiles[month], np.sort(amounts)
        assert (row.n, float(row.minimum), float(row.maximum)) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = np.flatnonzero(sorted_amounts == float(estimate)) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.001 * row.n + 1


def test_distinct_loan_estimate_is_within_tolerance_and_ignores_duplicates(bank, paid):
    estimates = collect_by_key(payments.paying_loans(bank.coalesce(1)), "period")
    non_null_pdf = paid.dropna()
    assert estimates.keys() == {"all", *non_null_pdf.month, *non_null_pdf.month.str[:4]}
    for period, row in estimates.items():
        loan_ids = non_null_pdf.loan_id[
            non_null_pdf.month.str.startswith(period.removeprefix("all"))
        ]
        assert (row.payments, row.paying_loans) == (
            len(loan_ids),
            pytest.approx(loan_ids.nunique(), rel=0.03),
        )
    with_duplicates = collect_by_key(
        payments.paying_loans(bank.unionAll(bank).repartition(7)), "period"
    )
    assert all(
        with_duplicates[period].paying_loans == row.paying_loans
        for period, row in estimates.items()
    )


def test_quartiles_preserve_precision_of_extreme_amounts(spark):
    amounts = ["0.0001", "1234567890123.4567", "999999999999999.9999"]
    rows = [
        {"trans_date": f"2020-0{month}-01", "amt_paid": amount}
        for month, amount in enumerate(amounts, 1)
    ]
    quartiles = sorted(
        payments.compute_monthly_quartiles(
            table(spark, "bank_transactions", *rows)
        ).collect()
    )
    assert [set(map(str, row[2:])) for row in quartiles] == [
        {amount} for amount in amounts
    ]
