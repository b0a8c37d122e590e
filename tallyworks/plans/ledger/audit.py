"""Data quality checks that count ledger rows that would distort or be excluded from delinquency metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, literal, aliased_columns
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.quantiles import count_by_values
from tallyworks.operators.reshape import melt, union_by_name

# Checks that need only the loan ID, the transaction date and columns joined from the loans table.
KEY_CHECKS = {
    "all": "true",
    "null_loan": "loan_id IS NULL",
    "unknown_loan": "loan_id IS NOT NULL AND known IS NULL",
    "null_date": "trans_date IS NULL",
    "before_loan": "trans_date < loan_date",
}

VALUE_CHECKS = {
    "no_amount": "amt_paid IS NULL AND amt_charged IS NULL",
    "negative_amount": "amt_paid < 0 OR amt_charged < 0",
    "fraction_of_cent": "amt_paid <> round(amt_paid, 2) OR amt_charged <> round(amt_charged, 2)",
    "posted_late": "date(posted_at) > trans_date",
}

_AMOUNT_COLUMNS = ("amt_paid", "amt_charged")


def audit_ledgers(ledgers: Mapping[str, DataFrame], loans: DataFrame) -> DataFrame:
    """Count the rows matching each data quality check in each named ledger."""
    counts_by_ledger = {
        name: _count_checks(ledger, loans).fillna(0) for name, ledger in ledgers.items()
    }
    return union_by_name(
        melt(
            counts,
            [f"{literal(name)} AS ledger"],
            counts.columns,
            "check_name",
            "row_count",
            "BIGINT",
        )
        for name, counts in counts_by_ledger.items()
    )


def _count_checks(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Count duplicates and rows matching each of the `KEY_CHECKS` and `VALUE_CHECKS` in a single scan.

    Value columns are pruned from the deduplicated rows before the join. A shuffle hash join with loans as the build
    side streams the ledger rows without sorting or buffering them, regardless of skew.
    """
    flagged_rows = _count_row_occurrences(ledger).select(
        "loan_id", "trans_date", "copies", *aliased_columns(**VALUE_CHECKS)
    )
    loan_lookup = loans.selectExpr("loan_id", "loan_date", "true AS known").hint(
        "shuffle_hash"
    )
    predicates = KEY_CHECKS | {name: name for name in VALUE_CHECKS}
    count_exprs = {
        name: f"sum(copies) FILTER (WHERE {predicate})"
        for name, predicate in predicates.items()
    }
    return lookup_join(flagged_rows, loan_lookup, "loan_id").agg(
        *aliased_columns(**count_exprs, repeated="sum(copies - 1)")
    )


def _count_row_occurrences(ledger: DataFrame) -> DataFrame:
    """Count occurrences of each distinct row with `count_by_values`.

    Each task holds every distinct row it reads, so the grouping key is kept narrow. Strings are replaced by hashes.
    Spark uses three times the space for decimals with precision above 18, even when null, so amounts are grouped at
    precision 18, with full precision retained only for rows where the cast would be lossy.
    """
    hash_exprs = {
        name: f"unhex(sha2({name}, 256))"
        for name, dtype in ledger.dtypes
        if dtype == "string"
    }
    downcast_exprs = {
        name: f"try_cast({name} AS DECIMAL(18, 4))" for name in _AMOUNT_COLUMNS
    }
    is_lossless = " AND ".join(
        f"{name} <=> {expr}" for name, expr in downcast_exprs.items()
    )
    narrow_rows = with_columns(
        ledger,
        in_full=f"IF({is_lossless}, NULL, struct({', '.join(_AMOUNT_COLUMNS)}))",
        **downcast_exprs,
        **hash_exprs,
    )
    restored_amounts = {
        name: f"coalesce(in_full.{name}, {name})" for name in _AMOUNT_COLUMNS
    }
    return with_columns(
        count_by_values(narrow_rows, *narrow_rows.columns), **restored_amounts
    ).drop("in_full")
