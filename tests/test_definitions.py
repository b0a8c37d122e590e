"""Check that every query with a SQL definition returns the same result as that SQL in DuckDB."""

import pytest

from tallyworks.cli import get_entry_points
from tallyworks.operators import joins
from tallyworks.plans.definitions import load_sql_definition, statements
from tests.support import assert_same_rows, run_sql

QUERIES = get_entry_points()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & statements().keys()))
def test_query_matches_sql_definition(spark, awkward_folder, name):
    expected = run_sql(load_sql_definition(name), awkward_folder)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_folder), expected)


@pytest.mark.parametrize(
    "name",
    [
        "loan_adjusted_owed",
        "refinance_chains",
        "adjustment_loan_ranks",
        "payment_outliers_by_loan",
        "missed_payment_streaks",
        "write_off_report",
        "applications_report",
        "sales_rep_report",
    ],
)
def test_result_is_unchanged_with_aqe_and_auto_broadcast_disabled(
    spark, awkward_folder, configure, name
):
    configure({"spark.sql.adaptive.enabled": "false", joins.STRIPE_SETTING: "1"})
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(
        QUERIES[name](spark, awkward_folder),
        run_sql(load_sql_definition(name), awkward_folder),
    )


@pytest.mark.parametrize(
    "name", ["late_posting_restatement", "top_industries", "rep_leaderboard_history"]
)
def test_dates_are_independent_of_session_time_zone(
    spark, awkward_folder, configure, name
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert_same_rows(
        QUERIES[name](spark, awkward_folder),
        run_sql(load_sql_definition(name), awkward_folder),
    )
