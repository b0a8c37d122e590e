"""Test the physical plan properties that the lending reports need in order to scale."""

import re

import pytest

from tallyworks.cli import get_entry_points
from tallyworks.operators.joins import MAX_SPLIT_KEYS
from tallyworks.plans.delinquency.positions import LoanBook
from tallyworks.plans.delinquency.snapshot import build_snapshot
from tallyworks.plans.policy import AS_OF


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "loan_arrears",
        "delinquency_roll_rates",
        "write_off_report",
        "applications_report",
        "sales_rep_report",
    ],
)
def test_reports_use_no_python_udfs_and_only_equi_joins(
    spark, awkward_folder, plan_of, name
):
    plan = plan_of(get_entry_points()[name](spark, awkward_folder))
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )
    hot_key_broadcasts = re.findall(
        rf"BroadcastExchange.*\n(?:.*(?:Filter|Project).*\n)*.*limit={MAX_SPLIT_KEYS},",
        plan,
    )
    assert (
        plan.count("BroadcastHashJoin") - len(hot_key_broadcasts) <= 1
    ), "only a top-ten list may be broadcast unchecked"


def test_snapshot_scans_bank_ledger_once_and_aggregates_before_shuffle(
    spark, awkward_folder, plan_of
):
    plan = plan_of(build_snapshot(LoanBook.read(spark, awkward_folder), AS_OF))
    (scan,) = [line for line in plan.splitlines() if "bank_transactions" in line]
    assert f"LessThanOrEqual(trans_date,{AS_OF})" in scan and "posted_at" not in scan
    assert "partial_sum" in plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert plan.count("Exchange") == 5 and "Window" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("applications_report", 17), ("sales_rep_report", 12), ("write_off_report", 10)],
)
def test_reports_are_lazy_and_stay_within_shuffle_limit(
    spark, awkward_folder, plan_of, name, shuffles
):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(name, "building a report")
    report_df = get_entry_points()[name](spark, awkward_folder)
    assert tracker.getJobIdsForGroup(name) == []
    plan = plan_of(report_df)
    # Each hot key list appears on both sides of its join in the plan but is computed only once.
    assert (
        plan.count("- Exchange") - plan.count(f"limit={MAX_SPLIT_KEYS},") // 2
        <= shuffles
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_report_filter_is_pushed_down_to_scan(
    spark, awkward_folder, plan_of, configure, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    plan = plan_of(
        get_entry_points()["applications_report"](spark, awkward_folder).where(
            "app_id = 42"
        )
    )
    assert "EqualTo(app_id,42)" in plan


@pytest.mark.parametrize(
    ("name", "scans", "pushed"),
    [
        ("missed_payment_streaks", 2, f"LessThanOrEqual(trans_date,{AS_OF})"),
        ("ledger_quality_audit", 1, ""),
    ],
)
def test_bank_ledger_is_partially_aggregated_before_shuffle(
    spark, awkward_folder, plan_of, name, scans, pushed
):
    plan = plan_of(get_entry_points()[name](spark, awkward_folder))
    bank_scans = [
        line for line in plan.splitlines() if "bank_transactions.parquet" in line
    ]
    assert len(bank_scans) == scans and all(pushed in scan for scan in bank_scans)
    assert all(
        "partial_" in plan[: plan.index(scan)].rpartition("- Exchange")[2]
        for scan in bank_scans
    )
