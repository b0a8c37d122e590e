"""Entry points for the write-off reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.scoring import Scorecard, train_and_score
from tallyworks.plans.write_offs.attribution import (
    attribute_write_offs,
    compute_vintage_curves,
)
from tallyworks.plans.write_offs.report import (
    REPORT_TABLES,
    get_contracted_loans,
    compute_rates_by_segment,
    build_write_off_report,
)
from tallyworks.plans.write_offs.risk import LOAN_FEATURES, label_and_split_loans
from tallyworks.sources.folders import resolve_output_folder
from tallyworks.sources.tables import publish, read_table, read_tables

_CONTRACT_TABLES = ("loans", "adjustments", "accounts", "industries")


def write_off_report(
    spark: SparkSession, folder: str, view: str = "write_off_report"
) -> DataFrame:
    """Publish a view of all contracted loans with their write-offs, industries and sortable bands."""
    return publish(
        build_write_off_report(*read_tables(spark, folder, *REPORT_TABLES)), view
    )


def write_off_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each business's total write-off to its latest loan."""
    return attribute_write_offs(*read_tables(spark, folder, "loans", "adjustments"))


def write_off_rates_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute write-off rates by credit band, amount band, term band, industry and origination month."""
    contracted_loans = get_contracted_loans(
        *read_tables(spark, folder, *_CONTRACT_TABLES)
    )
    return compute_rates_by_segment(
        contracted_loans, read_table(spark, folder, "credit_reports")
    )


def write_off_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative write-offs by origination month and months on book."""
    return compute_vintage_curves(*read_tables(spark, folder, "loans", "adjustments"))


def write_off_risk_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict the write-off probability of every loan.

    Uses the saved `model` if given; otherwise trains one and saves it to `<output>/write_off_model`.
    """
    loans = label_and_split_loans(*read_tables(spark, folder, "loans", "adjustments"))
    passthrough_columns = ["loan_id", "split", "label"]
    if model:
        return (
            Scorecard.load(spark, model, LOAN_FEATURES)
            .score(loans)
            .select(*passthrough_columns, "probability")
        )
    return train_and_score(
        loans,
        LOAN_FEATURES,
        passthrough_columns,
        f"{resolve_output_folder(spark, output)}/write_off_model",
    ).scores
