"""Import per-cohort CSV exports, each containing only the items administered to that cohort."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.functions.expressions import with_columns, is_in, aliased_columns
from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.instrument.design import (
    HIGHEST_ANSWER,
    INSTRUMENT,
    LOWEST_ANSWER,
    STATUS_GROUPS,
    Cohort,
    Instrument,
    get_all_items,
    cohort_case_expr,
)
from tallyworks.sources.delimited import read_delimited
from tallyworks.sources.schemas import ID, INTEGER, schema_of
from tallyworks.sources.tables import store


def build_export_schema(cohort: Cohort) -> StructType:
    """Build the schema of a cohort's CSV export, with columns in file order."""
    return schema_of(
        respondent_id=ID, status_group=INTEGER, **dict.fromkeys(cohort.items, INTEGER)
    )


def import_cohorts(
    spark: SparkSession,
    export_paths: Mapping[int, str],
    output: str,
    instrument: Instrument = INSTRUMENT,
) -> DataFrame:
    """Union the cohort exports, write the responses table to data folder `output`, and return data quality metrics.

    No rows are dropped. For each respondent, the result includes the answer count, whether the response is `complete`,
    and whether they are `grouped` as treated or untreated.
    """
    items = get_all_items(instrument)
    responses = union_by_name(
        with_columns(
            read_delimited(spark, path, build_export_schema(instrument[cohort_id])),
            cohort=str(cohort_id),
        )
        for cohort_id, path in export_paths.items()
    ).to(
        schema_of(
            respondent_id=ID,
            cohort=INTEGER,
            status_group=INTEGER,
            **dict.fromkeys(items, INTEGER),
        )
    )
    quality_columns = aliased_columns(
        answered="size(answers)",
        out_of_range=f"size(filter(answers, answer -> answer < {LOWEST_ANSWER} OR answer > {HIGHEST_ANSWER}))",
        answer_sum="aggregate(answers, 0L, (total, answer) -> total + answer)",
        complete=f"answered = {cohort_case_expr({cohort_id: str(len(cohort.items)) for cohort_id, cohort in instrument.items()})}",
        grouped=f"{is_in('status_group', STATUS_GROUPS)} IS TRUE",
    )
    stored_responses = store(responses, f"{output}/survey_responses.parquet")
    answers_df = with_columns(
        stored_responses, answers=f"array_compact(array({', '.join(items)}))"
    )
    return answers_df.select(
        "respondent_id", "cohort", "status_group", *quality_columns
    )
