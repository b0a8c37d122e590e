"""Reader for the questionnaire tool's wide CSV export."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.delimited import select_by_position, read_delimited
from tallyworks.sources.schemas import STUDENT_SCORES

# Column positions of the response id, credits, mood sum, perfectionism sum and remarks in the export.
ANALYSIS_COLUMN_POSITIONS = (1, 2, 12, 72, 74)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the analysis columns from an export file or directory. Fails if a header does not match the schema."""
    return select_by_position(
        read_delimited(spark, path, STUDENT_SCORES), *ANALYSIS_COLUMN_POSITIONS
    )


def preview_responses(scores: DataFrame, num_rows: int = 6) -> DataFrame:
    """Return the first `num_rows` responses by id, to spot-check an import."""
    return scores.orderBy("response_id").limit(num_rows)
