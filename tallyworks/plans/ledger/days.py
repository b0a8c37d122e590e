"""Date dimension table for reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.business_days import (
    business_days_between,
    iso_day_of_week,
    settlement_cutoff_day,
)
from tallyworks.functions.dates import federal_holidays
from tallyworks.functions.expressions import with_columns, is_in, literal


def build_calendar_table(
    spark: SparkSession, first_day: date, last_day: date
) -> DataFrame:
    """Build one row per day with holiday and business day flags, a running business day count and reporting dates."""
    holidays = federal_holidays(first_day, last_day)
    day_offsets = spark.range((last_day - first_day).days + 1, numPartitions=1)
    return with_columns(
        day_offsets.selectExpr(f"date_add({literal(first_day)}, int(id)) AS day"),
        is_holiday=is_in("day", holidays),
        is_business_day="weekday(day) < 5 AND NOT is_holiday",
        business_day_number=business_days_between(literal(first_day), "day", holidays),
        days_into_week=iso_day_of_week("day"),
        analysis_date=settlement_cutoff_day("day"),
        historical_date="trunc(day, 'month')",
    )
