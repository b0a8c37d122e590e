import random
from datetime import date, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pandas.tseries.holiday import USFederalHolidayCalendar

from tallyworks.functions import business_days, dates
from tests.support import evaluate

WEEK_DATES = [date(2020, 8, 10) + timedelta(offset) for offset in range(7)]


def test_federal_holidays_match_pandas():
    start, end = date(1990, 1, 1), date(2040, 12, 31)
    assert dates.federal_holidays(start, end) == list(
        USFederalHolidayCalendar().holidays(start, end).date
    )


def test_new_year_can_be_observed_in_previous_year():
    assert dates.federal_holidays(date(2021, 12, 1), date(2021, 12, 31)) == [
        date(2021, 12, 24),
        date(2021, 12, 31),
    ]


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)))
def test_settlement_cutoff_is_two_weekdays_earlier(day):
    assert dates.settlement_cutoff_date(day) == (day - pd.offsets.BusinessDay(2)).date()


def test_month_ranges_cross_year_boundaries():
    month_ends = dates.month_ends(date(2019, 12, 5), date(2020, 2, 1))
    assert month_ends == [date(2019, 12, 31), date(2020, 1, 31), date(2020, 2, 29)]
    assert dates.month_starts(date(2020, 2, 1), date(2020, 1, 1)) == []


@pytest.mark.parametrize(
    "holidays",
    [
        [],
        [date(2019, 6, 1)],
        dates.federal_holidays(date(2018, 1, 1), date(2021, 12, 31)),
    ],
    ids=["none", "on a Saturday", "federal"],
)
def test_business_days_match_numpy(spark, holidays):
    rng = random.Random(1)
    start_dates = [date(2017, 10, 1) + timedelta(offset) for offset in range(1700)] + [
        date(1899, 12, 27)
    ]
    date_ranges = [
        (start, start + timedelta(rng.randrange(-3, 400))) for start in start_dates
    ]
    actual = evaluate(
        spark,
        business_days.business_days_between("a", "b", holidays),
        "a date, b date",
        date_ranges,
    )
    assert actual == [
        max(np.busday_count(a, b + timedelta(1), holidays=holidays), 0)
        for a, b in date_ranges
    ]


def test_business_days_exclude_holidays_and_preserve_nulls(spark):
    expression = business_days.business_days_between(
        "a", "DATE '2019-12-31'", [date(2019, 12, 25)]
    )
    assert evaluate(
        spark, expression, "a date", [date(2019, 12, 19), date(2019, 12, 20), None]
    ) == [8, 7, None]


def test_weekly_date_count_includes_start_date(spark):
    start_dates = [date(2020, 1, day) for day in (1, 24, 25, 31)] + [
        date(2020, 2, 1),
        None,
    ]
    expression = business_days.count_weekly_dates("a", "DATE '2020-01-31'")
    assert evaluate(spark, expression, "a date", start_dates) == [5, 2, 1, 1, 0, None]


def test_weekday_minutes_to_calendar_days_matches_brute_force(spark):
    def brute_force_days(hours: int, end: date) -> float:
        midnight = datetime.combine(end, time())
        weekday_offsets = [
            offset
            for offset in range(1, 1000)
            if (midnight - timedelta(hours=offset)).weekday() < 5
        ]
        return weekday_offsets[hours - 1] / 24 if hours > 0 else 0

    cases = [(hours, end) for end in WEEK_DATES for hours in range(-1, 300)]
    actual = evaluate(
        spark,
        business_days.weekday_minutes_to_calendar_days("hours * 60", "day"),
        "hours long, day date",
        cases,
    )
    assert actual == pytest.approx([brute_force_days(*case) for case in cases])


def test_iso_day_of_week_and_settlement_cutoff_match_python(spark):
    expression = f"struct({business_days.iso_day_of_week('day')}, {business_days.settlement_cutoff_day('day')})"
    assert evaluate(spark, expression, "day date", WEEK_DATES) == [
        (day.isoweekday(), dates.settlement_cutoff_date(day)) for day in WEEK_DATES
    ]


def test_mean_months_between(spark):
    expression = business_days.mean_months_between("day", "DATE '2020-01-31'")
    months = evaluate(
        spark, expression, "day date", [date(2020, 1, 1), date(2019, 12, 1)]
    )
    assert months == pytest.approx([0.9856, 2.0041], abs=1e-4)


def test_calendar_days_to_repay_avoids_floating_point_error(spark):
    assert 5.35 / 1.07 < 5
    expression = business_days.calendar_days_to_repay(
        "CAST(amount AS DECIMAL(38, 4))", "1.07"
    )
    days = evaluate(
        spark, expression, "amount string", ["5.35", "4.28", "11.77", "-10.70", None]
    )
    assert days == [7, 4, 15, -10, None]
