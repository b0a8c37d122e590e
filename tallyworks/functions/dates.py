"""Helpers for job parameters: holidays, reporting dates and month ranges. These operate on Python dates."""

import calendar
from collections.abc import Iterator
from datetime import date, timedelta

# Fixed-date US federal holidays: (month, day, first year).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, 1870),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, 1870),
    "Veterans Day": (11, 11, 1938),
    "Christmas Day": (12, 25, 1870),
}

# Floating US federal holidays: (month, weekday, occurrence in the month, first year). Occurrence -1 means the last.
WEEKDAY_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, calendar.MONDAY, 3, 1986),
    "Washington's Birthday": (2, calendar.MONDAY, 3, 1971),
    "Memorial Day": (5, calendar.MONDAY, -1, 1971),
    "Labor Day": (9, calendar.MONDAY, 1, 1894),
    "Columbus Day": (10, calendar.MONDAY, 2, 1971),
    "Thanksgiving Day": (11, calendar.THURSDAY, 4, 1942),
}

_OBSERVANCE_SHIFT = {calendar.SATURDAY: -1, calendar.SUNDAY: 1}

# Calendar days to subtract to go back two weekdays, indexed by day of week (Monday = 0).
SETTLEMENT_LAG = (4, 4, 2, 2, 2, 2, 3)


def federal_holidays(start: date, end: date) -> list[date]:
    """Return the observed US federal holidays from `start` to `end` inclusive, in ascending order."""
    years = range(start.year, end.year + 2)
    return sorted(
        day for year in years for day in _observed_holidays(year) if start <= day <= end
    )


def _observed_holidays(year: int) -> Iterator[date]:
    for month, day, first_year in FIXED_HOLIDAYS.values():
        if year >= first_year:
            holiday = date(year, month, day)
            yield holiday + timedelta(_OBSERVANCE_SHIFT.get(holiday.weekday(), 0))
    for month, weekday, occurrence, first_year in WEEKDAY_HOLIDAYS.values():
        if year >= first_year:
            weeks = calendar.Calendar().monthdatescalendar(year, month)
            days = [week[weekday] for week in weeks if week[weekday].month == month]
            yield days[occurrence - 1 if occurrence > 0 else occurrence]


def settlement_cutoff_date(run_date: date) -> date:
    """Return the latest bank transaction date settled as of `run_date`: two weekdays earlier, ignoring holidays."""
    return run_date - timedelta(SETTLEMENT_LAG[run_date.weekday()])


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month, from the month of `start` through the month of `end`."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def month_ends(start: date, end: date) -> list[date]:
    """Return the last day of each month, from the month of `start` through the month of `end`."""
    return [month_end(month_start) for month_start in month_starts(start, end)]


def latest_month_ends(day: date, count: int) -> list[date]:
    """Return the latest `count` month ends on or before `day`, in ascending order."""
    last_month_end = (day + timedelta(1)).replace(day=1) - timedelta(1)
    return month_ends(
        date(last_month_end.year - count // 12 - 1, 1, 1), last_month_end
    )[-count:]
