"""Closed-form business-day arithmetic on date columns, without iterating over date ranges."""

from collections.abc import Iterable
from datetime import date
from itertools import accumulate

from tallyworks.functions.dates import SETTLEMENT_LAG
from tallyworks.functions.expressions import array_of, literal
from tallyworks.functions.numbers import ratio

MINUTES_PER_DAY = 1440
DAYS_PER_MONTH = 30.436875

_REFERENCE_MONDAY = "DATE '1900-01-01'"
_BLOCK_DAYS = 62


def iso_day_of_week(day: str) -> str:
    """Return the ISO day of week (Monday = 1, Sunday = 7)."""
    return f"(weekday({day}) + 1)"


def settlement_cutoff_day(day: str) -> str:
    """Return the date two weekdays before `day`, ignoring holidays."""
    return f"date_sub({day}, {array_of(SETTLEMENT_LAG)}[weekday({day})])"


def business_days_between(start: str, end: str, holidays: Iterable[date]) -> str:
    """Count non-holiday weekdays from `start` to `end` inclusive, or return 0 if `end` is before `start`."""
    days_off = sorted({day for day in holidays if day.weekday() < 5})
    count = f"{_business_days_before(f'date_add({end}, 1)', days_off)} - {_business_days_before(start, days_off)}"
    return f"IF({start} > {end}, 0, int({count}))"


def _business_days_before(day: str, holidays: list[date]) -> str:
    weekdays = f"5 * ((datediff({day}, {_REFERENCE_MONDAY}) - weekday({day})) div 7) + least(weekday({day}), 5)"
    return f"({weekdays} - {_holidays_before(day, holidays) if holidays else 0})"


def _holidays_before(day: str, holidays: list[date]) -> str:
    """Count holidays before `day` with two array lookups: a prefix sum of earlier blocks and its own block's bitmap."""
    offsets = [(holiday - holidays[0]).days for holiday in holidays]
    bitmaps = [0] * ((offsets[-1] + 1) // _BLOCK_DAYS + 1)
    for offset in offsets:
        bitmaps[offset // _BLOCK_DAYS] |= 1 << offset % _BLOCK_DAYS
    prefix_sums = accumulate((bitmap.bit_count() for bitmap in bitmaps), initial=0)
    day_offset = f"least(greatest(datediff({day}, {literal(holidays[0])}), 0), {offsets[-1] + 1})"
    block = f"int({day_offset} div {_BLOCK_DAYS})"
    mask = f"shiftleft(1L, {day_offset} % {_BLOCK_DAYS}) - 1"
    return f"({array_of(prefix_sums)}[{block}] + bit_count({array_of(bitmaps)}[{block}] & ({mask})))"


def count_weekly_dates(start: str, end: str) -> str:
    """Count the dates in a weekly schedule from `start` to `end` inclusive."""
    return f"IF({start} > {end}, 0, int(datediff({end}, {start}) div 7 + 1))"


def mean_months_between(start: str, end: str) -> str:
    """Return the elapsed time in months, using the mean Gregorian month length."""
    return f"(datediff({end}, {start}) / {DAYS_PER_MONTH}D)"


def calendar_months_between(start: str, end: str) -> str:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"


def weekday_minutes_to_calendar_days(weekday_minutes: str, end: str) -> str:
    """Return the minimum calendar days needed to cover `weekday_minutes`, counting back from the start of `end`."""
    per_day = MINUTES_PER_DAY
    per_week = 5 * MINUTES_PER_DAY
    weekends = f"(({weekday_minutes}) - {per_day} * least(weekday({end}), 5) + {per_week - 1}) div {per_week}"
    weekend_days = f"2 * ({weekends}) + greatest(weekday({end}) - 5, 0)"
    return f"IF({weekday_minutes} <= 0, 0D, (({weekday_minutes}) + {per_day} * ({weekend_days})) / {per_day})"


def calendar_days_to_repay(amount: str, daily_payment: str) -> str:
    """Return the calendar days needed to repay `amount`: one per payment, plus a weekend for every five payments."""
    full_weeks = f"greatest(({amount}) div (5 * nullif({daily_payment}, 0)), 0)"
    return f"({ratio(amount, daily_payment)} + 2 * {full_weeks})"
