"""US federal holidays as date predicates, so rows can be flagged without a join or a predefined year range.

Implements the rules in effect since 1978.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, dayofmonth, lit, when, year

MONDAY, THURSDAY, FRIDAY, SATURDAY = 0, 3, 4, 5

# Holidays on a fixed date: (month, day, start year).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, None),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, None),
    "Veterans Day": (11, 11, None),
    "Christmas Day": (12, 25, None),
}

# Holidays on the first given weekday on or after a date: (month, day, weekday, start year).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, MONDAY, 1986),
    "Washington's Birthday": (2, 15, MONDAY, None),
    "Memorial Day": (5, 25, MONDAY, None),
    "Labor Day": (9, 1, MONDAY, None),
    "Columbus Day": (10, 8, MONDAY, None),
    "Thanksgiving Day": (11, 22, THURSDAY, None),
}


def is_actual_holiday(date: Column) -> Column:
    """Return whether a federal holiday falls on the date."""
    month = F.month(date)
    day = dayofmonth(date)
    weekday = F.weekday(date)
    is_holiday = _is_fixed_holiday(date)
    for (
        holiday_month,
        earliest_day,
        holiday_weekday,
        start_year,
    ) in FLOATING_HOLIDAYS.values():
        rule = (
            (month == holiday_month)
            & day.between(earliest_day, earliest_day + 6)
            & (weekday == holiday_weekday)
        )
        is_holiday |= _apply_start_year(start_year, date, rule)
    return is_holiday


def is_observed_holiday(date: Column) -> Column:
    """Return whether the date is a Friday or Monday on which a weekend holiday is observed."""
    weekday = F.weekday(date)
    weekend_day = date_add(date, when(weekday == FRIDAY, 1).otherwise(-1))
    return weekday.isin(FRIDAY, MONDAY) & _is_fixed_holiday(weekend_day)


def is_federal_holiday(date: Column) -> Column:
    """Return whether the date is an actual or observed federal holiday."""
    return is_actual_holiday(date) | is_observed_holiday(date)


def _is_fixed_holiday(date: Column) -> Column:
    month, day = F.month(date), dayofmonth(date)
    is_holiday = lit(False)
    for holiday_month, holiday_day, start_year in FIXED_HOLIDAYS.values():
        is_holiday |= _apply_start_year(
            start_year, date, (month == holiday_month) & (day == holiday_day)
        )
    return is_holiday


def _apply_start_year(start_year: int | None, date: Column, rule: Column) -> Column:
    return rule if start_year is None else rule & (year(date) >= start_year)
