"""SQL expressions for date keys, ages and cohort survival."""

import datetime as dt

from firmatlas.codes import INVALID_DATE_KEY, UNKNOWN_KEY
from firmatlas.functions.arithmetic import round_half_up
from firmatlas.functions.expressions import literal

CALENDAR_START = dt.date(1900, 1, 1)
DAYS_PER_YEAR = 365.25
NOW_IN_UTC = "convert_timezone('UTC', localtimestamp())"


def in_calendar(date: str) -> str:
    """Check that a date is on or after ``CALENDAR_START``. Earlier dates are typos, kept but not used for events."""
    return f"({date} >= {literal(CALENDAR_START)})"


def date_key(date: str) -> str:
    """Return the integer yyyymmdd key, or the date dimension's sentinel key for a missing or invalid date."""
    return (
        f"CASE WHEN {in_calendar(date)} THEN year({date}) * 10000 + month({date}) * 100 + day({date}) "
        f"WHEN {date} IS NULL THEN {UNKNOWN_KEY} ELSE {INVALID_DATE_KEY} END"
    )


def first_day(month: str) -> str:
    """Return the first day of a YYYY-MM month."""
    return f"cast(concat({month}, '-01') AS date)"


def age_in_years(start_date: str, as_of: str) -> str:
    return round_half_up(
        f"datediff({as_of}, {start_date}) / {literal(DAYS_PER_YEAR)}", 1
    )


def cohort_is_eligible(cohort_year: str, years: int, as_of: str) -> str:
    """Check that the full observation window of ``years`` years has elapsed for every member of the cohort."""
    return f"(({cohort_year} + {years} < year(date_add({as_of}, 1))) IS TRUE)"


def survived(years: int) -> str:
    """Check whether a site is still active or stayed active for at least ``years`` calendar years."""
    return (
        f"((is_active OR status_date >= add_months(start_date, {12 * years})) IS TRUE)"
    )
