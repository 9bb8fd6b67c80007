"""Source date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import quoted

# M/d/yyyy with optional leading zeros and surrounding spaces. Year 0000 is invalid.
_MONTH_DAY_YEAR_PATTERN = r"\A *\d\d?/\d\d?/(?!0000)\d{4} *\z"


def parse_date(column: str) -> Column:
    """Parse ``column`` as an M/d/yyyy date, returning null for invalid dates.

    Converting to an ISO string first makes the result independent of the session's time zone,
    ANSI mode and time parser policy.
    """
    identifier = quoted(column)
    year = f"substring_index(rtrim({identifier}), '/', -1)"
    month_and_day = f"replace(substring_index(ltrim({identifier}), '/', 2), '/', '-')"
    return F.expr(
        f"CASE WHEN {identifier} RLIKE r'{_MONTH_DAY_YEAR_PATTERN}' "
        f"THEN try_cast(concat({year}, '-', {month_and_day}) AS DATE) END"
    )


def month_name(date: Column | str) -> Column:
    """Return the full English month name."""
    return F.date_format(date, "MMMM")


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. Weekdays run from 1 (Sunday) to 7 (Saturday)."""
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
        "day_of_week": F.dayofweek(date),
        "month_name": month_name(date),
    }


def year_and_month(date: Column | str) -> tuple[Column, Column]:
    """Return the ``year`` and ``month`` grouping columns."""
    return F.year(date).alias("year"), F.month(date).alias("month")
