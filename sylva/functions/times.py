"""Date parsing and knowledge-base time values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sylva.functions.text import col_

# year-month-day with a four-digit year and one- or two-digit month and day
_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_ymd(c: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text to a date; invalid dates (``2021-02-30``) give null."""
    s = col_(c)
    return F.when(s.rlike(_YMD), F.try_to_date(s, "yyyy-M-d"))


def time_value(date: Column) -> Column:
    """``+YYYY-MM-DDT00:00:00Z`` for a date column."""
    return F.concat(F.lit("+"), F.date_format(date, "yyyy-MM-dd"), F.lit("T00:00:00Z"))


def pub_time(c: Column | str) -> Column:
    """Publication date text to a time value, null when not a valid date."""
    return time_value(parse_ymd(c))


def year_time(c: Column | str) -> Column:
    """Four ASCII digits to ``+YYYY-01-01T00:00:00Z``; anything else gives null."""
    s = col_(c)
    return F.when(s.rlike(r"^[0-9]{4}\z"), F.concat(F.lit("+"), s, F.lit("-01-01T00:00:00Z")))


def month_of(c: Column | str) -> Column:
    """First seven characters when the text starts with ``yyyy-MM``, else null."""
    s = col_(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}"), F.substring(s, 1, 7))
