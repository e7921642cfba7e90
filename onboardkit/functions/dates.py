"""Date-text parsing and day arithmetic.

The extracts carry dates as text: ``yyyy-MM-dd``, sometimes with a time
suffix, sometimes junk.  A text's date is its first 10 characters read as
``yyyy-MM-dd`` when they form a real calendar date, else NULL.  Everything
here is a built-in expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onboardkit.config import DATE_TEXT_FORMAT, DATE_TEXT_LENGTH

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date_text(col: Column | str) -> Column:
    """Date of a date text, NULL when its first 10 characters are no real date.

    Dates and timestamps pass through as dates, so an extract that already
    arrives typed is accepted too.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c.cast("string"), 1, DATE_TEXT_LENGTH)
    return F.when(head.rlike(_DATE_SHAPE), F.try_to_date(head, DATE_TEXT_FORMAT))


def parse_dates(df: DataFrame, columns) -> DataFrame:
    """Replace each named date-text column by its parsed date."""
    return df.withColumns({c: parse_date_text(c) for c in columns})


def utc_date(col: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed whole days from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.datediff(F.col(later) if isinstance(later, str) else later,
                      F.col(earlier) if isinstance(earlier, str) else earlier)


def week_start(col: Column | str) -> Column:
    """The Monday on or before a date (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")
