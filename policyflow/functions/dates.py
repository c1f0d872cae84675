"""Date expressions: day-first date reading and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date_flexible(c: Column) -> Column:
    """Whole text as day/month/year with one or two digits for day and month
    and four for the year; NULL unless it names a real date."""
    return F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(c, "d/M/yyyy"))


def parse_date_padded(c: Column) -> Column:
    """Whole text as dd/MM/yyyy with two-digit day and month; NULL unless real."""
    return F.when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(c, "dd/MM/yyyy"))


def year_month_key(c: Column) -> Column:
    """yyyy-MM text of a date."""
    return F.date_format(c, "yyyy-MM")


def issue_lag_days(registered: Column, issued: Column) -> Column:
    """Registration date minus issue date in days; may be negative."""
    return F.datediff(registered, issued)


def calendar_quarter(c: Column) -> Column:
    return F.quarter(c)


def parse_event_time(c: Column) -> Column:
    """A zone-less ISO-8601 time yyyy-MM-ddTHH:mm:ss with an optional
    fraction, read as UTC; other text gives NULL."""
    ok = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
    # An explicit "Z" pins the zone, whatever the session's time zone is.
    return F.when(ok, F.concat(c, F.lit("Z")).try_cast("timestamp"))
