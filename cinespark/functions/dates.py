"""Calendar parts of epoch seconds, always in UTC.

Day arithmetic on the integer value keeps results independent of the
session time zone; negative seconds fall before 1970-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def date_parts(date: Column) -> dict[str, Column]:
    """year, month, day and weekday (1 = Sunday … 7 = Saturday) of a date column."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": F.dayofweek(date),
    }
