"""Extract UTC date and time fields from timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, pmod, unix_seconds

from macadam.functions.columns import ColumnOrName

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return floor(
        pmod(unix_seconds(timestamp), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR
    ).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
