"""Date extraction from strings and timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def leading_iso_date(text: Column) -> Column:
    """Parse the leading yyyy-mm-dd date in `text`, or return null. Any trailing time or offset is ignored."""
    return when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d"),
        substring(text, 1, 10).try_cast("date"),
    )


def unpadded_date(text: Column) -> Column:
    """Parse a date with optional zero padding, such as "2019-1-01", or return null."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), text.try_cast("date"))


def utc_date(timestamp: Column) -> Column:
    """Return the date of `timestamp` in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
