"""Date and time expressions that do not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_start(day: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(day, F.weekday(day))


def format_duration(duration: timedelta) -> str:
    """Format a duration for watermarks and windows. Uses seconds because days are affected by daylight saving."""
    return f"{int(duration.total_seconds())} seconds"


def fixed_interval(duration: timedelta) -> Column:
    """Return an interval that shifts a timestamp by exactly ``duration``."""
    hours, seconds = divmod(int(duration.total_seconds()), SECONDS_PER_HOUR)
    return F.make_interval(hours=F.lit(hours), secs=F.lit(seconds))
