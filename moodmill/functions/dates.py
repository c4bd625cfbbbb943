"""UTC date arithmetic, computed on epoch values so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.columns import ColumnOrName

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def from_epoch_seconds(name: str) -> Column:
    """Convert a column of epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        F.expr(f"{name} BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"),
        F.timestamp_seconds(name),
    )


def epoch_interval(timestamp: ColumnOrName, interval_secs: int) -> Column:
    """Return the index since the epoch of the UTC interval (e.g. minute, hour or day) containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / interval_secs)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_interval(timestamp, DAY).cast("int"))


def post_day() -> Column:
    """Return the UTC date of `post_timestamp`, or null if it is missing or out of range."""
    return utc_day(from_epoch_seconds("post_timestamp"))


def post_hour() -> Column:
    """Return `post_timestamp` truncated to the UTC hour, or null if it is missing or out of range."""
    return F.timestamp_seconds(
        epoch_interval(from_epoch_seconds("post_timestamp"), HOUR) * HOUR
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))
