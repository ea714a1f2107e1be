"""Strict ISO-8601 parsing of comment times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time, optional fraction, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\\z"
)


def utc_hour(timestamp: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_day(timestamp: Column) -> Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def parse_comment_time(c) -> Column:
    """ISO-8601 string -> UTC timestamp; any other layout or an impossible value gives null.

    The layout is checked first, because Spark's own string-to-timestamp
    cast also accepts dates without a time and other separators.
    """
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(ISO_INSTANT), F.try_to_timestamp(s)).cast("timestamp")
