"""Column expressions for timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchlake.schemas import TIMESTAMP_NTZ

# ISO 8601 timestamp, with optional fractional seconds and an optional UTC offset of up to 18 hours.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def at(timestamp: datetime | None) -> Column:
    """Return a timestamp literal. Plain ``F.lit`` would treat a naive value as system local time."""
    if timestamp is not None and timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp and timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def span(duration: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` as an ISO 8601 timestamp and convert it to UTC, or return null if invalid."""
    local_time = text.try_cast(TIMESTAMP_NTZ)
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.when(has_offset, local_time - offset).otherwise(local_time),
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the bucket containing ``timestamp``, counted from ``datetime.min``."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.floor(
        (timestamp - at(datetime.min)).cast("long") / int(bucket_size.total_seconds())
    )


def time_bucket_start(bucket: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return at(datetime.min) + span(bucket_size) * bucket


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(18, 6)")).cast("long")
