"""Predicates and metrics for viewing events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchlake.schemas import ABANDON, COMPLETE, MAX_WATCH_SECONDS, UNKNOWN_DEVICE


def event_date() -> Column:
    """Return the calendar date of the event."""
    return F.to_date("event_ts").alias("event_date")


def fill_missing_device() -> Column:
    """Return the device, replacing null with the queryable placeholder ``UNKNOWN_DEVICE``."""
    return F.coalesce("device", F.lit(UNKNOWN_DEVICE))


def is_event_type(*event_types: str) -> Column:
    """Return true for events of the given types, or null if the event type is null."""
    return F.col("event_type").isin(*event_types)


def has_watch_time() -> Column:
    """Return true for events with positive watch time."""
    return F.col("watch_seconds") > 0


def plausible_watch_seconds() -> Column:
    """Return the event's watch time, or null if it is not between 0 and ``MAX_WATCH_SECONDS``."""
    seconds = F.col("watch_seconds")
    return F.when(seconds.between(0, MAX_WATCH_SECONDS), seconds)


def outcome_counts() -> list[Column]:
    """Return the ``completions`` and ``abandons`` count aggregates."""
    return [
        F.count_if(is_event_type(COMPLETE)).alias("completions"),
        F.count_if(is_event_type(ABANDON)).alias("abandons"),
    ]


def churn_risk(completions: str = "completions", abandons: str = "abandons") -> Column:
    """Return the churn flag: true if there is at least one abandon and no completions."""
    return ((F.col(completions) == 0) & (F.col(abandons) > 0)).alias("churn_risk_flag")


def completion_rate() -> Column:
    """Return the share of ended plays that were completed, or null if none has ended."""
    ended_plays = F.col("completions") + F.col("abandons")
    return F.try_divide("completions", ended_plays).alias("completion_rate")
