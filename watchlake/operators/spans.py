"""Sessionization: merge activity intervals into spans separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.times import span, time_bucket


def gap_block(gap: timedelta) -> Column:
    """Bucket ``event_ts`` into blocks of length ``gap``.

    Events in one block always share a span, so each block can be pre-aggregated into one interval
    before windowing. The time range then bounds the row count for even the most active account.
    """
    return time_bucket("event_ts", gap).alias("block")


def time_bounds(start_col: str = "first_ts", end_col: str = "last_ts") -> list[Column]:
    """Return aggregates for the earliest start (``first_ts``) and latest end (``last_ts``)."""
    return [F.min(start_col).alias("first_ts"), F.max(end_col).alias("last_ts")]


def number_spans(
    intervals: DataFrame, group: Sequence[str], gap: timedelta
) -> DataFrame:
    """Assign each interval a 1-based ``span_number`` within its group.

    Intervals run from ``first_ts`` to ``last_ts`` and may overlap. An interval starts a new span
    if it begins more than ``gap`` after all earlier intervals have ended.
    """
    window = Window.partitionBy(*group).orderBy("first_ts")
    prev_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("first_ts") > prev_max_end + span(gap), F.lit(True))
    return (
        intervals.withColumn("_opens", is_new_span)
        .withColumn("span_number", F.count_if("_opens").over(window))
        .drop("_opens")
    )
