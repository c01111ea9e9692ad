"""Gap-based sessionization of each user's viewing events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.columns import all_not_null, long_sum, sum_columns, decimal_sum
from watchlake.functions.events import outcome_counts
from watchlake.operators.spans import time_bounds, gap_block, number_spans
from watchlake.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=60)
SESSION_TOTALS = ("event_rows", "watch_seconds", "completions", "abandons")


def session_aggregates() -> list[Column]:
    """Return the expressions that aggregate events into a partial session."""
    return [
        *time_bounds("event_ts", "event_ts"),
        F.count("*").alias("event_rows"),
        F.zeroifnull(decimal_sum("watch_seconds")).alias("watch_seconds"),
        *outcome_counts(),
    ]


def sessions(silver: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session. Inactivity longer than ``gap`` starts a new session."""
    partials = materialize(
        silver.filter(all_not_null("user_id", "event_ts"))
        .groupBy("user_id", gap_block(gap), "content_id")
        .agg(*session_aggregates())
    )
    buckets = number_spans(
        partials.groupBy("user_id", "block").agg(*time_bounds()), ["user_id"], gap
    )
    session_ids = buckets.select(
        "user_id", "block", F.col("span_number").alias("session_number")
    )
    return (
        partials.join(session_ids, ["user_id", "block"])
        .groupBy("user_id", "session_number")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            *sum_columns("event_rows"),
            long_sum("watch_seconds"),
            F.count_distinct("content_id").alias("distinct_titles"),
            *sum_columns("completions", "abandons"),
        )
    )
