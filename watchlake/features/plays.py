"""Playback attempts, reconstructed from the event sequence of each user and title."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.columns import all_not_null, sum_or_zero
from watchlake.functions.events import is_event_type
from watchlake.functions.times import time_bucket
from watchlake.operators.copies import latest_watch_seconds
from watchlake.schemas import ABANDON, COMPLETE, EVENT_KEY, PAUSE, START

USER_TITLE_KEY = ["user_id", "content_id"]

_BUCKET_DURATION = timedelta(hours=6)


def abandoned() -> Column:
    """Return true for an abandonment, false for a completion and null for any other event."""
    return F.when(is_event_type(COMPLETE, ABANDON), is_event_type(ABANDON))


def outcome(was_abandoned: Column, unfinished: str) -> Column:
    """Return the type of a play's terminal event, or ``unfinished`` if it has none."""
    terminal_type = F.when(was_abandoned, ABANDON).when(~was_abandoned, COMPLETE)
    return terminal_type.otherwise(unfinished).alias("outcome")


def build_playback_attempts(silver: DataFrame) -> DataFrame:
    """Return one row per playback start, with its outcome, pause count and watch time.

    A play ends at its first completion or abandonment. It stays ``open`` if the user restarts the
    title before that, or never ends it.

    Plays are first aggregated within time buckets of a few hours. Only the segments before a
    bucket's first start or after its last can cross a bucket boundary, so the second pass merges at
    most two such segments per bucket, even for a heavily skewed user and title key.
    """
    event_ts = F.col("event_ts")
    events = (
        silver.filter(all_not_null(*USER_TITLE_KEY, "event_ts"))
        .groupBy(*EVENT_KEY)
        .agg(latest_watch_seconds().alias("watch_seconds"))
        .select(
            time_bucket(event_ts, _BUCKET_DURATION).alias("block"),
            *USER_TITLE_KEY,
            event_ts,
            F.when(is_event_type(START), event_ts).alias("started_at"),
            F.when(is_event_type(COMPLETE, ABANDON), event_ts).alias("ended_at"),
            abandoned().alias("abandoned"),
            is_event_type(PAUSE).cast("int").alias("pauses"),
            F.col("watch_seconds").cast("decimal(19)"),
        )
    )
    is_interior = F.col("started_at") < F.col("last_start")
    segments = _merge_play_segments(events).withColumn(
        "block", F.when(is_interior, F.col("block"))
    )
    outcome_col = outcome(F.col("abandoned"), unfinished="open")
    plays = _merge_play_segments(segments).filter(all_not_null("started_at"))
    seconds = F.col("watch_seconds").try_cast("long").alias("watch_seconds")
    return plays.select(
        *USER_TITLE_KEY, "started_at", "ended_at", outcome_col, "pauses", seconds
    )


def _merge_play_segments(segments: DataFrame) -> DataFrame:
    """Aggregate the segments from each start to the next terminal event within each bucket."""
    keys = ["block", *USER_TITLE_KEY]
    running_window = Window.partitionBy(keys).orderBy("event_ts")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = F.max("started_at")
    return (
        segments.withColumns(
            {
                "started_at": start.over(running_window),
                "last_start": start.over(full_window),
            }
        )
        .withColumn(
            "ended_at", F.min("ended_at").over(Window.partitionBy(*keys, "started_at"))
        )
        .filter(F.isnull("ended_at") | (F.col("event_ts") <= F.col("ended_at")))
        .groupBy(*keys, "started_at", "ended_at", "last_start")
        .agg(
            F.min("event_ts").alias("event_ts"),
            F.bool_and("abandoned").alias("abandoned"),
            sum_or_zero("pauses").alias("pauses"),
            sum_or_zero("watch_seconds").alias("watch_seconds"),
        )
    )
