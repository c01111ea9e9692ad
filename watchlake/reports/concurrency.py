"""Concurrent stream metrics for dashboards and capacity planning."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.columns import all_not_null
from watchlake.functions.times import time_bucket_start, span, time_bucket
from watchlake.operators import copies
from watchlake.operators.running import BlockedOrder
from watchlake.schemas import MAX_WATCH_SECONDS
from watchlake.sources.scratch import materialize

STREAM_KEY = ["user_id", "device", "content_id"]

_HOUR = timedelta(hours=1)
_BUCKET_DURATION = timedelta(minutes=1)
# Duplicates that tie on these columns yield the same interval, so other tiebreakers can be pruned.
_DEDUP_PREFERENCE = {
    name: copies.NEWEST[name]
    for name in ("bronze_ingested_at", "source_file", "watch_seconds", "device")
}


def peak_streams(silver_df: DataFrame) -> DataFrame:
    """Compute peak concurrency, its start time and mean concurrency for each hour with viewing.

    Uses a sweep line over stream start and end times. The running sum is computed in one-minute
    buckets so that no task has to sort a full hour of high-volume data.
    """
    endpoints = F.inline(
        F.expr("array((start AS moment, 1 AS step), (end AS moment, -1 AS step))")
    )
    deltas = (
        _build_viewing_intervals(silver_df)
        .select("hour_start", endpoints)
        .groupBy("hour_start", "moment")
    )
    deltas = materialize(deltas.agg(F.sum("step").alias("step")))
    sweep_order = BlockedOrder(
        ["hour_start"], ["moment"], time_bucket("moment", _BUCKET_DURATION)
    )
    active_streams = F.col("before") + F.col("step")
    stream_seconds = -F.col("step") * (F.col("moment") - F.col("hour_start")).cast(
        "decimal(10, 6)"
    )
    return (
        sweep_order.sum_before(deltas, before=F.col("step"))
        .groupBy("hour_start")
        .agg(
            F.max(active_streams).alias("peak_streams"),
            F.min_by("moment", F.struct(-active_streams, "moment")).alias("peak_at"),
            (F.sum(stream_seconds).cast("double") / _HOUR.total_seconds()).alias(
                "mean_streams"
            ),
        )
    )


def _build_viewing_intervals(silver_df: DataFrame) -> DataFrame:
    """Build non-overlapping ``start`` to ``end`` intervals per stream, split at hour boundaries.

    An event covers the ``watch_seconds`` before its timestamp. Splitting by hour first bounds the
    size of each stream's window partition.
    """
    start_ts = F.col("event_ts") - span(timedelta(seconds=1)) * F.col("watch_seconds")
    hours = F.explode(
        F.sequence(time_bucket(start_ts, _HOUR), time_bucket("event_ts", _HOUR))
    )
    clipped_bounds = {
        "start": F.greatest(start_ts, "hour_start"),
        "end": F.least("event_ts", F.col("hour_start") + span(_HOUR)),
    }
    stream_window = Window.partitionBy("hour_start", *STREAM_KEY).orderBy(
        "start", "end"
    )
    max_prior_end = F.max("end").over(
        stream_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        copies.one_copy(
            silver_df.filter(all_not_null("user_id", "event_ts")),
            prefer=_DEDUP_PREFERENCE,
        )
        .filter(F.col("watch_seconds").between(1, MAX_WATCH_SECONDS))
        .withColumn("hour", hours)
        .withColumn("hour_start", time_bucket_start(F.col("hour"), _HOUR))
        .withColumns(clipped_bounds)
        .withColumn("start", F.greatest("start", max_prior_end))
        .filter(F.col("start") < F.col("end"))
    )
