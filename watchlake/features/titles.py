"""Title and user-title interaction features for recommendation models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.columns import all_not_null, long_sum, sum_columns, decimal_sum
from watchlake.functions.events import (
    completion_rate,
    event_date,
    is_event_type,
    has_watch_time,
    outcome_counts,
)
from watchlake.operators.lookups import lookup_table
from watchlake.schemas import START


def compute_title_daily_metrics(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return viewers, watch time and outcomes per title and day, joined with catalog metadata."""
    first_day = F.min("event_date").over(Window.partitionBy("content_id", "user_id"))
    per_viewer = (
        silver.filter(all_not_null("content_id", "event_ts"))
        .groupBy("content_id", "user_id", event_date())
        .agg(
            decimal_sum("watch_seconds").alias("total_watch_seconds"),
            F.count_if(is_event_type(START)).alias("starts"),
            *outcome_counts(),
        )
        .withColumn(
            "is_new", all_not_null("user_id") & (F.col("event_date") == first_day)
        )
    )
    count_cols = ["starts", "completions", "abandons"]
    return (
        per_viewer.groupBy("content_id", "event_date")
        .agg(
            F.count("user_id").alias("viewers"),
            F.count_if("is_new").alias("new_viewers"),
            long_sum("total_watch_seconds"),
            *sum_columns(*count_cols),
        )
        .join(catalog, "content_id", "left")
        .select(
            "content_id",
            "event_date",
            "content_title",
            "genre",
            "viewers",
            "new_viewers",
            "total_watch_seconds",
            *count_cols,
            completion_rate(),
        )
    )


def build_interactions(silver: DataFrame) -> DataFrame:
    """Return implicit feedback per user and title, including its share of the user's watch time."""
    events = silver.filter(all_not_null("user_id", "content_id"))
    viewed_seconds = F.try_sum(
        F.when(has_watch_time(), F.col("watch_seconds")).otherwise(0)
    )
    user_totals = lookup_table(
        events.groupBy("user_id").agg(viewed_seconds.alias("user_total"))
    )
    return (
        events.groupBy("user_id", "content_id")
        .agg(
            F.count_if(is_event_type(START)).alias("starts"),
            *outcome_counts(),
            viewed_seconds.alias("watch_seconds"),
            F.max("event_ts").alias("last_event_ts"),
        )
        .join(user_totals, "user_id")
        .select(
            "user_id",
            "content_id",
            "starts",
            "completions",
            "abandons",
            "watch_seconds",
            (F.col("watch_seconds") / F.greatest("user_total", F.lit(1))).alias(
                "watch_share"
            ),
            "last_event_ts",
        )
    )


def starts(silver: DataFrame) -> DataFrame:
    """Return the user, title and timestamp of each distinct start event."""
    key_cols = ["user_id", "content_id", "event_ts"]
    return (
        silver.filter(all_not_null(*key_cols) & is_event_type(START))
        .select(key_cols)
        .distinct()
    )


def get_title_viewers(silver: DataFrame) -> DataFrame:
    """Return the distinct user-title pairs among events with positive watch time."""
    key_cols = ["user_id", "content_id"]
    return (
        silver.filter(all_not_null(*key_cols) & has_watch_time())
        .select(key_cols)
        .distinct()
    )
