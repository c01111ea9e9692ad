"""Build the gold table, with one row of features per user and day.

Silver rows are aggregated as stored, without filtering or deduplication. Null user IDs and
timestamps form their own groups so that gold totals always reconcile with silver. A watch time sum
that overflows 64 bits becomes null, so a single outlier cannot fail the job for all users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.features.genres import top_genre
from watchlake.functions.columns import sum_columns, decimal_sum
from watchlake.functions.events import churn_risk, event_date, is_event_type
from watchlake.schemas import (
    ABANDON,
    COMPLETE,
    DATE,
    GOLD,
    LONG,
    STRING,
    WIDE_DECIMAL,
    build_schema,
)

USER_DAY_KEY = ["user_id", "event_date"]
ACTIVITY_SCHEMA = build_schema(
    user_id=STRING,
    event_date=DATE,
    content_id=STRING,
    genre=STRING,
    watch_seconds=WIDE_DECIMAL,
    completions=LONG,
    abandons=LONG,
)


def activity(silver_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Project events to the columns gold needs, in a form that supports partial aggregation."""
    return silver_df.select(
        *passthrough_columns,
        "user_id",
        # Prefer the stored event_date partition column so Spark can prune partitions.
        "event_date" if "event_date" in silver_df.columns else event_date(),
        "content_id",
        "genre",
        "watch_seconds",
        F.when(is_event_type(COMPLETE), 1).otherwise(0).alias("completions"),
        F.when(is_event_type(ABANDON), 1).otherwise(0).alias("abandons"),
    )


def roll_up_activity(activity_df: DataFrame) -> DataFrame:
    """Pre-aggregate :func:`activity` rows without changing any feature derived from them."""
    count_columns = ("completions", "abandons")
    seconds_sum = decimal_sum("watch_seconds").alias("watch_seconds")
    return activity_df.groupBy(
        activity_df.drop("watch_seconds", *count_columns).columns
    ).agg(seconds_sum, *sum_columns(*count_columns))


def compute_daily_metrics(activity_df: DataFrame) -> DataFrame:
    """Aggregate :func:`activity` to watch time, titles, outcomes and churn flag per user-day."""
    return (
        activity_df.groupBy(*USER_DAY_KEY)
        .agg(
            F.try_sum("watch_seconds").try_cast(LONG).alias("total_watch_seconds"),
            F.count_distinct("content_id").alias("distinct_titles_watched"),
            *sum_columns("completions", "abandons"),
        )
        .select("*", churn_risk())
    )


def with_top_genre(daily_df: DataFrame, top_genre_df: DataFrame) -> DataFrame:
    """Join each user's top genre to the daily metrics to produce gold rows.

    Join skew is limited because even the most active user has only one row per day.
    """
    return daily_df.join(top_genre_df, "user_id", "left").select(*GOLD.names)


def build_features_from_activity(activity_df: DataFrame) -> DataFrame:
    """Build :func:`user_features` from raw or pre-aggregated :func:`activity` rows."""
    return with_top_genre(compute_daily_metrics(activity_df), top_genre(activity_df))


def user_features(silver_df: DataFrame) -> DataFrame:
    """Build gold rows of daily metrics plus the user's all-time top genre and its watch share."""
    return build_features_from_activity(activity(silver_df))
