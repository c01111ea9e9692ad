"""User features computed over multiple days of history.

Events are pre-aggregated by day, title or device before any window function runs, so a user's
window partition is bounded by the number of days or titles, regardless of their event count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchlake.features.daily import USER_DAY_KEY
from watchlake.functions.columns import all_not_null, long_sum, sum_columns, decimal_sum
from watchlake.functions.events import (
    churn_risk,
    completion_rate,
    event_date,
    outcome_counts,
)
from watchlake.schemas import UNKNOWN_DEVICE, WIDE_DECIMAL

ROLLING_DAYS = (7, 28)


def compute_trailing_churn_risk(silver: DataFrame) -> DataFrame:
    """Return the trailing 7-day churn flag and its streak of consecutive active days."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    last_unflagged_row = F.max(F.when(~F.col("churn_risk_flag"), F.col("row"))).over(
        user_window
    )
    streak = F.col("row") - F.coalesce(last_unflagged_row, F.lit(0))
    return (
        silver.filter(all_not_null("user_id", "event_ts"))
        .groupBy("user_id", event_date())
        .agg(*outcome_counts())
        .withColumn("day", F.unix_date("event_date"))
        .select(
            *USER_DAY_KEY,
            "day",
            F.sum("completions").over(_trailing_window(7)).alias("completions_7d"),
            F.sum("abandons").over(_trailing_window(7)).alias("abandons_7d"),
            F.row_number().over(user_window).cast("long").alias("row"),
        )
        .select("*", churn_risk("completions_7d", "abandons_7d"))
        .withColumn("flagged_streak", streak)
        .drop("day", "row")
    )


def compute_rolling_features(silver: DataFrame) -> DataFrame:
    """Return rolling 7-day and 28-day watch time and distinct titles, plus 28-day active days.

    Distinct titles are counted without collecting sets. A title emits +1 on each day it appears,
    and -1 when that day leaves the window or the title appears again. The distinct count is the
    running sum of those deltas.
    """
    title_window = Window.partitionBy("user_id", "content_id").orderBy("day")
    title_days = (
        silver.filter(all_not_null("user_id", "event_ts"))
        .groupBy("user_id", "content_id", F.unix_date(event_date()).alias("day"))
        .agg(F.zeroifnull(decimal_sum("watch_seconds")).alias("seconds"))
        .withColumn("next_day", F.lead("day").over(title_window))
    )
    count_cols = [f"titles_{length}" for length in ROLLING_DAYS]
    deltas = (
        title_days.select(
            "user_id",
            F.inline(
                F.array(_window_entry_delta(), *map(_window_exit_delta, ROLLING_DAYS))
            ),
        )
        .groupBy("user_id", "day")
        .agg(*sum_columns("seconds", *count_cols))
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    metrics = {
        f"watch_seconds_{n}d": F.sum("seconds")
        .over(_trailing_window(n))
        .try_cast("long")
        for n in ROLLING_DAYS
    }
    metrics |= {
        f"distinct_titles_{n}d": F.sum(f"titles_{n}").over(user_window)
        for n in ROLLING_DAYS
    }
    metrics["active_days_28d"] = F.count("seconds").over(_trailing_window(28))
    return (
        deltas.withColumns(metrics)
        .filter(all_not_null("seconds"))
        .select(
            "user_id",
            F.date_from_unix_date("day").alias("event_date"),
            *metrics,
            (F.col("day") - F.lag("day").over(user_window)).alias(
                "days_since_previous"
            ),
        )
    )


def build_lifetime_profile(silver: DataFrame) -> DataFrame:
    """Return each user's lifetime activity range, watch time, completion metrics and top device."""
    events = silver.filter(all_not_null("user_id"))
    device_sort_key = F.struct((-F.col("rows")).alias("rank"), "device")
    top_device = F.min(
        F.when(F.col("device") != UNKNOWN_DEVICE, device_sort_key)
    ).device
    totals = (
        events.groupBy("user_id", "device")
        .agg(
            F.count("*").alias("rows"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            decimal_sum("watch_seconds").alias("total_watch_seconds_all_time"),
            *outcome_counts(),
        )
        .groupBy("user_id")
        .agg(
            F.min("first_event_ts").alias("first_event_ts"),
            F.max("last_event_ts").alias("last_event_ts"),
            long_sum("total_watch_seconds_all_time"),
            *sum_columns("completions", "abandons"),
            F.coalesce(top_device, F.lit(UNKNOWN_DEVICE)).alias("top_device"),
        )
    )
    distinct_counts = events.groupBy("user_id").agg(
        F.count_distinct(F.to_date("event_ts")).alias("active_days"),
        F.count_distinct("content_id").alias("distinct_titles"),
    )
    return totals.join(distinct_counts, "user_id").select(
        "user_id",
        "first_event_ts",
        "last_event_ts",
        "active_days",
        "total_watch_seconds_all_time",
        "distinct_titles",
        "completions",
        "abandons",
        completion_rate(),
        "top_device",
    )


def _trailing_window(length: int) -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("day").rangeBetween(1 - length, 0)


def _window_entry_delta() -> Column:
    """Return the delta that adds a title to every window on a day it appears."""
    delta = all_not_null("content_id").cast("int")
    return F.struct(
        "day", "seconds", *[delta.alias(f"titles_{n}") for n in ROLLING_DAYS]
    )


def _window_exit_delta(length: int) -> Column:
    """Return the delta that reverses :func:`_window_entry_delta` for the ``length``-day window."""
    delta = all_not_null("content_id").cast("int")
    return F.struct(
        F.least("next_day", F.col("day") + length).alias("day"),
        F.lit(None).cast(WIDE_DECIMAL).alias("seconds"),
        *[
            (-delta if n == length else F.lit(0)).alias(f"titles_{n}")
            for n in ROLLING_DAYS
        ],
    )
