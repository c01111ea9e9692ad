"""Exact audience metrics."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.columns import (
    all_not_null,
    long_sum_or_zero,
    sum_or_zero,
    sum_columns,
    decimal_sum,
)
from watchlake.functions.events import (
    churn_risk,
    event_date,
    has_watch_time,
    outcome_counts,
)
from watchlake.functions.times import week_start
from watchlake.operators.ranking import top_per_group
from watchlake.operators.tasks import repartition_across_cores
from watchlake.sources.scratch import materialize

# Maps each engagement dimension to the flag column that marks its subtotal rows.
DIMENSIONS = {"event_date": "all_dates", "genre": "all_genres", "device": "all_devices"}
# Every subset of the dimensions is a prefix of one of these sort orders.
_DIMENSION_ORDERS = [
    ("event_date", "genre", "device"),
    ("genre", "device"),
    ("device", "event_date"),
]
_FIRST_ROW_FLAGS = [
    f"first_{grouping_id}" for grouping_id in range(2 ** len(DIMENSIONS))
]
_WEEK, _MONTH = 7, 28


def engagement_totals(silver_df: DataFrame) -> DataFrame:
    """Aggregate rows, viewers, watch time and outcomes over a cube of date, genre and device."""
    per_viewer_df = silver_df.groupBy(event_date(), "genre", "device", "user_id").agg(
        F.count("*").alias("event_rows"),
        decimal_sum("watch_seconds").alias("watch_seconds"),
        *outcome_counts(),
    )
    # The input is replicated for each grouping set, so aggregate away the per-viewer rows first.
    sum_exprs = sum_columns(
        "event_rows", "watch_seconds", "completions", "abandons", *_FIRST_ROW_FLAGS
    )
    pre_agg_df = materialize(
        _with_first_row_flags(per_viewer_df).groupBy(*DIMENSIONS).agg(*sum_exprs)
    )

    def build_measures(viewers: Column) -> list[Column]:
        return [
            sum_or_zero("event_rows").alias("event_rows"),
            viewers.alias("viewers"),
            long_sum_or_zero("watch_seconds"),
            *[sum_or_zero(name).alias(name) for name in ("completions", "abandons")],
        ]

    grouping_sets = [
        list(dims) for size in (1, 2, 3) for dims in combinations(DIMENSIONS, size)
    ]
    subtotal_flags = [
        (F.grouping(dimension) == 1).alias(flag)
        for dimension, flag in DIMENSIONS.items()
    ]
    viewers = F.zeroifnull(
        F.get(F.array(*map(F.sum, _FIRST_ROW_FLAGS)), F.grouping_id().cast("int"))
    )
    subtotals_df = pre_agg_df.groupingSets(grouping_sets, *DIMENSIONS).agg(
        *subtotal_flags, *build_measures(viewers)
    )
    # Unlike the empty grouping set, a global aggregate returns a row even for empty input.
    total_flags = [F.lit(True).alias(flag) for flag in DIMENSIONS.values()]
    total_df = pre_agg_df.agg(
        *total_flags, *build_measures(sum_or_zero(_get_first_row_flag([])))
    )
    return subtotals_df.unionByName(total_df, allowMissingColumns=True)


def _with_first_row_flags(per_viewer_df: DataFrame) -> DataFrame:
    """Flag each viewer's first row per subtotal, so summing the flags counts distinct viewers.

    Skew is bounded because a viewer has at most one row per date, genre and device.
    """
    df = repartition_across_cores(per_viewer_df, "user_id")
    for sort_cols in _DIMENSION_ORDERS:
        user_window = Window.partitionBy("user_id").orderBy(*sort_cols)
        is_first = F.row_number().over(user_window) == 1
        conditions = {_get_first_row_flag([]): is_first}
        for prefix_len, name in enumerate(sort_cols, 1):
            is_first |= ~F.lag(name).over(user_window).eqNullSafe(F.col(name))
            conditions[_get_first_row_flag(sort_cols[:prefix_len])] = is_first
        flags = {
            name: (all_not_null("user_id") & cond).cast("int")
            for name, cond in conditions.items()
        }
        df = df.withColumns(flags)
    return df


def _get_first_row_flag(grouping_set: Sequence[str]) -> str:
    rolled_up_bits = [
        bit for bit, name in enumerate(reversed(DIMENSIONS)) if name not in grouping_set
    ]
    return _FIRST_ROW_FLAGS[sum(1 << bit for bit in rolled_up_bits)]


def active_users(silver_df: DataFrame) -> DataFrame:
    """Count daily, 7-day and 28-day active users, plus new users and users at risk of churning.

    Each active day starts an interval that ends by the user's next active day, so no user is
    counted twice on a date. Intervals with the same start and length are pre-aggregated before
    being exploded into dates.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_to_next = F.datediff(F.lead("event_date").over(user_window), "event_date")
    intervals_df = (
        silver_df.filter(all_not_null("user_id", "event_ts"))
        .groupBy("user_id", event_date())
        .agg(*outcome_counts())
        .withColumns(
            {
                "days": F.least(days_to_next, F.lit(_MONTH)),
                "is_new": F.row_number().over(user_window) == 1,
            }
        )
        .groupBy("event_date", "days", "is_new", churn_risk())
        .count()
    )

    def count_users(within_days: int, condition: Column | bool = True) -> Column:
        return sum_or_zero(
            F.when((F.col("age") < within_days) & condition, F.col("count"))
        )

    return (
        intervals_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            count_users(1).alias("active_users"),
            count_users(_WEEK).alias("active_users_7d"),
            count_users(_MONTH).alias("active_users_28d"),
            count_users(1, F.col("is_new")).alias("new_users"),
            count_users(1, F.col("churn_risk_flag")).alias("at_risk_users"),
        )
        .filter(F.col("active_users") > 0)
        .withColumn("stickiness", F.col("active_users") / F.col("active_users_28d"))
    )


def compute_cohort_retention(silver_df: DataFrame) -> DataFrame:
    """Compute the fraction of each weekly cohort of new viewers active in each later week."""
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_later = (F.datediff("week", "cohort_week") / _WEEK).cast("int")
    # The whole cohort is active in its first week, so its size is its maximum weekly count.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        silver_df.filter(all_not_null("user_id", "event_ts"))
        .select("user_id", week_start(event_date()).alias("week"))
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def rank_top_titles(
    silver_df: DataFrame, catalog_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` titles by watch time for each week and catalog genre."""
    weekly_df = (
        silver_df.filter(all_not_null("content_id", "event_ts") & has_watch_time())
        .groupBy(week_start(event_date()).alias("week_start"), "content_id")
        .agg(
            F.try_sum("watch_seconds").alias("watch_seconds"),
            F.count_distinct("user_id").alias("viewers"),
        )
        .join(catalog_df, "content_id", "left")
    )
    group_cols = ["week_start", "genre"]
    top_df = top_per_group(
        weekly_df, group_cols, [F.desc("watch_seconds"), "content_id"], top_n
    )
    return top_df.select(
        *group_cols,
        "position",
        "content_id",
        "content_title",
        "watch_seconds",
        "viewers",
    )
