"""Audits of the daily features: lineage, double counting, leakage, serving skew and drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlake.features.daily import USER_DAY_KEY
from watchlake.features.genres import top_genre, compute_point_in_time_top_genre
from watchlake.features.serving import join_features_as_of
from watchlake.functions.columns import (
    all_not_null,
    long_sum,
    alias_columns,
    sum_or_zero,
    sum_columns,
    decimal_sum,
)
from watchlake.functions.events import event_date, is_event_type
from watchlake.functions.times import week_start
from watchlake.operators.copies import latest_watch_seconds
from watchlake.schemas import ABANDON, COMPLETE, EVENT_KEY

# Histogram bin width for each feature monitored for drift.
FEATURE_BIN_WIDTHS = {
    "total_watch_seconds": 3600,
    "distinct_titles_watched": 1,
    "completions": 1,
    "abandons": 1,
}
_MAX_BIN_INDEX = 4


def compute_row_lineage(silver: DataFrame) -> DataFrame:
    """Return the row count, watch time and source files per gold row and ingestion run."""
    lineage_key = [*USER_DAY_KEY, "ingestion_run_id"]
    return (
        silver.withColumn("event_date", event_date())
        .groupBy(*lineage_key, "source_file")
        .agg(
            F.count("*").alias("silver_rows"),
            decimal_sum("watch_seconds").alias("watch_seconds"),
            F.max("bronze_ingested_at").alias("bronze_ingested_at"),
        )
        .groupBy(*lineage_key)
        .agg(
            *sum_columns("silver_rows"),
            long_sum("watch_seconds"),
            F.max("bronze_ingested_at").alias("bronze_ingested_at"),
            F.sort_array(F.collect_list("source_file")).alias("source_files"),
        )
    )


def find_double_counts(silver: DataFrame) -> DataFrame:
    """Return stored and deduplicated metrics for each user-day with duplicates in silver."""
    outcome_aggs = []
    for name, event_type in (("completions", COMPLETE), ("abandons", ABANDON)):
        stored_count = sum_or_zero(F.when(is_event_type(event_type), F.col("copies")))
        outcome_aggs += [
            stored_count.alias(f"stored_{name}"),
            F.count_if(is_event_type(event_type)).alias(f"true_{name}"),
        ]
    return (
        silver.filter(all_not_null("event_ts"))
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("copies"),
            decimal_sum("watch_seconds").alias("stored_watch_seconds"),
            latest_watch_seconds().alias("true_watch_seconds"),
        )
        .groupBy("user_id", event_date())
        .agg(
            F.sum(F.col("copies") - 1).alias("surplus_rows"),
            long_sum("stored_watch_seconds"),
            F.try_sum("true_watch_seconds").alias("true_watch_seconds"),
            *outcome_aggs,
        )
        .filter(F.col("surplus_rows") > 0)
    )


def detect_top_genre_leakage(silver: DataFrame) -> DataFrame:
    """Count gold rows per date whose all-time top genre differs from the point-in-time value.

    These rows leak future user behaviour into model training.
    """
    all_time = top_genre(silver).select(
        "user_id", F.col("top_genre").alias("all_time_genre")
    )
    is_leaked = ~F.col("top_genre").eqNullSafe(F.col("all_time_genre"))
    return (
        compute_point_in_time_top_genre(silver)
        .join(all_time, "user_id")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("gold_rows"), F.count_if(is_leaked).alias("leaked_rows")
        )
        .withColumn("leaked_share", F.col("leaked_rows") / F.col("gold_rows"))
    )


def compute_serving_skew(silver: DataFrame, requests: DataFrame) -> DataFrame:
    """Measure training-serving skew caused by late-arriving events, per request date.

    A training lookup sees every event from the user's latest completed day. Serving saw only the
    events ingested by request time: all, some or none of them. ``skewed_share`` is the fraction of
    requests that saw some or none, excluding requests with no history.
    """
    ingestion_bounds = silver.groupBy("user_id", event_date()).agg(
        F.min("bronze_ingested_at").alias("first_ingested_at"),
        F.max("bronze_ingested_at").alias("last_ingested_at"),
    )
    any_ingested = F.col("first_ingested_at") <= F.col("requested_at")
    all_ingested = F.col("last_ingested_at") <= F.col("requested_at")
    return (
        join_features_as_of(requests.distinct(), ingestion_bounds, "requested_at")
        .groupBy(F.to_date("requested_at").alias("request_date"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.isnull("feature_date")).alias("without_history"),
            F.count_if(all_ingested).alias("saw_all"),
            F.count_if(any_ingested & ~all_ingested).alias("saw_part"),
            F.count_if(~any_ingested).alias("saw_none"),
            F.try_divide(F.count_if(~all_ingested), F.count("feature_date")).alias(
                "skewed_share"
            ),
        )
    )


def compute_weekly_drift(daily_features: DataFrame) -> DataFrame:
    """Compute the week-over-week total variation distance between each feature's histograms."""
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature_name"),
            F.col(name).alias("value"),
            F.floor(F.col(name) / width).alias("level"),
        )
        for name, width in FEATURE_BIN_WIDTHS.items()
    ]
    bin_index = F.col("level")
    bins = [
        bin_index.isNull(),
        bin_index < 1,
        *[bin_index == n for n in range(1, _MAX_BIN_INDEX)],
        bin_index >= _MAX_BIN_INDEX,
    ]
    shares = {
        f"share_{n}": F.count_if(in_bin) / F.count("*") for n, in_bin in enumerate(bins)
    }

    window = Window.partitionBy("feature_name").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    distance = (
        sum(F.abs(F.col(share) - F.lag(share).over(window)) for share in shares) / 2
    )
    return (
        daily_features.filter(all_not_null(*USER_DAY_KEY))
        .select(
            week_start("event_date").alias("week_start"),
            F.inline(F.array(*feature_structs)),
        )
        .groupBy("week_start", "feature_name")
        .agg(
            F.count("*").alias("feature_rows"),
            F.avg("value").alias("mean_value"),
            *alias_columns(shares),
        )
        .withColumn("drift", F.when(is_consecutive_week, F.least(distance, F.lit(1.0))))
        .drop(*shares)
    )
