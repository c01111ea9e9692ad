"""Dashboard queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from watchlake.features.queries import gold_daily_watch
from watchlake.reports import audience, concurrency, estimates
from watchlake.sources import inputs
from watchlake.sources.outputs import publish


def engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate watch time, viewers and outcomes by date, genre and device, with all subtotals.

    Distinct viewer counts are not additive, so every subtotal is precomputed for dashboards. The
    ``all_*`` flags distinguish subtotal rows from null dimension values.
    """
    return audience.engagement_totals(inputs.silver(spark, data_dir))


def active_users_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users.

    Each date with activity also reports new users, users at risk of churning and stickiness (the
    ratio of daily to 28-day active users). All counts are exact.
    """
    return audience.active_users(inputs.silver(spark, data_dir))


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and mean number of concurrent streams per hour.

    A stream is keyed by user, device and title. Events are deduplicated to their latest record, and
    each covers the ``watch_seconds`` before its timestamp. Overlaps within a stream count once.
    """
    return concurrency.peak_streams(inputs.silver(spark, data_dir))


def cohort_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new viewers.

    A user's cohort is the week of their first event; weeks start on Monday. Activity in a later
    week counts whether or not the user was active in between.
    """
    return audience.compute_cohort_retention(inputs.silver(spark, data_dir))


def top_titles_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched titles for each genre and week.

    Titles are ranked by positive watch time and grouped by their catalog genre.
    """
    catalog_df = inputs.read(spark, data_dir, "content_catalog")
    return audience.rank_top_titles(inputs.silver(spark, data_dir), catalog_df)


def approx_title_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a viewer sketch per title and day, then estimate each title's reach from the sketches.

    Unlike daily distinct counts, sketches are mergeable, so weekly and all-time (null week)
    estimates need no second pass over the events. The standard error is below 1%.
    """
    sketches_df = estimates.build_viewer_sketches(inputs.silver(spark, data_dir))
    return estimates.estimate_title_reach(publish(sketches_df, out))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily watch time per user.

    Quantiles are reported per date and overall (null date), for feature scaling and outlier
    detection. Each estimate is an observed value within 0.05% of the true rank.
    """
    return estimates.estimate_watch_time_quantiles(gold_daily_watch(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts and titles in the bronze feed.

    Reports values that appear in roughly 0.4% of rows or more. An account with that volume is
    shared or a bot, so its features do not represent an individual user.
    """
    return estimates.find_heavy_hitters(inputs.bronze(spark, data_dir))
