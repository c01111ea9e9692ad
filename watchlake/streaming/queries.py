"""Streaming job entry points. Each streams a table from a data directory until it has caught up.

Given a dedicated ``root``, a job resumes from its checkpoint there and reads only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchlake.features.queries import gold_daily_watch
from watchlake.sources import inputs
from watchlake.sources.scratch import new_scratch_path
from watchlake.streaming import layers, monitors, requests, viewers


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate bronze events and count how many times each was delivered.

    The most recently ingested record is kept, even if records arrive late or out of order.
    """
    job = layers.SilverUpsert(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(inputs.stream(spark, data_dir, "bronze_events"))


def stream_gold_user_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the gold table.

    After each micro-batch, the table matches a full rebuild from all rows so far, including late
    events and changes to the all-time top genre.
    """
    job = layers.GoldFeatures(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(inputs.stream(spark, data_dir, "silver_events", once=not root))


def stream_feed_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Monitor each ingestion batch for null devices and unparseable timestamps.

    A batch triggers an alert above 10% null devices or 5% unparseable timestamps.
    """
    job = monitors.FeedHealth(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(inputs.stream(spark, data_dir, "bronze_events"))


def stream_trending_titles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track the top five titles by play starts over a sliding 24-hour window.

    The window slides every six hours. Duplicate starts are counted once, and late events update
    the rankings of their windows.
    """
    job = monitors.TrendingTitles(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(inputs.stream(spark, data_dir, "bronze_events"))


def stream_device_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize events by user and device with a one-hour inactivity gap.

    Open sessions are included, and a late event can merge two sessions.
    """
    job = viewers.DeviceSessions(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(inputs.stream(spark, data_dir, "silver_events", once=not root))


def stream_start_outcomes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match each play start to the first end event within the next four hours.

    A start is ``unresolved`` until a completion or abandon event is received. That event may arrive
    before the start or weeks after it.
    """
    job = viewers.StartOutcomes(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(inputs.stream(spark, data_dir, "silver_events", once=not root))


def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    clock: datetime = datetime(2025, 3, 31),
) -> DataFrame:
    """Emit an alert for each inactivity period that has reached seven days as of ``clock``.

    An alert records whether the user's last event was an abandon and when they returned, if at all.
    A late event within the inactivity period retracts or moves the alert.
    """
    job = viewers.InactivityAlerts(
        spark, root or new_scratch_path(spark, "stream"), clock
    )
    return job.catch_up(inputs.stream(spark, data_dir, "silver_events", once=not root))


def stream_request_enrichment(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich each serving request with the user's latest daily metrics.

    Each request is emitted exactly once, even if it is logged twice or the job restarts. Metrics
    default to zero for unknown users.
    """
    daily_df = gold_daily_watch(spark, data_dir)
    job = requests.RequestEnrichment(
        spark, root or new_scratch_path(spark, "stream"), daily_df
    )
    return job.catch_up(inputs.stream(spark, data_dir, "feature_requests"))
