"""Feature queries over a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from watchlake.features import daily, genres, history, plays, serving, sessions, titles
from watchlake.sources import inputs
from watchlake.sources.outputs import publish


def gold_daily_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily metrics, the part of gold that later days never change.

    These are watch time, distinct titles, completions, abandons and the churn flag.
    """
    return daily.compute_daily_metrics(daily.activity(inputs.silver(spark, data_dir)))


def gold_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's all-time top genre with its share of their watch time.

    Ties are broken by genre name, ascending. The share is 0 unless the total is positive.
    """
    return genres.top_genre(inputs.silver(spark, data_dir))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's watch time, share and rank for every genre.

    Gold keeps only the top-ranked row. Null is treated as its own genre, and all shares are 0 for a
    user whose total is not positive.
    """
    return genres.compute_genre_affinity(inputs.silver(spark, data_dir))


def user_genre_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot genre shares into one fixed-width row per user.

    Models need a fixed schema: one column per known genre, and one for all other or null genres.
    Only positive watch time counts.
    """
    return genres.pivot_genre_shares(inputs.silver(spark, data_dir))


def user_decayed_genre_affinity(
    spark: SparkSession, data_dir: str, before: datetime = datetime(2025, 3, 31)
) -> DataFrame:
    """Return recency-weighted genre shares.

    Watch time decays with a two-week half-life, so recent preferences outweigh older ones. Each row
    also includes the date the user last watched the genre.
    """
    return genres.compute_decayed_genre_affinity(inputs.silver(spark, data_dir), before)


def user_top_genre_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top genre as of each active day.

    Gold writes the current top genre to all historical rows. These rows use only events up to their
    own date, so use them for training to avoid data leakage.
    """
    return genres.compute_point_in_time_top_genre(inputs.silver(spark, data_dir))


def churn_risk_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 7-day churn flag and its streak length.

    A single day's activity can set gold's daily flag. Here a user is flagged on an active day only
    with no completions and at least one abandon in seven days. The streak counts active days.
    """
    return history.compute_trailing_churn_risk(inputs.silver(spark, data_dir))


def user_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 28-day watch time and distinct titles, plus 28-day active days.

    There is one row per user and active day. Windows span calendar days up to and including the
    row's date, and each title counts once per window.
    """
    return history.compute_rolling_features(inputs.silver(spark, data_dir))


def user_lifetime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's full history into one row.

    It holds their first and last event times, active days, watch time, distinct titles, completion
    rate and most used device. Events with a null timestamp still count toward the totals.
    """
    return history.build_lifetime_profile(inputs.silver(spark, data_dir))


def user_title_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-title implicit feedback table.

    Recommenders train on it. Each pair has its starts, outcomes, positive watch time, latest event
    time and the title's share of that user's watch time.
    """
    return titles.build_interactions(inputs.silver(spark, data_dir))


def title_daily_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the daily title features table.

    One row per title and day holds its viewers, first-time viewers, watch time, starts, outcomes
    and completion rate. Name and genre come from the catalog rather than from player events.
    """
    catalog = inputs.read(spark, data_dir, "content_catalog")
    daily_metrics = titles.compute_title_daily_metrics(
        inputs.silver(spark, data_dir), catalog
    )
    return publish(daily_metrics, out, partition_by="event_date")


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a one-hour inactivity gap.

    Sessions are numbered per user and can span midnight. Each has its start and end time, event
    count, watch time, distinct titles and outcomes.
    """
    return sessions.sessions(inputs.silver(spark, data_dir))


def playback_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playback attempts with their outcome, pause count and watch time.

    A play runs from a start to the user's first completion or abandonment of that title, and stays
    open if there is none before the next start. Events are deduplicated first.
    """
    return plays.build_playback_attempts(inputs.silver(spark, data_dir))


def serving_latest_features(
    spark: SparkSession,
    data_dir: str,
    published_on: date = date(2025, 3, 31),
    out: str | None = None,
) -> DataFrame:
    """Overwrite the serving table with each user's latest gold row.

    Only days that ended before ``published_on`` qualify. ``age_days`` tells the serving layer how
    stale the features are.
    """
    gold = daily.user_features(inputs.silver(spark, data_dir))
    return publish(serving.get_latest_features(gold, published_on), out)


def serving_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged request to the features that were final at request time.

    To prevent data leakage, features come from the user's last active day before the request date.
    They are null if there is no such day. Requests are deduplicated first.
    """
    requests = inputs.read(spark, data_dir, "feature_requests").distinct()
    return serving.join_features_as_of(
        requests, gold_daily_watch(spark, data_dir), "requested_at"
    )
