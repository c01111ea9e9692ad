"""Rule-based title recommendations for each user's home screen."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlake.features.genres import sum_watch_time_by_genre
from watchlake.functions.columns import all_not_null
from watchlake.functions.events import is_event_type
from watchlake.operators.lookups import lookup_table
from watchlake.operators.ranking import (
    first_per_group,
    top_unseen_titles,
    top_per_group,
)
from watchlake.schemas import COMPLETE, EVENT_TYPES
from watchlake.sources.scratch import materialize


def continue_watching(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Return each user's most recent titles whose last event is not a completion.

    Timestamp ties resolve to the event type that comes later in the playback lifecycle.
    """
    event_ts = F.col("event_ts")
    last_type = F.coalesce(
        *[
            F.when(
                F.max(F.when(is_event_type(event_type), event_ts)) == F.max(event_ts),
                event_type,
            )
            for event_type in reversed(EVENT_TYPES)
        ]
    )
    unfinished = (
        silver.filter(
            all_not_null("user_id", "content_id", "event_ts")
            & is_event_type(*EVENT_TYPES)
        )
        .groupBy("user_id", "content_id")
        .agg(last_type.alias("last_event_type"), F.max(event_ts).alias("last_event_ts"))
        .filter(F.col("last_event_type") != COMPLETE)
    )
    recent_titles = top_per_group(
        unfinished, ["user_id"], [F.desc("last_event_ts"), "content_id"], limit
    )
    return recent_titles.select(
        "user_id", "position", "content_id", "last_event_type", "last_event_ts"
    )


def recommend_top_genre_titles(
    silver: DataFrame, catalog: DataFrame, limit: int = 10
) -> DataFrame:
    """Recommend top-genre titles each user has not interacted with, ranked by viewer count."""
    key_cols = ["user_id", "content_id"]
    interactions = materialize(
        silver.filter(all_not_null(*key_cols)).select(key_cols).distinct()
    )
    watched_genres = sum_watch_time_by_genre(
        silver.filter(all_not_null("genre"))
    ).filter(F.col("genre_watch_seconds") > 0)
    top_genres = first_per_group(
        watched_genres, ["user_id"], [F.desc("genre_watch_seconds"), "genre"]
    )

    viewer_counts = interactions.groupBy("content_id").agg(
        F.count("*").alias("viewers")
    )
    # The window processes one row per catalog title, regardless of event volume.
    popularity_window = Window.partitionBy("genre").orderBy(
        F.desc("viewers"), "content_id"
    )
    ranked_titles = lookup_table(
        catalog.select("content_id", "genre")
        .join(viewer_counts, "content_id", "left")
        .fillna(0, "viewers")
        .withColumn("chart_rank", F.row_number().over(popularity_window) - 1)
    )
    recommendations = top_unseen_titles(
        top_genres.select("user_id", "genre"),
        ranked_titles,
        interactions,
        ["genre"],
        limit,
    )
    return recommendations.select(
        "user_id",
        "position",
        "content_id",
        F.col("genre").alias("top_genre"),
        "viewers",
    )
