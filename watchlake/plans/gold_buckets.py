"""Gold bucketed by user, so changes to a few users rewrite only their buckets.

The all-time top genre is denormalized onto all of a user's rows, so one event can change them all.
Each row therefore stores that day's watch time per genre, which lets top genres be recomputed from
the bucket alone. Events are read only for the dates that changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.features import daily, genres
from watchlake.features.daily import USER_DAY_KEY
from watchlake.operators.matching import skew_safe_join
from watchlake.sources.lake import USER_BUCKET, Lake
from watchlake.sources.scratch import cached
from watchlake.sources.tables import Partition, build_partition_filter


def build(lake: Lake, activity: DataFrame) -> int:
    """Overwrite gold with features built from all :func:`~watchlake.features.daily.activity`."""
    return lake.bucketed_gold.replace(
        _with_top_genre(_bucketed_user_days(lake, activity), activity)
    )


def update(lake: Lake, activity: DataFrame, dates: Sequence[str | None]) -> int:
    """Update gold from the complete ``activity`` for ``dates``; return the number of rows written.

    Only buckets with a changed user-day row are read in full and rewritten.
    """
    gold = lake.bucketed_gold
    gold.finish_rewrites()
    date_filter = build_partition_filter("event_date", dates)
    with cached(_bucketed_user_days(lake, activity)) as recomputed:
        existing = gold.read().select(recomputed.columns)
        changed_partitions = _find_changed_partitions(
            recomputed, existing.filter(date_filter)
        )
        if not changed_partitions:
            return 0
        bucket_filter = build_partition_filter(
            USER_BUCKET, [bucket for _, bucket in changed_partitions]
        )
        merged = (
            existing.filter(~date_filter).unionByName(recomputed).filter(bucket_filter)
        )
        genre_history = merged.select("user_id", F.inline("genres_of_day"))
        return gold.rewrite(_with_top_genre(merged, genre_history), changed_partitions)


def _with_top_genre(user_days: DataFrame, genre_history: DataFrame) -> DataFrame:
    return user_days.join(genres.top_genre(genre_history), "user_id", "left")


def _bucketed_user_days(lake: Lake, activity: DataFrame) -> DataFrame:
    total_seconds = F.sum(F.col("watch_seconds").cast("decimal(28)")).alias(
        "watch_seconds"
    )
    genre_totals = F.sort_array(F.collect_list(F.struct("genre", "watch_seconds")))
    by_genre = activity.groupBy(*USER_DAY_KEY, "genre").agg(total_seconds)
    by_day = by_genre.groupBy(*USER_DAY_KEY).agg(genre_totals.alias("genres_of_day"))
    user_days = skew_safe_join(
        daily.compute_daily_metrics(activity), by_day, USER_DAY_KEY, "inner"
    )
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(lake.user_buckets))
    return user_days.withColumn(USER_BUCKET, bucket.cast("int"))


def _find_changed_partitions(new: DataFrame, old: DataFrame) -> list[Partition]:
    """Return the (date, bucket) partitions with a row present in only one of the inputs."""
    diff = new.unionByName(old).groupBy(new.columns).count().filter(F.col("count") == 1)
    partitions = diff.select(
        *[F.col(name).cast("string") for name in ("event_date", USER_BUCKET)]
    )
    return [tuple(row) for row in partitions.distinct().collect()]
