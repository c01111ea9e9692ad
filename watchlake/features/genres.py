"""Genre affinity: each genre's share of a user's watch time. Null is treated as its own genre."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.columns import all_not_null, decimal_sum
from watchlake.functions.events import event_date, has_watch_time
from watchlake.functions.times import at
from watchlake.schemas import GENRES

_NEGLIGIBLE_SHARE = 1e-200


def sum_watch_time_by_genre(events: DataFrame) -> DataFrame:
    """Return all-time ``genre_watch_seconds`` per user and genre, excluding null users."""
    return (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id", "genre")
        .agg(F.try_sum("watch_seconds").try_cast("long").alias("genre_watch_seconds"))
    )


def compute_genre_affinity(events: DataFrame) -> DataFrame:
    """Return the watch time, share of the user's total and rank for each user and genre."""
    ranked = _rank_genres(sum_watch_time_by_genre(events), ["user_id"])
    return ranked.withColumnRenamed("total", "total_watch_seconds_all_time")


def top_genre(events: DataFrame) -> DataFrame:
    """Return each user's ``top_genre`` and its watch time share, ``genre_affinity_score``."""
    return select_top_genre(sum_watch_time_by_genre(events))


def select_top_genre(
    genre_totals: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Select the top genre per ``keys`` from rows shaped like :func:`sum_watch_time_by_genre`'s."""
    return (
        _rank_genres(genre_totals, keys)
        .filter(F.col("genre_rank") == 1)
        .withColumnRenamed("genre", "top_genre")
        .drop("genre_watch_seconds", "total", "genre_rank")
    )


def compute_point_in_time_top_genre(silver: DataFrame) -> DataFrame:
    """Return each user's top genre as of the end of each active day.

    Unlike gold's all-time top genre, this is safe to train on: no row depends on later events.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    genre_window = Window.partitionBy("user_id", "genre").orderBy("event_date")
    # Forward-fill a genre's running total over the user's active days until it is watched again.
    last_valid_day = F.coalesce(
        F.lead("day").over(genre_window) - 1,
        F.max("day").over(Window.partitionBy("user_id")),
    )
    running_total = F.sum("seconds").over(genre_window).try_cast("long")
    daily_snapshots = (
        silver.filter(all_not_null("user_id", "event_ts"))
        .groupBy("user_id", "genre", event_date())
        .agg(decimal_sum("watch_seconds").alias("seconds"))
        .withColumn("day", F.dense_rank().over(user_window))
        .withColumns({"genre_watch_seconds": running_total, "until": last_valid_day})
        .withColumn("day", F.explode(F.sequence("day", "until")))
        .withColumn(
            "event_date", F.max("event_date").over(Window.partitionBy("user_id", "day"))
        )
    )
    return (
        _rank_genres(daily_snapshots, ["user_id", "day"])
        .filter(F.col("genre_rank") == 1)
        .select(
            "user_id",
            "event_date",
            F.col("total").alias("watch_seconds_to_date"),
            F.col("genre").alias("top_genre"),
            "genre_affinity_score",
        )
    )


def compute_decayed_genre_affinity(
    silver: DataFrame, before: datetime, half_life_days: float = 14
) -> DataFrame:
    """Return genre shares with watch time decayed exponentially, halving every ``half_life_days``.

    Age is measured from the user's own latest day, so inactivity does not erase their preferences.
    """
    user_window = Window.partitionBy("user_id")
    age_days = F.datediff(F.max("event_date").over(user_window), "event_date")
    share = F.col("weight") / F.sum("weight").over(user_window)
    return (
        silver.filter(
            all_not_null("user_id")
            & has_watch_time()
            & (F.col("event_ts") < at(before))
        )
        .groupBy("user_id", "genre", event_date())
        .agg(decimal_sum("watch_seconds").alias("seconds"))
        .withColumn("weight", F.col("seconds") * F.pow(0.5, age_days / half_life_days))
        .groupBy("user_id", "genre")
        .agg(F.sum("weight").alias("weight"), F.max("event_date").alias("last_watched"))
        .select(
            "user_id",
            "genre",
            F.when(share < _NEGLIGIBLE_SHARE, 0.0)
            .otherwise(share)
            .alias("decayed_share"),
            "last_watched",
        )
    )


def pivot_genre_shares(silver: DataFrame) -> DataFrame:
    """Return one row per user with a ``<genre>_share`` column per genre, plus ``other_share``."""
    is_known_genre = F.coalesce(F.col("genre").isin(*GENRES), F.lit(False))
    filters = {
        f"{genre.replace('-', '_')}_share": F.col("genre") == genre for genre in GENRES
    }
    filters["other_share"] = ~is_known_genre
    genre_seconds = (
        silver.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            *[
                _sum_viewed_seconds(condition).alias(name)
                for name, condition in filters.items()
            ]
        )
    )
    total = F.greatest(sum(map(F.col, filters)), F.lit(1))
    return genre_seconds.withColumns({name: F.col(name) / total for name in filters})


def build_genre_vectors(silver: DataFrame) -> DataFrame:
    """Return a ``vector`` of shares in ``GENRES`` order for each user who watched any of them."""
    total = decimal_sum("watch_seconds")
    shares = [_sum_viewed_seconds(F.col("genre") == genre) / total for genre in GENRES]
    return (
        silver.filter(
            all_not_null("user_id") & has_watch_time() & F.col("genre").isin(*GENRES)
        )
        .groupBy("user_id")
        .agg(F.array(*shares).alias("vector"))
    )


def _sum_viewed_seconds(condition: Column) -> Column:
    seconds = F.when(condition & has_watch_time(), F.col("watch_seconds"))
    return F.zeroifnull(decimal_sum(seconds)).cast("double")


def _rank_genres(genre_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each genre's score and rank per ``keys``. Scores are 0 unless the total is positive."""
    window = Window.partitionBy(*keys)
    total = F.col("total")
    score = F.when(total > 0, F.col("genre_watch_seconds") / total).otherwise(0.0)
    rank_order = [F.desc_nulls_last("genre_affinity_score"), F.asc_nulls_last("genre")]
    return (
        genre_totals.withColumn("total", F.try_sum("genre_watch_seconds").over(window))
        .withColumn("genre_affinity_score", score)
        .withColumn("genre_rank", F.row_number().over(window.orderBy(*rank_order)))
    )
