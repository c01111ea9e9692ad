"""Item-based collaborative filtering: recommend titles watched by viewers of the same titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.lookups import is_broadcastable, lookup_table
from watchlake.operators.overlap import Match, similar_sets
from watchlake.operators.ranking import (
    top_unseen_titles,
    with_global_index,
    top_per_group,
)
from watchlake.operators.tasks import repartition_across_cores
from watchlake.sources.scratch import materialize

NEIGHBOURHOOD = Match(min_shared=3, top=20)

# Added to each title's viewer count to shrink the weights of rarely watched titles.
_DAMPING = 5
_USER_TITLE_KEY = ["user_id", "content_id"]


def recommend(views: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` unseen titles per user. ``views`` must be unique by user and title.

    For each title, the model stores the fraction of its viewers who watch each of its most similar
    titles. A candidate's ``score`` sums these fractions over the user's titles. A small popularity
    bonus breaks ties and ranks the titles that have no similarity score.
    """
    viewer_counts = views.groupBy("content_id").count()
    popularity = with_global_index(
        viewer_counts, [F.desc("count"), "content_id"], "chart_rank"
    )
    popularity = lookup_table(popularity.drop("count"))
    indexed_views = views.join(popularity, "content_id").select("user_id", "chart_rank")
    model = similar_sets(indexed_views.toDF("member", "set_id"), NEIGHBOURHOOD).select(
        F.col("set_id").alias("watched"),
        F.col("other_id").alias("chart_rank"),
        (F.col("shared") / (F.col("set_size") + _DAMPING)).alias("vote"),
    )
    # Each title gives itself a vote of -inf, which excludes watched titles without another join.
    exclusions = popularity.select("chart_rank", "chart_rank", F.lit(float("-inf")))
    personalized = _top_titles_per_user(
        _score_candidates(
            indexed_views.toDF("user_id", "watched"), model.union(exclusions)
        ),
        top_n,
    )

    popular = top_unseen_titles(
        views.select("user_id").distinct(), popularity, views, [], top_n
    )
    candidates = personalized.unionByName(popular, allowMissingColumns=True)
    recommendations = _top_titles_per_user(candidates, top_n).join(
        popularity, "chart_rank"
    )
    return recommendations.select("user_id", "position", "content_id", "score")


def hit_rate(
    recommendations: DataFrame, views: DataFrame, holdout_views: DataFrame
) -> float | None:
    """Return the fraction of users who viewed a recommendation, of those who viewed a candidate."""
    new_views = (
        holdout_views.join(views, _USER_TITLE_KEY, "left_anti")
        .join(lookup_table(views.select("user_id").distinct()), "user_id")
        .join(lookup_table(views.select("content_id").distinct()), "content_id")
    )
    hits = (
        new_views.join(recommendations, _USER_TITLE_KEY, "left")
        .groupBy("user_id")
        .agg(F.count("position"))
    )
    return (
        hits.toDF("user_id", "hits")
        .agg(F.avg((F.col("hits") > 0).cast("double")))
        .first()[0]
    )


def _score_candidates(watched: DataFrame, model: DataFrame) -> DataFrame:
    """Join each watched title to the model to get its votes for candidate titles."""
    model = materialize(model)
    if not is_broadcastable(model):
        return watched.join(model.hint("merge"), "watched")
    # The join fans out about 20x, so repartition by user first to avoid shuffling its output.
    # Skew is bounded: no user has more views or votes than the model has rows.
    return repartition_across_cores(watched, "user_id").join(
        F.broadcast(model), "watched"
    )


def _top_titles_per_user(votes: DataFrame, top_n: int) -> DataFrame:
    """Return each user's ``top_n`` titles by total vote."""
    scored = (
        votes.groupBy("user_id", "chart_rank")
        .agg(F.zeroifnull(F.sum("vote")).alias("vote"))
        .filter(F.col("vote") >= 0)
        .withColumn("score", F.col("vote") + 1e-6 / (1 + F.col("chart_rank")))
    )
    return top_per_group(scored, ["user_id"], [F.desc("score"), "chart_rank"], top_n)
