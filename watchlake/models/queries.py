"""Train and score models over a data directory. Holdout metrics are logged at INFO level."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.features.titles import get_title_viewers
from watchlake.functions.times import at
from watchlake.models import (
    churn,
    completion,
    embeddings,
    forecast,
    recommender,
    segments,
)
from watchlake.models.training import area_under_roc
from watchlake.models.training_set import build_churn_examples
from watchlake.sources import inputs
from watchlake.sources.outputs import publish
from watchlake.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)


def churn_flag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily churn flag against actual cancellations, per label date.

    Each labelled user's prediction is the flag from their last active day before the label date.
    The result is a confusion matrix with precision and recall: the baseline for a churn model.
    """
    labels = inputs.read(spark, data_dir, "churn_labels")
    return churn.backtest_flag(inputs.silver(spark, data_dir), labels)


def churn_training_set(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each churn label with point-in-time features as of its label date.

    Events that occurred or were ingested on or after that date are excluded, to avoid leaking data
    that would be unavailable in production. Re-exporting overwrites the earlier rows.
    """
    labels = inputs.read(spark, data_dir, "churn_labels")
    return publish(
        build_churn_examples(inputs.silver(spark, data_dir), labels), out, "label_date"
    )


def churn_model_scores(
    spark: SparkSession,
    data_dir: str,
    scored_from: date = date(2025, 3, 31),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a churn model, then score current subscribers with the saved model.

    A logistic regression on recent viewing is trained on labels before ``scored_from``. Features
    use only events before the label date.
    """
    labels = inputs.read(spark, data_dir, "churn_labels")
    model_path = model_path or new_scratch_path(spark, "churn-model")
    scored = churn.train_and_score(
        inputs.silver(spark, data_dir), labels, scored_from, model_path
    )
    auc = area_under_roc(scored, "churn_probability", "churned")
    log.info("Churn model at %s: area under the ROC curve %s", model_path, auc)
    return scored.select(*churn.CASE, "prior_events", "churn_probability")


def completion_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user and title completion rates, each adjusted for the other's bias.

    Raw rates are confounded: a user's rate depends on the titles they pick, and a title's on its
    audience. Rates with few outcomes are shrunk toward the global mean.
    """
    return completion.fit_biases(inputs.silver(spark, data_dir)).adjusted_rates()


def completion_model_scores(
    spark: SparkSession,
    data_dir: str,
    scored_from: datetime = datetime(2025, 3, 17),
    out: str | None = None,
) -> DataFrame:
    """Predict completion probability for plays from ``scored_from`` on, training on earlier plays.

    The score combines the user and title biases. Unknown users and titles are treated as average.
    """
    scored = publish(
        completion.train_and_score(inputs.silver(spark, data_dir), scored_from), out
    )
    auc = area_under_roc(scored, "completion_probability", "completed")
    log.info("Completion model: area under the ROC curve %s", auc)
    return scored


def title_recommender(
    spark: SparkSession,
    data_dir: str,
    history_before: datetime = datetime(2025, 3, 17),
    out: str | None = None,
) -> DataFrame:
    """Overwrite the serving table with ten unwatched title recommendations per user.

    The model trains on views before ``history_before``, and its hit rate is measured on the
    remaining views.
    """
    silver = inputs.silver(spark, data_dir)
    is_history = F.col("event_ts") < at(history_before)
    views = materialize(get_title_viewers(silver.filter(is_history)))
    recommended = publish(recommender.recommend(views), out)
    hit_rate = recommender.hit_rate(
        recommended, views, get_title_viewers(silver.filter(~is_history))
    )
    log.info("Title recommender: hit rate %s", hit_rate)
    return recommended


def viewer_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign each user to one of eight segments, and write the segment centroids and sizes.

    Segments are k-means clusters of genre shares. A user's distance to the centroid indicates how
    typical they are of their segment.
    """
    segmentation = segments.learn_segments(inputs.silver(spark, data_dir))
    publish(segmentation.centres, out)
    return segmentation.members


def watch_time_forecast(
    spark: SparkSession, data_dir: str, week_start: date = date(2025, 3, 24)
) -> DataFrame:
    """Predict each user's watch hours for the week starting at ``week_start``.

    The model uses only data from before that week. Its error is logged alongside the last-week and
    constant baselines.
    """
    forecasts = forecast.forecast(inputs.silver(spark, data_dir), week_start)
    errors = forecast.evaluate_forecasts(forecasts)
    log.info("Watch time forecast: root mean square log errors %s", errors)
    return forecasts.drop("true_hours")


def title_embeddings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the title embeddings table.

    Titles with at least five starts get 16-dimensional unit vectors, which are similar when their
    audiences overlap. The catalog genre is joined for inspection only and is not used in training.
    """
    genres = inputs.read(spark, data_dir, "content_catalog").select(
        "content_id", "genre"
    )
    vectors = embeddings.fit_title_embeddings(inputs.silver(spark, data_dir))
    with_genres = vectors.join(genres, "content_id", "left")
    return publish(
        with_genres.select("content_id", "starts", "genre", "embedding"), out
    )
