"""Churn labels joined with point-in-time features, for downstream training jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlake.features import daily, genres
from watchlake.functions.columns import all_not_null, sum_or_zero, sum_columns
from watchlake.functions.events import churn_risk
from watchlake.models.training import HISTORY_DAYS
from watchlake.operators.lookups import lookup_table
from watchlake.operators.matching import skew_safe_join
from watchlake.sources.scratch import materialize

_EXAMPLE_KEY = ["user_id", "label_date"]
_RECENT_FEATURES = [
    "watch_seconds_28d",
    "active_days_28d",
    "distinct_titles_28d",
    "completions_28d",
    "abandons_28d",
    "risk_days_28d",
]


def build_churn_examples(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one example per user and label date with a non-null label.

    Conflicting labels resolve to churned. An event counts only if it both occurred and was ingested
    before that date, so the features are point-in-time correct and unaffected by late data.
    """
    outcomes = labels.filter(all_not_null("churned")).groupBy(*_EXAMPLE_KEY)
    outcomes = lookup_table(outcomes.agg(F.max("churned").alias("churned")))
    known_on = F.to_date(F.greatest("event_ts", "bronze_ingested_at")).alias("known_on")
    events = silver.filter(all_not_null("user_id", "event_ts")).select("*", known_on)
    daily_activity = materialize(
        daily.roll_up_activity(daily.activity(events, "known_on"))
    )
    history = skew_safe_join(daily_activity, outcomes, ["user_id"], "inner")
    history = history.filter(F.col("known_on") < F.col("label_date"))
    recent_history = history.filter(
        F.datediff("label_date", "event_date") <= HISTORY_DAYS
    )
    distinct_titles = F.count_distinct("content_id").alias("distinct_titles_28d")
    examples = outcomes
    for features in (
        _lifetime_features(history),
        _recent_activity_features(recent_history),
        recent_history.groupBy(*_EXAMPLE_KEY).agg(distinct_titles),
    ):
        examples = examples.join(features, _EXAMPLE_KEY, "left")
    lifetime_cols = ["last_active_date", "top_genre", "genre_affinity_score"]
    examples = examples.fillna(0, _RECENT_FEATURES).select(
        *outcomes.columns, *lifetime_cols, *_RECENT_FEATURES
    )
    return examples.withColumn(
        "watch_seconds_28d", F.col("watch_seconds_28d").try_cast("long")
    )


def _lifetime_features(history: DataFrame) -> DataFrame:
    genre_totals = history.groupBy(*_EXAMPLE_KEY, "genre").agg(
        F.sum("watch_seconds").try_cast("long").alias("genre_watch_seconds"),
        F.max("event_date").alias("last"),
    )
    last_active = F.max("last").over(Window.partitionBy(*_EXAMPLE_KEY))
    return genres.select_top_genre(
        genre_totals.withColumn("last_active_date", last_active), _EXAMPLE_KEY
    )


def _recent_activity_features(recent_history: DataFrame) -> DataFrame:
    return (
        recent_history.groupBy(*_EXAMPLE_KEY, "event_date")
        .agg(*sum_columns("watch_seconds", "completions", "abandons"))
        .select("*", churn_risk())
        .groupBy(*_EXAMPLE_KEY)
        .agg(
            sum_or_zero("watch_seconds").alias("watch_seconds_28d"),
            F.count("*").alias("active_days_28d"),
            F.sum("completions").alias("completions_28d"),
            F.sum("abandons").alias("abandons_28d"),
            F.count_if("churn_risk_flag").alias("risk_days_28d"),
        )
    )
