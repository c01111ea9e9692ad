"""Shared feature engineering, training and evaluation helpers for the supervised models."""

import logging
from collections.abc import Callable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.columns import all_not_null, sum_or_zero
from watchlake.functions.events import (
    event_date,
    outcome_counts,
    plausible_watch_seconds,
)

log = logging.getLogger(__name__)

HISTORY_DAYS = 28


def aggregate_user_days(silver: DataFrame) -> DataFrame:
    """Aggregate event counts, plausible watch time and outcomes per non-null user and day."""
    return (
        silver.filter(all_not_null("user_id", "event_ts"))
        .groupBy("user_id", event_date())
        .agg(
            F.count("*").alias("events"),
            F.lit(1).alias("active_days"),
            sum_or_zero(plausible_watch_seconds()).alias("seconds"),
            *outcome_counts(),
        )
    )


def past(value: Column | str, days: int | None = None) -> Column:
    """Sum ``value`` over the last ``days`` before the cutoff, or all earlier days if ``None``.

    Applies to :func:`aggregate_user_days` rows with an added ``age`` column: the number of days
    before the cutoff, where 1 is the previous day.
    """
    age = F.col("age")
    value = F.col(value) if isinstance(value, str) else value
    return sum_or_zero(
        F.when(age >= 1 if days is None else age.between(1, days), value)
    )


def viewing_features() -> dict[str, Column]:
    """Return aggregate expressions for a user's viewing before the cutoff; see :func:`past`."""
    age = F.when(F.col("age") >= 1, F.col("age"))
    return build_features(past, F.max(age), F.min(age))


def build_features(
    lookback_sum: Callable[[str, int | None], Column], max_age: Column, min_age: Column
) -> dict[str, Column]:
    """Build feature columns from lookback sums and the ages of the first and last active days."""
    history_weeks = F.least(max_age, F.lit(HISTORY_DAYS)) / 7

    def abandon_share(days: int | None) -> Column:
        abandons = lookback_sum("abandons", days)
        return (abandons + 1) / (abandons + lookback_sum("completions", days) + 3)

    return {
        "hours_7d": F.log1p(lookback_sum("seconds", 7) / 3600),
        "hours_14d": F.log1p(lookback_sum("seconds", 14) / 3600),
        "hours_per_week": F.log1p(
            lookback_sum("seconds", HISTORY_DAYS) / 3600 / history_weeks
        ),
        "active_days_7d": F.log1p(lookback_sum("active_days", 7)),
        "active_days_per_week": F.log1p(
            lookback_sum("active_days", HISTORY_DAYS) / history_weeks
        ),
        "days_silent": F.log(F.least(min_age, F.lit(HISTORY_DAYS))),
        "abandon_share_14d": abandon_share(14),
        "abandon_share": abandon_share(None),
    }


def fit(estimator: Estimator, examples: DataFrame) -> PipelineModel | None:
    """Fit a model of ``label`` on :func:`viewing_features`, or return ``None`` for empty input."""
    if examples.isEmpty():
        log.warning("Nothing to learn from for %s", type(estimator).__name__)
        return None
    assembler = VectorAssembler(
        inputCols=list(viewing_features()), outputCol="features"
    )
    return Pipeline(stages=[assembler, estimator]).fit(examples)


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC over the labelled rows, or ``None`` unless both classes are present."""
    labelled = predictions.filter(all_not_null(label_col)).select(
        score_col, F.col(label_col).cast("double").alias("label")
    )
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labelled)
