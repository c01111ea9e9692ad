"""Forecast each user's watch time for the coming week with ridge regression on log hours."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchlake.functions.columns import alias_columns, sum_columns
from watchlake.models import training
from watchlake.operators.lookups import lookup_table
from watchlake.sources.scratch import materialize

_MEASURES = ("seconds", "active_days", "completions", "abandons")
# Keeps the forecast finite for accounts far outside the training distribution.
_MAX_LOG_HOURS = 50.0


def forecast(silver: DataFrame, week_start: date) -> DataFrame:
    """Predict watch hours in the week starting at ``week_start`` for every user seen before it.

    The model trains on all earlier weeks, using features as of the start of each week.
    ``true_hours`` is the week's total in silver so far, and never leaks into the prediction.
    """
    features = materialize(build_weekly_features(silver, week_start))
    train_df = features.filter(F.col("weight") > 0).withColumn(
        "label", F.log1p("true_hours")
    )
    forecast_df = features.filter(F.col("week") == 0)
    ridge = LinearRegression(regParam=0.02, solver="normal", weightCol="weight")
    model = training.fit(ridge, train_df)
    if model is None:
        predicted = F.col("last_week_hours")
    else:
        forecast_df = model.transform(forecast_df)
        predicted = F.expm1(
            F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_HOURS))
        )
    return forecast_df.select(
        "user_id", "last_week_hours", predicted.alias("predicted_hours"), "true_hours"
    )


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the RMSLE of the model, the last-week baseline and the best constant baseline."""
    label = F.log1p("true_hours")
    predictions = {"model": "predicted_hours", "last_week": "last_week_hours"}
    rmsle = {
        name: F.sqrt(F.avg((F.log1p(hours) - label) ** 2))
        for name, hours in predictions.items()
    }
    return (
        forecasts.agg(*alias_columns(rmsle), F.stddev_pop(label).alias("constant"))
        .first()
        .asDict()
    )


def build_weekly_features(silver: DataFrame, week_start: date) -> DataFrame:
    """Build features and hours for each week after a user's first, up to ``week_start`` (week 0).

    Once inactivity exceeds the feature lookback, further inactive weeks have identical features.
    They collapse into one row, whose ``weight`` counts those in which silver has any event, so an
    event from 1970 adds a few rows rather than thousands. Week 0 has a null weight.
    """
    weekly = materialize(_aggregate_weekly(silver, week_start))
    user_window = Window.partitionBy("user_id").orderBy("week")

    def lookback_window(days: int | None = None) -> WindowSpec:
        return user_window.rangeBetween(
            -days // 7 if days else Window.unboundedPreceding, -1
        )

    def trailing_sum(measure: str, days: int | None) -> Column:
        return F.zeroifnull(F.sum(measure).over(lookback_window(days)))

    tenure_days = 7 * F.col("week") - F.min("first_day").over(lookback_window())
    recency_days = 7 * F.col("week") - F.max("last_day").over(lookback_window())
    return (
        weekly.join(lookup_table(_build_week_calendar(weekly)), "week")
        .select(
            "user_id",
            "week",
            (F.lead("passed").over(user_window) - F.col("passed")).alias("weight"),
            tenure_days.alias("oldest"),
            (trailing_sum("seconds", 7) / 3600).alias("last_week_hours"),
            (F.zeroifnull("seconds") / 3600).alias("true_hours"),
            *alias_columns(
                training.build_features(trailing_sum, tenure_days, recency_days)
            ),
        )
        .filter(F.col("oldest").isNotNull())
    )


def _aggregate_weekly(silver: DataFrame, week_start: date) -> DataFrame:
    """Sum measures per user and week, padding with null rows after active weeks and for week 0."""
    day = F.datediff("event_date", F.lit(week_start))
    active_weeks = (
        training.aggregate_user_days(silver)
        .filter(day < 7)
        .groupBy("user_id", F.floor(day / 7).alias("week"))
        .agg(
            *sum_columns(*_MEASURES),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    end_week = F.least(F.col("week") + training.HISTORY_DAYS // 7 + 1, F.lit(0))
    week_spine = F.explode(
        F.array_append(F.sequence("week", end_week), F.lit(0).cast("long"))
    )
    is_source_week = F.col("week") == F.col("following")
    aggs = {
        name: F.max(F.when(is_source_week, F.col(name)))
        for name in active_weeks.columns[2:]
    }
    return (
        active_weeks.withColumn("following", week_spine)
        .groupBy("user_id", "following")
        .agg(*alias_columns(aggs))
        .withColumnRenamed("following", "week")
    )


def _build_week_calendar(weekly: DataFrame) -> DataFrame:
    """Return one row per calendar week with the number of earlier weeks that have events."""
    prior_window = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weekly.groupBy("week").agg(F.max("active_days").alias("active"))
    return weeks.select("week", F.count("active").over(prior_window).alias("passed"))
