"""Latest and point-in-time lookups of daily features for the serving layer."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlake.features.daily import USER_DAY_KEY
from watchlake.functions.columns import all_not_null
from watchlake.operators.ranking import first_per_group


def get_latest_per_user(daily: DataFrame) -> DataFrame:
    """Return the latest row for each user, ignoring rows with a null user or date."""
    return first_per_group(
        daily.filter(all_not_null(*USER_DAY_KEY)), ["user_id"], [F.desc("event_date")]
    )


def get_latest_features(gold: DataFrame, published_on: date) -> DataFrame:
    """Return each user's latest gold row before ``published_on``, with its ``age_days``."""
    completed_days = gold.filter(F.col("event_date") < F.lit(published_on))
    age_days = F.datediff(F.lit(published_on), "event_date")
    return get_latest_per_user(completed_days).withColumn("age_days", age_days)


def join_features_as_of(
    df: DataFrame, daily: DataFrame, timestamp_col: str
) -> DataFrame:
    """As-of join ``daily`` features from the user's last active day before ``timestamp_col``'s day.

    The matched day is added as ``feature_date``. The lookup runs once per user and request date, in
    a window bounded by the number of days. ``df`` itself only takes part in an equi-join, whose
    skewed partitions Spark can split.
    """
    feature_cols = daily.drop(*USER_DAY_KEY).columns
    df = df.withColumn("_day", F.to_date(timestamp_col))
    join_keys = ["user_id", "_day"]
    available_features = daily.filter(all_not_null(*USER_DAY_KEY)).select(
        "user_id",
        F.date_add("event_date", 1).alias("_day"),
        F.struct(F.col("event_date").alias("feature_date"), *feature_cols).alias(
            "_offer"
        ),
    )
    request_keys = df.filter(all_not_null(*join_keys)).select(join_keys).distinct()
    latest_features = F.max("_offer").over(
        Window.partitionBy("user_id").orderBy("_day")
    )
    matched_features = (
        available_features.unionByName(request_keys, allowMissingColumns=True)
        .withColumn("_found", latest_features)
        .filter(F.col("_offer").isNull())
        .select(*join_keys, "_found.*")
    )
    joined = df.join(matched_features, join_keys, "left")
    return joined.select(*df.columns, "feature_date", *feature_cols).drop("_day")
