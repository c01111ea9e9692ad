"""Churn prediction: a backtest of the baseline churn flag and a logistic regression model."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.features.daily import activity, compute_daily_metrics
from watchlake.features.serving import join_features_as_of
from watchlake.functions.columns import all_not_null, alias_columns
from watchlake.models import training
from watchlake.sources.scratch import materialize

CASE = ["user_id", "label_date"]


def outcomes(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by user and label date; ``churned`` is true if any duplicate is true."""
    return labels.groupBy(*CASE).agg(F.bool_or("churned").alias("churned"))


def backtest_flag(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate the churn flag from each user's last active day against outcomes, per label date."""
    labelled = outcomes(labels.filter(all_not_null("churned")))
    joined = join_features_as_of(
        labelled, compute_daily_metrics(activity(silver)), "label_date"
    )
    flagged = F.coalesce("churn_risk_flag", F.lit(False))
    churned = F.col("churned")
    true_positives = F.count_if(flagged & churned)
    return joined.groupBy("label_date").agg(
        true_positives.alias("true_positives"),
        F.count_if(flagged & ~churned).alias("false_positives"),
        F.count_if(~flagged & churned).alias("false_negatives"),
        F.count_if(~flagged & ~churned).alias("true_negatives"),
        F.try_divide(true_positives, F.count_if(flagged)).alias("flag_precision"),
        F.try_divide(true_positives, F.count_if(churned)).alias("flag_recall"),
    )


def build_examples(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one labelled example per user and label date, using only events before that date."""
    features = alias_columns(training.viewing_features())
    return (
        outcomes(labels)
        .join(training.aggregate_user_days(silver), "user_id", "left")
        .withColumn("age", F.datediff("label_date", "event_date"))
        .groupBy(*CASE, "churned")
        .agg(training.past("events").alias("prior_events"), *features)
    )


def train_and_score(
    silver: DataFrame, labels: DataFrame, scored_from: date, model_path: str
) -> DataFrame:
    """Train on examples before ``scored_from``, save the model and score the remaining examples."""
    examples = materialize(build_examples(silver, labels))
    should_score = F.col("label_date") >= F.lit(scored_from)
    train_df = examples.filter(~should_score & all_not_null("churned"))
    estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    model = training.fit(
        estimator, train_df.withColumn("label", F.col("churned").cast("double"))
    )
    if model is None:
        return examples.filter(should_score).withColumn("churn_probability", F.lit(0.5))
    model.save(model_path)
    return score(examples.filter(should_score), model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``churn_probability`` to rows from :func:`build_examples`."""
    scored = PipelineModel.load(model_path).transform(examples)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*examples.columns, probability.alias("churn_probability"))
