"""Model play completion as the global completion rate plus user and title biases."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.columns import all_not_null, sum_columns
from watchlake.functions.events import is_event_type
from watchlake.functions.times import at
from watchlake.operators.alternating import run_alternating_updates
from watchlake.operators.lookups import lookup_table
from watchlake.schemas import ABANDON, COMPLETE, EVENT_KEY
from watchlake.sources.scratch import materialize_with_metrics

# Number of pseudo-observations at the expected rate used to shrink each bias toward 0.
SHRINKAGE = 10

_EXAMPLE_KEY = ["user_id", "content_id", "event_ts"]


@dataclass(frozen=True)
class Biases:
    """The ``mean`` completion rate, and the ``outcomes`` and ``bias`` of each user and title."""

    mean: float
    users: DataFrame
    titles: DataFrame

    def adjusted_rates(self) -> DataFrame:
        """Return each user's rate on an average title and each title's rate for an average user."""

        def get_rates(biases: DataFrame, entity_type: str, key: str) -> DataFrame:
            return biases.select(
                F.lit(entity_type).alias("entity_type"),
                F.col(key).alias("entity_id"),
                "outcomes",
                (F.col("bias") + self.mean).alias("adjusted_rate"),
            )

        return get_rates(self.users, "user", "user_id").union(
            get_rates(self.titles, "title", "content_id")
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``completion_probability``, using zero bias for unknown users and titles.

        Biases are converted to log odds using the slope of the logit at the mean.
        """
        mean = min(max(self.mean, 0.01), 0.99)
        users = self.users.select("user_id", F.col("bias").alias("user_bias"))
        titles = self.titles.select("content_id", F.col("bias").alias("title_bias"))
        bias = F.zeroifnull("user_bias") + F.zeroifnull("title_bias")
        log_odds = math.log(mean / (1 - mean)) + bias / (mean * (1 - mean))
        return (
            examples.join(lookup_table(users), "user_id", "left")
            .join(lookup_table(titles), "content_id", "left")
            .select(
                *examples.columns,
                (1 / (1 + F.exp(-log_odds))).alias("completion_probability")
            )
        )


def fit_biases(silver: DataFrame, iterations: int = 10) -> Biases:
    """Fit the biases by alternating least squares, titles first, starting from 0."""
    pairs, metrics = materialize_with_metrics(
        _filter_outcome_events(silver)
        .select(*EVENT_KEY)
        .distinct()
        .groupBy("user_id", "content_id")
        .agg(
            F.count("*").alias("outcomes"),
            F.count_if(is_event_type(COMPLETE)).alias("completions"),
        ),
        mean=F.coalesce(F.sum("completions") / F.sum("outcomes"), F.lit(0.5)),
    )
    # Fit each side's bias to the residual after subtracting the mean and the other side's bias.
    residual = F.col("completions") - F.col("outcomes") * (
        metrics["mean"] + F.col("bias")
    )
    bias = (F.sum(residual) / (F.sum("outcomes") + SHRINKAGE)).alias("bias")

    initial_biases = (
        pairs.withColumn("bias", F.lit(0.0)).groupBy("content_id").agg(bias)
    )
    titles = lookup_table(
        run_alternating_updates(pairs, initial_biases, [bias], iterations - 1)
    )
    return Biases(
        metrics["mean"],
        pairs.join(titles, "content_id")
        .groupBy("user_id")
        .agg(*sum_columns("outcomes"), bias),
        pairs.groupBy("content_id")
        .agg(*sum_columns("outcomes"))
        .join(titles, "content_id"),
    )


def train_and_score(
    silver: DataFrame, scored_from: datetime, iterations: int = 3
) -> DataFrame:
    """Train on plays that ended before ``scored_from`` and score the remaining plays."""
    is_history = F.col("event_ts") < at(scored_from)
    examples = (
        _filter_outcome_events(silver.filter(~is_history))
        .groupBy(*_EXAMPLE_KEY)
        .agg(F.bool_or(is_event_type(COMPLETE)).alias("completed"))
    )
    return fit_biases(silver.filter(is_history), iterations).score(examples)


def _filter_outcome_events(silver: DataFrame) -> DataFrame:
    return silver.filter(all_not_null(*_EXAMPLE_KEY) & is_event_type(COMPLETE, ABANDON))
