"""Streaming enrichment of serving requests with user features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.features.serving import get_latest_per_user
from watchlake.operators.lookups import lookup_table
from watchlake.schemas import DATE, FEATURE_REQUESTS, BOOLEAN, LONG, build_schema
from watchlake.sources.tables import get_partition_values
from watchlake.streaming.daily_log import DailyLog
from watchlake.streaming.runner import StreamJob


class RequestEnrichment(StreamJob):
    """Deduplicate requests and enrich each with the user's latest daily metrics.

    ``daily_df`` holds metrics per user and day and is read once, when the job is created. Unknown
    users get a null feature date, zero metrics and a false churn risk flag.
    """

    SCHEMA = build_schema(
        FEATURE_REQUESTS,
        feature_date=DATE,
        total_watch_seconds=LONG,
        completions=LONG,
        abandons=LONG,
        churn_risk_flag=BOOLEAN,
    )
    DEFAULTS = {
        "total_watch_seconds": 0,
        "completions": 0,
        "abandons": 0,
        "churn_risk_flag": False,
    }

    def __init__(self, spark: SparkSession, root: str, daily_df: DataFrame):
        super().__init__(spark, root)
        latest_df = get_latest_per_user(daily_df).withColumnRenamed(
            "event_date", "feature_date"
        )
        self.features = lookup_table(
            latest_df.select("user_id", "feature_date", *self.DEFAULTS)
        )
        self.answers = DailyLog(
            spark, f"{root}/answers", build_schema(self.SCHEMA, day=DATE), "day"
        )

    def fold(self, batch_df: DataFrame, load_id: int) -> None:
        # Duplicate requests share a timestamp, so deduplication needs only that day's partition.
        pending_df = batch_df.withColumn("day", F.to_date("requested_at")).distinct()
        if load_id > 1:
            existing_df = self.answers.read(
                get_partition_values(pending_df, "day"), before=load_id
            )
            pending_df = pending_df.join(existing_df, "request_id", "left_anti")
        enriched_df = pending_df.join(self.features, "user_id", "left").fillna(
            self.DEFAULTS
        )
        self.answers.store(enriched_df, load_id)

    def read(self) -> DataFrame:
        return self.answers.read().drop("day")
