"""Streaming monitors for the bronze feed."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchlake.functions.columns import all_not_null, sum_columns
from watchlake.functions.events import is_event_type
from watchlake.functions.times import parse_timestamp
from watchlake.operators.copies import clean
from watchlake.operators.matching import filter_by_keys, without
from watchlake.operators.ranking import top_per_group
from watchlake.schemas import (
    BOOLEAN,
    INT,
    LONG,
    START,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from watchlake.sources.scratch import materialize
from watchlake.sources.tables import Table
from watchlake.streaming import runner
from watchlake.streaming.daily_log import DailyLog
from watchlake.streaming.revisions import (
    ChangelogTable,
    expand_days,
    to_day_number,
    materialize_with_days,
)

log = logging.getLogger(__name__)


class FeedHealth(runner.StreamJob):
    """Compute data quality metrics and an alert flag for each bronze ingestion batch.

    Spark's state store holds four counters per ingestion batch, regardless of its size.
    """

    output_mode = "complete"

    STATE_PARTITIONS = 4
    MAX_NULL_DEVICE_PERCENT = 10
    MAX_UNREADABLE_TIME_PERCENT = 5
    SCHEMA = build_schema(
        ingestion_batch_ts=STRING,
        row_count=LONG,
        null_users=LONG,
        null_devices=LONG,
        unreadable_times=LONG,
        alert=BOOLEAN,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = Table(spark, f"{root}/feed_health", self.SCHEMA)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with few state partitions, since each writes a file per micro-batch."""
        conf = stream.sparkSession.conf
        conf_key = "spark.sql.shuffle.partitions"
        original_value = conf.get(conf_key)
        conf.set(conf_key, self.STATE_PARTITIONS)
        try:
            return super().start(stream, every)
        finally:
            conf.set(conf_key, original_value)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("ingestion_batch_ts").agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("user_id")).alias("null_users"),
            F.count_if(F.isnull("device")).alias("null_devices"),
            F.count_if(parse_timestamp(F.col("event_ts")).isNull()).alias(
                "unreadable_times"
            ),
        )

    def fold(self, batch_df: DataFrame, load_id: int) -> None:
        row_count = F.col("row_count")
        alert = (
            F.col("null_devices") * 100 > row_count * self.MAX_NULL_DEVICE_PERCENT
        ) | (
            F.col("unreadable_times") * 100
            > row_count * self.MAX_UNREADABLE_TIME_PERCENT
        )
        obs = Observation()
        self.table.replace(
            batch_df.withColumn("alert", alert).observe(obs, F.count_if("alert"))
        )
        (num_alerts,) = obs.get.values()
        if num_alerts:
            log.warning(
                "%d delivery batches are unhealthy; see %s", num_alerts, self.table.path
            )

    def read(self) -> DataFrame:
        return self.table.read()


class TrendingTitles(runner.StreamJob):
    """Rank the top titles by deduplicated bronze play starts over a sliding 24-hour window.

    Start events are stored only for deduplication. Rankings use counts pre-aggregated by title and
    slide interval, so correcting an old ranking does not rescan its events.
    """

    TITLES = 5
    WINDOW, STEP = "24 hours", "6 hours"
    STARTS = build_schema(
        user_id=STRING, content_id=STRING, event_ts=TIMESTAMP_NTZ, day=INT
    )
    COUNTS = build_schema(
        step_start=TIMESTAMP_NTZ, content_id=STRING, day=INT, starts=LONG
    )
    SCHEMA = build_schema(
        window_start=TIMESTAMP_NTZ,
        window_end=TIMESTAMP_NTZ,
        position=INT,
        content_id=STRING,
        starts=LONG,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.starts = DailyLog(spark, f"{root}/starts", self.STARTS, "day")
        self.counts = DailyLog(spark, f"{root}/counts", self.COUNTS, "day")
        self.charts = ChangelogTable(
            spark, f"{root}/charts", self.SCHEMA, to_day_number("window_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        starts = clean(stream.filter(is_event_type(START) & all_not_null("content_id")))
        return starts.select(
            "user_id", "content_id", "event_ts", to_day_number("event_ts").alias("day")
        )

    def fold(self, batch_df: DataFrame, load_id: int) -> None:
        new_starts = materialize(self._unknown(batch_df.distinct(), load_id))
        self.starts.store(new_starts, load_id)
        counts = (
            new_starts.groupBy(F.window("event_ts", self.STEP), "content_id", "day")
            .agg(F.count("*").alias("starts"))
            .withColumn("step_start", F.col("window.start"))
        )
        affected_days = expand_days(
            map(int, self.counts.store(counts, load_id)), before=1, after=0
        )
        self.charts.revise(
            load_id, lambda _: self._charts_from(affected_days), affected_days
        )

    def read(self) -> DataFrame:
        return self.charts.read()

    def _unknown(self, starts: DataFrame, load_id: int) -> DataFrame:
        if load_id == 1:
            return starts
        starts, days = materialize_with_days(starts, "day")
        existing_df = self.starts.read(map(str, days), before=load_id)
        return without(
            starts, filter_by_keys(existing_df.select(starts.columns), starts)
        )

    def _charts_from(self, days: list[int]) -> DataFrame:
        """Compute the rankings for windows that start on the given days."""
        totals = (
            self.counts.read(map(str, expand_days(days, before=0, after=1)))
            .groupBy(F.window("step_start", self.WINDOW, self.STEP), "content_id")
            .agg(*sum_columns("starts"))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .filter(to_day_number("window_start").isin(days))
        )
        order_by = [F.desc("starts"), "content_id"]
        return top_per_group(totals, ["window_start"], order_by, self.TITLES)
