"""Streaming jobs that update the silver and gold tables. Results match the batch jobs."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchlake.features import daily
from watchlake.functions.events import event_date
from watchlake.functions.times import EPOCH, at, utc_now, week_start
from watchlake.operators import copies
from watchlake.operators.matching import skew_safe_join
from watchlake.plans import bronze, gold, gold_buckets, silver
from watchlake.plans.merging import merge
from watchlake.schemas import DATE, EVENT_KEY, INT, LANDING_FILES, LONG, build_schema
from watchlake.sources import files
from watchlake.sources.lake import DATED_SILVER, Lake
from watchlake.sources.tables import Table, get_partition_values, build_partition_filter
from watchlake.streaming.daily_log import DailyLog
from watchlake.streaming.runner import StreamJob


class SilverUpsert(StreamJob):
    """Upsert the latest bronze record per event into silver, counting deliveries in ``copies``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.lake = Lake(spark, root)
        schema = build_schema(DATED_SILVER, copies=LONG, counted_to_load=INT)
        self.silver = Table(spark, self.lake.silver_by_date.path, schema, "event_date")

    def fold(self, batch_df: DataFrame, load_id: int) -> None:
        self.lake.quarantine.append_once(copies.get_rejected_rows(batch_df), load_id)
        events = copies.clean(batch_df)
        # A window count would prevent Spark from pruning a hot key's rows before the shuffle.
        counts = events.groupBy(*EVENT_KEY).agg(F.count("*").alias("copies"))
        updates_df = (
            skew_safe_join(
                copies.one_copy(events), counts.filter("copies > 1"), EVENT_KEY, "left"
            )
            .fillna(1, "copies")
            .select("*", event_date(), F.lit(load_id).alias("counted_to_load"))
        )
        merge(self.silver, updates_df, EVENT_KEY, self._add_up)

    def read(self) -> DataFrame:
        return self.silver.read().drop("event_date", "counted_to_load")

    @staticmethod
    def _add_up(candidates: DataFrame) -> DataFrame:
        """Merge each event's existing and incoming rows, summing their ``copies``.

        If a load is replayed after a restart, an already merged row's count includes both.
        """
        event_window = Window.partitionBy(*EVENT_KEY)
        load_id = F.max("counted_to_load").over(event_window)
        already_counted = F.min("counted_to_load").over(event_window) == load_id
        total = F.when(already_counted, F.max("copies").over(event_window))
        total = total.otherwise(F.sum("copies").over(event_window))
        return copies.one_copy(
            candidates.withColumns({"copies": total, "counted_to_load": load_id})
        )


class GoldFeatures(StreamJob):
    """Incrementally update the gold table from silver events.

    The state is user activity aggregated by day, title and genre, partitioned by week and load ID.
    Each micro-batch reads only the affected days and rewrites only the affected user buckets.
    """

    def __init__(
        self, spark: SparkSession, root: str, user_buckets: int = Lake.user_buckets
    ):
        super().__init__(spark, root)
        self.lake = Lake(spark, root, user_buckets)
        schema = build_schema(daily.ACTIVITY_SCHEMA, week=DATE)
        self.activity = DailyLog(spark, f"{root}/gold/activity", schema, "week")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return daily.activity(stream)

    def fold(self, batch_df: DataFrame, load_id: int) -> None:
        summary_df = daily.roll_up_activity(batch_df).withColumn(
            "week", week_start("event_date")
        )
        weeks = self.activity.store(summary_df, load_id)
        # Rebuild gold unless the previous load completed and used the same bucket count.
        marker_path = f"{self.root}/progress/gold_buckets"
        num_buckets = str(self.lake.user_buckets)
        is_current = files.read_text(self.spark, marker_path) == num_buckets
        files.write_text(self.spark, marker_path, "")
        if is_current:
            days = get_partition_values(batch_df, "event_date")
            activity = self.activity.read(weeks).filter(
                build_partition_filter("event_date", days)
            )
            gold_buckets.update(self.lake, activity, days)
        else:
            gold_buckets.build(self.lake, self.activity.read())
        files.write_text(self.spark, marker_path, num_buckets)

    def read(self) -> DataFrame:
        return self.lake.gold.read()


class LandingToGold(StreamJob):
    """Process raw lines from landing files through bronze, silver and gold.

    A row's ingestion time is its file's arrival time in the manifest at ``manifest_path``, so file
    read order does not matter. Files missing from the manifest rank last in deduplication.
    Without a manifest, the processing time is used as the ingestion time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        manifest_path: str | None = None,
        user_buckets: int = Lake.user_buckets,
    ):
        super().__init__(spark, root)
        self.lake = Lake(spark, root, user_buckets)
        self.listing_path = manifest_path

    def fold(self, batch_df: DataFrame, load_id: int) -> None:
        lake = self.lake
        arrival_ts = at(utc_now())
        if self.listing_path:
            manifest_df = Table(self.spark, self.listing_path, LANDING_FILES).read()
            batch_df = batch_df.join(manifest_df, "file_name", "left")
            arrival_ts = F.coalesce("arrived_at", at(EPOCH))
        lake.bronze.append_once(
            bronze.bronze_rows(batch_df, str(uuid.uuid4()), arrival_ts), load_id
        )

        bronze_df = lake.bronze.load(load_id).read()
        lake.quarantine.append_once(copies.get_rejected_rows(bronze_df), load_id)
        silver.merge_events(lake, copies.clean(bronze_df))
        gold.refresh(lake)

    def read(self) -> DataFrame:
        return self.lake.gold.read()

    @property
    def checkpoint(self) -> str:
        return self.lake.bronze_checkpoint("streaming")
