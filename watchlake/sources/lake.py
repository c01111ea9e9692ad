"""Table definitions for a data lake under a single root directory."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from watchlake.functions.events import event_date
from watchlake.operators.copies import with_corrupt_record
from watchlake.operators.matching import without
from watchlake.schemas import (
    BRONZE,
    DATE,
    GOLD,
    INT,
    REJECTED_LINES,
    SILVER,
    STRING,
    WIDE_DECIMAL,
    build_schema,
)
from watchlake.sources import files
from watchlake.sources.marks import WatermarkStore
from watchlake.sources.scratch import new_scratch_path
from watchlake.sources.tables import LOAD, LoadTable, Table, rebalance_if_needed

SILVER_JOB = "silver_events"
USER_BUCKET = "user_bucket"

STORED_BRONZE = build_schema(BRONZE, corrupt_record=STRING)
QUARANTINED = build_schema(STORED_BRONZE, reason=STRING)
DATED_SILVER = build_schema(SILVER, event_date=DATE)
_GENRE_WATCH_TIME_SCHEMA = build_schema(genre=STRING, watch_seconds=WIDE_DECIMAL)
BUCKETED_GOLD = build_schema(
    GOLD, genres_of_day=ArrayType(_GENRE_WATCH_TIME_SCHEMA), **{USER_BUCKET: INT}
)

# Job load IDs start at 1, which leaves 0 for bootstrapped data.
_ADOPTED_LOAD_ID = 0


@dataclass(frozen=True)
class Lake:
    """Bronze, silver and gold tables, plus quarantine tables, watermarks and stream checkpoints.

    Silver has one of two layouts. The append job partitions it by run and ingestion batch. The
    merge job partitions it by event date, because all duplicates of an event share that date.

    A gold refresh rewrites entire user buckets. Choose ``user_buckets`` so that each combination of
    date and bucket produces a reasonably sized file.
    """

    spark: SparkSession
    root: str
    user_buckets: int = 4

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def exists(self) -> bool:
        """Return whether bronze or silver has been written."""
        return self.bronze.exists() or self.silver_by_date.exists()

    @property
    def bronze(self) -> LoadTable:
        """Raw ingested records with lineage columns."""
        path = f"{self.root}/bronze/events"
        return LoadTable(self.spark, path, STORED_BRONZE, "ingestion_batch_ts")

    @property
    def silver_by_batch(self) -> LoadTable:
        """Silver partitioned by load and ingestion batch, as written by the append job."""
        return LoadTable(
            self.spark, f"{self.root}/silver/events", SILVER, "ingestion_batch_ts"
        )

    @property
    def silver_by_date(self) -> Table:
        """Silver partitioned by event date, as written by the merge job."""
        return Table(
            self.spark, f"{self.root}/silver/events", DATED_SILVER, "event_date"
        )

    @property
    def gold(self) -> Table:
        """The daily user features."""
        return Table(self.spark, f"{self.root}/gold/user_features", GOLD, "event_date")

    @property
    def bucketed_gold(self) -> Table:
        """Gold in the refresh layout: subpartitioned by user bucket, with daily genre totals."""
        return replace(self.gold, schema=BUCKETED_GOLD, subpartition_by=USER_BUCKET)

    @property
    def rejected_lines(self) -> Table:
        """Landing lines that failed validation, with the rejection reason."""
        return Table(self.spark, f"{self.root}/quarantine/landed_lines", REJECTED_LINES)

    @property
    def quarantine(self) -> LoadTable:
        """Bronze rows that could not be promoted to silver, with the rejection reason."""
        return LoadTable(self.spark, f"{self.root}/quarantine/bronze_rows", QUARANTINED)

    @property
    def undated(self) -> Table:
        """Silver rows with a null timestamp, quarantined by a repair."""
        return Table(self.spark, f"{self.root}/quarantine/undated_events", SILVER)

    @property
    def rolled_back(self) -> Table:
        """Faulty ingestion runs whose bronze rows must be excluded from silver."""
        path = f"{self.root}/progress/rolled_back_runs"
        return Table(self.spark, path, build_schema(ingestion_run_id=STRING))

    @property
    def marks(self) -> WatermarkStore:
        """The watermark store that tracks batch job progress."""
        return WatermarkStore(self.spark, f"{self.root}/progress/marks")

    def bronze_checkpoint(self, job_name: str) -> str:
        """Return the checkpoint path where the bronze job tracks its ingested files.

        The checkpoint must stay with the tables. Only one job may write to bronze, because a second
        would restart load IDs at 1.
        """
        checkpoint_root = f"{self.root}/progress/bronze"
        if other_jobs := set(files.list_folder(self.spark, checkpoint_root)) - {
            job_name
        }:
            raise ValueError(
                f"Bronze in {self.root} is already filled by the {min(other_jobs)} job."
            )
        return f"{checkpoint_root}/{job_name}"

    def silver(self) -> DataFrame:
        """Read the silver events from either layout, including ``event_date``."""
        for table in (self.silver_by_date, *self.silver_by_batch.rewritten()):
            table.require_whole()
        if self.silver_by_date.has_partitions():
            return self.silver_by_date.read()
        return self.silver_by_batch.read().drop(LOAD).select("*", event_date())

    def sound(self, bronze_df: DataFrame) -> DataFrame:
        """Filter out bronze rows from rolled-back ingestion runs."""
        if not self.rolled_back.exists():
            return bronze_df
        return without(bronze_df, self.rolled_back.read())

    def adopt_bronze(self, df: DataFrame) -> int:
        """Bootstrap the bronze table from existing rows."""
        df = rebalance_if_needed(with_corrupt_record(df), self.bronze.partition_by)
        return self.bronze.append_once(df, _ADOPTED_LOAD_ID, arranged=True)

    def adopt_silver(self, df: DataFrame, *, by_date: bool) -> int:
        """Bootstrap the silver table from existing events."""
        if self.silver_by_date.has_partitions() or self.silver_by_batch.loads():
            raise ValueError(f"{self.root} already has silver events.")
        if by_date:
            df = rebalance_if_needed(
                df.select("*", event_date()), self.silver_by_date.partition_by
            )
            return self.silver_by_date.append(df, arranged=True)
        df = rebalance_if_needed(df, self.silver_by_batch.partition_by)
        return self.silver_by_batch.append_once(df, _ADOPTED_LOAD_ID, arranged=True)
