"""Watermarks that track each job's progress through its input."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.functions.times import at
from watchlake.schemas import INT, JOB_WATERMARKS, build_schema
from watchlake.sources.tables import Table


@dataclass(frozen=True)
class Watermark:
    """A job's progress after ``run_number`` runs.

    All rows ingested up to ``last_ingested_at`` have been processed. If the input is stored as
    numbered loads, only the loads before ``next_load`` have been processed.
    """

    last_ingested_at: datetime | None = None
    run_number: int = 0
    next_load: int = 0


class WatermarkStore:
    """An append-only watermark table, so a new write can never corrupt an earlier watermark."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark, path, build_schema(JOB_WATERMARKS, run_number=INT, next_load=INT)
        )

    def get(self, job_name: str) -> Watermark:
        """Return the job's latest watermark, or an empty one if the job has never run."""
        history_df = self._table.read().filter(F.col("job_name") == job_name)
        latest_row = history_df.drop("job_name").orderBy(F.desc("run_number")).first()
        return Watermark(**latest_row.asDict()) if latest_row else Watermark()

    def save(self, job_name: str, watermark: Watermark) -> None:
        """Append the watermark for a completed job run."""
        watermark_df = self._table.spark.range(1, numPartitions=1).select(
            F.lit(job_name).alias("job_name"),
            at(watermark.last_ingested_at).alias("last_ingested_at"),
            F.lit(watermark.run_number).alias("run_number"),
            F.lit(watermark.next_load).alias("next_load"),
        )
        self._table.append(watermark_df)

    def adopt(self, watermarks_df: DataFrame) -> None:
        """Bootstrap the store from externally tracked watermarks."""
        self._table.append(
            watermarks_df.withColumns({"run_number": F.lit(0), "next_load": F.lit(0)})
        )

    def latest(self) -> DataFrame:
        """Return the current ``last_ingested_at`` for each job."""
        last_ingested_at = F.max_by("last_ingested_at", "run_number").alias(
            "last_ingested_at"
        )
        return self._table.read().groupBy("job_name").agg(last_ingested_at)

    def history(self) -> DataFrame:
        """Return all saved watermarks."""
        return self._table.read()
