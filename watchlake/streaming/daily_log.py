"""Streaming state partitioned by day, so a micro-batch lists only the partitions it needs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchlake.schemas import INT, build_schema
from watchlake.sources.tables import LOAD, Table


class DailyLog:
    """A table partitioned by ``day`` and load ID. A retried load overwrites its own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, day: str):
        self._table = Table(
            spark, path, build_schema(schema, **{LOAD: INT}), day, subpartition_by=LOAD
        )

    def store(self, df: DataFrame, load_id: int) -> list[str | None]:
        """Write the rows of a load and return the days written."""
        self._table.claim()
        written_partitions = self._table.replace_partitions(
            df.withColumn(LOAD, F.lit(load_id))
        )
        return [day for day, _ in written_partitions]

    def read(
        self, days: Iterable[str | None] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the log, optionally filtered to ``days`` and to load IDs less than ``before``."""
        df = self._table.read(days)
        return (df if before is None else df.filter(F.col(LOAD) < before)).drop(LOAD)
