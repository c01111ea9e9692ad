"""Run streaming queries that process each micro-batch as a numbered load."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchlake.sources.scratch import workspace


def start(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handle(rows, load_id)`` per micro-batch. Load IDs start at 1.

    ``every`` is the trigger interval, such as ``"1 hour"``. If omitted, the query processes all
    available data and stops. After a failure the last load is replayed with the same rows and ID,
    so ``handle`` must be idempotent. Scratch data it materializes is removed after each load.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with workspace(stream.sparkSession):
            handle(rows, batch_id + 1)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


class StreamJob(ABC):
    """A job that updates a result incrementally, with its state and checkpoint under ``root``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the input for :meth:`fold`. Only filters applied here are pushed down to files."""
        return stream

    @abstractmethod
    def fold(self, rows: DataFrame, load_id: int) -> None:
        """Merge one micro-batch into the result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint."""
        return start(
            self.prepare(stream), self.checkpoint, self.fold, every, self.output_mode
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    @property
    def checkpoint(self) -> str:
        """The checkpoint directory where Spark records the query's progress."""
        return f"{self.root}/progress/stream"
