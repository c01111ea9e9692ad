"""Bronze: ingest raw JSON files and record each row's source and ingestion time."""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.columns import all_not_null
from watchlake.functions.json_lines import parse_events
from watchlake.functions.times import at, utc_now
from watchlake.sources import landing
from watchlake.sources.lake import STORED_BRONZE, Lake
from watchlake.streaming import runner

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeRun:
    """Summary of one ingestion run."""

    run_id: str
    ingested_at: datetime
    rows: int


def bronze_rows(lines: DataFrame, run_id: str, ingested_at: Column) -> DataFrame:
    """Parse each non-blank line into a bronze row. Corrupt lines go to ``corrupt_record`` as is."""
    metadata_cols = {
        "ingestion_run_id": F.lit(run_id),
        "bronze_ingested_at": ingested_at,
        "corrupt_record": F.when(all_not_null("fault"), F.col("raw_line")),
    }
    return parse_events(lines).withColumns(metadata_cols).select(*STORED_BRONZE.names)


def ingest(lake: Lake, landing_dir: str) -> BronzeRun:
    """Append unprocessed landing files to bronze under a new run ID and ingestion timestamp."""
    run_id = str(uuid.uuid4())
    ingested_at = _next_ingestion_time(lake)
    row_counts = []

    def write_batch(batch_df: DataFrame, load_id: int) -> None:
        row_counts.append(
            lake.bronze.append_once(
                bronze_rows(batch_df, run_id, at(ingested_at)), load_id
            )
        )

    lines = landing.stream_lines(lake.spark, landing_dir)
    runner.start(lines, lake.bronze_checkpoint("batch"), write_batch).awaitTermination()
    run = BronzeRun(run_id, ingested_at, sum(row_counts))
    log.info("%s", run)
    return run


def _next_ingestion_time(lake: Lake) -> datetime:
    """Return the current time, advanced past the last load and all watermarks if necessary.

    Otherwise, a lagging clock would cause incremental jobs to skip rows.
    """
    timestamps = lake.marks.history().select("last_ingested_at")
    for load_id in lake.bronze.loads()[-1:]:
        timestamps = timestamps.union(
            lake.bronze.load(load_id).read().select("bronze_ingested_at")
        )
    latest = timestamps.agg(F.max("last_ingested_at")).first()[0]
    return max(utc_now(), latest + timedelta(microseconds=1)) if latest else utc_now()
