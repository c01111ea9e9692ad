"""The warehouse pipeline: typed catalog tables, a staged load, a change-stream task and a view.

It differs from the lake in three ways. Field names are case-insensitive. Values are cast on
ingestion into bronze, so a line with an invalid timestamp is rejected there. Silver deduplicates
only within a load, which is all rows with the same ``bronze_ingested_at``.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from watchlake.functions.columns import prevent_inlining, all_not_null
from watchlake.functions.events import fill_missing_device
from watchlake.functions.json_lines import parse_events_in_any_case
from watchlake.functions.times import (
    at,
    time_bucket_start,
    parse_timestamp,
    time_bucket,
    utc_now,
)
from watchlake.operators import copies
from watchlake.plans.merging import merge
from watchlake.plans.views import create_feature_view
from watchlake.schemas import (
    EVENT_KEY,
    REJECTED_LINES,
    SILVER,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from watchlake.sources import catalog, files, landing
from watchlake.sources.lake import QUARANTINED
from watchlake.sources.scratch import materialize, new_scratch_path
from watchlake.sources.tables import LoadTable, Table
from watchlake.streaming import runner

log = logging.getLogger(__name__)

TYPED_BRONZE = build_schema(SILVER, ingestion_batch_ts=TIMESTAMP_NTZ)
_EVENT_SCHEMA = StructType(
    [field for field in TYPED_BRONZE if field.name != "source_file"]
)
EVENT_COLUMNS = _EVENT_SCHEMA.names
TYPED_SILVER = build_schema(_EVENT_SCHEMA, silver_processed_at=TIMESTAMP_NTZ)
# A load can span micro-batches. To merge later parts with earlier ones, the silver files are
# partitioned by ingestion hour and retain all tie-breaker columns used for deduplication.
_SILVER_FILE_SCHEMA = build_schema(
    TYPED_SILVER, source_file=STRING, batch_as_sent=STRING, ingestion_hour=TIMESTAMP_NTZ
)

# Files within a staged load are unordered, so keep the duplicate with the longest watch time.
LONGEST_WATCH_TIME: copies.Preference = {
    "watch_seconds": "greatest",
    "genre": "smallest",
    **copies.NEWEST,
}

_TIMESTAMP_COLUMNS = ("event_ts", "ingestion_batch_ts")
_BATCH_TS_COLUMN = "ingestion_batch_ts"
_INGESTED_AT_COLUMN = "bronze_ingested_at"
_HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class StagedLoadResult:
    """Accepted and rejected line counts for one run of the staged load."""

    run_id: str
    loaded: int
    rejected: int


@dataclass(frozen=True)
class Warehouse:
    """Tables in the bronze, silver and gold namespaces, whose names start with ``prefix``.

    They use a separate directory and names, so a lake can share ``root`` and the catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = "warehouse_"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse with unique namespaces in the shared checkpoint directory."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    @property
    def home(self) -> str:
        """The base directory for all tables and checkpoints."""
        return f"{self.root}/warehouse"

    @property
    def bronze(self) -> LoadTable:
        """The typed bronze table of accepted lines."""
        return LoadTable(
            self.spark,
            f"{self.home}/bronze/events",
            TYPED_BRONZE,
            cluster_by=_BATCH_TS_COLUMN,
        )

    @property
    def rejected(self) -> LoadTable:
        """The table of rejected lines, with their source file and rejection reason."""
        return LoadTable(
            self.spark, f"{self.home}/bronze/rejected_lines", REJECTED_LINES
        )

    @property
    def silver(self) -> Table:
        """The file-backed table of cleaned events."""
        path = f"{self.home}/silver/events"
        return Table(
            self.spark, path, _SILVER_FILE_SCHEMA, "ingestion_hour", _BATCH_TS_COLUMN
        )

    @property
    def quarantine(self) -> LoadTable:
        """The table of rows from an untyped bronze stream that failed validation."""
        return LoadTable(self.spark, f"{self.home}/silver/quarantine", QUARANTINED)

    def name(self, layer: str, table: str = "events") -> str:
        """Return the qualified catalog name of a table."""
        return catalog.quoted(self.prefix + layer, table)

    def create(self) -> None:
        """Create the namespaces and the typed event tables if they are missing."""
        for layer in ("bronze", "silver", "gold"):
            catalog.create_namespace(
                self.spark, self.prefix + layer, f"{self.home}/{layer}"
            )
        layout_clause = f"CLUSTER BY ({_BATCH_TS_COLUMN})"
        for table_name, path, schema in (
            (self.name("bronze"), self.bronze.path, TYPED_BRONZE),
            (self.name("silver"), self.silver.path, TYPED_SILVER),
        ):
            files.make_folder(self.spark, path)
            catalog.create_table(
                self.spark,
                table_name,
                schema,
                path,
                layout_clause,
                recursiveFileLookup="true",
            )

    def announce(self, layer: str) -> None:
        """Refresh a layer's catalog table so that queries see newly written files."""
        self.spark.catalog.refreshTable(self.name(layer))


def run_all(warehouse: Warehouse, stage_dir: str) -> DataFrame:
    """Load the new staged files, stream them into silver and return the feature view."""
    load_staged(warehouse, stage_dir)
    start_silver_task(
        warehouse, warehouse.bronze.stream(), LONGEST_WATCH_TIME
    ).awaitTermination()
    view_name = warehouse.name("gold", "user_features")
    return create_feature_view(warehouse.spark, view_name, warehouse.name("silver"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into typed fields, with a rejection ``reason`` if it is invalid."""
    timestamp_struct = F.struct(
        *[parse_timestamp(F.col(name)).alias(name) for name in _TIMESTAMP_COLUMNS]
    )
    parsed_df = parse_events_in_any_case(lines).withColumn(
        "times", prevent_inlining(timestamp_struct)
    )
    timestamps = {name: F.col("times")[name] for name in _TIMESTAMP_COLUMNS}
    parse_errors = [
        F.when(all_not_null(name) & ts.isNull(), f"unreadable_{name}")
        for name, ts in timestamps.items()
    ]
    return parsed_df.withColumns(
        {"reason": F.coalesce("fault", *parse_errors), **timestamps}
    ).drop("times")


def load_staged(warehouse: Warehouse, stage_dir: str) -> StagedLoadResult:
    """Incrementally load new staged files into the typed bronze table."""
    warehouse.create()
    run_id = str(uuid.uuid4())
    loaded_counts = []
    rejected_counts = []
    lineage = {"ingestion_run_id": F.lit(run_id), _INGESTED_AT_COLUMN: at(utc_now())}

    def write_batch(lines: DataFrame, load_id: int) -> None:
        is_rejected = all_not_null("reason")
        # Parsing costs more than materializing its result, so parse once for both tables.
        parsed_df = parse_lines(lines).withColumn(
            "raw_line", F.when(is_rejected, F.col("raw_line"))
        )
        parsed_df = materialize(parsed_df).withColumns(lineage)
        rejected_counts.append(
            warehouse.rejected.append_once(parsed_df.filter(is_rejected), load_id)
        )
        loaded_counts.append(
            warehouse.bronze.append_once(parsed_df.filter(~is_rejected), load_id)
        )
        warehouse.announce("bronze")

    lines = landing.stream_lines(warehouse.spark, stage_dir)
    runner.start(
        lines, f"{warehouse.home}/progress/stage", write_batch
    ).awaitTermination()
    result = StagedLoadResult(run_id, sum(loaded_counts), sum(rejected_counts))
    log.info("%s", result)
    return result


def start_silver_task(
    warehouse: Warehouse,
    bronze: DataFrame,
    prefer: copies.Preference = copies.NEWEST,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream bronze rows into the typed silver table, processing each row exactly once.

    If the stream has string timestamps, they are parsed here, and rows with an unparseable event
    timestamp are quarantined.
    """
    warehouse.create()

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        batch_df = batch_df.withColumn(
            "batch_as_sent", F.col(_BATCH_TS_COLUMN).cast(STRING)
        )
        if batch_df.schema["event_ts"].dataType == STRING:
            warehouse.quarantine.append_once(
                copies.get_rejected_rows(batch_df), load_id
            )
            batch_df = copies.clean(batch_df).withColumn(
                _BATCH_TS_COLUMN, parse_timestamp(F.col(_BATCH_TS_COLUMN))
            )
        _insert_deduplicated(warehouse.silver, batch_df, prefer)
        warehouse.announce("silver")

    return runner.start(
        bronze,
        f"{warehouse.home}/progress/silver_task",
        process_batch,
        trigger_interval,
    )


def _insert_deduplicated(
    silver: Table, df: DataFrame, prefer: copies.Preference
) -> None:
    """Upsert one row per event and load, even if part of that load was already written."""
    prefer = {
        "batch_as_sent" if name == _BATCH_TS_COLUMN else name: direction
        for name, direction in prefer.items()
    }
    prefer["silver_processed_at"] = "smallest"
    key = [*EVENT_KEY, _INGESTED_AT_COLUMN]
    deduplicate = partial(copies.one_copy, key=key, prefer=prefer)
    events = df.withColumns(
        {"device": fill_missing_device(), "silver_processed_at": at(utc_now())}
    )
    ingestion_hour = time_bucket_start(time_bucket(_INGESTED_AT_COLUMN, _HOUR), _HOUR)
    merge(
        silver,
        deduplicate(events).withColumn("ingestion_hour", ingestion_hour),
        key,
        deduplicate,
    )
