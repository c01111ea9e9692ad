"""Bronze data quality audits: ingestion runs, missing batches and the pending backlog."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.columns import all_not_null, sum_columns
from watchlake.functions.times import time_bucket_start, parse_timestamp, time_bucket
from watchlake.operators import copies
from watchlake.operators.lookups import lookup_table
from watchlake.operators.matching import filter_by_keys
from watchlake.operators.running import BlockedOrder
from watchlake.schemas import EVENT_KEY
from watchlake.sources.scratch import materialize, materialize_with_metrics

BATCH_INTERVAL = timedelta(hours=6)

_INGESTED_AT_COLUMN = "bronze_ingested_at"
_RUN_ID_COLUMN = "ingestion_run_id"


def summarize_pending_slices(bronze: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return each job's pending row count, pending run count and next watermark.

    Watermarks and ingestion times are unioned into one timeline, and the counts after each
    watermark are summed, so bronze is scanned once regardless of the number of jobs. A run is
    counted at its latest ingestion time.
    """
    is_run_end = F.col(_INGESTED_AT_COLUMN) == F.max(_INGESTED_AT_COLUMN).over(
        Window.partitionBy(_RUN_ID_COLUMN)
    )
    loads = (
        bronze.groupBy(_RUN_ID_COLUMN, _INGESTED_AT_COLUMN)
        .count()
        .select(
            F.col(_INGESTED_AT_COLUMN).alias("at"),
            "count",
            is_run_end.cast("long").alias("runs"),
            _INGESTED_AT_COLUMN,
        )
    )
    job_watermarks = watermarks.select(
        "job_name", F.col("last_ingested_at").alias("at")
    )
    timeline = materialize(loads.unionByName(job_watermarks, allowMissingColumns=True))
    # Loads have a null job name, so they sort before a watermark with the same timestamp.
    # Null watermarks sort first.
    block = F.coalesce(time_bucket("at", BATCH_INTERVAL), F.lit(-1))
    pending_totals = BlockedOrder([], ["at", "job_name"], block).sum_after(
        timeline, pending_rows=F.col("count"), pending_runs=F.col("runs")
    )
    has_data = F.col("pending_rows") > 0
    max_ingested_at = timeline.agg(F.max(_INGESTED_AT_COLUMN)).scalar()
    return pending_totals.filter(all_not_null("job_name")).select(
        "job_name",
        "pending_rows",
        "pending_runs",
        has_data.alias("has_data"),
        F.when(has_data, max_ingested_at).otherwise(F.col("at")).alias("next_mark"),
    )


def audit_ingestion_runs(bronze: DataFrame) -> DataFrame:
    """Reconcile the row counts of each ingestion run, and count the files it reloaded."""
    first_ingested_at = F.min("first_stamp").over(Window.partitionBy("source_file"))
    run_stats = (
        copies.with_corrupt_record(bronze)
        .groupBy(_RUN_ID_COLUMN, "source_file")
        .agg(
            F.min(_INGESTED_AT_COLUMN).alias("first_stamp"),
            F.max(_INGESTED_AT_COLUMN).alias("last_stamp"),
            F.count("*").alias("rows_ingested"),
            F.count_if(F.isnull("device")).alias("null_devices"),
            F.count_if(copies.is_rejected()).alias("unreadable_rows"),
        )
        .withColumn("reloaded", F.col("last_stamp") > first_ingested_at)
        .groupBy(_RUN_ID_COLUMN)
        .agg(
            F.max("last_stamp").alias("ingested_at"),
            *sum_columns("rows_ingested"),
            F.count("*").alias("files"),
            F.count_if("reloaded").alias("reloaded_files"),
            *sum_columns("null_devices", "unreadable_rows"),
        )
    )
    kept_counts = (
        copies.one_copy(copies.clean(bronze))
        .groupBy(_RUN_ID_COLUMN)
        .agg(F.count("*").alias("rows_kept"))
    )
    superseded_count = (
        F.col("rows_ingested") - F.col("unreadable_rows") - F.col("rows_kept")
    )
    audit_df = run_stats.join(kept_counts, _RUN_ID_COLUMN, "left").fillna(
        0, "rows_kept"
    )
    return audit_df.withColumn("rows_superseded", superseded_count)


def find_redelivery_conflicts(bronze: DataFrame) -> DataFrame:
    """Return the events whose duplicates differ in watch time, device, genre or title."""
    events = copies.clean(bronze)
    # Duplicates are rare, so find them using only the key columns before comparing full rows.
    duplicate_keys = (
        events.groupBy(*EVENT_KEY).count().filter(F.col("count") > 1).drop("count")
    )
    version = F.struct("watch_seconds", "device", "genre", "content_title")
    return (
        filter_by_keys(events, lookup_table(duplicate_keys))
        .groupBy("user_id", "content_id", "event_type", "event_ts")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct(_RUN_ID_COLUMN).alias("runs"),
            F.min("watch_seconds").alias("min_watch_seconds"),
            F.max("watch_seconds").alias("max_watch_seconds"),
            copies.latest_watch_seconds().alias("kept_watch_seconds"),
        )
        .filter(F.col("versions") > 1)
    )


def check_batch_completeness(bronze: DataFrame) -> DataFrame:
    """Return every batch interval from the first to the last, flagging those with no data.

    Rows without a parseable batch timestamp are grouped in an extra row with null ``batch_start``.
    """
    batch_slot = time_bucket(
        parse_timestamp(F.col("ingestion_batch_ts")), BATCH_INTERVAL
    )
    received_batches, slot_bounds = materialize_with_metrics(
        bronze.groupBy("ingestion_batch_ts", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.min(_INGESTED_AT_COLUMN).alias(_INGESTED_AT_COLUMN),
        )
        .groupBy(batch_slot.alias("slot"))
        .agg(
            *sum_columns("row_count"),
            F.count_distinct("source_file").alias("files"),
            F.min(_INGESTED_AT_COLUMN).alias("first_ingested_at"),
        ),
        first=F.coalesce(F.min("slot"), F.lit(0)),
        end=F.coalesce(F.max("slot") + 1, F.lit(0)),
    )
    expected_batches = bronze.sparkSession.range(
        slot_bounds["first"], slot_bounds["end"]
    ).toDF("slot")
    return (
        expected_batches.join(received_batches, "slot", "full")
        .fillna(0, ["row_count", "files"])
        .select(
            time_bucket_start(F.col("slot"), BATCH_INTERVAL).alias("batch_start"),
            "row_count",
            "files",
            "first_ingested_at",
            (F.col("row_count") == 0).alias("is_missing"),
        )
    )
