"""Data quality audits over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.features.queries import gold_daily_watch
from watchlake.quality import bronze, gold, landing, silver
from watchlake.schemas import REJECTED_LINES
from watchlake.sources import inputs
from watchlake.sources.lake import SILVER_JOB, Lake
from watchlake.sources.scratch import new_scratch_path
from watchlake.sources.tables import Table


def landing_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine invalid landing lines and return the quarantine table.

    A line is rejected if it is not a JSON object, its watch time is not an integer, or its
    timestamp is missing or unparseable. Counts per reason are logged, and reruns are idempotent.
    """
    table = Table(spark, out or new_scratch_path(spark, "quarantine"), REJECTED_LINES)
    landing.quarantine(inputs.read(spark, data_dir, "landing_lines"), table)
    return table.read()


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types in the landing JSON with the declared schema.

    Reading with the declared schema silently ignores new or renamed fields. This reports each
    field name and type with its line count, file count and the first file containing it.
    """
    return landing.detect_schema_drift(inputs.read(spark, data_dir, "landing_lines"))


def bronze_pending_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog for each bronze consumer.

    Counts the rows and runs after each job's watermark and returns the watermark its next run
    would commit. A scheduler can use this to skip jobs with no new data.
    """
    watermarks = inputs.read(spark, data_dir, "job_watermarks")
    return bronze.summarize_pending_slices(inputs.bronze(spark, data_dir), watermarks)


def bronze_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable, superseded and retained rows in each ingestion run.

    The three counts sum to the rows ingested and explain why silver is smaller than bronze.
    Files already loaded by an earlier run are also counted.
    """
    return bronze.audit_ingestion_runs(inputs.bronze(spark, data_dir))


def bronze_redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were redelivered with conflicting values.

    For these events, the deduplication rule determines the feature values. Each row includes the
    delivery, version and run counts, and the minimum, maximum and retained watch time.
    """
    return bronze.find_redelivery_conflicts(inputs.bronze(spark, data_dir))


def bronze_batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether bronze has data for each six-hour batch window.

    Empty windows are flagged as missing, since a lost batch would otherwise look like a period of
    low traffic.
    """
    return bronze.check_batch_completeness(inputs.bronze(spark, data_dir))


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality check failures per ingestion run.

    Each run has one row for each of nine checks, covering missing IDs or timestamps, timestamps
    after ingestion, unknown event types or devices, invalid watch time, and duplicate events.
    """
    return silver.run_quality_checks(inputs.silver(spark, data_dir))


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bronze run's rows that are pending, present in silver, invalid or missed.

    Missed rows are at or before the silver watermark but have no matching silver event. If there
    are any, run recovery. Rolled-back runs are excluded.
    """
    watermarks = inputs.read(spark, data_dir, "job_watermarks").filter(
        F.col("job_name") == SILVER_JOB
    )
    watermark = watermarks.agg(F.max("last_ingested_at")).first()[0]
    active_bronze = Lake(spark, data_dir).sound(inputs.bronze(spark, data_dir))
    return silver.reconcile_with_bronze(
        active_bronze, inputs.silver(spark, data_dir), watermark
    )


def silver_catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose events do not match the content catalog.

    A title may be missing from the catalog or have a different name or genre. Incorrect genres
    affect users' top genre, so each mismatch is reported with its rows, users and watch time.
    """
    catalog = inputs.read(spark, data_dir, "content_catalog")
    return silver.find_catalog_mismatches(inputs.silver(spark, data_dir), catalog)


def silver_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event arrival delay per device.

    Exact percentiles of event-to-ingestion latency show how long a day's features keep changing.
    Negative delays indicate device clocks running ahead.
    """
    return silver.compute_arrival_delay(inputs.silver(spark, data_dir))


def gold_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gold row to its ingestion runs and source files.

    Returns one row per user, day and run, showing which files to inspect for a suspicious metric.
    """
    return gold.compute_row_lineage(inputs.silver(spark, data_dir))


def gold_double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold rows inflated by duplicates in silver.

    For each user-day with duplicate events, reports watch time, completions and abandons before
    and after deduplication.
    """
    return gold.find_double_counts(inputs.silver(spark, data_dir))


def gold_top_genre_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold rows per day whose top genre depends on later events.

    The higher this share, the more future data leaks into a model trained on gold.
    """
    return gold.detect_top_genre_leakage(inputs.silver(spark, data_dir))


def serving_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew caused by late-arriving events.

    Counts requests per day by whether all, some or none of the events behind their features had
    been ingested at request time.
    """
    requests = inputs.read(spark, data_dir, "feature_requests")
    return gold.compute_serving_skew(inputs.silver(spark, data_dir), requests)


def feature_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week distribution drift for each daily feature.

    ``drift`` ranges from 0 for identical histograms to 1 for disjoint ones, and is null if the
    previous week has no rows. A spike suggests a broken feed or a model that needs retraining.
    """
    return gold.compute_weekly_drift(gold_daily_watch(spark, data_dir))
