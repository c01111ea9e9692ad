"""Silver layer audits to run before building features."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.columns import (
    all_not_null,
    long_sum_or_zero,
    sum_or_zero,
    sum_columns,
)
from watchlake.functions.events import is_event_type
from watchlake.functions.times import at, seconds_between
from watchlake.operators.copies import clean
from watchlake.operators.lookups import is_broadcastable
from watchlake.operators.matching import skew_safe_join, find_existing_keys
from watchlake.operators.percentiles import exact_percentiles
from watchlake.schemas import (
    DEVICES,
    EVENT_KEY,
    EVENT_TYPES,
    MAX_WATCH_SECONDS,
    START,
    UNKNOWN_DEVICE,
)
from watchlake.sources.scratch import materialize

_RUN_ID_COLUMN = "ingestion_run_id"


def build_row_checks() -> dict[str, Column]:
    """Return the failure condition for each row-level check, keyed by check name."""

    def violates(expectation: Column) -> Column:
        return ~F.coalesce(expectation, F.lit(False))

    seconds = F.col("watch_seconds")
    return {
        "missing_user": violates(F.col("user_id") != ""),
        "missing_content": violates(F.col("content_id") != ""),
        "missing_time": F.isnull("event_ts"),
        "future_time": F.col("event_ts") > F.col("bronze_ingested_at"),
        "bad_event_type": violates(is_event_type(*EVENT_TYPES)),
        "bad_device": violates(F.col("device").isin(*DEVICES, UNKNOWN_DEVICE)),
        "bad_watch_seconds": violates(seconds.between(0, MAX_WATCH_SECONDS)),
        "start_with_seconds": is_event_type(START) & (seconds != 0),
    }


def run_quality_checks(silver: DataFrame) -> DataFrame:
    """Count rows per run that fail each check in :func:`build_row_checks` or share an event key."""
    checks = build_row_checks()
    failure_counts = silver.groupBy(_RUN_ID_COLUMN).agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(condition).alias(name) for name, condition in checks.items()],
    )
    # Counting keys that occur exactly once takes one aggregation and avoids a join back to silver.
    unique_counts = (
        silver.groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("rows"), F.min(_RUN_ID_COLUMN).alias(_RUN_ID_COLUMN))
        .filter(F.col("rows") == 1)
        .groupBy(_RUN_ID_COLUMN)
        .agg(F.count("*").alias("unique_rows"))
    )
    return (
        failure_counts.join(unique_counts, _RUN_ID_COLUMN, "left")
        .withColumn(
            "repeated_key", F.col("total_rows") - F.coalesce("unique_rows", F.lit(0))
        )
        .unpivot(
            [_RUN_ID_COLUMN, "total_rows"],
            [*checks, "repeated_key"],
            "check_name",
            "failed_rows",
        )
        .select(_RUN_ID_COLUMN, "check_name", "total_rows", "failed_rows")
        .withColumn("failed_share", F.col("failed_rows") / F.col("total_rows"))
    )


def reconcile_with_bronze(
    bronze: DataFrame, silver: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Reconcile each bronze run's rows against silver. Any ``missed_rows`` require recovery.

    Rows ingested after the silver ``watermark`` are pending. All others are invalid
    (``unfit_rows``), match a silver event (``arrived_rows``) or have no match (``missed_rows``).
    """
    is_consumed = F.coalesce(F.col("bronze_ingested_at") <= at(watermark), F.lit(False))
    totals = bronze.groupBy(_RUN_ID_COLUMN).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~is_consumed).alias("pending_rows"),
    )
    expected = materialize(
        clean(bronze.filter(is_consumed)).groupBy(*EVENT_KEY, _RUN_ID_COLUMN).count()
    )
    matched_keys = find_existing_keys(silver, expected.select(*EVENT_KEY))
    match_counts = (
        skew_safe_join(
            expected, matched_keys.withColumn("arrived", F.lit(True)), EVENT_KEY, "left"
        )
        .groupBy(_RUN_ID_COLUMN)
        .agg(
            F.sum(F.when(all_not_null("arrived"), F.col("count"))).alias(
                "arrived_rows"
            ),
            F.sum(F.when(F.isnull("arrived"), F.col("count"))).alias("missed_rows"),
        )
    )
    accounted_rows = (
        F.col("pending_rows") + F.col("arrived_rows") + F.col("missed_rows")
    )
    runs = totals.join(match_counts, _RUN_ID_COLUMN, "left").fillna(0)
    return runs.withColumn("unfit_rows", F.col("bronze_rows") - accounted_rows)


def find_catalog_mismatches(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate events that do not match the content catalog by title and ``problem``."""
    entries = catalog.select(
        "content_id", F.struct("content_title", "genre").alias("entry")
    )
    seconds = F.col("watch_seconds").cast("decimal(19)")
    events = silver.withColumns({"event_rows": F.lit(1), "watch_seconds": seconds})
    if is_broadcastable(catalog):
        entries = F.broadcast(entries)
    else:
        group_cols = ["content_id", "content_title", "genre", "user_id"]
        events = events.groupBy(group_cols).agg(
            *sum_columns("event_rows", "watch_seconds")
        )

    def differs_from_catalog(column: str) -> Column:
        return all_not_null("entry") & ~F.col(column).eqNullSafe(F.col("entry")[column])

    mismatch_types = F.array(
        F.when(F.isnull("entry"), "not_in_catalog"),
        F.when(differs_from_catalog("genre"), "genre_differs"),
        F.when(differs_from_catalog("content_title"), "title_differs"),
    )
    return (
        skew_safe_join(
            events, entries.filter(all_not_null("content_id")), ["content_id"], "left"
        )
        .withColumn("problem", F.explode(mismatch_types))
        .filter(all_not_null("problem"))
        .groupBy("content_id", "problem")
        .agg(
            *sum_columns("event_rows"),
            F.count_distinct("user_id").alias("affected_users"),
            long_sum_or_zero("watch_seconds"),
        )
    )


def compute_arrival_delay(silver: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion latency in seconds, per device."""
    delay = F.col("delay")
    seconds = seconds_between(F.col("event_ts"), F.col("bronze_ingested_at"))
    histogram = materialize(
        silver.filter(all_not_null("event_ts"))
        .groupBy("device", seconds.alias("delay"))
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    percentiles = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    counts = histogram.groupBy("device").agg(
        F.sum("count").alias("event_rows"),
        count_rows_where(delay < 0).alias("rows_ahead"),
        count_rows_where(delay > timedelta(days=2).total_seconds()).alias(
            "rows_over_two_days"
        ),
    )
    return counts.join(
        exact_percentiles(histogram, "device", "delay", percentiles), "device"
    ).select("device", "event_rows", *percentiles, "rows_ahead", "rows_over_two_days")
