"""Repair jobs for the silver table. Each is idempotent and safe to rerun after an interruption."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.columns import (
    all_not_null,
    long_sum_or_zero,
    sum_columns,
    decimal_sum,
)
from watchlake.functions.events import event_date
from watchlake.functions.times import at
from watchlake.operators import copies
from watchlake.operators.lookups import lookup_table
from watchlake.operators.matching import (
    find_existing_keys,
    filter_by_keys,
    find_duplicate_fingerprints,
    flag_possible_matches,
    without,
)
from watchlake.plans import gold
from watchlake.schemas import EVENT_KEY, SILVER
from watchlake.sources.lake import SILVER_JOB, Lake
from watchlake.sources.scratch import materialize, workspace
from watchlake.sources.tables import get_partition_values, build_partition_filter

log = logging.getLogger(__name__)

_RUN_ID_COLUMN = "ingestion_run_id"


@dataclass(frozen=True)
class DeduplicationResult:
    """Counts of the rows kept, removed and quarantined during deduplication."""

    kept: int
    removed: int
    quarantined: int


def recover_missed_events(lake: Lake, bronze: DataFrame | None = None) -> DataFrame:
    """Backfill and return the events at or before the watermark that are missing from silver.

    Events are missed when a slow bronze run commits after the watermark has passed its ingestion
    time. ``bronze`` defaults to the lake's bronze table. Rolled-back runs are excluded.
    """
    lake.silver_by_date.finish_rewrites()
    bronze = lake.sound(lake.bronze.read() if bronze is None else bronze)
    watermark = lake.marks.get(SILVER_JOB)
    eligible_df = bronze.filter(
        F.col("bronze_ingested_at") <= at(watermark.last_ingested_at)
    )
    events = materialize(
        copies.one_copy(copies.clean(eligible_df)).select(*SILVER.names, event_date())
    )
    existing_df = lake.silver().filter(
        build_partition_filter("event_date", get_partition_values(events, "event_date"))
    )
    missing_df = materialize(
        without(events, find_existing_keys(existing_df, events.select(*EVENT_KEY)))
    )
    if lake.silver_by_batch.loads():
        recovered_count = lake.silver_by_batch.load(watermark.run_number).append(
            missing_df
        )
    else:
        recovered_count = lake.silver_by_date.append(missing_df)
    log.info("Recovered %d events", recovered_count)
    return missing_df.drop("event_date")


def remove_repeats(lake: Lake) -> DeduplicationResult:
    """Keep the latest record per event, quarantine null timestamps, and partition by date."""
    lake.silver_by_date.finish_rewrites()
    existing_df = lake.silver()
    total_count, valid_count = existing_df.agg(
        F.count("*"), F.count("event_ts")
    ).first()
    # An interrupted attempt may have already quarantined these rows.
    lake.undated.append_missing(existing_df.filter(~all_not_null("event_ts")))
    with workspace(lake.spark):
        table = lake.silver_by_date
        unique_df, deduplicated_df = _split_unique_and_deduplicated(
            existing_df.filter(all_not_null("event_ts"))
        )
        if table.has_partitions():
            kept_count = table.rewrite_whole(
                table.arrange(unique_df, deduplicated_df), arranged=True
            )
        else:
            kept_count = table.rewrite_whole(unique_df.unionByName(deduplicated_df))
    result = DeduplicationResult(
        kept_count, valid_count - kept_count, total_count - valid_count
    )
    log.info("%s", result)
    return result


def get_run_ids_for_day(lake: Lake, day: date) -> DataFrame:
    """Return the distinct ``ingestion_run_id`` values of the silver rows ingested on ``day``."""
    lake.silver_by_date.finish_rewrites()
    ingested_df = lake.silver().filter(F.to_date("bronze_ingested_at") == F.lit(day))
    return ingested_df.select(_RUN_ID_COLUMN).distinct()


def roll_back(lake: Lake, runs: DataFrame) -> DataFrame:
    """Remove the given runs from silver and gold, and return the impact per event date.

    The run ids are recorded so that later jobs do not reload their rows. If a rolled-back record
    had overwritten a valid one, the latest valid record is restored from bronze. Only the affected
    date partitions are rewritten, and gold is refreshed for them.
    """
    silver = lake.silver_by_date
    silver.finish_rewrites()
    if lake.silver_by_batch.loads():
        raise ValueError(
            "Silver is laid out by batch; remove its repeats before rolling back."
        )
    lake.rolled_back.append_missing(runs.select(_RUN_ID_COLUMN).distinct())
    rolled_back_runs = lookup_table(
        lake.rolled_back.read().withColumn("removed", F.lit(True))
    )
    flagged_df = (
        silver.read()
        .join(rolled_back_runs, _RUN_ID_COLUMN, "left")
        .fillna(False, "removed")
    )
    affected_dates = get_partition_values(flagged_df.filter("removed"), "event_date")
    affected_df = flagged_df.filter(
        build_partition_filter("event_date", affected_dates)
    )
    if affected_dates and lake.bronze.exists():
        affected_df = affected_df.unionByName(
            materialize(_find_replacement_events(lake, affected_df))
        )
    impact_df = materialize(_compute_removal_impact(affected_df))
    if affected_dates:
        silver.rewrite(
            affected_df.filter(~F.col("removed")), [(day,) for day in affected_dates]
        )
    gold.refresh(lake)
    return impact_df


def _split_unique_and_deduplicated(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the known-unique events, unshuffled, and the latest record of each remaining event."""
    events = flag_possible_matches(
        events, EVENT_KEY, find_duplicate_fingerprints(events, EVENT_KEY)
    )
    return events.filter("NOT may_match"), copies.one_copy(events.filter("may_match"))


def _find_replacement_events(lake: Lake, events: DataFrame) -> DataFrame:
    """Return the latest valid bronze record of each event whose silver rows are all ``removed``."""
    removed_keys = lookup_table(events.filter("removed").select(*EVENT_KEY).distinct())
    missing_keys = lookup_table(
        without(
            removed_keys,
            find_existing_keys(events.filter(~F.col("removed")), removed_keys),
        )
    )
    valid_df = filter_by_keys(
        copies.clean(lake.sound(lake.bronze.read())), missing_keys
    )
    return copies.one_copy(valid_df).select(
        *SILVER.names, event_date(), F.lit(False).alias("removed")
    )


def _compute_removal_impact(events: DataFrame) -> DataFrame:
    """Summarize, per event date, how dropping the ``removed`` events affects silver and gold."""
    is_retained = ~F.col("removed")
    return (
        events.groupBy("event_date", "user_id")
        .agg(
            F.count_if("removed").alias("rows_removed"),
            F.count_if(is_retained).alias("rows_left"),
            decimal_sum(F.when(is_retained, F.col("watch_seconds"))).alias(
                "watch_seconds_left"
            ),
        )
        .groupBy("event_date")
        .agg(
            *sum_columns("rows_removed", "rows_left"),
            F.count_if(F.col("rows_left") == 0).alias("gold_rows_removed"),
            F.count_if(F.col("rows_left") > 0).alias("gold_rows_left"),
            long_sum_or_zero("watch_seconds_left"),
        )
    )
