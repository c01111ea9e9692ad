"""Batch jobs that run against a data directory.

The directory is read-only. Jobs that modify tables use a scratch lake initialized from it.
"""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.features.daily import user_features
from watchlake.functions.events import event_date
from watchlake.operators.matching import skew_safe_join
from watchlake.plans import (
    gold,
    registration,
    repairs,
    silver,
    tenants,
    views,
    warehouse,
)
from watchlake.schemas import SILVER
from watchlake.sources import inputs
from watchlake.sources.lake import Lake
from watchlake.sources.outputs import publish
from watchlake.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)


def silver_build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all of bronze, and return it.

    This is the initial load, with no watermark. Timestamps are converted to UTC, missing devices
    default to ``unknown``, and the latest record of each event is kept. Rows with an unparseable
    timestamp are quarantined.
    """
    lake = Lake.scratch(spark)
    silver.append_new(lake, inputs.bronze(spark, data_dir))
    return lake.silver().select(*SILVER.names)


def silver_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the bronze rows after the watermark to silver, and return all of silver.

    Only the new rows are deduplicated. This avoids scanning existing events, but an event already
    loaded by an earlier run is stored again.
    """
    lake = _create_scratch_lake(spark, data_dir, by_date=False)
    silver.append_new(lake, inputs.bronze(spark, data_dir))
    return lake.silver().select(*SILVER.names)


def silver_upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bronze rows after the watermark into silver, and return all of silver.

    Each incoming event ends up with exactly one row, its latest record across all runs, so that a
    redelivery cannot inflate gold. Existing rows of other events are unchanged.
    """
    lake = _create_scratch_lake(spark, data_dir, by_date=True)
    silver.merge_new(lake, inputs.bronze(spark, data_dir))
    return lake.silver().select(*SILVER.names)


def silver_change_stream_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume bronze as a change stream into the typed silver table, and return that table.

    Each load (all rows with the same ingestion time) is deduplicated independently, even if it
    spans micro-batches. Progress is tracked by the streaming checkpoint instead of a watermark.
    """
    scratch_warehouse = warehouse.Warehouse.scratch(spark)
    bronze = inputs.stream(spark, data_dir, "bronze_events")
    warehouse.start_silver_task(scratch_warehouse, bronze).awaitTermination()
    return spark.table(scratch_warehouse.name("silver")).select(
        *warehouse.EVENT_COLUMNS
    )


def silver_recover_missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the events skipped by the silver watermark, and return them.

    A slow bronze run can commit after the watermark has passed its ingestion time, so no later run
    would read its rows. Existing events and the watermark are unchanged.
    """
    lake = _create_scratch_lake(spark, data_dir, by_date=True)
    return repairs.recover_missed_events(lake, inputs.bronze(spark, data_dir))


def silver_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver to one row per event, and return it.

    This removes duplicates left by append runs and partitions the table by event date, so that
    later runs can merge into it. Rows with a null event timestamp are quarantined.
    """
    lake = Lake.scratch(spark)
    lake.adopt_silver(inputs.silver(spark, data_dir), by_date=True)
    repairs.remove_repeats(lake)
    return lake.silver()


def silver_roll_back_runs(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 12)
) -> DataFrame:
    """Roll back one day's ingestion runs in silver and gold, and return the impact per event date.

    Rows are matched by run id, so records of the same events from valid runs are kept. The result
    has one row per affected event date, with the removed and remaining counts for both tables.
    """
    lake = Lake.scratch(spark)
    lake.adopt_silver(inputs.silver(spark, data_dir), by_date=True)
    gold.refresh(lake)
    return repairs.roll_back(lake, repairs.get_run_ids_for_day(lake, day))


def gold_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily user features table, and return it.

    One row per user and day holds watch time, distinct titles, completions, abandons, the churn
    flag, and the user's all-time top genre with its share. All existing rows are overwritten.
    """
    lake = Lake.scratch(spark)
    gold.rebuild(lake, inputs.silver(spark, data_dir))
    return lake.gold.read()


def gold_user_features_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the view ``user_features``, which rereads the silver files on every query.

    It is never stale but scans silver each time. Unlike the gold table, it has no affinity score,
    ranks genres by watch seconds and returns the event date as a timestamp.
    """
    silver_table = inputs.sql_name(spark, data_dir, "silver_events")
    return views.create_feature_view(spark, "user_features", silver_table)


def lake_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the view ``lake_features`` over a lake's silver table, and return it after a merge.

    The view is created and queried before the bronze backlog is merged. It then reflects the
    merged rows without being recreated and without running a gold job.
    """
    lake = _create_scratch_lake(spark, data_dir, by_date=True)
    count_before = views.create_lake_view(lake, "lake_features").count()
    run = silver.merge_new(lake, inputs.bronze(spark, data_dir))
    log.info("The view had %d rows before %s", count_before, run)
    return spark.table("lake_features")


def tenant_filtered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the views ``silver_by_role`` and ``gold_by_role``, and return each role's rows.

    A role sees only the users of its tenants, with ids masked unless it has access to raw ids. Each
    gold row includes the role's silver row count for the same user and day.
    """
    lake = Lake.scratch(spark)
    gold.rebuild(lake, inputs.silver(spark, data_dir))
    lake.gold.read().createOrReplaceTempView("stored_gold")
    get_table_name = partial(inputs.sql_name, spark, data_dir)
    access_control = tenants.AccessControlTables(
        spark, get_table_name("user_tenants"), get_table_name("reader_roles")
    )
    events = access_control.create_view_by_role(
        "silver_by_role", get_table_name("silver_events")
    )
    features = access_control.create_view_by_role("gold_by_role", "stored_gold")
    join_keys = ["role_name", "shown_user_id", "event_date"]
    silver_counts = (
        events.select("*", event_date())
        .groupBy(*join_keys)
        .agg(F.count("*").alias("silver_rows"))
    )
    return skew_safe_join(features, silver_counts, join_keys, "inner")


def gold_masked_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the view ``user_features_masked``, which shows no raw user id.

    Analysts get every gold row with the SHA-256 digest of the id, which still tells users apart.
    """
    user_features(inputs.silver(spark, data_dir)).createOrReplaceTempView(
        "gold_features"
    )
    return views.create_masked_view(spark, "user_features_masked", "gold_features")


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 feature rows.

    Rows are ordered by user and date, so the result is deterministic.
    """
    return gold.preview(user_features(inputs.silver(spark, data_dir)))


def gold_as_of_ingest(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 17, 6),
    out: str | None = None,
) -> DataFrame:
    """Write a point-in-time snapshot of gold to a separate table.

    All features, including the top genre, use only rows ingested up to ``moment``. This reproduces
    the data a model was trained on.
    """
    snapshot = gold.build_as_of(inputs.silver(spark, data_dir), moment)
    return publish(snapshot, out, partition_by="event_date")


def gold_change_feed(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 3, 31),
    out: str | None = None,
) -> DataFrame:
    """Write the gold rows inserted or updated by loads from ``since`` onward.

    Consumers apply these changes to their copy instead of reading all of gold. Because the top
    genre is computed over the full history, one new event can update all of a user's rows.
    """
    return publish(gold.changes_since(inputs.silver(spark, data_dir), since), out)


def catalog_register_tables(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Load the three layers into catalog tables, and return each table's totals.

    Row counts, user counts and watch time are queried by table name, for reconciliation with the
    source directories.
    """
    layers = inputs.bronze(spark, data_dir), inputs.silver(spark, data_dir)
    registration.register_layers(*layers, new_scratch_path(spark, "catalog"), prefix)
    return materialize(registration.layer_totals(spark, prefix))


def _create_scratch_lake(spark: SparkSession, data_dir: str, *, by_date: bool) -> Lake:
    """Create a scratch lake seeded with the silver events and watermarks in ``data_dir``."""
    lake = Lake.scratch(spark)
    lake.adopt_silver(inputs.silver(spark, data_dir), by_date=by_date)
    lake.marks.adopt(inputs.read(spark, data_dir, "job_watermarks"))
    return lake
