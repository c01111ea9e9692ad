"""Check physical plans for the optimizations that keep jobs fast on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.rows import march, silver
from watchlake.features.daily import user_features
from watchlake.features.titles import get_title_viewers
from watchlake.operators import copies
from watchlake.operators.lookups import is_broadcastable, lookup_table
from watchlake.reports.audience import engagement_totals
from watchlake.sources import inputs
from watchlake.sources.scratch import materialize
from watchlake.sources.tables import rebalanced, build_partition_filter
from watchlake.streaming.viewers import StartOutcomes

# Lower the AQE thresholds so that about 100,000 rows behave like a large table.
SMALL_TASK_CONF = {
    "adaptive.advisoryPartitionSizeInBytes": "32k",
    "adaptive.coalescePartitions.minPartitionSize": "1k",
    "adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(capsys, configure):
    """Provide a function that executes a DataFrame and returns its final physical plan."""
    configure({"maxMetadataStringLength": "1000"})

    def get_final_plan(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return 120,000 rows, a third of which share the hot key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(120_000, numPartitions=8).withColumn("key", key)


def test_gold_scans_silver_twice_with_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(user_features(inputs.silver(spark, small_dir)))
    scanned_columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(scanned_columns) == [
        ["user_id", "content_id", "event_type", "watch_seconds", "event_ts"],
        ["user_id", "genre", "watch_seconds"],
    ]


def test_filters_are_pushed_down_to_parquet_scan(spark, small_dir, plan_of):
    plan = plan_of(get_title_viewers(inputs.silver(spark, small_dir)))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(user_id\).*GreaterThan\(watch_seconds,0\)", plan
    )


def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(copies.one_copy(copies.clean(inputs.bronze(spark, small_dir))))
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_date_filter_prunes_partitions(spark, lake, awkward_dir, plan_of):
    lake.adopt_silver(inputs.silver(spark, awkward_dir), by_date=True)
    plan = plan_of(
        lake.silver().filter(build_partition_filter("event_date", ["2025-03-03", None]))
    )
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ = 2025-03-03", plan)


def test_rebalance_splits_skewed_partition_across_tasks(skewed, configure):
    configure(SMALL_TASK_CONF)
    task_assignments = (
        rebalanced(skewed, "key").withColumn("task", F.spark_partition_id()).toArrow()
    )
    assert (
        len({row["task"] for row in task_assignments.to_pylist() if row["key"] == 0})
        >= 4
    )


def test_broadcast_check_uses_uncompressed_size(spark, configure):
    compressible_df = materialize(
        spark.range(1000).select(F.lit("x" * 2000).alias("text"))
    )
    configure({"autoBroadcastJoinThreshold": "1MB"})
    assert not is_broadcastable(compressible_df)
    configure({"autoBroadcastJoinThreshold": "2m"})
    assert is_broadcastable(compressible_df)


def test_small_lookup_table_is_broadcast_without_shuffle(skewed, plan_of):
    plan = plan_of(skewed.join(lookup_table(skewed.groupBy("key").count()), "key"))
    assert "BuildRight" in plan and "Exchange hashpartitioning" not in plan


def test_large_lookup_table_uses_sort_merge_join_with_skew_handling(
    skewed, configure, plan_of
):
    configure(SMALL_TASK_CONF | {"autoBroadcastJoinThreshold": "100k"})
    plan = plan_of(skewed.join(lookup_table(skewed.groupBy("key").count()), "key"))
    assert "SortMergeJoin(skew=true)" in plan and "Broadcast" not in plan


def test_start_events_are_matched_to_outcomes_without_aggregation(
    spark, tmp_path, plan_of
):
    job = StartOutcomes(spark, str(tmp_path))
    events = [
        {"event_type": event_type}
        for event_type in ("play_start", "abandon", "play_start")
    ]
    events.append({"event_type": "play_complete", "event_ts": march(1, 14)})
    matched_df = job._match(job.prepare(silver(spark, *events)))
    assert "Aggregate" not in plan_of(matched_df)
    assert collect_sorted_rows(
        matched_df, "event_ts", "started", "completed_at", "abandoned_at"
    ) == [
        (march(1, 10), True, march(1, 14), march(1, 10)),
        (march(1, 14), False, march(1, 14), None),
    ]


def test_viewer_subtotals_do_not_expand_user_rows(spark, plan_of):
    other_user_events = [{"user_id": "U2", "genre": None}, {"user_id": None}]
    totals_df = engagement_totals(
        silver(spark, {}, {"genre": None}, {"event_ts": None}, *other_user_events)
    )
    assert not re.search(r"Expand .*user_id", plan_of(totals_df))
    genre_totals_df = totals_df.filter("all_dates AND all_devices")
    assert set(
        collect_sorted_rows(
            genre_totals_df, "all_genres", "genre", "event_rows", "viewers"
        )
    ) == {
        (False, "drama", 3, 1),
        (False, None, 2, 2),
        (True, None, 5, 2),
    }
