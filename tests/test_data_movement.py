"""Jobs that change a few events in a large table shuffle little else. All IDs are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.compare import collect_sorted_rows
from tests.rows import make_dataframe, march
from watchlake.operators import copies, matching
from watchlake.plans import daily_run, erasure, repairs, silver, views
from watchlake.schemas import EVENT_KEY
from watchlake.session import MAX_FILE_WRITERS, MAX_FILE_WRITERS_SETTING
from watchlake.sources import tables
from watchlake.sources.scratch import materialize

NUM_USERS = 60_000
SMALL_COUNT = 20


@pytest.fixture
def events(spark):
    """One file with a same-day event per user, a later event and an event with a null timestamp."""
    user_ids = F.explode(F.sequence(F.lit(1), F.lit(NUM_USERS)))
    day_df = rows.silver(spark, {}).withColumn("user_id", user_ids)
    day_df = day_df.withColumn("user_id", F.concat(F.lit("U"), "user_id"))
    outliers = [
        {"user_id": "late", "event_ts": march(9)},
        {"user_id": None, "event_ts": None},
    ]
    return materialize(day_df.union(rows.silver(spark, *outliers)).coalesce(1))


@pytest.fixture
def moved(monkeypatch):
    """Record the number of events shuffled by each rebalance before a write."""
    counts = []
    original_rebalanced = tables.rebalanced

    def count_and_rebalance(df, *columns):
        if "content_title" in df.columns:
            counts.append(df.count())
        return original_rebalanced(df, *columns)

    monkeypatch.setattr(tables, "rebalanced", count_and_rebalance)
    return counts


def test_adopt_silver_shuffles_only_outliers_and_restores_config(
    spark, lake, events, moved
):
    spark.conf.unset(MAX_FILE_WRITERS_SETTING)
    try:
        lake.adopt_silver(events, by_date=True)
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None
    finally:
        spark.conf.set(MAX_FILE_WRITERS_SETTING, MAX_FILE_WRITERS)
    assert moved == [2] and len(list(Path(lake.root).rglob("*.parquet"))) == 3
    assert collect_sorted_rows(
        lake.silver().select(events.columns)
    ) == collect_sorted_rows(events)


def test_adopt_silver_accepts_input_that_is_not_a_direct_file_scan(lake, events):
    assert lake.adopt_silver(events.union(events), by_date=True) == 2 * (NUM_USERS + 2)


@pytest.mark.parametrize("words, most", [(1, 5001), (1 << 19, 520)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(matching, "_SIEVE_WORDS", words)
    keys = [None, *range(5000)]
    lookup_df = make_dataframe(spark, "key int", [(key,) for key in keys[::10]])
    flagged_df = matching.flag_possible_matches(
        make_dataframe(spark, "key long", [(key,) for key in keys]), ["key"], lookup_df
    )
    candidate_keys = {
        key for (key,) in collect_sorted_rows(flagged_df.filter("may_match"), "key")
    }
    assert candidate_keys >= set(keys[::10]) and len(candidate_keys) <= most
    assert flagged_df.filter("NOT may_match").count() == len(keys) - len(candidate_keys)


def test_erasure_does_not_shuffle_other_users(spark, lake, landing_dir, events, moved):
    rows.write_landing_file(landing_dir / "a.json", {})
    lake.adopt_bronze(events.withColumn("event_ts", F.col("event_ts").cast("string")))
    lake.adopt_silver(events, by_date=True)
    result = erasure.erase_users(
        lake, str(landing_dir), make_dataframe(spark, "user_id string", [("U7",)])
    )
    assert result.removed == {"landing": 0, "bronze": 1, "quarantine": 0, "silver": 1}
    assert lake.bronze.read().count() == lake.silver().count() == NUM_USERS + 1
    assert sum(moved) < SMALL_COUNT


def test_daily_run_shuffles_only_incoming_events(lake, landing_dir, events, moved):
    lake.adopt_silver(events, by_date=True)
    rows.write_landing_file(
        landing_dir / "a.json",
        {"watch_seconds": 99},
        {"user_id": "new", "watch_seconds": 5},
    )
    assert daily_run.run_all(lake, str(landing_dir)).gold.rows == NUM_USERS + 3
    changed_df = lake.gold.read().filter("total_watch_seconds != 10")
    assert collect_sorted_rows(changed_df, "user_id", "total_watch_seconds") == [
        ("U1", 99),
        ("new", 5),
    ]
    assert sum(moved) < SMALL_COUNT


def test_deduplication_shuffles_only_duplicate_events(spark, lake, events, moved):
    lake.adopt_silver(events, by_date=True)
    duplicate_df = rows.silver(spark, {"watch_seconds": 99})
    lake.silver_by_date.append(
        duplicate_df.withColumn("event_date", F.to_date("event_ts"))
    )
    assert repairs.remove_repeats(lake) == repairs.DeduplicationResult(
        NUM_USERS + 1, 1, 1
    )
    assert collect_sorted_rows(
        lake.silver().filter("user_id = 'U1'"), "watch_seconds"
    ) == [(99,)]
    assert sum(moved) < SMALL_COUNT


def test_view_reflects_merge_that_shuffles_few_rows(spark, lake, events, moved):
    lake.adopt_silver(events, by_date=True)
    assert views.create_lake_view(lake, "barely_changed").count() == NUM_USERS + 2
    silver.merge_new(lake, rows.bronze(spark, {"watch_seconds": 99}))
    counts_df = spark.table("barely_changed").groupBy("total_watch_seconds").count()
    assert collect_sorted_rows(counts_df) == [(10, NUM_USERS + 1), (99, 1)]
    assert sum(moved) < SMALL_COUNT


def test_repeated_merges_keep_shuffle_and_file_count_small(
    spark, lake, events, moved, configure
):
    configure({"autoBroadcastJoinThreshold": "-1"})
    lake.adopt_silver(events, by_date=True)
    for day in (3, 4, 5):
        update = {"watch_seconds": day, "bronze_ingested_at": march(day)}
        silver.merge_new(lake, rows.bronze(spark, update))
    assert dict(
        collect_sorted_rows(lake.silver().groupBy("watch_seconds").count())
    ) == {5: 1, 10: NUM_USERS + 1}
    assert (
        len(
            list(Path(lake.silver_by_date.path).glob("event_date=2025-03-01/*.parquet"))
        )
        == 2
    )
    assert sum(moved) < SMALL_COUNT


def make_bronze_backlog(events, *overrides):
    """Build a single-file bronze backlog from the events plus one row per dict of overrides."""
    bronze_df = events.withColumn("event_ts", F.col("event_ts").cast("string"))
    return materialize(
        bronze_df.unionByName(rows.bronze(events.sparkSession, *overrides)).coalesce(1)
    )


def test_merge_sorts_only_duplicate_events_and_updates_view(
    spark, lake, events, monkeypatch
):
    ranked_counts = []
    original_first_per_group = copies.first_per_group

    def count_and_rank(df, *args):
        ranked_counts.append(df.count())
        return original_first_per_group(df, *args)

    monkeypatch.setattr(copies, "first_per_group", count_and_rank)
    lake.adopt_silver(rows.silver(spark, {"watch_seconds": 50}), by_date=True)
    assert views.create_lake_view(lake, "long_backlog").count() == 1
    null_user_events = [
        {"user_id": None, "watch_seconds": seconds} for seconds in (6, 7, 7)
    ]
    result = silver.merge_new(
        lake, make_bronze_backlog(events, {"watch_seconds": 99}, *null_user_events)
    )
    assert (result.rows, result.quarantined) == (NUM_USERS + 2, 1)
    counts_df = spark.table("long_backlog").groupBy("total_watch_seconds").count()
    assert dict(collect_sorted_rows(counts_df)) == {7: 1, 10: NUM_USERS, 99: 1}
    assert sum(ranked_counts) < SMALL_COUNT


def test_merge_keeps_both_events_on_fingerprint_collision(spark, lake):
    colliding = [
        {"user_id": "same", "content_id": None},
        {"user_id": None, "content_id": "same"},
    ]
    assert (
        matching.find_duplicate_fingerprints(
            rows.silver(spark, *colliding), EVENT_KEY
        ).count()
        == 1
    )
    assert silver.merge_new(lake, rows.bronze(spark, *colliding)).rows == 2
    assert set(collect_sorted_rows(lake.silver(), "user_id", "content_id")) == {
        ("same", None),
        (None, "same"),
    }


@pytest.mark.parametrize("stored", [[], ["bystander"], ["bystander", "U1", "U1"]])
def test_merge_does_not_shuffle_colocated_new_events(
    spark, lake, events, moved, stored
):
    existing_events = [{"user_id": user, "watch_seconds": 3} for user in stored]
    lake.adopt_silver(rows.silver(spark, *existing_events), by_date=True)
    backlog_df = make_bronze_backlog(events, {"user_id": "U2", "watch_seconds": 99})
    assert silver.merge_new(lake, backlog_df).rows == NUM_USERS + 1
    non_default_rows = collect_sorted_rows(
        lake.silver().filter("watch_seconds != 10"), "user_id", "watch_seconds"
    )
    assert non_default_rows == [
        ("U2", 99),
        *((user, 3) for user in stored if user != "U1"),
    ]
    assert lake.silver().filter("watch_seconds = 10").count() == NUM_USERS
    assert len(list(Path(lake.silver_by_date.path).rglob("*.parquet"))) <= 4
    assert sum(moved) < SMALL_COUNT
