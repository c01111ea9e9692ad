from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.compare import assert_dataframes_equal, collect_sorted_rows
from tests.rows import Stop, write_landing_file, march, stop
from watchlake.features.daily import user_features
from watchlake.functions.events import event_date
from watchlake.plans import compaction, daily_run, gold, repairs, silver
from watchlake.plans.repairs import DeduplicationResult
from watchlake.quality.queries import silver_reconciliation
from watchlake.sources import files
from watchlake.sources.lake import SILVER_JOB
from watchlake.sources.tables import Table

DIRTY_EVENTS = [
    {},
    {"watch_seconds": 20},
    {"event_ts": None},
    {"event_ts": None},
    {"user_id": "U2"},
]


@pytest.mark.parametrize("job", [silver.append_new, silver.merge_new])
def test_events_behind_watermark_are_recovered_once_and_reach_gold(spark, lake, job):
    job(lake, rows.bronze(spark, {}))
    gold.refresh(lake)
    watermark = lake.marks.get(SILVER_JOB)
    missed_event = {"user_id": None, "bronze_ingested_at": march(1, 12)}
    bronze_df = rows.bronze(
        spark, {}, missed_event, {"user_id": "waiting", "bronze_ingested_at": march(3)}
    )

    assert collect_sorted_rows(
        repairs.recover_missed_events(lake, bronze_df), "user_id"
    ) == [(None,)]
    assert repairs.recover_missed_events(lake, bronze_df).count() == 0
    assert lake.marks.get(SILVER_JOB) == watermark
    gold.refresh(lake)
    assert collect_sorted_rows(lake.gold.read(), "user_id", "total_watch_seconds") == [
        ("U1", 10),
        (None, 10),
    ]


def test_deduplication_accounts_for_every_row_and_allows_merging(spark, lake):
    lake.adopt_silver(rows.silver(spark, *DIRTY_EVENTS), by_date=False)
    assert repairs.remove_repeats(lake) == DeduplicationResult(
        kept=2, removed=1, quarantined=2
    )
    assert repairs.remove_repeats(lake) == DeduplicationResult(
        kept=2, removed=0, quarantined=0
    )
    assert lake.undated.read().count() == 2

    silver.merge_new(lake, rows.bronze(spark, {"watch_seconds": 30}))
    assert collect_sorted_rows(lake.silver(), "user_id", "watch_seconds") == [
        ("U1", 30),
        ("U2", 10),
    ]


@pytest.mark.parametrize(
    "owner, step", [(Table, "rewrite_whole"), (Table, "_publish"), (files, "touch")]
)
def test_deduplication_recovers_from_failure_at_any_step(
    spark, lake, monkeypatch, owner, step
):
    lake.adopt_silver(rows.silver(spark, *DIRTY_EVENTS), by_date=False)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(owner, step, stop)
        repairs.remove_repeats(lake)
    repairs.remove_repeats(lake)
    assert collect_sorted_rows(lake.silver(), "user_id", "watch_seconds") == [
        ("U1", 20),
        ("U2", 10),
    ]
    assert lake.undated.read().count() == 2


@pytest.mark.parametrize("day", [1, 12], ids=["day keeps rows", "day loses all"])
def test_rollback_removes_run_from_silver_and_gold(spark, lake, day):
    faulty_event = {
        "ingestion_run_id": "faulty",
        "bronze_ingested_at": march(12, 1),
        "genre": "sports",
    }
    events = [
        {},
        {"event_ts": march(2)},
        faulty_event | {"event_ts": march(day), "watch_seconds": 900},
    ]
    lake.adopt_silver(rows.silver(spark, *events), by_date=True)
    gold.refresh(lake)
    unaffected_files = set(
        Path(lake.silver_by_date.path).glob("event_date=2025-03-02/*")
    )

    for expected_removed in ([(date(2025, 3, day), 1)], []):
        removed_counts_df = repairs.roll_back(
            lake, repairs.get_run_ids_for_day(lake, date(2025, 3, 12))
        )
        assert (
            collect_sorted_rows(removed_counts_df, "event_date", "rows_removed")
            == expected_removed
        )
        assert collect_sorted_rows(lake.silver(), "ingestion_run_id") == [("run",)] * 2
        assert_dataframes_equal(
            lake.gold.read(), user_features(rows.silver(spark, *events[:2]))
        )
    assert (
        set(Path(lake.silver_by_date.path).glob("event_date=2025-03-02/*"))
        == unaffected_files
    )


def test_rollback_restores_previous_record_and_recovery_preserves_it(
    spark, lake, landing_dir
):
    write_landing_file(landing_dir / "a.json", {})
    daily_run.run_all(lake, str(landing_dir))
    write_landing_file(
        landing_dir / "b.json", {"watch_seconds": 999}, {"user_id": "only faulty"}
    )
    faulty_run_id = daily_run.run_all(lake, str(landing_dir)).bronze.run_id

    repairs.roll_back(
        lake, rows.make_dataframe(spark, "ingestion_run_id string", [(faulty_run_id,)])
    )
    assert repairs.recover_missed_events(lake).count() == 0
    assert collect_sorted_rows(lake.silver(), "user_id", "watch_seconds") == [
        ("U1", 10)
    ]
    assert collect_sorted_rows(lake.gold.read(), "user_id", "total_watch_seconds") == [
        ("U1", 10)
    ]
    assert collect_sorted_rows(
        silver_reconciliation(spark, lake.root), "missed_rows"
    ) == [(0,)]


def test_compaction_merges_small_files_and_preserves_rows(spark, lake):
    def list_parquet_files():
        return set(Path(lake.silver_by_date.path).rglob("*.parquet"))

    for events in (DIRTY_EVENTS, DIRTY_EVENTS, [{"event_ts": march(2)}]):
        lake.silver_by_date.append(
            rows.silver(spark, *events).select("*", event_date())
        )
    files_before = list_parquet_files()
    expected = collect_sorted_rows(lake.silver())
    assert compaction.compact(lake).dates == 2
    assert [path.parent.name for path in files_before & list_parquet_files()] == [
        "event_date=2025-03-02"
    ]
    assert (
        len(list_parquet_files()) == 3
        and collect_sorted_rows(lake.silver()) == expected
    )
    assert compaction.compact(lake).dates == 0


def test_compaction_splits_large_partition_with_duplicate_rows(spark, lake):
    title_col = F.sha2((F.col("id") * (F.col("id") % 3)).cast("string"), 512)
    events_df = rows.silver(spark, {}).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(9_000)))
    )
    events_df = events_df.withColumn("content_title", title_col).select(
        "*", event_date()
    )
    lake.silver_by_date.rewrite(events_df.repartition(60), arranged=True)
    expected = collect_sorted_rows(lake.silver())
    compaction.compact(lake, small_bytes=30_000)
    file_sizes = [
        size
        for (size,) in collect_sorted_rows(compaction.list_data_files(lake), "length")
    ]
    assert (
        1 < len(file_sizes) < 8
        and file_sizes[0] >= 30_000
        and collect_sorted_rows(lake.silver()) == expected
    )
