from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests import rows
from tests.compare import collect_sorted_rows
from tests.rows import Stop, march, stop
from watchlake.operators.copies import with_corrupt_record
from watchlake.plans import silver
from watchlake.plans.silver import SilverRun
from watchlake.sources.lake import SILVER_JOB
from watchlake.sources.marks import WatermarkStore

JOBS = [silver.append_new, silver.merge_new]
REDELIVERED = {"bronze_ingested_at": march(3), "watch_seconds": 99}


def list_parquet_files(lake):
    return set(Path(lake.root).rglob("*.parquet"))


@pytest.mark.parametrize("job", JOBS)
def test_run_reports_row_counts_and_empty_run_writes_nothing(spark, lake, job):
    lake.adopt_bronze(
        rows.bronze(spark, {}, {}, {"event_ts": "?", "bronze_ingested_at": march(4)})
    )
    assert job(lake) == SilverRun(rows=1, quarantined=1, mark=march(4))
    assert collect_sorted_rows(lake.quarantine.read(), "event_ts", "reason") == [
        ("?", "unreadable_event_ts")
    ]

    files_before = list_parquet_files(lake)
    assert job(lake) == SilverRun(rows=0, quarantined=0, mark=march(4))
    assert list_parquet_files(lake) == files_before


@pytest.mark.parametrize(
    "job, seconds", [(silver.append_new, [10, 99]), (silver.merge_new, [99])]
)
def test_only_merge_deduplicates_across_runs(spark, lake, job, seconds):
    job(lake, rows.bronze(spark, {}))
    job(lake, rows.bronze(spark, {}, REDELIVERED))
    assert collect_sorted_rows(lake.silver(), "watch_seconds") == [
        (value,) for value in seconds
    ]


def test_merge_rewrites_only_affected_partitions(spark, lake):
    events_df = rows.silver(spark, {}, {"event_ts": march(5)}, {"event_ts": None})
    lake.adopt_silver(events_df, by_date=True)
    files_before = list_parquet_files(lake)
    silver.merge_new(lake, rows.bronze(spark, REDELIVERED))
    assert [path.parent.name for path in files_before - list_parquet_files(lake)] == [
        "event_date=2025-03-01"
    ]


def test_new_late_event_is_appended_without_partition_rewrite(spark, lake):
    lake.adopt_silver(rows.silver(spark, {}, {"event_ts": march(2)}), by_date=True)
    files_before = list_parquet_files(lake)
    late_events = [
        {"event_ts": ts.isoformat()} for ts in (march(1), march(2), march(2, 1))
    ]
    assert silver.merge_new(lake, rows.bronze(spark, *late_events)).rows == 3
    assert [path.parent.name for path in files_before - list_parquet_files(lake)] == [
        "event_date=2025-03-02"
    ]
    assert lake.silver().count() == 4


def test_run_does_not_read_already_processed_bronze_loads(spark, lake):
    lake.adopt_bronze(rows.bronze(spark, {}))
    silver.merge_new(lake)
    for processed_file in Path(lake.bronze.path).rglob("*.parquet"):
        processed_file.write_text("made unreadable for the test")
    lake.bronze.append_once(with_corrupt_record(rows.bronze(spark, REDELIVERED)), 1)
    silver.merge_new(lake)
    assert collect_sorted_rows(lake.silver(), "watch_seconds") == [(99,)]


@pytest.mark.parametrize("job", JOBS)
def test_recovers_from_failed_watermark_save_with_new_bronze_rows(
    spark, lake, job, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(WatermarkStore, "save", stop)
        job(lake, rows.bronze(spark, {}, {"event_ts": None}))
    assert lake.silver().count() == 1

    other_batch_event = REDELIVERED | {"ingestion_batch_ts": "2025-03-02T00:00:00"}
    job(lake, rows.bronze(spark, {}, {"event_ts": None}, other_batch_event))
    assert collect_sorted_rows(lake.silver(), "watch_seconds") == [(99,)]
    assert lake.quarantine.read().count() == 1
    assert lake.marks.get(SILVER_JOB).last_ingested_at == march(3)


@pytest.mark.parametrize(
    "job, by_date", [(silver.append_new, True), (silver.merge_new, False)]
)
def test_rejects_mismatched_partition_layout(spark, lake, job, by_date):
    lake.adopt_silver(rows.silver(spark, {}), by_date=by_date)
    with pytest.raises(ValueError, match="laid out by"):
        job(lake, rows.bronze(spark, REDELIVERED))


def test_merge_scans_bronze_twice_and_writes_each_row_once(spark, lake, monkeypatch):
    lake.adopt_silver(rows.silver(spark, {}, {"user_id": "bystander"}), by_date=True)
    scanned_count = spark.sparkContext.accumulator(0)
    original_write = DataFrameWriter.parquet
    written_rows = []

    def count_scanned_rows(batches):
        for batch in batches:
            scanned_count.add(len(batch))
            yield batch

    def write_and_record_events(writer, path, **options):
        files_before = set(Path(path.removeprefix("file:")).rglob("*.parquet"))
        original_write(writer, path, **options)
        for new_file in (
            set(Path(path.removeprefix("file:")).rglob("*.parquet")) - files_before
        ):
            written_rows.extend(
                row for row in pq.read_table(new_file).to_pylist() if "genre" in row
            )

    bronze_df = rows.bronze(spark, REDELIVERED, {"event_ts": march(9).isoformat()})
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_events)
    silver.merge_new(lake, bronze_df.mapInArrow(count_scanned_rows, bronze_df.schema))
    assert (scanned_count.value, len(written_rows), lake.silver().count()) == (
        2 * 2,
        3,
        3,
    )


def test_later_load_from_same_bronze_run_is_not_skipped(spark, lake):
    for load_id, user_id in enumerate(["U1", "U2"], 1):
        lake.bronze.append_once(
            with_corrupt_record(rows.bronze(spark, {"user_id": user_id})), load_id
        )
        silver.merge_new(lake)
    assert collect_sorted_rows(lake.silver(), "user_id") == [("U1",), ("U2",)]
