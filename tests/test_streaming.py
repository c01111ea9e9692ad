"""Streaming results do not depend on micro-batch boundaries, input order or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, rows
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.rows import Stop, make_dataframe, write_landing_file, march
from watchlake.plans import duckdb_sql as batch_sql
from watchlake.plans import warehouse
from watchlake.schemas import LANDING_FILES
from watchlake.sources import inputs, landing
from watchlake.streaming import duckdb_sql, queries, runner
from watchlake.streaming.layers import LandingToGold
from watchlake.streaming.revisions import ChangelogTable
from watchlake.streaming.viewers import DeviceSessions, InactivityAlerts, StartOutcomes

SOURCES = {
    "stream_silver_upsert": "bronze_events",
    "stream_feed_health": "bronze_events",
    "stream_trending_titles": "bronze_events",
    "stream_gold_user_features": "silver_events",
    "stream_device_sessions": "silver_events",
    "stream_start_outcomes": "silver_events",
    "stream_inactivity_alerts": "silver_events",
    "stream_request_enrichment": "feature_requests",
}


@pytest.fixture
def second_load_stops(monkeypatch):
    """Fail the stream once, after its second load is written but before the checkpoint commit."""
    original_start = runner.start
    failing_load_ids = {2}

    def start_with_failure(stream, checkpoint, handle, *args, **kwargs):
        def handle_then_fail(batch_df, load_id):
            handle(batch_df, load_id)
            if load_id in failing_load_ids:
                failing_load_ids.clear()
                raise Stop

        return original_start(stream, checkpoint, handle_then_fail, *args, **kwargs)

    monkeypatch.setattr(runner, "start", start_with_failure)


def process_micro_batch(job, load_id: int, *overrides: dict) -> None:
    """Run the job on one micro-batch of silver rows."""
    job.fold(job.prepare(rows.silver(job.spark, *overrides)), load_id)


def run_incrementally(run_query, data_dir: Path, table_name: str):
    """Append a table's rows in four random chunks, run after each, and return the last result."""
    tables = awkward.generate_tables(seed=1)
    shuffled_rows = random.Random(0).sample(tables[table_name], len(tables[table_name]))
    awkward.write_tables(data_dir, tables | {table_name: []})
    for chunk_index in range(4):
        awkward.write_tables(data_dir, {table_name: shuffled_rows[chunk_index::4]})
        if chunk_index == 1:
            with pytest.raises(StreamingQueryException, match="Stop"):
                run_query()
        else:
            result_df = run_query()
    return result_df


@pytest.mark.parametrize("name", SOURCES)
def test_matches_sql_across_batches_and_restart(
    spark, tmp_path, monkeypatch, second_load_stops, name
):
    monkeypatch.setattr(ChangelogTable, "snapshot_every", 2)
    data_dir = tmp_path / "data"
    state_dir = str(tmp_path / "state")
    query = getattr(queries, name)
    result_df = run_incrementally(
        lambda: query(spark, str(data_dir), state_dir), data_dir, SOURCES[name]
    )
    assert_matches_sql(result_df, getattr(duckdb_sql, name.upper()), str(data_dir))


def test_silver_task_handles_loads_split_across_micro_batches(
    spark, tmp_path, second_load_stops
):
    tables = warehouse.Warehouse(spark, str(tmp_path / "warehouse"), prefix="cut_")

    def run_silver_task():
        bronze_df = inputs.stream(spark, str(tmp_path), "bronze_events")
        warehouse.start_silver_task(tables, bronze_df).awaitTermination()
        return spark.table(tables.name("silver")).select(*warehouse.EVENT_COLUMNS)

    result_df = run_incrementally(run_silver_task, tmp_path, "bronze_events")
    assert_matches_sql(result_df, batch_sql.SILVER_CHANGE_STREAM_TASK, str(tmp_path))
    timestamps = [
        row["event_ts"] for row in awkward.generate_tables(seed=1)["bronze_events"]
    ]
    assert tables.quarantine.read().count() == sum(
        ts in awkward.BAD_TIMES for ts in timestamps
    )


def test_upsert_prefers_latest_arrival_regardless_of_read_order(
    spark, tmp_path, landing_dir, second_load_stops
):
    listing_path = str(tmp_path / "listing")
    make_dataframe(
        spark, LANDING_FILES, [("a.json", march(3)), ("b.json", march(2))]
    ).write.parquet(listing_path)
    job = LandingToGold(spark, str(tmp_path / "lake"), listing_path)
    lines_df = landing.stream_lines(spark, str(landing_dir))

    write_landing_file(landing_dir / "b.json", {"genre": "comedy", "watch_seconds": 50})
    assert collect_sorted_rows(
        job.catch_up(lines_df), "total_watch_seconds", "top_genre"
    ) == [(50, "comedy")]
    write_landing_file(
        landing_dir / "a.json",
        {"genre": "sports", "watch_seconds": 0},
        {"event_ts": None},
    )
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.catch_up(lines_df)
    write_landing_file(landing_dir / "unlisted.json", {"watch_seconds": 70})

    assert collect_sorted_rows(
        job.catch_up(lines_df), "total_watch_seconds", "top_genre"
    ) == [(0, "sports")]
    assert (job.lake.bronze.read().count(), job.lake.quarantine.read().count()) == (
        4,
        1,
    )


def test_running_stream_merges_sessions_across_midnight(spark, tmp_path):
    def append_events(*timestamps):
        events_df = rows.silver(spark, *[{"event_ts": ts} for ts in timestamps])
        events_df.coalesce(1).write.parquet(
            str(tmp_path / "silver_events.parquet"), mode="append"
        )

    append_events(march(1, 23), march(2, 1))
    job = DeviceSessions(spark, str(tmp_path / "state"))
    query = job.start(
        inputs.stream(spark, str(tmp_path), "silver_events"), every="0 seconds"
    )
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        append_events(march(2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read(), "session_start", "event_rows") == [
        (march(1, 23), 3)
    ]


def test_new_event_extends_multi_day_session(spark, tmp_path):
    job = DeviceSessions(spark, str(tmp_path))
    hourly_events = [
        {"event_ts": march(day, hour)} for day in range(1, 6) for hour in range(24)
    ]
    process_micro_batch(job, 1, *hourly_events)
    process_micro_batch(job, 2, {"event_ts": march(6)})
    assert collect_sorted_rows(job.read(), "session_start", "session_end") == [
        (march(1), march(6))
    ]


def test_late_event_retracts_alert_and_pending_alert_fires_when_due(spark, tmp_path):
    job = InactivityAlerts(spark, str(tmp_path), clock=march(20))
    process_micro_batch(job, 1, {"event_ts": march(1)}, {"event_ts": march(15)})
    assert collect_sorted_rows(job.read(), "alert_at", "returned_at") == [
        (march(8), march(15))
    ]
    process_micro_batch(job, 2, {"event_ts": march(8)})
    assert job.read().count() == 0
    later_job = InactivityAlerts(spark, str(tmp_path), clock=march(22))
    assert collect_sorted_rows(later_job.read(), "alert_at", "returned_at") == [
        (march(22), None)
    ]


def test_outcome_is_preserved_when_later_load_reprocesses_only_the_start(
    spark, tmp_path
):
    job = StartOutcomes(spark, str(tmp_path))
    events = [
        ("abandon", march(3, 3)),
        ("play_start", march(2, 23)),
        ("play_start", march(1)),
    ]
    for load_id, (event_type, event_ts) in enumerate(events, 1):
        process_micro_batch(
            job, load_id, {"event_type": event_type, "event_ts": event_ts}
        )
    assert collect_sorted_rows(job.read(), "started_at", "outcome", "ended_at") == [
        (march(1), "unresolved", None),
        (march(2, 23), "abandon", march(3, 3)),
    ]


def test_only_late_events_read_and_update_closed_activity_periods(spark, tmp_path):
    job = InactivityAlerts(spark, str(tmp_path), clock=march(31))
    partitions_read = []
    process_micro_batch(job, 1, *[{"event_ts": march(day)} for day in (1, 10, 20)])
    original_read = job.spells.on_shelves
    job.spells.on_shelves = lambda ids, users: partitions_read.extend(
        ids
    ) or original_read(ids, users)

    process_micro_batch(job, 2, {"event_ts": march(30)})
    assert max(partitions_read) < job.BUCKETS
    process_micro_batch(job, 3, {"event_ts": march(5)})
    assert max(partitions_read) >= job.BUCKETS
    alerts = collect_sorted_rows(job.read(), "alert_at", "returned_at")
    assert alerts == [(march(17), march(20)), (march(27), march(30))]


def test_stream_deletes_only_its_own_superseded_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ChangelogTable, "snapshot_every", 1)
    process_micro_batch(DeviceSessions(spark, str(tmp_path)), 1, {"event_ts": march(1)})
    job = DeviceSessions(spark, str(tmp_path))
    for load_id in (2, 3, 4):
        process_micro_batch(job, load_id, {"event_ts": march(load_id)})
    assert job.sessions.log.loads() == [1, 3, 4] and job.read().count() == 4
