"""Tests for the scheduled daily run and the CLI. The malformed lines are synthetic test data."""

from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import Stop, write_landing_file, stop
from watchlake import cli
from watchlake.plans import daily_run, silver
from watchlake.sources.marks import WatermarkStore


def counts(run):
    return run.bronze.rows, run.silver.rows, run.silver.quarantined, run.gold.rows


def collect_layers(lake):
    return [
        collect_sorted_rows(df)
        for df in (lake.bronze.read(), lake.silver(), lake.gold.read())
    ]


def test_reruns_are_idempotent_and_redelivered_events_are_upserted(lake, landing_dir):
    write_landing_file(
        landing_dir / "b.json", {}, {}, {"user_id": "U2"}, {"event_ts": "?"}, "{cut"
    )
    assert counts(daily_run.run_all(lake, str(landing_dir))) == (5, 2, 2, 2)
    layers_before_rerun = collect_layers(lake)
    assert counts(daily_run.run_all(lake, str(landing_dir))) == (0, 0, 0, 2)
    assert collect_layers(lake) == layers_before_rerun

    write_landing_file(landing_dir / "a.json", {"watch_seconds": 3})
    daily_run.run_all(lake, str(landing_dir))
    assert collect_sorted_rows(lake.gold.read(), "user_id", "total_watch_seconds") == [
        ("U1", 3),
        ("U2", 10),
    ]
    reasons = collect_sorted_rows(lake.quarantine.read(), "reason")
    assert reasons == [("corrupt_line",), ("unreadable_event_ts",)]


def test_stage_is_retried_after_one_failure(lake, landing_dir, monkeypatch):
    attempts = iter([stop, WatermarkStore.save])
    monkeypatch.setattr(WatermarkStore, "save", lambda *args: next(attempts)(*args))
    write_landing_file(landing_dir / "a.json", {})
    assert counts(daily_run.run_all(lake, str(landing_dir))) == (1, 1, 0, 1)
    assert collect_sorted_rows(lake.gold.read(), "total_watch_seconds") == [(10,)]


def test_run_aborts_when_stage_fails_twice(lake, landing_dir, monkeypatch):
    calls = []
    monkeypatch.setattr(silver, "merge_new", lambda lake: stop(calls.append(lake)))
    write_landing_file(landing_dir / "a.json", {})
    with pytest.raises(Stop):
        daily_run.run_all(lake, str(landing_dir))
    assert len(calls) == 2 and not lake.gold.exists()


def test_commands_report_row_counts_and_only_bronze_fails_without_new_rows(
    lake, landing_dir, capsys
):
    write_landing_file(landing_dir / "a.json", {}, {})
    stages = [
        ["bronze", "--landing", str(landing_dir)],
        ["silver", "--append"],
        ["gold"],
    ]
    exit_codes = [
        cli.main([*stage, "--lake", lake.root])
        for stage in [*stages, *stages, ["preview"]]
    ]
    assert exit_codes == [0, 0, 0, 1, 0, 0, 0]
    stdout = capsys.readouterr().out
    for expected_text in (
        "rows=2)",
        "SilverRun(rows=1,",
        "SilverRun(rows=0,",
        "GoldRun(rows=1)",
        "drama",
    ):
        assert expected_text in stdout


def test_stream_command_keeps_event_from_latest_ingested_file(lake, landing_dir):
    for name, seconds in [("b.json", 50), ("a.json", 3)]:
        write_landing_file(landing_dir / name, {"watch_seconds": seconds})
        assert (
            cli.main(["stream", "--landing", str(landing_dir), "--lake", lake.root])
            == 0
        )
    assert collect_sorted_rows(lake.gold.read(), "total_watch_seconds") == [(3,)]


def test_stream_command_rejects_lake_populated_by_batch_job(lake, landing_dir):
    write_landing_file(landing_dir / "a.json", {})
    path_args = ["--landing", str(landing_dir), "--lake", lake.root]
    cli.main(["bronze", *path_args])
    with pytest.raises(ValueError, match="by the batch job"):
        cli.main(["stream", *path_args])


def test_queries_run_against_daily_run_output(spark, lake):
    landing_dir = Path(lake.root, "landing")
    landing_dir.mkdir(parents=True)
    write_landing_file(
        landing_dir / "a.json", {}, {}, {"watch_seconds": "7"}, {"event_ts": "?"}
    )
    daily_run.run_all(lake, str(landing_dir), incremental=True)

    def run_query(name, *columns):
        return collect_sorted_rows(
            cli.available_queries()[name](spark, lake.root), *columns
        )

    assert run_query("landing_quarantine", "reason") == [
        ("bad_watch_seconds",),
        ("unreadable_event_ts",),
    ]
    assert run_query("bronze_run_audit", "unreadable_rows", "rows_superseded") == [
        (2, 1)
    ]
    assert run_query("bronze_pending_slices", "has_data") == [(False,)]
    assert run_query(
        "silver_reconciliation", "arrived_rows", "missed_rows", "unfit_rows"
    ) == [(2, 0, 2)]
    assert run_query("viewing_sessions", "user_id", "watch_seconds") == [("U1", 10)]
    assert run_query("stream_feed_health", "row_count", "alert") == [(4, True)]
    assert run_query("gold_user_features_view", "user_id", "total_watch_seconds") == [
        ("U1", 10)
    ]
    assert run_query("stream_device_sessions", "user_id", "event_rows") == [("U1", 1)]
    with pytest.raises(ValueError, match="cannot resume"):
        cli.available_queries()["stream_device_sessions"](
            spark, lake.root, f"{lake.root}/state"
        )


def test_lake_and_warehouse_can_share_root_and_catalog(lake, landing_dir, capsys):
    path_args = ["--landing", str(landing_dir), "--lake", lake.root]
    write_landing_file(landing_dir / "a.json", {})
    cli.main(["warehouse", *path_args])
    write_landing_file(
        landing_dir / "b.json", {"user_id": "U2"}, {"user_id": "U3", "USER_ID": "U4"}
    )
    cli.main(["parity", *path_args])
    assert collect_sorted_rows(lake.gold.read(), "user_id") == [
        ("U1",),
        ("U2",),
        ("U3",),
    ]
    stdout = capsys.readouterr().out
    assert "Compared 4 rows" in stdout and "'only_in_warehouse': 1" in stdout
    assert lake.spark.catalog.tableExists("warehouse_bronze.events")
    assert cli.main(["register", "--lake", lake.root]) == 0


def test_query_takes_parameters_from_cli_options(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--published-on", "1970-01-01", "--save", output_path]
    assert cli.main(["query", "serving_latest_features", awkward_dir, *options]) == 0
    assert {
        day.year
        for day, in collect_sorted_rows(spark.read.parquet(output_path), "event_date")
    } == {1969}
