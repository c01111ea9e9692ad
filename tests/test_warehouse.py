"""Tests for the warehouse pipeline. The malformed records are synthetic."""

import os
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import write_landing_file, march
from watchlake.plans import warehouse
from watchlake.plans.warehouse import Warehouse


@pytest.fixture
def tables(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), prefix=f"{tmp_path.name}_")


def test_staged_load_parses_or_rejects_each_line_exactly_once(
    spark, tables, landing_dir
):
    valid_line = '{"USER_ID": "U9", "Event_Ts": "2025-03-09T03:30:00+01:00"}'
    invalid_records = [
        "[]",
        {"watch_seconds": 1.5},
        {"event_ts": "?"},
        {"ingestion_batch_ts": ""},
    ]
    write_landing_file(
        landing_dir / "a.json", valid_line, {"event_ts": None}, " ", *invalid_records
    )

    loads = [warehouse.load_staged(tables, str(landing_dir)) for _ in range(2)]
    assert [(load.loaded, load.rejected) for load in loads] == [(2, 4), (0, 0)]
    bronze_df = spark.table(tables.name("bronze"))
    assert collect_sorted_rows(
        bronze_df, "user_id", "event_ts", "ingestion_run_id"
    ) == [
        ("U1", None, loads[0].run_id),
        ("U9", march(9, 2, 30), loads[0].run_id),
    ]
    assert collect_sorted_rows(tables.rejected.read(), "file_name", "reason") == [
        ("a.json", "bad_watch_seconds"),
        ("a.json", "not_json"),
        ("a.json", "unreadable_event_ts"),
        ("a.json", "unreadable_ingestion_batch_ts"),
    ]


@pytest.mark.parametrize("layer", ["bronze", "silver"])
def test_tables_are_typed_and_clustered_by_batch_timestamp(spark, tables, layer):
    tables.create()
    columns = spark.catalog.listColumns(tables.name(layer))
    clustering_columns = [
        (column.name, column.dataType) for column in columns if column.isCluster
    ]
    assert clustering_columns == [("ingestion_batch_ts", "timestamp_ntz")]


def test_relative_root_resolves_to_same_path_in_catalog(spark, tmp_path, landing_dir):
    tables = Warehouse(
        spark, os.path.relpath(tmp_path / "warehouse"), prefix="relative_"
    )
    write_landing_file(landing_dir / "a.json", {})
    warehouse.load_staged(tables, str(landing_dir))
    assert spark.table(tables.name("bronze")).count() == 1


def test_deduplicates_within_each_load_and_updates_feature_view(
    spark, tables, landing_dir
):
    def run_pipeline():
        return collect_sorted_rows(
            warehouse.run_all(tables, str(landing_dir)), "total_watch_seconds"
        )

    assert run_pipeline() == []
    write_landing_file(landing_dir / "a.json", {"watch_seconds": 30, "device": None})
    write_landing_file(landing_dir / "b.json", {"watch_seconds": 20})
    assert run_pipeline() == [(30,)]
    files_before_rerun = set(Path(tables.root).rglob("*.parquet"))
    assert run_pipeline() == [(30,)]
    assert set(Path(tables.root).rglob("*.parquet")) == files_before_rerun

    write_landing_file(landing_dir / "c.json", {"watch_seconds": 5})
    assert run_pipeline() == [(35,)]
    silver_df = spark.table(tables.name("silver")).filter(
        "silver_processed_at > bronze_ingested_at"
    )
    assert collect_sorted_rows(silver_df, "watch_seconds", "device") == [
        (5, "web"),
        (30, "unknown"),
    ]
