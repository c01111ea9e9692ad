"""Tests for user data erasure. All IDs and malformed lines are synthetic."""

import gzip
import re
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import collect_sorted_rows
from tests.rows import Stop, make_dataframe, write_landing_file
from watchlake.plans import daily_run
from watchlake.plans.erasure import erase_users, extract_user_ids
from watchlake.quality.landing import quarantine
from watchlake.sources import landing


@pytest.fixture
def erase(spark, lake, landing_dir):
    """Populate the lake and return a callable that erases one of its users."""
    target_event = {"user_id": "forgotten"}
    write_landing_file(
        landing_dir / "a.json",
        {},
        target_event,
        target_event | {"event_ts": "?"},
        '{"user_id": "forgotten", "c',
    )
    write_landing_file(
        landing_dir / "b.json", target_event | {"event_ts": "2025-03-02T10:00:00"}
    )
    write_landing_file(landing_dir / "c.json", "{cut")
    daily_run.run_all(lake, str(landing_dir), incremental=True)
    quarantine(landing.read_lines(spark, str(landing_dir)), lake.rejected_lines)
    requests_df = make_dataframe(
        spark, "user_id string", [("forgotten",), ("",), (None,), ("u1",)]
    )
    return lambda: erase_users(lake, str(landing_dir), requests_df)


def assert_erased(lake, landing_dir):
    parquet_files = Path(lake.root).rglob("*.parquet")
    lake_texts = [
        str(pq.ParquetFile(path).read().to_pylist()) for path in parquet_files
    ]
    raw_texts = [path.read_text() for path in landing_dir.glob("*.json")]
    assert len(raw_texts) == 3 and not any(
        "forgotten" in text for text in lake_texts + raw_texts
    )
    tables = (
        lake.bronze,
        lake.quarantine,
        lake.rejected_lines,
        lake.silver_by_date,
        lake.gold,
    )
    assert [table.read().count() for table in tables] == [2, 1, 1, 1, 1]
    assert landing.read_lines(lake.spark, str(landing_dir)).count() == 2


def test_extract_user_ids_reads_user_fields_or_falls_back_to_quoted_strings(spark):
    lines = [
        '{"USER_id": "a", "user_id": "\\u0062", "user_id": 7, "x": {"user_id": "no"}}'
    ]
    lines.append('{"c": "d", "e')
    user_ids_df = extract_user_ids(
        make_dataframe(spark, "raw_line string", [(line,) for line in lines])
    )
    assert [user for (user,) in collect_sorted_rows(user_ids_df, "user_id")] == [
        ", ",
        ": ",
        "a",
        "b",
        "c",
        "d",
    ]


def test_erased_user_is_absent_from_all_layers_after_reload(lake, landing_dir, erase):
    first_run = erase()
    assert first_run.removed == {
        "landing": 4,
        "bronze": 4,
        "quarantine": 4,
        "silver": 2,
    }
    assert not first_run.leftovers and not any(erase().removed.values())
    assert daily_run.run_all(lake, str(landing_dir), incremental=True).bronze.rows == 0
    assert_erased(lake, landing_dir)


def test_erasure_recovers_from_failure_after_each_write(
    lake, landing_dir, erase, monkeypatch
):
    original_write = DataFrameWriter.parquet
    failed_paths = set()

    def write_then_fail(writer, path, **options):
        original_write(writer, path, **options)
        table_path = re.sub("-[0-9a-f]{32}", "", path)
        if path.startswith(lake.root) and table_path not in failed_paths:
            failed_paths.add(table_path)
            raise Stop

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)
    result = None
    while result is None:
        with suppress(Stop):
            result = erase()
    assert len(failed_paths) >= 6 and result.leftovers
    assert_erased(lake, landing_dir)


def test_gzip_files_matched_by_glob_stay_readable_after_erasure(
    spark, lake, landing_dir
):
    for name, users in [("a.json.gz", ["U1", "U2"]), ("b.json.gz", ["U2"])]:
        lines = "".join(f'{{"user_id": "{user}"}}\n' for user in users)
        (landing_dir / name).write_bytes(gzip.compress(lines.encode()))
    pattern = f"{landing_dir}/*.json.gz"
    erase_users(lake, pattern, make_dataframe(spark, "user_id string", [("U2",)]))
    assert collect_sorted_rows(landing.read_lines(spark, pattern), "raw_line") == [
        ('{"user_id": "U1"}',)
    ]
