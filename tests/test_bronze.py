"""Tests for ingesting landing files into bronze. The malformed lines are synthetic test data."""

import os
import uuid
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import collect_sorted_rows
from tests.rows import Stop, write_landing_file
from watchlake.plans import bronze
from watchlake.plans.bronze_inferred import InferredBronze
from watchlake.sources.lake import Lake
from watchlake.sources.marks import Watermark
from watchlake.sources.tables import TRIGGER_BYTES, LoadTable


def test_ingest_preserves_raw_values_and_adds_run_id_and_timestamp(lake, landing_dir):
    write_landing_file(landing_dir / "a.json", {"event_ts": " soon "}, "", "{cut")
    write_landing_file(
        landing_dir / "b.json", '{"watch_seconds": "12", "event_ts": "kept"}'
    )
    run = bronze.ingest(lake, str(landing_dir))

    bronze_df = lake.bronze.read()
    assert run.rows == 3 and uuid.UUID(run.run_id)
    assert collect_sorted_rows(
        bronze_df, "source_file", "event_ts", "watch_seconds", "corrupt_record"
    ) == [
        (f"file:{landing_dir}/a.json", " soon ", 10, None),
        (f"file:{landing_dir}/a.json", None, None, "{cut"),
        (
            f"file:{landing_dir}/b.json",
            "kept",
            None,
            '{"watch_seconds": "12", "event_ts": "kept"}',
        ),
    ]
    lineage = collect_sorted_rows(bronze_df, "ingestion_run_id", "bronze_ingested_at")
    assert set(lineage) == {(run.run_id, run.ingested_at)}
    assert len(list(Path(lake.bronze.path).glob("*/ingestion_batch_ts=*"))) == 2


def test_each_file_is_ingested_once_regardless_of_name_or_mtime(lake, landing_dir):
    write_landing_file(landing_dir / "b.json", {})
    first_run = bronze.ingest(lake, str(landing_dir))
    write_landing_file(landing_dir / "a.json", {}, {})
    os.utime(landing_dir / "a.json", (1, 1))
    second_run = bronze.ingest(lake, str(landing_dir))
    files_before_rerun = set(Path(lake.bronze.path).rglob("*"))
    third_run = bronze.ingest(lake, str(landing_dir))

    assert (first_run.rows, second_run.rows, third_run.rows) == (1, 2, 0)
    assert first_run.run_id != second_run.run_id
    assert set(Path(lake.bronze.path).rglob("*")) == files_before_rerun


def test_crash_after_write_does_not_duplicate_rows(lake, landing_dir, monkeypatch):
    append_once = LoadTable.append_once

    def append_then_crash(*args):
        append_once(*args)
        raise Stop

    write_landing_file(landing_dir / "a.json", {"user_id": "first"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LoadTable, "append_once", append_then_crash)
        bronze.ingest(lake, str(landing_dir))
    write_landing_file(landing_dir / "b.json", {"user_id": "second"})
    bronze.ingest(lake, str(landing_dir))
    assert collect_sorted_rows(lake.bronze.read(), "user_id") == [
        ("first",),
        ("second",),
    ]


def test_ingestion_timestamps_exceed_watermarks_despite_clock_skew(lake, landing_dir):
    future_ts = datetime(2200, 1, 1)
    lake.marks.save("any job", Watermark(future_ts, 1))
    write_landing_file(landing_dir / "a.json", {})
    first_run = bronze.ingest(lake, str(landing_dir))
    assert (
        future_ts
        < first_run.ingested_at
        < bronze.ingest(lake, str(landing_dir)).ingested_at
    )


def test_lost_checkpoint_raises_instead_of_skipping_new_files(
    lake, landing_dir, monkeypatch
):
    write_landing_file(landing_dir / "a.json", {})
    bronze.ingest(lake, str(landing_dir))
    write_landing_file(landing_dir / "b.json", {})
    monkeypatch.setattr(
        Lake, "bronze_checkpoint", lambda self, job: f"{self.root}/another"
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        bronze.ingest(lake, str(landing_dir))


def test_small_trigger_size_ingests_all_files_across_micro_batches(
    spark, lake, landing_dir
):
    for name in "abc":
        write_landing_file(landing_dir / f"{name}.json", {})
    spark.conf.set(TRIGGER_BYTES, 1)
    try:
        assert bronze.ingest(lake, str(landing_dir)).rows == 3
    finally:
        spark.conf.unset(TRIGGER_BYTES)
    assert lake.bronze.loads() == [1, 2, 3]


def test_byte_order_mark_is_stripped_from_every_line(lake, landing_dir):
    write_landing_file(
        landing_dir / "a.json", *['\ufeff{"user_id": "marked"}', "\ufeff"] * 2
    )
    bronze.ingest(lake, str(landing_dir))
    assert (
        collect_sorted_rows(lake.bronze.read(), "user_id", "corrupt_record")
        == [("marked", None)] * 2
    )


def test_schema_inference_adds_columns_for_new_and_nested_fields(
    spark, landing_dir, tmp_path
):
    write_landing_file(
        landing_dir / "a.json",
        '{"user_id": "a", "player": {"Rate": 1}, "tags": [{"k": 1}, {"K": 2}], "speed": 1}',
        '{"USER_ID": "b", "PLAYER": {"rate": 2.5, "cast": true}, "SPEED": [2]}',
        '{"user_id": "c", "app.version": "9", "source_file": "forged"}',
        "{cut",
    )
    table = InferredBronze(spark, str(tmp_path / "bronze"))
    table.ingest(str(landing_dir))
    row_a, row_b, row_c, corrupt_row = (
        table.read().toArrow().sort_by("user_id").to_pylist()
    )

    assert (row_a["player"], row_b["player"]) == (
        {"cast": None, "rate": 1},
        {"cast": True, "rate": 2.5},
    )
    assert row_a["tags"] == [{"k": 1}, {"k": 2}]
    assert (row_a["speed"], row_b["speed"], row_c["player"]) == ("1", "[2]", None)
    assert (row_c["app.version"], row_c["raw_source_file"]) == ("9", "forged")
    assert (corrupt_row["corrupt_record"], corrupt_row["source_file"]) == (
        "{cut",
        f"file:{landing_dir}/a.json",
    )


def test_schema_evolution_adds_columns_widens_types_and_preserves_rows(
    spark, landing_dir, tmp_path
):
    table = InferredBronze(spark, str(tmp_path / "bronze"))
    first_line = '{"n": 1, "rate": 1, "box": {"a": 1}, "hollow": {}, "bare": {}, "list": [], "no": null}'
    write_landing_file(landing_dir / "a.json", first_line, "{cut")
    table.ingest(str(landing_dir))
    (landing_dir / "a.json").unlink()
    second_line = '{"n": 2, "rate": 0.5, "box": 7, "hollow": {"X": true}, "list": [1], "new": "x"}'
    write_landing_file(landing_dir / "b.json", second_line)
    assert [table.ingest(str(landing_dir)).rows for _ in range(2)] == [1, 0]

    bronze_df = table.read().filter("n > 0").orderBy("n")
    assert bronze_df.select(
        "rate", "box", "hollow", "bare", "list", "new"
    ).collect() == [
        (1.0, '{"a":1}', (None,), {}, [], None),
        (0.5, "7", (True,), None, [1], "x"),
    ]
    field_counts_df = table.filled_fields().filter("source_file LIKE '%a.json'")
    assert collect_sorted_rows(
        field_counts_df, "field_path", "field_type", "filled_rows"
    ) == [
        ("box", "string", 1),
        ("list", "array", 1),
        ("n", "integer", 1),
        ("rate", "number", 1),
        (None, None, 1),
    ]


def test_lines_that_do_not_fit_inferred_schema_are_rescued(
    spark, landing_dir, tmp_path
):
    conforming_lines = [
        '{"user_id": "a: 1e5", "n": null}',
        '{"user_id": "b", "n": 0.25}',
    ]
    rescued_lines = [
        '{"n": 0.12345678901234567890}',
        '{"rare": 1}',
        '{"user_id": "c", "USER_ID": "d"}',
    ]
    write_landing_file(landing_dir / "a.json", *conforming_lines, *rescued_lines)
    table = InferredBronze(spark, str(tmp_path / "bronze"), max_fields=2)
    table.ingest(str(landing_dir))
    assert table.schema().names == ["n", "user_id"]
    assert collect_sorted_rows(table.read(), "rescued_line", "user_id") == [
        *zip(rescued_lines, [None, None, "d"]),
        (None, "a: 1e5"),
        (None, "b"),
    ]


def test_schema_inference_and_widening_handle_edge_case_fields(
    spark, landing_dir, tmp_path
):
    table = InferredBronze(spark, str(tmp_path / "bronze"))
    deeply_nested_line = '{"d":' * 30 + "1" + "}" * 30
    edge_case_line = '{"": 1, "a`b c": {"": [1, "x", [2]]}, "É": 1, "load_id": 5, "big": 9223372036854775808}'
    write_landing_file(
        landing_dir / "a.json",
        edge_case_line,
        deeply_nested_line,
        '{"ingestion_batch_ts": 7}',
    )
    table.ingest(str(landing_dir))
    write_landing_file(
        landing_dir / "b.json",
        '{"é": 2, "ingestion_batch_ts": "a/b", "a`b c": {"n": 1}}',
    )
    table.ingest(str(landing_dir))

    bronze_df = table.read()
    assert collect_sorted_rows(bronze_df, "ingestion_batch_ts") == [
        ("7",),
        ("a/b",),
        (None,),
        (None,),
    ]
    row = bronze_df.filter("raw_ = 1").first()
    assert (row["a`b c"], row.raw_load_id, row.big) == (
        (["1", "x", "[2]"], None),
        5,
        2.0**63,
    )
    assert bronze_df.filter("rescued_line IS NOT NULL").count() == 3
