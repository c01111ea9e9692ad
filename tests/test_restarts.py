"""Check that job results are unaffected by a failure after each write or by lost shuffle output.

The malformed JSON line is synthetic test data.
"""

import re
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.losses import losing_shuffles
from tests.rows import Stop, write_landing_file
from watchlake.plans import daily_run, duckdb_sql, queries, warehouse
from watchlake.sources import landing
from watchlake.streaming.layers import LandingToGold
from watchlake.streaming.queries import stream_gold_user_features

FIRST_FILE = [{}, {"user_id": "U2"}]
SECOND_FILE = [
    {"watch_seconds": 70, "genre": "sports"},
    {"user_id": "U3"},
    {"event_ts": "2025-03-02T10:00:00"},
    "{cut",
]
FEATURE_COLUMNS = ("user_id", "total_watch_seconds", "top_genre")


@pytest.fixture
def run_with_stops(landing_dir, monkeypatch):
    """Provide a runner that injects write failures and retries the job.

    The first file is processed normally. For the second, the job fails after its first write
    to each table.
    """
    original_write = DataFrameWriter.parquet
    failed_tables = []

    def write_then_fail(writer, path, **options):
        original_write(writer, path, **options)
        table_path = re.sub("-[0-9a-f]{32}", "", path)
        if table_path not in failed_tables:
            failed_tables.append(table_path)
            raise Stop

    def run_with_retries(job) -> None:
        write_landing_file(landing_dir / "a.json", *FIRST_FILE)
        job()
        write_landing_file(landing_dir / "b.json", *SECOND_FILE)
        monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)
        for _ in range(20):
            with suppress(Stop, StreamingQueryException):
                job()
                assert len(failed_tables) >= 4
                return
        pytest.fail("The job never got through.")

    return run_with_retries


@pytest.mark.parametrize("streaming", [False, True], ids=["batch", "streaming"])
def test_lake_restarts_without_data_loss_or_duplicates(
    lake, landing_dir, run_with_stops, streaming
):
    if streaming:
        lines_df = landing.stream_lines(lake.spark, str(landing_dir))
        run_with_stops(lambda: LandingToGold(lake.spark, lake.root).catch_up(lines_df))
    else:
        run_with_stops(
            lambda: daily_run.run_all(lake, str(landing_dir), incremental=True)
        )

    row_counts = [
        df.count() for df in (lake.bronze.read(), lake.quarantine.read(), lake.silver())
    ]
    assert row_counts == [6, 1, 4]
    assert collect_sorted_rows(lake.gold.read(), *FEATURE_COLUMNS) == [
        ("U1", 10, "sports"),
        ("U1", 70, "sports"),
        ("U2", 10, "drama"),
        ("U3", 10, "drama"),
    ]


def test_warehouse_restarts_without_data_loss_or_duplicates(
    lake, landing_dir, run_with_stops
):
    tables = warehouse.Warehouse(lake.spark, lake.root, prefix="stopping_")
    run_with_stops(lambda: warehouse.run_all(tables, str(landing_dir)))
    assert tables.rejected.read().count() == 1
    for layer in ("bronze", "silver"):
        assert lake.spark.table(tables.name(layer)).count() == 5


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.silver_upsert_events, duckdb_sql.SILVER_UPSERT_EVENTS),
        (stream_gold_user_features, duckdb_sql.GOLD_USER_FEATURES),
    ],
    ids=["merge", "gold stream"],
)
def test_lost_shuffle_output_does_not_affect_stored_rows(spark, small_dir, query, sql):
    with losing_shuffles(spark):
        result_df = query(spark, small_dir)
    assert_matches_sql(result_df, sql, small_dir)
