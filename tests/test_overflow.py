"""Extreme but valid watch times must not fail jobs: sums are null on 64-bit overflow, else exact."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.compare import collect_sorted_rows
from tests.rows import march
from watchlake.cli import available_queries
from watchlake.functions.columns import decimal_sum

QUERIES = available_queries()
MAX_LONG = 2**63 - 1


@pytest.fixture(scope="module")
def absurd_dir(spark, small_dir, tmp_path_factory):
    """Create a dataset in which one user's total watch time overflows a long.

    U1 reports MAX_LONG seconds twice, plus 10 more. U2 watches a different title for 10 seconds.
    """
    data_dir = shutil.copytree(
        small_dir,
        tmp_path_factory.mktemp("absurd") / "data",
        copy_function=shutil.copyfile,
    )
    start_event = {"event_type": "play_start"}
    events_df = rows.silver(
        spark,
        start_event | {"device": "mobile", "source_file": "b.json"},
        *[
            {"watch_seconds": MAX_LONG, "event_ts": march(1, 10, minute)}
            for minute in (1, 2)
        ],
        start_event | {"user_id": "U2", "content_id": "C2"},
    )
    pq.write_table(events_df.toArrow(), data_dir / "silver_events.parquet")
    return str(data_dir)


def test_decimal_sum_is_exact_beyond_long_range(spark):
    groups = [
        [MAX_LONG] * 3,
        [-MAX_LONG - 1, -1],
        [MAX_LONG, MAX_LONG, -MAX_LONG, 2**32, -7, None],
        [None],
    ]
    data = [(key, value) for key, values in enumerate(groups) for value in values]
    totals_df = (
        rows.make_dataframe(spark, "key int, value long", data)
        .groupBy("key")
        .agg(decimal_sum("value"))
    )
    assert [total for _, total in collect_sorted_rows(totals_df)] == [
        3 * MAX_LONG,
        -MAX_LONG - 2,
        MAX_LONG + 2**32 - 7,
        None,
    ]


@pytest.mark.parametrize(
    "name, column",
    [
        ("gold_row_lineage", "watch_seconds"),
        ("gold_user_features_view", "total_watch_seconds"),
        ("playback_attempts", "watch_seconds"),
        ("silver_catalog_mismatches", "watch_seconds"),
        ("title_daily_features", "total_watch_seconds"),
        ("top_titles_weekly", "watch_seconds"),
        ("user_lifetime_profile", "total_watch_seconds_all_time"),
        ("user_rolling_features", "watch_seconds_7d"),
        ("user_title_interactions", "watch_seconds"),
        ("user_top_genre_point_in_time", "watch_seconds_to_date"),
        ("viewing_sessions", "watch_seconds"),
    ],
)
def test_only_overflowing_sum_is_null(spark, absurd_dir, name, column):
    assert collect_sorted_rows(QUERIES[name](spark, absurd_dir), column) == [
        (10,),
        (None,),
    ]


def test_only_overflowing_streaming_session_sum_is_null(spark, absurd_dir):
    sessions_df = QUERIES["stream_device_sessions"](spark, absurd_dir)
    actual = collect_sorted_rows(sessions_df, "user_id", "device", "watch_seconds")
    assert actual == [("U1", "mobile", 10), ("U1", "web", None), ("U2", "web", 10)]


@pytest.mark.parametrize(
    "name, column",
    [
        ("user_decayed_genre_affinity", "decayed_share"),
        ("user_genre_vector", "drama_share"),
    ],
)
def test_genre_shares_are_computed_when_sum_overflows(spark, absurd_dir, name, column):
    assert collect_sorted_rows(QUERIES[name](spark, absurd_dir), column) == [
        (1.0,),
        (1.0,),
    ]
