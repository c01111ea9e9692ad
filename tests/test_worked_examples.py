"""Check hand-computed results on a small dataset to catch logic errors the reference SQL shares.

User A completes a drama on Monday 3 March and abandons a comedy a week later; that event is
redelivered with more watch seconds. User B abandons the drama, and that event arrives late and
with the wrong genre.
"""

from datetime import date, timedelta
from hashlib import sha256

import pytest

from tests import awkward
from tests.compare import collect_sorted_rows
from tests.rows import march
from watchlake.cli import available_queries

QUERIES = available_queries()
D3, D5, D10, D17 = (date(2025, 3, day) for day in (3, 5, 10, 17))
RUNS = {
    "r1": (march(4), "a.json"),
    "r2": (march(12), "b.json"),
    "r3": (march(31), "c.json"),
}


def make_event(
    user_id, content_id, genre, kind, seconds, device, event_ts, run, **overrides
):
    event = {
        "user_id": user_id,
        "content_id": content_id,
        "content_title": "Title",
        "genre": genre,
    }
    event |= {
        "event_type": kind,
        "watch_seconds": seconds,
        "device": device,
        "event_ts": event_ts,
    }
    ingested_at, source_file = RUNS[run]
    return (
        event
        | {
            "ingestion_run_id": run,
            "bronze_ingested_at": ingested_at,
            "source_file": source_file,
        }
        | overrides
    )


def start(seconds, device, event_ts, run, batch, **overrides):
    event_args = "A", "C1", "drama", "play_start", seconds, device, event_ts
    return make_event(*event_args, run, ingestion_batch_ts=batch, **overrides)


TABLES = {
    "silver_events": [
        make_event("A", "C1", "drama", "play_start", 0, "web", march(3, 10), "r1"),
        make_event("A", "C1", "drama", "pause", 600, "web", march(3, 10, 10), "r1"),
        make_event(
            "A", "C1", "drama", "play_complete", 3000, "web", march(3, 11, 10), "r1"
        ),
        make_event("A", "C2", "comedy", "play_start", 0, "mobile", march(10, 9), "r2"),
        make_event(
            "A", "C2", "comedy", "abandon", 1200, "mobile", march(10, 9, 20), "r2"
        ),
        make_event(
            "A", "C2", "comedy", "abandon", 3600, "mobile", march(10, 9, 20), "r3"
        ),
        make_event("B", "C1", "drama", "play_start", 0, "web", march(3, 10, 30), "r1"),
        make_event("B", "C1", "sports", "abandon", 1800, "web", march(3, 11), "r2"),
    ],
    "bronze_events": [
        start(10, None, "2025-03-02T10:00:00", "r1", "2025-03-02T06:00:00"),
        start(
            5,
            "web",
            "2025-03-02 10:00:00Z",
            "r2",
            "2025-03-02T19:00:00",
            source_file="a.json",
        ),
        start(5, "web", "soon", "r2", None),
    ],
    "landing_lines": [
        {"file_name": "a.json", "raw_line": '{"watch_seconds": "7", "X": 1.5}'},
        {
            "file_name": "b.json",
            "raw_line": '{"watch_seconds": "x", "watch_seconds": 7}',
        },
    ],
    "job_watermarks": [
        {"job_name": "never"},
        {"job_name": "silver_events", "last_ingested_at": march(4)},
    ],
    "content_catalog": [
        {"content_id": content_id, "content_title": "Title", "genre": genre}
        for content_id, genre in [("C1", "drama"), ("C3", "drama"), ("C4", "comedy")]
    ],
    "feature_requests": [
        {"request_id": request_id, "user_id": user_id, "requested_at": march(day)}
        for request_id, user_id, day in [
            (1, "A", 10),
            (1, "A", 10),
            (2, "B", 5),
            (3, "X", 5),
        ]
    ],
    "churn_labels": [
        {"user_id": user_id, "label_date": label_date, "churned": churned}
        for user_id, label_date, churned in [
            ("A", D17, True),
            ("A", D17, False),
            ("B", D10, False),
        ]
    ],
}

GOLD = [
    ("A", D3, 3600, 1, 1, 0, "comedy", 4 / 7, False),
    ("A", D10, 4800, 1, 0, 2, "comedy", 4 / 7, True),
    ("B", D3, 1800, 1, 0, 1, "sports", 1.0, True),
]
DECAYED_DRAMA = 3600 * 0.5**0.5 / (3600 * 0.5**0.5 + 4800)
EXPECTED_PAGERANK = 20 / 57 + (1 / 2 - 20 / 57) * 0.425**20

EXPECTED = {
    "gold_preview": GOLD,
    "gold_daily_watch": [(*row[:6], row[8]) for row in GOLD],
    "gold_top_genre": [("A", "comedy", 4 / 7), ("B", "sports", 1.0)],
    "gold_masked_view": sorted(
        (sha256(row[0].encode()).hexdigest(), *row[1:]) for row in GOLD
    ),
    "gold_as_of_ingest": [
        ("A", D3, 3600, 1, 1, 0, "drama", 0.75, False),
        ("A", D10, 1200, 1, 0, 1, "drama", 0.75, True),
        GOLD[2],
    ],
    "gold_change_feed": [(*row, "update") for row in GOLD[:2]],
    "gold_row_lineage": [
        ("A", D3, "r1", 3, 3600, march(4), ["a.json"]),
        ("A", D10, "r2", 2, 1200, march(12), ["b.json"]),
        ("A", D10, "r3", 1, 3600, march(31), ["c.json"]),
        ("B", D3, "r1", 1, 0, march(4), ["a.json"]),
        ("B", D3, "r2", 1, 1800, march(12), ["b.json"]),
    ],
    "gold_double_count_audit": [("A", D10, 1, 4800, 3600, 0, 0, 2, 1)],
    "gold_top_genre_leakage": [(D3, 2, 1, 0.5), (D10, 1, 0, 0.0)],
    "feature_drift_weekly": [
        (D3, "abandons", 2, 0.5, None),
        (D3, "completions", 2, 0.5, None),
        (D3, "distinct_titles_watched", 2, 1.0, None),
        (D3, "total_watch_seconds", 2, 2700.0, None),
        (D10, "abandons", 1, 2.0, 1.0),
        (D10, "completions", 1, 0.0, 0.5),
        (D10, "distinct_titles_watched", 1, 1.0, 0.0),
        (D10, "total_watch_seconds", 1, 4800.0, 0.5),
    ],
    "landing_schema_drift": [
        ("X", "decimal", 1, 1, "a.json", "unknown_field"),
        ("watch_seconds", "integer", 1, 1, "b.json", "ok"),
        ("watch_seconds", "string", 1, 1, "a.json", "wrong_type"),
    ],
    "bronze_pending_slices": [
        ("never", 3, 2, True, march(12)),
        ("silver_events", 2, 1, True, march(12)),
    ],
    "bronze_run_audit": [
        ("r1", march(4), 1, 1, 0, 1, 0, 0, 1),
        ("r2", march(12), 2, 2, 1, 0, 1, 1, 0),
    ],
    "bronze_redelivery_conflicts": [
        ("A", "C1", "play_start", march(2, 10), 2, 2, 2, 5, 10, 5)
    ],
    "bronze_batch_completeness": [
        (march(2, 6), 1, 1, march(4), False),
        (march(2, 12), 0, 0, None, True),
        (march(2, 18), 1, 1, march(12), False),
        (None, 1, 1, march(12), False),
    ],
    "silver_reconciliation": [("r1", 1, 0, 0, 1, 0), ("r2", 2, 2, 0, 0, 0)],
    "silver_roll_back_runs": [(D3, 1, 4, 0, 2, 3600), (D10, 2, 1, 0, 1, 3600)],
    "silver_quality_checks WHERE failed_rows > 0": [
        ("r2", "repeated_key", 3, 1, 1 / 3),
        ("r3", "repeated_key", 1, 1, 1.0),
    ],
    "silver_catalog_mismatches": [
        ("C1", "genre_differs", 1, 1, 1800),
        ("C2", "not_in_catalog", 3, 1, 4800),
    ],
    "silver_arrival_delay": [
        ("mobile", 3, 140_400, 1_780_800, 1_780_800, 1_780_800, 0, 1),
        ("web", 5, 49_800, 738_000, 738_000, 738_000, 0, 1),
    ],
    "serving_latest_features": [(*GOLD[1], 21), (*GOLD[2], 28)],
    "serving_lookup_as_of": [
        (1, "A", march(10), D3, 3600, 1, 1, 0, False),
        (2, "B", march(5), D3, 1800, 1, 0, 1, True),
        (3, "X", march(5), *[None] * 6),
    ],
    "serving_skew_audit": [(D5, 2, 1, 0, 1, 0, 1.0), (D10, 1, 0, 1, 0, 0, 0.0)],
    "playback_attempts": [
        ("A", "C1", march(3, 10), march(3, 11, 10), "play_complete", 1, 3600),
        ("A", "C2", march(10, 9), march(10, 9, 20), "abandon", 0, 3600),
        ("B", "C1", march(3, 10, 30), march(3, 11), "abandon", 0, 1800),
    ],
    "viewing_sessions": [
        ("A", 1, march(3, 10), march(3, 11, 10), 3, 3600, 1, 1, 0),
        ("A", 2, march(10, 9), march(10, 9, 20), 3, 4800, 1, 0, 2),
        ("B", 1, march(3, 10, 30), march(3, 11), 2, 1800, 1, 0, 1),
    ],
    "churn_risk_trailing_week": [
        ("A", D3, 1, 0, False, 0),
        ("A", D10, 0, 2, True, 1),
        ("B", D3, 0, 1, True, 1),
    ],
    "user_genre_affinity": [
        ("A", "comedy", 4800, 8400, 4 / 7, 1),
        ("A", "drama", 3600, 8400, 3 / 7, 2),
        ("B", "drama", 0, 1800, 0.0, 2),
        ("B", "sports", 1800, 1800, 1.0, 1),
    ],
    "user_top_genre_point_in_time": [
        ("A", D3, 3600, "drama", 1.0),
        ("A", D10, 8400, "comedy", 4 / 7),
        ("B", D3, 1800, "sports", 1.0),
    ],
    "user_genre_vector": [
        ("A", 4 / 7, 0, 3 / 7, 0, 0, 0, 0, 0),
        ("B", 0, 0, 0, 0, 0, 0, 1, 0),
    ],
    "user_decayed_genre_affinity": [
        ("A", "comedy", 1 - DECAYED_DRAMA, D10),
        ("A", "drama", DECAYED_DRAMA, D3),
        ("B", "sports", 1.0, D3),
    ],
    "user_rolling_features": [
        ("A", D3, 3600, 3600, 1, 1, 1, None),
        ("A", D10, 4800, 8400, 1, 2, 2, 7),
        ("B", D3, 1800, 1800, 1, 1, 1, None),
    ],
    "user_lifetime_profile": [
        ("A", march(3, 10), march(10, 9, 20), 2, 8400, 2, 1, 2, 1 / 3, "mobile"),
        ("B", march(3, 10, 30), march(3, 11), 1, 1800, 1, 0, 1, 0.0, "web"),
    ],
    "user_title_interactions": [
        ("A", "C1", 1, 1, 0, 3600, 3 / 7, march(3, 11, 10)),
        ("A", "C2", 1, 0, 2, 4800, 4 / 7, march(10, 9, 20)),
        ("B", "C1", 1, 0, 1, 1800, 1.0, march(3, 11)),
    ],
    "title_daily_features": [
        ("C1", D3, "Title", "drama", 2, 2, 5400, 2, 1, 1, 0.5),
        ("C2", D10, None, None, 1, 1, 4800, 1, 0, 2, 0.0),
    ],
    "title_flow_rank": [
        ("C1", 0, 1, EXPECTED_PAGERANK),
        ("C2", 1, 0, 1 - EXPECTED_PAGERANK),
    ],
    "continue_watching": [
        ("A", 1, "C2", "abandon", march(10, 9, 20)),
        ("B", 1, "C1", "abandon", march(3, 11)),
    ],
    "top_genre_recommendations": [("A", 1, "C4", "comedy", 0)],
    "engagement_totals WHERE all_dates AND all_genres": [
        (None, None, "mobile", True, True, False, 3, 1, 4800, 0, 2),
        (None, None, "web", True, True, False, 5, 2, 5400, 1, 1),
        (None, None, None, True, True, True, 8, 2, 10_200, 1, 3),
    ],
    "active_users_trailing": [(D3, 2, 2, 2, 2, 1, 1.0), (D10, 1, 1, 2, 0, 1, 0.5)],
    "cohort_retention_weekly": [(D3, 0, 2, 2, 1.0), (D3, 1, 2, 1, 0.5)],
    "top_titles_weekly": [
        (D3, "drama", 1, "C1", "Title", 5400, 2),
        (D10, None, 1, "C2", None, 4800, 1),
    ],
    "peak_concurrent_streams": [
        (march(3, 10), 2, march(3, 10, 30), 80 / 60),
        (march(3, 11), 1, march(3, 11), 10 / 60),
        (march(10, 8), 1, march(10, 8, 20), 40 / 60),
        (march(10, 9), 1, march(10, 9), 20 / 60),
    ],
    "churn_flag_backtest": [(D10, 0, 1, 0, 0, 0.0, None), (D17, 1, 0, 0, 0, 1.0, 1.0)],
    "churn_training_set": [
        ("A", D17, True, D10, "drama", 0.75, 4800, 2, 2, 1, 1, 1),
        ("B", D10, False, D3, "drama", 0.0, 0, 1, 1, 0, 0, 0),
    ],
    "completion_bias_fit": [
        ("title", "C1", 2, 1 / 3 + 2 / 71),
        ("title", "C2", 1, 1 / 3 - 7 / 213),
        ("user", "A", 2, 1 / 3 + 2 / 71),
        ("user", "B", 1, 1 / 3 - 7 / 213),
    ],
    "stream_trending_titles": [
        (window_start, window_start + timedelta(days=1), 1, "C1", 1)
        for window_start in (march(1, 12), march(1, 18), march(2), march(2, 6))
    ],
    "stream_request_enrichment": [
        (1, "A", march(10), D10, 4800, 0, 2, True),
        (2, "B", march(5), D3, 1800, 0, 1, True),
        (3, "X", march(5), None, 0, 0, 0, False),
    ],
    "stream_silver_upsert": [
        ("A", "C1", "Title", "drama", "play_start", 5, "web", march(2, 10))
        + ("2025-03-02T19:00:00", "r2", march(12), "a.json", 2)
    ],
}


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    empty_tables = {table_name: [] for table_name in awkward.generate_tables()}
    return awkward.write_tables(tmp_path_factory.mktemp("story"), empty_tables | TABLES)


@pytest.mark.parametrize("case", EXPECTED)
def test_query_matches_hand_computed_rows(spark, story_dir, case):
    query_name, _, condition = case.partition(" WHERE ")
    assert collect_sorted_rows(
        QUERIES[query_name](spark, story_dir).filter(condition or "true")
    ) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in EXPECTED[case]
    ]
