"""Small edge-case tables with many nulls, ties, duplicates and boundary timestamps.

All values, including the malformed JSON lines, are synthetic test data.
"""

import json
import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from watchlake.schemas import EVENT_TYPES, RAW_EVENT
from watchlake.sources.inputs import SCHEMAS

# Restrict some users' watch times so that their totals are null, zero, negative or tied.
WATCH_SECONDS_BY_USER = {
    "mute": [None],
    "idle": [0, None],
    "debtor": [-5, -9, 1],
    "flat": [1800],
}
USERS = [
    None,
    "",
    "U1",
    "u1",
    " U1",
    "Ｕ",
    "\U0001f3ac",
    *WATCH_SECONDS_BY_USER,
    *["shared"] * 5,
]
TITLES = [None, "", "c1", *[f"C{n}" for n in range(14)], *["C0"] * 8]
GENRES = [None, "", "Drama", "drama", "comedy", "sci-fi", "sports"]
SECONDS = [None, -30, 0, 1, 60, 1800, 3600, 3601, 2**33]
# Covers query period boundaries, dates a week apart and a DST transition in New York.
DAYS = [
    datetime(1969, 12, 31),
    *[datetime(2025, 3, n) for n in (3, 9, 10, 16, 17, 24, 30, 31)],
]
TIME_OFFSETS = [
    timedelta(minutes=m) for m in (0, 0, 30, 60, 120, 150, 240, 390, 1380, 1410)
]
ONE_MICROSECOND = timedelta(microseconds=1)
INGESTION_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 12),
    datetime(2025, 3, 17, 6),
    datetime(2025, 3, 30),
    datetime(2025, 3, 31),
    datetime(2025, 3, 31) + ONE_MICROSECOND,
    datetime(2025, 4, 8),
]
TENANTS = [None, "", "direct", "Direct", "partner"]
BATCHES = [None, "", "a/b=c", "2025-03-09T00:00:00", "2025-03-10 11:30:00+05:30"]
FILES = ["a.json", "b c+d%20.json", "_late.json", "part-1.json", "unlisted"]
BAD_TIMES = [
    None,
    "",
    "1741485600",
    "2025-02-30T00:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09",
]
BAD_LINES = [
    "",
    " \t",
    "<eof>",
    "[]",
    "null",
    '{"user_id": "U',
    "{} {}",
    "{'user_id': 1}",
    "{}",
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    silver = _add_duplicates(rng, [_random_event(rng) for _ in range(600)])
    redelivered = [_random_duplicate(rng, event) for event in rng.sample(silver, 80)]
    delivered = _add_duplicates(
        rng, [_random_event(rng) for _ in range(250)] + redelivered
    )
    bronze = [_to_raw_event(rng, event) for event in delivered]
    lines = [
        _to_json_line(rng, _to_raw_event(rng, _random_duplicate(rng, e)))
        for e in rng.choices(delivered, k=250)
    ]
    requests = [
        {
            "request_id": n,
            "user_id": rng.choice([*USERS, "new"]),
            "requested_at": _random_timestamp(rng),
        }
        for n in range(120)
    ]
    watermarks = {
        "silver_events": INGESTION_TIMESTAMPS[3],
        "never": None,
        "ahead": datetime(2099, 1, 1),
    }
    return {
        "silver_events": silver,
        "bronze_events": bronze,
        "landing_lines": [
            {"file_name": rng.choice(FILES), "raw_line": line}
            for line in lines + BAD_LINES * 2
        ],
        "landing_files": [
            {"file_name": name, "arrived_at": datetime(2025, 4, day)}
            for name, day in zip(FILES, (26, 24, 25, 24))
        ],
        "job_watermarks": [
            {"job_name": job, "last_ingested_at": ts} for job, ts in watermarks.items()
        ],
        "content_catalog": [
            {
                "content_id": content_id,
                "content_title": _name(rng),
                "genre": rng.choice(GENRES),
            }
            for content_id in ["", *[f"C{n}" for n in range(3, 60)]]
        ],
        "feature_requests": requests + rng.sample(requests, 30),
        "churn_labels": [
            {
                "user_id": rng.choice([*USERS[1:], "new"]),
                "label_date": date(2025, 3, rng.choice([3, 17, 31])),
                "churned": rng.choice([True, False, False, None]),
            }
            for _ in range(60)
        ],
        "erasure_requests": [
            {"user_id": user, "requested_at": INGESTION_TIMESTAMPS[0]}
            for user in [None, "", "U1", "U1", "\U0001f3ac", "rare3", "user_id", "new"]
        ],
        "user_tenants": [
            {
                "user_id": rng.choice([*USERS[1:-5], "new"]),
                "tenant_id": rng.choice(TENANTS),
            }
            for _ in range(25)
        ],
        "reader_roles": [
            {
                "role_name": f"role {number}",
                "tenant_ids": rng.choice([None, [], *[rng.choices(TENANTS, k=3)] * 4]),
                "all_tenants": rng.choice([True, False, False, None]),
                "raw_user_ids": rng.choice([True, False, None]),
            }
            for number in range(12)
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Append the rows to each table as a new Parquet file and return the data directory."""
    for table, rows in rows_by_table.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def _random_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.04:
        return None
    return (
        rng.choice(DAYS)
        + rng.choice(TIME_OFFSETS)
        + ONE_MICROSECOND * rng.choice([0, 0, 0, 0, 1, -1])
    )


def _name(rng: random.Random) -> str | None:
    return rng.choice([None, "", 'Night "Owl" \\', "夜"])


def _random_event(rng: random.Random) -> dict:
    key = {
        "user_id": (
            rng.choice(USERS) if rng.random() < 0.85 else f"rare{rng.randrange(25)}"
        ),
        "content_id": rng.choice(TITLES),
        "event_type": rng.choice([None, "ABANDON", "play_start", *EVENT_TYPES * 2]),
        "event_ts": _random_timestamp(rng),
    }
    return _random_duplicate(rng, key)


def _random_duplicate(rng: random.Random, event: dict) -> dict:
    """Return a copy of the event with the same key and random values in the other columns."""
    run_index = rng.randrange(len(INGESTION_TIMESTAMPS))
    return event | {
        "content_title": _name(rng),
        "genre": rng.choice(GENRES),
        "watch_seconds": rng.choice(
            WATCH_SECONDS_BY_USER.get(event["user_id"], SECONDS)
        ),
        "device": rng.choice(["unknown", "web", "web", "mobile", ""]),
        "ingestion_batch_ts": rng.choice(BATCHES),
        "ingestion_run_id": f"run{rng.choice([run_index, run_index, run_index // 2])}",
        "bronze_ingested_at": INGESTION_TIMESTAMPS[run_index],
        "source_file": rng.choice(FILES[:2]),
    }


def _add_duplicates(rng: random.Random, events: list[dict]) -> list[dict]:
    """Add exact duplicates and ones that differ in a few columns, to exercise every tie-breaker."""
    duplicates = [
        event
        | dict(
            rng.sample(
                sorted(_random_duplicate(rng, event).items()), rng.choice([0, 2, 4, 12])
            )
        )
        for event in rng.choices(events, k=len(events) // 2)
    ]
    return rng.sample(events + duplicates, len(events) + len(duplicates))


def _to_raw_event(rng: random.Random, event: dict) -> dict:
    ts = event["event_ts"]
    ts_strings = BAD_TIMES
    if ts is not None:
        east_ts = ts + timedelta(hours=5, minutes=30)
        west_ts = ts - timedelta(minutes=30)
        ts_strings = [
            ts.isoformat(),
            f"{ts}Z",
            f"{east_ts}+05:30",
            f"{west_ts.isoformat()}-00:30",
        ]
    device = event["device"] if rng.random() < 0.85 else None
    return event | {"event_ts": rng.choice(ts_strings), "device": device}


def _to_json_line(rng: random.Random, row: dict) -> str:
    fields = {name: row[name] for name in RAW_EVENT.names if rng.random() < 0.97}
    fields |= rng.choice(
        [{}] * 12 + [{"watch_seconds": "7"}, {"content_id": 7}, {"x": [1.5]}]
    )
    format_key = rng.choice([str] * 9 + [str.upper])
    return json.dumps(
        {format_key(k): v for k, v in fields.items()}, ensure_ascii=rng.random() < 0.5
    )
