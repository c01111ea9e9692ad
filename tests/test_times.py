from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.rows import make_dataframe, march
from watchlake.functions.times import (
    at,
    time_bucket_start,
    parse_timestamp,
    seconds_between,
    time_bucket,
)

VALID_TIMESTAMPS = {
    "2025-03-09T02:30:00": march(9, 2, 30),
    "2025-03-09 02:30:00Z": march(9, 2, 30),
    "2025-03-09T02:30:00.5": march(9, 2, 30, 0, 500_000),
    "2025-03-09T02:30:00.000001+05:30": march(8, 21, 0, 0, 1),
    "2025-03-09T02:30:00-00:30": march(9, 3),
    "2025-03-09T02:30:00-18:00": march(9, 20, 30),
    "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "1582-10-10T00:00:00": datetime(1582, 10, 10),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "1741487400",
    "2025-03-09",
    "2025-03-09T02:30",
    "2025-3-9T02:30:00",
    "09/03/2025 02:30",
    "2025-02-29T00:00:00",
    "0000-01-01T00:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09T23:59:60",
    "2025-03-09t02:30:00",
    "2025-03-09T02:30:00.",
    "2025-03-09T02:30:00.1234567",
    "2025-03-09T02:30:00+18:01",
    "2025-03-09T02:30:00+05:60",
    "2025-03-09T02:30:00+0530",
    "2025-03-09T02:30:00 UTC",
    " 2025-03-09T02:30:00",
    "2025-03-09T02:30:00\n",
    "２025-03-09T02:30:00",
]


def test_parses_only_valid_iso_timestamps_and_converts_to_utc(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    input_df = make_dataframe(spark, "text string", [(text,) for text in expected])
    assert (
        dict(
            collect_sorted_rows(
                input_df.withColumn("time", parse_timestamp(F.col("text")))
            )
        )
        == expected
    )


def test_timestamp_literals_ignore_session_time_zone(spark):
    offset_ts = march(9, 3, 30).replace(tzinfo=timezone(timedelta(hours=1)))
    row = spark.range(1).select(at(march(9, 2, 30)), at(offset_ts), at(None)).first()
    assert tuple(row) == (march(9, 2, 30), march(9, 2, 30), None)


def test_seconds_between_floors_positive_and_negative_durations(spark):
    start = at(march(9, 1))
    end = at(march(9, 4, 0, 0, 1))
    row = (
        spark.range(1)
        .select(seconds_between(start, end), seconds_between(end, start))
        .first()
    )
    assert tuple(row) == (10_800, -10_801)


def test_time_buckets_align_to_midnight_before_and_after_epoch(spark):
    duration = timedelta(hours=6)
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999), march(9, 6)]
    df = spark.range(1).select(
        *[
            time_bucket_start(time_bucket(at(ts), duration), duration)
            for ts in timestamps
        ]
    )
    assert tuple(df.first()) == (datetime(1969, 12, 31, 18), march(9, 6))
