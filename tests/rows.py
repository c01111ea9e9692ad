"""Helpers for building small test DataFrames and landing files."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchlake.schemas import BRONZE, SILVER

_DEFAULT_RAW_EVENT = {
    "user_id": "U1",
    "content_id": "C1",
    "content_title": "Title",
    "genre": "drama",
    "event_type": "pause",
    "watch_seconds": 10,
    "device": "web",
    "event_ts": "2025-03-01T10:00:00",
    "ingestion_batch_ts": "2025-03-01T06:00:00",
}
_LINEAGE = {
    "ingestion_run_id": "run",
    "bronze_ingested_at": datetime(2025, 3, 2),
    "source_file": "a.json",
}


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    """Raise `Stop`. Patch this over a step to simulate the job being killed there."""
    raise Stop


def march(day: int, *time_parts: int) -> datetime:
    """Return a datetime in March 2025."""
    return datetime(2025, 3, day, *time_parts)


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def bronze(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a bronze DataFrame with one row per dict of overrides to the default event."""
    return make_dataframe(
        spark,
        BRONZE,
        [_DEFAULT_RAW_EVENT | _LINEAGE | override for override in overrides],
    )


def silver(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a silver DataFrame with one row per dict of overrides to the default event."""
    defaults = _DEFAULT_RAW_EVENT | _LINEAGE | {"event_ts": march(1, 10)}
    return make_dataframe(
        spark, SILVER, [defaults | override for override in overrides]
    )


def write_landing_file(path: Path, *lines: dict | str) -> None:
    """Write a JSON Lines file. Strings are written verbatim; dicts override the default event."""
    path.parent.mkdir(exist_ok=True)
    serialized_lines = [
        line if isinstance(line, str) else json.dumps(_DEFAULT_RAW_EVENT | line)
        for line in lines
    ]
    path.write_text("".join(f"{text}\n" for text in serialized_lines), encoding="utf-8")
