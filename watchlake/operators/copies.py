"""Clean bronze rows and remove the duplicates caused by at-least-once delivery."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.columns import prevent_inlining, all_not_null
from watchlake.functions.events import fill_missing_device
from watchlake.functions.times import parse_timestamp
from watchlake.operators.ranking import first_per_group
from watchlake.schemas import EVENT_KEY

Preference = Mapping[str, str]

# Prefer the most recently ingested row. The other columns are only deterministic tie-breakers.
NEWEST: Preference = {
    "bronze_ingested_at": "greatest",
    "source_file": "greatest",
    "watch_seconds": "greatest",
    "device": "smallest",
    "content_title": "smallest",
    "genre": "smallest",
    "ingestion_batch_ts": "smallest",
    "ingestion_run_id": "smallest",
}
_SORTS = {"greatest": F.desc_nulls_last, "smallest": F.asc_nulls_last}


def clean(bronze: DataFrame) -> DataFrame:
    """Return the valid bronze rows, with ``event_ts`` parsed to UTC and missing devices filled."""
    return (
        with_corrupt_record(bronze)
        .filter(F.col("corrupt_record").isNull())
        .withColumn("event_ts", prevent_inlining(parse_timestamp(F.col("event_ts"))))
        .filter(all_not_null("event_ts"))
        .withColumn("device", fill_missing_device())
        .drop("corrupt_record")
    )


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean` drops, unchanged except for an added ``reason``."""
    reason = F.when(all_not_null("corrupt_record"), "corrupt_line").otherwise(
        "unreadable_event_ts"
    )
    return (
        with_corrupt_record(bronze).filter(is_rejected()).withColumn("reason", reason)
    )


def is_rejected() -> Column:
    """Return a predicate for bronze rows that are corrupt or have an unparseable timestamp."""
    return all_not_null("corrupt_record") | parse_timestamp(F.col("event_ts")).isNull()


def with_corrupt_record(bronze: DataFrame) -> DataFrame:
    """Add a null ``corrupt_record`` column if it is missing from the schema."""
    if "corrupt_record" in bronze.columns:
        return bronze
    return bronze.withColumn("corrupt_record", F.lit(None).cast("string"))


def one_copy(
    events: DataFrame, key: Sequence[str] = EVENT_KEY, prefer: Preference = NEWEST
) -> DataFrame:
    """Deduplicate by ``key``, keeping the whole first row in ``prefer`` order with nulls last."""
    return first_per_group(
        events, key, [_SORTS[direction](name) for name, direction in prefer.items()]
    )


def latest_watch_seconds() -> Column:
    """Return an aggregate for ``watch_seconds`` of the group's latest record, even if null."""
    return F.max(
        F.struct("bronze_ingested_at", "source_file", "watch_seconds")
    ).watch_seconds
