"""Validation of JSON lines in the landing zone before bronze ingestion."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.columns import prevent_inlining, all_not_null
from watchlake.functions.json_lines import infer_field_types, parse_events
from watchlake.functions.times import parse_timestamp
from watchlake.schemas import RAW_EVENT, REJECTED_LINES
from watchlake.sources.tables import Table

log = logging.getLogger(__name__)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines that are invalid for silver, each with its first failure ``reason``."""
    event_ts = F.col("event_ts")
    timestamp_error = F.when(event_ts.isNull(), "missing_event_ts").when(
        parse_timestamp(event_ts).isNull(), "unreadable_event_ts"
    )
    checked = parse_events(lines).withColumn(
        "reason", prevent_inlining(F.coalesce("fault", timestamp_error))
    )
    return checked.filter(all_not_null("reason")).select(*REJECTED_LINES.names)


def quarantine(lines: DataFrame, table: Table) -> dict[str, int]:
    """Append rejected lines not already in the table and return its total line count per reason."""
    table.append_missing(rejected_lines(lines))
    counts = dict(table.read().groupBy("reason").count().collect())
    log.info("Quarantined lines by reason: %s", counts)
    return counts


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each field name and JSON type, where it occurs and whether it matches the schema."""
    field_name = F.col("field_name")
    actual_type = F.col("json_type")
    expected_type = F.when(field_name == "watch_seconds", "integer").otherwise("string")
    status = (
        F.when(~field_name.isin(RAW_EVENT.names), "unknown_field")
        .when((actual_type == "null") | (actual_type == expected_type), "ok")
        .otherwise("wrong_type")
    )
    return (
        infer_field_types(lines)
        .groupBy("field_name", "json_type", "file_name")
        .count()
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
        )
        .withColumn("status", status)
    )
