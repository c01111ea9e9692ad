"""DuckDB SQL fragments shared by each package's ``duckdb_sql`` module.

Those modules are reference implementations of the queries, written for clarity rather than scale.
The tests compare the Spark jobs against them.
"""

EVENT_KEY = "user_id, content_id, event_type, event_ts"
LATEST_FIRST_ORDER = """bronze_ingested_at DESC, source_file DESC, watch_seconds DESC, device,
    content_title, genre, ingestion_batch_ts, ingestion_run_id"""
COMPLETIONS = "count(*) FILTER (event_type = 'play_complete')"
ABANDONS = "count(*) FILTER (event_type = 'abandon')"
STARTS = "count(*) FILTER (event_type = 'play_start')"
DATED_EVENTS = """(SELECT *, event_ts::DATE AS event_date FROM silver_events
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)"""


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses a string column as a timestamp, yielding null if it is invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    )
    return rf"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%' THEN
        TRY_CAST(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
            coalesce(CASE {text}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END
                * (TRY_CAST({text}[-5:-4] AS INT) * 60 + TRY_CAST({text}[-2:] AS INT)), 0)) END"""


def clean_events_sql(bronze: str = "bronze_events", where: str = "true") -> str:
    """Return SQL that parses bronze timestamps, drops unparseable rows and fills null devices."""
    return f"""(SELECT * FROM (
        SELECT * REPLACE ({parse_timestamp_sql("event_ts")} AS event_ts, coalesce(device, 'unknown') AS device)
        FROM {bronze} WHERE {where}) WHERE event_ts IS NOT NULL)"""


def deduplicate_sql(
    events: str, key: str = EVENT_KEY, order: str = LATEST_FIRST_ORDER
) -> str:
    """Return SQL that deduplicates events by ``key``. DuckDB sorts nulls last in ASC and DESC."""
    return f"(FROM {events} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


def same(columns: str, left: str, right: str) -> str:
    """Return a null-safe equality condition on ``columns`` between two relations."""
    names = columns.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )
