"""DuckDB SQL reference implementations of the batch jobs, used as expected results in tests."""

from watchlake.features.duckdb_sql import daily_metrics_sql, gold
from watchlake.functions.duckdb_sql import (
    EVENT_KEY,
    clean_events_sql,
    deduplicate_sql,
    same,
    parse_timestamp_sql,
)

WATERMARK = (
    "(SELECT last_ingested_at FROM job_watermarks WHERE job_name = 'silver_events')"
)
AFTER_WATERMARK = f"coalesce(bronze_ingested_at > {WATERMARK}, true)"


def merged_silver_sql(incoming_events: str) -> str:
    """Return SQL for the silver table after upserting ``incoming_events``."""
    return f"""(
        WITH delivered AS (FROM {incoming_events}),
        rivals AS (
            FROM delivered
            UNION ALL FROM silver_events s SEMI JOIN delivered d ON {same(EVENT_KEY, "s", "d")})
        FROM silver_events s ANTI JOIN delivered d ON {same(EVENT_KEY, "s", "d")}
        UNION ALL FROM {deduplicate_sql("rivals")})"""


def feature_view_sql(silver: str) -> str:
    """Return SQL for the eight-column gold feature view."""
    return f"""(
        WITH source AS (FROM {silver})
        SELECT d.* EXCLUDE (churn_risk_flag) REPLACE (event_date::TIMESTAMP AS event_date),
               top_genre, churn_risk_flag
        FROM {daily_metrics_sql("source")} d LEFT JOIN (
            SELECT user_id, first(genre ORDER BY seconds DESC, genre) AS top_genre
            FROM (SELECT user_id, genre, sum(watch_seconds) AS seconds FROM source GROUP BY ALL)
            GROUP BY user_id) USING (user_id))"""


SILVER_BUILD_EVENTS = f"SELECT * FROM {deduplicate_sql(clean_events_sql())}"

SILVER_INCREMENTAL_APPEND = f"""
SELECT * FROM silver_events UNION ALL FROM {deduplicate_sql(clean_events_sql(where=AFTER_WATERMARK))}"""

SILVER_UPSERT_EVENTS = (
    f"SELECT * FROM {merged_silver_sql(clean_events_sql(where=AFTER_WATERMARK))}"
)

SILVER_CHANGE_STREAM_TASK = f"""
SELECT * EXCLUDE (source_file) REPLACE ({parse_timestamp_sql("ingestion_batch_ts")} AS ingestion_batch_ts)
FROM {deduplicate_sql(clean_events_sql(), key=EVENT_KEY + ", bronze_ingested_at")}"""

SILVER_RECOVER_MISSED_EVENTS = f"""
SELECT * FROM {deduplicate_sql(clean_events_sql(where="bronze_ingested_at <= " + WATERMARK))} b
ANTI JOIN silver_events s ON {same(EVENT_KEY, "b", "s")}"""

SILVER_REMOVE_REPEATS = f"""
SELECT *, event_ts::DATE AS event_date FROM {deduplicate_sql("silver_events")} WHERE event_ts IS NOT NULL"""

SILVER_ROLL_BACK_RUNS = """
WITH marked AS (
    SELECT *, bool_or(bronze_ingested_at::DATE = '2025-03-12')
              OVER (PARTITION BY ingestion_run_id) AS faulty
    FROM silver_events)
SELECT event_ts::DATE AS event_date, count(*) FILTER (faulty) AS rows_removed,
       count(*) FILTER (NOT faulty) AS rows_left,
       count(DISTINCT [user_id]) - count(DISTINCT [user_id]) FILTER (NOT faulty)
           AS gold_rows_removed,
       count(DISTINCT [user_id]) FILTER (NOT faulty) AS gold_rows_left,
       coalesce(sum(watch_seconds) FILTER (NOT faulty), 0)::BIGINT AS watch_seconds_left
FROM marked GROUP BY event_date HAVING rows_removed > 0"""

GOLD_USER_FEATURES = f"SELECT * FROM {gold()}"

GOLD_USER_FEATURES_VIEW = f"SELECT * FROM {feature_view_sql('silver_events')}"

GOLD_MASKED_VIEW = (
    f"SELECT sha256(user_id) AS masked_user_id, * EXCLUDE (user_id) FROM {gold()}"
)

GOLD_PREVIEW = f"SELECT * FROM {gold()} ORDER BY user_id, event_date LIMIT 20"

GOLD_AS_OF_INGEST = f"""
SELECT * FROM {gold("(FROM silver_events WHERE bronze_ingested_at <= '2025-03-17 06:00:00')")}"""

GOLD_CHANGE_FEED = f"""
WITH old AS (FROM {gold("(FROM silver_events WHERE bronze_ingested_at < '2025-03-31')")})
SELECT *, if(EXISTS (FROM old WHERE {same("user_id, event_date", "old", "changed")}),
             'update', 'insert') AS change_type
FROM (FROM {gold()} EXCEPT FROM old) changed"""

CATALOG_REGISTER_TABLES = f"""
SELECT 'bronze' AS layer, 'events' AS table_name, count(*) AS row_count,
       count(DISTINCT user_id) AS distinct_users,
       coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds
FROM bronze_events
UNION ALL
SELECT 'silver', 'events', count(*), count(DISTINCT user_id),
       coalesce(sum(watch_seconds), 0)::BIGINT
FROM silver_events
UNION ALL
SELECT 'gold', 'user_features', count(*), count(DISTINCT user_id),
       coalesce(sum(total_watch_seconds), 0)::BIGINT
FROM {daily_metrics_sql()}"""

LAKE_FEATURE_VIEW = f"SELECT * FROM {feature_view_sql(merged_silver_sql(clean_events_sql(where=AFTER_WATERMARK)))}"

TENANT_FILTERED_VIEWS = f"""
WITH counts AS (
    SELECT user_id, event_ts::DATE AS event_date, count(*) AS silver_rows
    FROM silver_events GROUP BY ALL)
SELECT role_name, if(raw_user_ids, g.user_id, sha256(g.user_id)) AS shown_user_id,
       g.* EXCLUDE (user_id), silver_rows
FROM {gold()} g JOIN counts c ON {same("user_id, event_date", "g", "c")}, reader_roles
WHERE all_tenants OR EXISTS (
    FROM user_tenants t WHERE t.user_id = g.user_id AND list_contains(tenant_ids, tenant_id))"""
