"""DuckDB reference queries that tests compare with the final results of the streaming jobs."""

from watchlake.features.duckdb_sql import daily_metrics_sql, gold, sessions
from watchlake.functions.duckdb_sql import (
    ABANDONS,
    COMPLETIONS,
    DATED_EVENTS,
    EVENT_KEY,
    clean_events_sql,
    deduplicate_sql,
    parse_timestamp_sql,
)

STREAM_SILVER_UPSERT = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY {EVENT_KEY}) AS copies FROM {clean_events_sql()})
SELECT * FROM {deduplicate_sql("counted")}"""

STREAM_GOLD_USER_FEATURES = f"SELECT * FROM {gold()}"

STREAM_FEED_HEALTH = f"""
SELECT ingestion_batch_ts, count(*) AS row_count, count(*) - count(user_id) AS null_users,
       count(*) - count(device) AS null_devices,
       count(*) - count({parse_timestamp_sql("event_ts")}) AS unreadable_times,
       null_devices > 0.1 * row_count OR unreadable_times > 0.05 * row_count AS alert
FROM bronze_events GROUP BY ingestion_batch_ts"""

STREAM_TRENDING_TITLES = f"""
WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(back) AS window_start, content_id,
           count(*) AS starts
    FROM (SELECT DISTINCT user_id, content_id, event_ts, unnest([0, 6, 12, 18]) AS back
          FROM {clean_events_sql(where="event_type = 'play_start' AND content_id IS NOT NULL")})
    GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY starts DESC, content_id)::INT
           AS position,
       content_id, starts
FROM counts QUALIFY position <= 5"""

STREAM_DEVICE_SESSIONS = f"""
SELECT user_id, device, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS event_rows, coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds,
       {COMPLETIONS} AS completions, {ABANDONS} AS abandons
FROM {sessions("user_id, device")} GROUP BY user_id, device, session_number"""

STREAM_START_OUTCOMES = f"""
SELECT s.user_id, s.content_id, s.event_ts AS started_at,
       coalesce(first(e.event_type ORDER BY e.event_ts, e.event_type DESC), 'unresolved')
           AS outcome,
       min(e.event_ts) AS ended_at
FROM {DATED_EVENTS} s
LEFT JOIN (FROM silver_events WHERE event_type IN ('play_complete', 'abandon')) e
    ON e.user_id = s.user_id AND e.content_id = s.content_id
    AND e.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 4 HOUR
WHERE s.event_type = 'play_start' AND s.content_id IS NOT NULL GROUP BY ALL"""

STREAM_INACTIVITY_ALERTS = f"""
SELECT user_id, event_ts AS last_event_ts, event_ts + INTERVAL 7 DAY AS alert_at,
       lead(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS returned_at,
       {ABANDONS} > 0 AS ended_on_abandon
FROM {DATED_EVENTS} GROUP BY user_id, event_ts
QUALIFY alert_at <= '2025-03-31' AND coalesce(returned_at > alert_at, true)"""

STREAM_REQUEST_ENRICHMENT = f"""
SELECT r.*, event_date AS feature_date, coalesce(total_watch_seconds, 0) AS total_watch_seconds,
       coalesce(completions, 0) AS completions, coalesce(abandons, 0) AS abandons,
       coalesce(churn_risk_flag, false) AS churn_risk_flag
FROM (SELECT DISTINCT * FROM feature_requests) r
LEFT JOIN (
    FROM {daily_metrics_sql(DATED_EVENTS)} QUALIFY event_date = max(event_date) OVER (PARTITION BY user_id)
) USING (user_id)"""
