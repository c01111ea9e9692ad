"""DuckDB reference queries used by the tests to verify the exact audience metrics."""

from watchlake.features.duckdb_sql import daily_metrics_sql
from watchlake.functions.duckdb_sql import (
    ABANDONS,
    COMPLETIONS,
    DATED_EVENTS,
    deduplicate_sql,
)

ENGAGEMENT_TOTALS = f"""
SELECT event_date, genre, device, grouping(event_date) = 1 AS all_dates,
       grouping(genre) = 1 AS all_genres, grouping(device) = 1 AS all_devices,
       count(*) AS event_rows, count(DISTINCT user_id) AS viewers,
       coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds,
       {COMPLETIONS} AS completions, {ABANDONS} AS abandons
FROM (SELECT *, event_ts::DATE AS event_date FROM silver_events)
GROUP BY CUBE (event_date, genre, device)"""

ACTIVE_USERS_TRAILING = f"""
WITH days AS (
    SELECT *, event_date = min(event_date) OVER (PARTITION BY user_id) AS is_new
    FROM {daily_metrics_sql(DATED_EVENTS)}
), recent AS (
    SELECT d.event_date, d.event_date - e.event_date AS age, user_id, is_new, churn_risk_flag
    FROM (SELECT DISTINCT event_date FROM days) d
    JOIN days e ON e.event_date BETWEEN d.event_date - 27 AND d.event_date)
SELECT event_date, count(*) FILTER (age = 0) AS active_users,
       count(DISTINCT user_id) FILTER (age < 7) AS active_users_7d,
       count(DISTINCT user_id) AS active_users_28d,
       count(*) FILTER (age = 0 AND is_new) AS new_users,
       count(*) FILTER (age = 0 AND churn_risk_flag) AS at_risk_users,
       active_users / active_users_28d AS stickiness
FROM recent GROUP BY event_date"""

COHORT_RETENTION_WEEKLY = f"""
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM {DATED_EVENTS}
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, weeks_later, cohort_users"""

TOP_TITLES_WEEKLY = """
SELECT week_start, genre, row_number() OVER (
           PARTITION BY week_start, genre ORDER BY watch_seconds DESC, content_id)::INT AS position,
       content_id, content_title, watch_seconds, viewers
FROM (SELECT date_trunc('week', event_ts)::DATE AS week_start, content_id,
             sum(watch_seconds)::BIGINT AS watch_seconds, count(DISTINCT user_id) AS viewers
      FROM silver_events
      WHERE content_id IS NOT NULL AND event_ts IS NOT NULL AND watch_seconds > 0 GROUP BY ALL)
LEFT JOIN content_catalog USING (content_id) QUALIFY position <= 10"""

PEAK_CONCURRENT_STREAMS = f"""
WITH viewing AS (
    SELECT [user_id, device, content_id] AS stream, event_ts AS stop,
           event_ts - to_seconds(watch_seconds) AS start
    FROM {deduplicate_sql("silver_events")}
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND watch_seconds BETWEEN 1 AND 3600),
hourly AS (
    SELECT *, unnest([date_trunc('hour', start), date_trunc('hour', stop)]) AS hour_start
    FROM viewing),
moments AS (
    SELECT DISTINCT moment, date_trunc('hour', moment) AS hour_start
    FROM (SELECT unnest([start, stop, hour_start]) AS moment FROM hourly)),
stretches AS (
    SELECT *, epoch_us(lead(moment) OVER (ORDER BY moment)) - epoch_us(moment) AS length
    FROM moments),
levels AS (
    SELECT hour_start, moment, length, count(DISTINCT stream) AS streams
    FROM stretches JOIN hourly USING (hour_start) WHERE start <= moment AND moment < stop
    GROUP BY ALL)
SELECT hour_start, max(streams) AS peak_streams,
       first(moment ORDER BY streams DESC, moment) AS peak_at,
       sum(streams * length) / 3600e6 AS mean_streams
FROM levels GROUP BY ALL"""
