"""DuckDB SQL reference implementations of the data quality audits, used in tests.

DuckDB parses JSON more leniently than the library, so the two landing queries are only valid for
lines without duplicate keys, trailing commas or ``NaN``.
"""

from watchlake.features.duckdb_sql import (
    SERVING_LOOKUP_AS_OF,
    USER_TOP_GENRE_POINT_IN_TIME,
    daily_metrics_sql,
    gold,
)
from watchlake.functions.duckdb_sql import (
    ABANDONS,
    COMPLETIONS,
    DATED_EVENTS,
    EVENT_KEY,
    LATEST_FIRST_ORDER,
    clean_events_sql,
    deduplicate_sql,
    same,
    parse_timestamp_sql,
)
from watchlake.plans.duckdb_sql import AFTER_WATERMARK

JSON_OBJECTS_SUBQUERY = r"""(
    SELECT *, CASE WHEN json_valid(raw_line) THEN
              CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line::JSON END END AS object
    FROM landing_lines WHERE NOT regexp_full_match(raw_line, '[ \t]*'))"""


def is_invalid_seconds(value: str) -> str:
    """Build a predicate matching JSON values that are present but not null or a 64-bit integer."""
    return f"""coalesce(json_type({value}) <> 'NULL' AND (
        json_type({value}) NOT IN ('BIGINT', 'UBIGINT')
        OR TRY_CAST(({value})::VARCHAR AS BIGINT) IS NULL), false)"""


LANDING_QUARANTINE = f"""
SELECT file_name, raw_line,
       CASE WHEN object IS NULL THEN 'not_json'
            WHEN {is_invalid_seconds("object->'watch_seconds'")} THEN 'bad_watch_seconds'
            WHEN sent IS NULL THEN 'missing_event_ts'
            WHEN {parse_timestamp_sql("sent")} IS NULL THEN 'unreadable_event_ts' END AS reason
FROM (SELECT *, object->>'event_ts' AS sent FROM {JSON_OBJECTS_SUBQUERY}) WHERE reason IS NOT NULL"""

LANDING_SCHEMA_DRIFT = f"""
WITH fields AS (
    SELECT file_name, field.key AS field_name,
           CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
                ELSE lower(field.type) END AS json_type
    FROM {JSON_OBJECTS_SUBQUERY}, json_each(object) field)
SELECT field_name, json_type, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(file_name) AS first_file,
       CASE WHEN field_name NOT IN ('user_id', 'content_id', 'content_title', 'genre', 'event_type',
                'watch_seconds', 'device', 'event_ts', 'ingestion_batch_ts') THEN 'unknown_field'
            WHEN json_type IN ('null', if(field_name = 'watch_seconds', 'integer', 'string'))
                THEN 'ok'
            ELSE 'wrong_type' END AS status
FROM fields GROUP BY field_name, json_type"""

BRONZE_PENDING_SLICES = """
SELECT job_name, count(ingestion_run_id) AS pending_rows,
       count(DISTINCT ingestion_run_id) AS pending_runs, pending_rows > 0 AS has_data,
       coalesce(max(bronze_ingested_at), last_ingested_at) AS next_mark
FROM job_watermarks
LEFT JOIN bronze_events ON bronze_ingested_at > coalesce(last_ingested_at, '-infinity')
GROUP BY job_name, last_ingested_at"""

BRONZE_RUN_AUDIT = f"""
WITH runs AS (
    SELECT ingestion_run_id, max(bronze_ingested_at) AS ingested_at, count(*) AS rows_ingested,
           count(DISTINCT source_file) AS files,
           count(DISTINCT source_file) FILTER (bronze_ingested_at > first_load) AS reloaded_files,
           count(*) FILTER (device IS NULL) AS null_devices,
           count(*) FILTER ({parse_timestamp_sql("event_ts")} IS NULL) AS unreadable_rows
    FROM (SELECT *, min(bronze_ingested_at) OVER (PARTITION BY source_file) AS first_load
          FROM bronze_events)
    GROUP BY ingestion_run_id)
SELECT runs.*, coalesce(kept, 0) AS rows_kept,
       rows_ingested - unreadable_rows - rows_kept AS rows_superseded
FROM runs LEFT JOIN (
    SELECT ingestion_run_id, count(*) AS kept FROM {deduplicate_sql(clean_events_sql())} GROUP BY ALL
) USING (ingestion_run_id)"""

BRONZE_REDELIVERY_CONFLICTS = f"""
SELECT {EVENT_KEY}, count(*) AS copies,
       count(DISTINCT (watch_seconds, device, genre, content_title)) AS versions,
       count(DISTINCT ingestion_run_id) AS runs, min(watch_seconds) AS min_watch_seconds,
       max(watch_seconds) AS max_watch_seconds,
       first(watch_seconds ORDER BY {LATEST_FIRST_ORDER}) AS kept_watch_seconds
FROM {clean_events_sql()} GROUP BY {EVENT_KEY} HAVING versions > 1"""

BRONZE_BATCH_COMPLETENESS = f"""
WITH filled AS (
    SELECT time_bucket(INTERVAL 6 HOUR, {parse_timestamp_sql("ingestion_batch_ts")}) AS batch_start,
           count(*) AS row_count, count(DISTINCT source_file) AS files,
           min(bronze_ingested_at) AS first_ingested_at, false AS is_missing
    FROM bronze_events GROUP BY batch_start
), slots AS (
    SELECT unnest(generate_series(min(batch_start), max(batch_start), INTERVAL 6 HOUR)) batch_start
    FROM filled)
FROM filled
UNION ALL SELECT batch_start, 0, 0, NULL, true FROM slots ANTI JOIN filled USING (batch_start)"""

SILVER_QUALITY_CHECKS = f"""
WITH checked AS (
    SELECT ingestion_run_id,
           coalesce(user_id, '') = '' AS missing_user,
           coalesce(content_id, '') = '' AS missing_content,
           event_ts IS NULL AS missing_time,
           event_ts > bronze_ingested_at AS future_time,
           coalesce(event_type, '') NOT IN
               ('play_start', 'pause', 'resume', 'play_complete', 'abandon') AS bad_event_type,
           coalesce(device, '') NOT IN
               ('mobile', 'smart_tv', 'web', 'tablet', 'game_console', 'unknown') AS bad_device,
           coalesce(watch_seconds, -1) NOT BETWEEN 0 AND 3600 AS bad_watch_seconds,
           event_type = 'play_start' AND watch_seconds <> 0 AS start_with_seconds,
           count(*) OVER (PARTITION BY {EVENT_KEY}) > 1 AS repeated_key
    FROM silver_events)
SELECT ingestion_run_id, check_name, count(*) AS total_rows,
       count(*) FILTER (failed) AS failed_rows, failed_rows / total_rows AS failed_share
FROM checked UNPIVOT INCLUDE NULLS (failed FOR check_name IN (COLUMNS(* EXCLUDE ingestion_run_id)))
GROUP BY ingestion_run_id, check_name"""

SILVER_RECONCILIATION = f"""
WITH fates AS (
    SELECT ingestion_run_id,
           CASE WHEN {AFTER_WATERMARK} THEN 'pending' WHEN event_ts IS NULL THEN 'unfit'
                WHEN EXISTS (FROM silver_events s WHERE {same(EVENT_KEY, "b", "s")}) THEN 'arrived'
                ELSE 'missed' END AS fate
    FROM (SELECT * REPLACE ({parse_timestamp_sql("event_ts")} AS event_ts) FROM bronze_events) b)
SELECT ingestion_run_id, count(*) AS bronze_rows,
       count(*) FILTER (fate = 'pending') AS pending_rows,
       count(*) FILTER (fate = 'arrived') AS arrived_rows,
       count(*) FILTER (fate = 'missed') AS missed_rows,
       count(*) FILTER (fate = 'unfit') AS unfit_rows
FROM fates GROUP BY ingestion_run_id"""

SILVER_CATALOG_MISMATCHES = """
WITH problems AS (
    SELECT s.*, 'not_in_catalog' AS problem
    FROM silver_events s ANTI JOIN content_catalog USING (content_id)
    UNION ALL
    SELECT s.*, 'genre_differs' FROM silver_events s JOIN content_catalog c USING (content_id)
    WHERE s.genre IS DISTINCT FROM c.genre
    UNION ALL
    SELECT s.*, 'title_differs' FROM silver_events s JOIN content_catalog c USING (content_id)
    WHERE s.content_title IS DISTINCT FROM c.content_title)
SELECT content_id, problem, count(*) AS event_rows, count(DISTINCT user_id) AS affected_users,
       coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds
FROM problems GROUP BY ALL"""

SILVER_ARRIVAL_DELAY = """
WITH delays AS (
    SELECT device, epoch_us(bronze_ingested_at) - epoch_us(event_ts) AS micros,
           micros // 1000000 - if(micros % 1000000 < 0, 1, 0) AS delay
    FROM silver_events WHERE event_ts IS NOT NULL
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY device ORDER BY delay)
              // count(*) OVER (PARTITION BY device) AS reached
    FROM delays)
SELECT device, count(*) AS event_rows, min(delay) FILTER (reached >= 50) AS p50_seconds,
       min(delay) FILTER (reached >= 95) AS p95_seconds,
       min(delay) FILTER (reached >= 99) AS p99_seconds, max(delay) AS max_seconds,
       count(*) FILTER (delay < 0) AS rows_ahead,
       count(*) FILTER (delay > 172800) AS rows_over_two_days
FROM ranked GROUP BY device"""

GOLD_ROW_LINEAGE = """
SELECT user_id, event_ts::DATE AS event_date, ingestion_run_id, count(*) AS silver_rows,
       sum(watch_seconds)::BIGINT AS watch_seconds, max(bronze_ingested_at) AS bronze_ingested_at,
       list_sort(list(DISTINCT source_file)) AS source_files
FROM silver_events GROUP BY ALL"""

GOLD_DOUBLE_COUNT_AUDIT = f"""
SELECT user_id, event_ts::DATE AS event_date, count(*) FILTER (NOT kept) AS surplus_rows,
       sum(watch_seconds)::BIGINT AS stored_watch_seconds,
       (sum(watch_seconds) FILTER (kept))::BIGINT AS true_watch_seconds,
       {COMPLETIONS} AS stored_completions,
       count(*) FILTER (kept AND event_type = 'play_complete') AS true_completions,
       {ABANDONS} AS stored_abandons,
       count(*) FILTER (kept AND event_type = 'abandon') AS true_abandons
FROM (SELECT *, row_number() OVER (PARTITION BY {EVENT_KEY} ORDER BY {LATEST_FIRST_ORDER}) = 1 AS kept
      FROM silver_events WHERE event_ts IS NOT NULL)
GROUP BY user_id, event_date HAVING surplus_rows > 0"""

GOLD_TOP_GENRE_LEAKAGE = f"""
SELECT event_date, count(*) AS gold_rows,
       count(*) FILTER (p.top_genre IS DISTINCT FROM g.top_genre) AS leaked_rows,
       leaked_rows / gold_rows AS leaked_share
FROM ({USER_TOP_GENRE_POINT_IN_TIME}) p JOIN {gold()} g USING (user_id, event_date)
GROUP BY event_date"""

SERVING_SKEW_AUDIT = f"""
WITH served AS (
    SELECT request_id, requested_at, count(e.user_id) AS events,
           count(*) FILTER (bronze_ingested_at <= requested_at) AS seen
    FROM ({SERVING_LOOKUP_AS_OF}) r
    LEFT JOIN {DATED_EVENTS} e ON e.user_id = r.user_id AND e.event_date = r.feature_date
    GROUP BY request_id, requested_at)
SELECT requested_at::DATE AS request_date, count(*) AS requests,
       count(*) FILTER (events = 0) AS without_history,
       count(*) FILTER (seen > 0 AND seen = events) AS saw_all,
       count(*) FILTER (seen > 0 AND seen < events) AS saw_part,
       count(*) FILTER (seen = 0 AND events > 0) AS saw_none,
       (saw_part + saw_none) / nullif(requests - without_history, 0) AS skewed_share
FROM served GROUP BY request_date"""

FEATURE_DRIFT_WEEKLY = f"""
WITH binned AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, feature_name, value,
           if(value IS NULL, -1, least(4, greatest(0,
               floor(value / if(feature_name = 'total_watch_seconds', 3600, 1))))) AS bin
    FROM {daily_metrics_sql(DATED_EVENTS)} UNPIVOT INCLUDE NULLS (value FOR feature_name IN (
        total_watch_seconds, distinct_titles_watched, completions, abandons))
), weeks AS (
    SELECT week_start, feature_name, count(*) AS feature_rows, avg(value) AS mean_value,
           histogram(bin::INT) AS bins
    FROM binned GROUP BY ALL)
SELECT w.* EXCLUDE (bins), list_sum([
           abs(coalesce(w.bins[b], 0) / w.feature_rows - coalesce(p.bins[b], 0) / p.feature_rows)
           FOR b IN [-1, 0, 1, 2, 3, 4]]) / 2 AS drift
FROM weeks w
LEFT JOIN weeks p ON p.feature_name = w.feature_name AND p.week_start = w.week_start - 7"""
