"""DuckDB SQL reference implementations of the feature queries, used by the tests."""

from watchlake.functions.duckdb_sql import (
    ABANDONS,
    COMPLETIONS,
    DATED_EVENTS,
    STARTS,
    deduplicate_sql,
)


def daily_metrics_sql(silver_table: str = "silver_events") -> str:
    """Return SQL that aggregates metrics per user and day."""
    return f"""(
        SELECT user_id, event_ts::DATE AS event_date,
               sum(watch_seconds)::BIGINT AS total_watch_seconds,
               count(DISTINCT content_id) AS distinct_titles_watched,
               {COMPLETIONS} AS completions, {ABANDONS} AS abandons,
               completions = 0 AND abandons > 0 AS churn_risk_flag
        FROM {silver_table} GROUP BY user_id, event_ts::DATE)"""


def genre_affinity_sql(silver_table: str = "silver_events") -> str:
    """Return SQL that scores and ranks each user's genres."""
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY user_id ORDER BY genre_affinity_score DESC, genre)::INT AS genre_rank
        FROM (
            SELECT user_id, genre, seconds AS genre_watch_seconds,
                   total AS total_watch_seconds_all_time,
                   if(total > 0, seconds / total, 0) AS genre_affinity_score
            FROM (SELECT user_id, genre, sum(watch_seconds)::BIGINT AS seconds
                  FROM {silver_table} GROUP BY ALL)
            JOIN (SELECT user_id, sum(watch_seconds)::BIGINT AS total
                  FROM {silver_table} GROUP BY ALL) USING (user_id)))"""


def gold(silver_table: str = "silver_events") -> str:
    """Return SQL that computes the gold table."""
    return f"""(
        WITH source AS (FROM {silver_table})
        SELECT d.* EXCLUDE (churn_risk_flag), genre AS top_genre, genre_affinity_score,
               churn_risk_flag
        FROM {daily_metrics_sql("source")} d
        LEFT JOIN (FROM {genre_affinity_sql("source")} WHERE genre_rank = 1) USING (user_id))"""


def sessions(partition_by: str) -> str:
    """Return SQL that assigns session numbers to dated events per ``partition_by`` group."""
    return f"""(
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {partition_by} ORDER BY event_ts)
                  AS session_number
        FROM (SELECT *, coalesce(event_ts > INTERVAL 60 MINUTE
                  + lag(event_ts) OVER (PARTITION BY {partition_by} ORDER BY event_ts), true) AS opens
              FROM {DATED_EVENTS}))"""


def _share(condition: str) -> str:
    sum_prefix = "sum(watch_seconds) FILTER (watch_seconds > 0"
    return f"coalesce({sum_prefix} AND {condition}) / {sum_prefix}), 0)"


GOLD_DAILY_WATCH = f"SELECT * FROM {daily_metrics_sql()}"

GOLD_TOP_GENRE = f"""
SELECT user_id, genre AS top_genre, genre_affinity_score FROM {genre_affinity_sql()} WHERE genre_rank = 1"""

USER_GENRE_AFFINITY = f"SELECT * FROM {genre_affinity_sql()}"

_UNLISTED_GENRE_FILTER = """coalesce(genre, '') NOT IN
    ('comedy', 'documentary', 'drama', 'mystery', 'reality', 'sci-fi', 'sports')"""

USER_GENRE_VECTOR = f"""
SELECT user_id,
       {_share("genre = 'comedy'")} AS comedy_share,
       {_share("genre = 'documentary'")} AS documentary_share,
       {_share("genre = 'drama'")} AS drama_share,
       {_share("genre = 'mystery'")} AS mystery_share,
       {_share("genre = 'reality'")} AS reality_share,
       {_share("genre = 'sci-fi'")} AS sci_fi_share,
       {_share("genre = 'sports'")} AS sports_share,
       {_share(_UNLISTED_GENRE_FILTER)} AS other_share
FROM silver_events WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_DECAYED_GENRE_AFFINITY = f"""
WITH weighted AS (
    SELECT *, watch_seconds
        * pow(0.5, (max(event_date) OVER (PARTITION BY user_id) - event_date) / 14) AS weight
    FROM {DATED_EVENTS} WHERE watch_seconds > 0 AND event_ts < '2025-03-31'
), shares AS (
    SELECT user_id, genre, max(event_date) AS last_watched,
           sum(weight) / sum(sum(weight)) OVER (PARTITION BY user_id) AS share
    FROM weighted GROUP BY user_id, genre)
SELECT user_id, genre, if(share < 1e-200, 0, share) AS decayed_share, last_watched FROM shares"""

USER_TOP_GENRE_POINT_IN_TIME = f"""
WITH days AS (
    SELECT user_id, event_date, genre, sum(watch_seconds) AS seconds
    FROM {DATED_EVENTS} GROUP BY ALL
), standing AS (
    SELECT d.user_id, d.event_date, e.genre, sum(e.seconds) AS so_far,
           sum(sum(e.seconds)) OVER (PARTITION BY d.user_id, d.event_date) AS total
    FROM (SELECT DISTINCT user_id, event_date FROM days) d
    JOIN days e ON e.user_id = d.user_id AND e.event_date <= d.event_date
    GROUP BY d.user_id, d.event_date, e.genre)
SELECT user_id, event_date, total::BIGINT AS watch_seconds_to_date, genre AS top_genre,
       if(total > 0, so_far / total, 0) AS genre_affinity_score
FROM standing QUALIFY row_number() OVER (
    PARTITION BY user_id, event_date ORDER BY genre_affinity_score DESC, genre) = 1"""

CHURN_RISK_TRAILING_WEEK = f"""
WITH days AS (FROM {daily_metrics_sql(DATED_EVENTS)}),
weeks AS (
    SELECT d.user_id, d.event_date, sum(e.completions)::BIGINT AS completions_7d,
           sum(e.abandons)::BIGINT AS abandons_7d,
           completions_7d = 0 AND abandons_7d > 0 AS churn_risk_flag
    FROM days d JOIN days e ON e.user_id = d.user_id AND d.event_date - e.event_date BETWEEN 0 AND 6
    GROUP BY d.user_id, d.event_date
), runs AS (
    SELECT *, count(*) FILTER (NOT churn_risk_flag)
              OVER (PARTITION BY user_id ORDER BY event_date) AS run
    FROM weeks)
SELECT * EXCLUDE (run), count(*) FILTER (churn_risk_flag)
       OVER (PARTITION BY user_id, run ORDER BY event_date) AS flagged_streak
FROM runs"""

USER_ROLLING_FEATURES = f"""
WITH seen AS (
    SELECT d.user_id, d.event_date, d.event_date - e.event_date AS age, content_id, watch_seconds
    FROM (SELECT DISTINCT user_id, event_date FROM {DATED_EVENTS}) d
    JOIN {DATED_EVENTS} e ON e.user_id = d.user_id AND e.event_date <= d.event_date)
SELECT user_id, event_date,
       coalesce(sum(watch_seconds) FILTER (age < 7), 0)::BIGINT AS watch_seconds_7d,
       coalesce(sum(watch_seconds) FILTER (age < 28), 0)::BIGINT AS watch_seconds_28d,
       count(DISTINCT content_id) FILTER (age < 7) AS distinct_titles_7d,
       count(DISTINCT content_id) FILTER (age < 28) AS distinct_titles_28d,
       count(DISTINCT age) FILTER (age < 28) AS active_days_28d,
       (min(age) FILTER (age > 0))::INT AS days_since_previous
FROM seen GROUP BY ALL"""

USER_LIFETIME_PROFILE = f"""
WITH devices AS (
    SELECT user_id, first(device ORDER BY n DESC, device) AS device
    FROM (SELECT user_id, device, count(*) AS n FROM silver_events GROUP BY ALL)
    WHERE device <> 'unknown' GROUP BY user_id
), totals AS (
    SELECT user_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
           count(DISTINCT event_ts::DATE) AS active_days,
           sum(watch_seconds)::BIGINT AS total_watch_seconds_all_time,
           count(DISTINCT content_id) AS distinct_titles,
           {COMPLETIONS} AS completions, {ABANDONS} AS abandons,
           completions / nullif(completions + abandons, 0) AS completion_rate
    FROM silver_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT totals.*, coalesce(device, 'unknown') AS top_device
FROM totals LEFT JOIN devices USING (user_id)"""

USER_TITLE_INTERACTIONS = f"""
WITH pairs AS (
    SELECT user_id, content_id, {STARTS} AS starts, {COMPLETIONS} AS completions,
           {ABANDONS} AS abandons, sum(greatest(watch_seconds, 0))::BIGINT AS watch_seconds,
           max(event_ts) AS last_event_ts
    FROM silver_events WHERE user_id IS NOT NULL AND content_id IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (last_event_ts),
       coalesce(watch_seconds / nullif(sum(watch_seconds) OVER (PARTITION BY user_id), 0), 0)
           AS watch_share,
       last_event_ts
FROM pairs"""

TITLE_DAILY_FEATURES = f"""
WITH dated AS (
    SELECT * EXCLUDE (content_title, genre), event_ts::DATE AS event_date,
           min(event_ts::DATE) OVER (PARTITION BY content_id, user_id) AS first_date
    FROM silver_events WHERE content_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT content_id, event_date, content_title, genre, count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (event_date = first_date) AS new_viewers,
       sum(watch_seconds)::BIGINT AS total_watch_seconds, {STARTS} AS starts,
       {COMPLETIONS} AS completions, {ABANDONS} AS abandons,
       completions / nullif(completions + abandons, 0) AS completion_rate
FROM dated LEFT JOIN content_catalog USING (content_id)
GROUP BY content_id, event_date, content_title, genre"""

VIEWING_SESSIONS = f"""
SELECT user_id, session_number, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS event_rows, coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds,
       count(DISTINCT content_id) AS distinct_titles,
       {COMPLETIONS} AS completions, {ABANDONS} AS abandons
FROM {sessions("user_id")} GROUP BY ALL"""

PLAYBACK_ATTEMPTS = f"""
WITH placed AS (
    SELECT *, max(event_ts) FILTER (event_type = 'play_start')
              OVER (PARTITION BY user_id, content_id ORDER BY event_ts) AS started_at
    FROM {deduplicate_sql(DATED_EVENTS)} WHERE content_id IS NOT NULL
), spans AS (
    SELECT *, min(event_ts) FILTER (event_type IN ('play_complete', 'abandon'))
              OVER (PARTITION BY user_id, content_id, started_at) AS ended_at
    FROM placed WHERE started_at IS NOT NULL)
SELECT user_id, content_id, started_at, ended_at,
       CASE WHEN {COMPLETIONS} > 0 THEN 'play_complete' WHEN {ABANDONS} > 0 THEN 'abandon'
            ELSE 'open' END AS outcome,
       count(*) FILTER (event_type = 'pause') AS pauses,
       coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds
FROM spans WHERE ended_at IS NULL OR event_ts <= ended_at
GROUP BY user_id, content_id, started_at, ended_at"""

SERVING_LATEST_FEATURES = f"""
SELECT *, (DATE '2025-03-31' - event_date)::INT AS age_days
FROM {gold()} WHERE user_id IS NOT NULL AND event_date < '2025-03-31'
QUALIFY event_date = max(event_date) OVER (PARTITION BY user_id)"""

SERVING_LOOKUP_AS_OF = f"""
SELECT r.*, d.event_date AS feature_date, d.* EXCLUDE (user_id, event_date)
FROM (SELECT DISTINCT * FROM feature_requests) r
LEFT JOIN {daily_metrics_sql()} d ON d.user_id = r.user_id AND d.event_date < r.requested_at::DATE
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY d.event_date DESC) = 1"""
