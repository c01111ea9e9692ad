"""DuckDB reference SQL for testing the model queries that have exactly defined results."""

from watchlake.features.duckdb_sql import genre_affinity_sql, daily_metrics_sql
from watchlake.functions.duckdb_sql import DATED_EVENTS

CHURN_FLAG_BACKTEST = f"""
WITH cases AS (
    SELECT c.user_id, label_date, bool_or(churned) AS churned,
           coalesce(arg_max(churn_risk_flag, event_date), false) AS flagged
    FROM churn_labels c LEFT JOIN {daily_metrics_sql()} d ON d.user_id = c.user_id AND event_date < label_date
    WHERE churned IS NOT NULL GROUP BY c.user_id, label_date)
SELECT label_date, count(*) FILTER (flagged AND churned) AS true_positives,
       count(*) FILTER (flagged AND NOT churned) AS false_positives,
       count(*) FILTER (NOT flagged AND churned) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT churned) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall
FROM cases GROUP BY label_date"""

_ITERATION_CTES = "".join(
    f""",
titles_{n} AS MATERIALIZED (
    SELECT content_id, count(*) AS outcomes, sum(y - m - bias) / (10 + count(*)) AS bias, m
    FROM outcomes JOIN users_{n - 1} USING (user_id, m) GROUP BY content_id, m),
users_{n} AS MATERIALIZED (
    SELECT user_id, count(*) AS outcomes, sum(y - m - bias) / (10 + count(*)) AS bias, m
    FROM outcomes JOIN titles_{n} USING (content_id, m) GROUP BY user_id, m)"""
    for n in range(1, 11)
)

COMPLETION_BIAS_FIT = f"""
WITH outcomes AS MATERIALIZED (
    SELECT *, avg(y) OVER () AS m
    FROM (SELECT DISTINCT user_id, content_id, event_ts, (event_type = 'play_complete')::INT AS y
          FROM {DATED_EVENTS}
          WHERE content_id IS NOT NULL AND event_type IN ('play_complete', 'abandon'))),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias, m FROM outcomes){_ITERATION_CTES}
SELECT 'user' AS entity_type, user_id AS entity_id, outcomes, m + bias AS adjusted_rate
FROM users_10
UNION ALL SELECT 'title', content_id, outcomes, m + bias FROM titles_10"""

_KNOWN_BY_EXAMPLE = "(SELECT * REPLACE (example AS user_id) FROM known)"

CHURN_TRAINING_SET = f"""
WITH outcomes AS (
    SELECT user_id, label_date, bool_or(churned) AS churned, label_date || user_id AS example
    FROM churn_labels WHERE churned IS NOT NULL GROUP BY ALL),
known AS (
    FROM silver_events JOIN outcomes USING (user_id)
    WHERE event_ts < label_date AND bronze_ingested_at < label_date),
recent AS (FROM {_KNOWN_BY_EXAMPLE} WHERE event_ts >= label_date - 28),
days AS (
    SELECT user_id AS example, sum(total_watch_seconds) AS seconds, count(*) AS active,
           sum(completions) AS completed, sum(abandons) AS abandoned,
           count(*) FILTER (churn_risk_flag) AS risky
    FROM {daily_metrics_sql("recent")} GROUP BY ALL)
SELECT o.user_id, label_date, churned,
       (SELECT max(event_ts)::DATE FROM known WHERE known.example = o.example) AS last_active_date,
       genre AS top_genre, genre_affinity_score,
       coalesce(seconds, 0)::BIGINT AS watch_seconds_28d, coalesce(active, 0) AS active_days_28d,
       (SELECT count(DISTINCT content_id) FROM recent WHERE recent.user_id = o.example)
           AS distinct_titles_28d,
       coalesce(completed, 0)::BIGINT AS completions_28d,
       coalesce(abandoned, 0)::BIGINT AS abandons_28d, coalesce(risky, 0) AS risk_days_28d
FROM outcomes o LEFT JOIN days USING (example)
LEFT JOIN {genre_affinity_sql(_KNOWN_BY_EXAMPLE)} a ON a.user_id = o.example AND genre_rank = 1"""
