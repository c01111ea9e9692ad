"""DuckDB SQL reference implementations of the personalisation queries, used in tests."""

from watchlake.functions.duckdb_sql import DATED_EVENTS

_AUDIENCE_OVERLAP_CTES = """
views AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS audience
    FROM (SELECT DISTINCT user_id, content_id FROM silver_events
          WHERE user_id IS NOT NULL AND content_id IS NOT NULL AND watch_seconds > 0)
), pairs AS (
    SELECT a.content_id, b.content_id AS neighbour_id, count(*) AS shared,
           a.audience + b.audience - count(*) AS either
    FROM views a JOIN views b ON a.user_id = b.user_id AND a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, a.audience, b.audience)"""

CONTINUE_WATCHING = f"""
WITH last_events AS (
    SELECT *, list_position(
        ['play_start', 'pause', 'resume', 'abandon', 'play_complete'], event_type) AS step
    FROM {DATED_EVENTS} WHERE content_id IS NOT NULL AND step IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, content_id ORDER BY event_ts DESC, step DESC) = 1)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, content_id)::INT AS position,
       content_id, event_type AS last_event_type, event_ts AS last_event_ts
FROM last_events WHERE event_type <> 'play_complete' QUALIFY position <= 10"""

TOP_GENRE_RECOMMENDATIONS = """
WITH favourites AS (
    SELECT user_id, first(genre ORDER BY seconds DESC, genre) AS top_genre
    FROM (SELECT user_id, genre, sum(watch_seconds) AS seconds FROM silver_events GROUP BY ALL)
    WHERE user_id IS NOT NULL AND genre IS NOT NULL AND seconds > 0 GROUP BY user_id
), titles AS (
    SELECT content_id, c.genre, count(DISTINCT user_id) AS viewers
    FROM content_catalog c LEFT JOIN silver_events USING (content_id) GROUP BY ALL)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY viewers DESC, content_id)::INT AS position,
       content_id, top_genre, viewers
FROM (FROM favourites JOIN titles ON genre = top_genre)
ANTI JOIN silver_events USING (user_id, content_id) QUALIFY position <= 10"""

TITLE_COVIEW_NEIGHBOURS = f"""
WITH {_AUDIENCE_OVERLAP_CTES}
SELECT content_id, row_number() OVER (
           PARTITION BY content_id ORDER BY shared / either DESC, neighbour_id)::INT AS position,
       neighbour_id, shared AS shared_viewers, shared / either AS similarity
FROM pairs WHERE shared >= 2 QUALIFY position <= 10"""

TITLE_COVIEW_CLUSTERS = f"""
WITH RECURSIVE {_AUDIENCE_OVERLAP_CTES},
edges AS MATERIALIZED (FROM pairs WHERE shared >= 3 AND 5 * shared >= either),
reached(content_id, origin) AS (
    SELECT DISTINCT content_id, content_id FROM views
    UNION
    SELECT neighbour_id, origin FROM reached JOIN edges USING (content_id)
    WHERE origin < neighbour_id)
SELECT content_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       (SELECT count(*) FROM edges WHERE edges.content_id = members.content_id) AS links
FROM (SELECT content_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) members"""

TITLE_FLOW_RANK = f"""
WITH RECURSIVE moves AS (
    SELECT lag(content_id) OVER (PARTITION BY user_id ORDER BY event_ts, content_id) AS source,
           content_id AS target
    FROM (SELECT DISTINCT user_id, content_id, event_ts FROM {DATED_EVENTS}
          WHERE event_type = 'play_start' AND content_id IS NOT NULL)
), links AS MATERIALIZED (
    SELECT source, target, count(*) AS weight FROM moves WHERE source <> target GROUP BY ALL
), titles AS MATERIALIZED (
    SELECT content_id, count(*) OVER () AS n,
           coalesce((SELECT sum(weight) FROM links WHERE target = content_id), 0) AS in_weight,
           coalesce((SELECT sum(weight) FROM links WHERE source = content_id), 0) AS out_weight
    FROM (SELECT DISTINCT target AS content_id FROM moves)
), ranks AS (
    SELECT *, 1 / n AS flow_rank, 0 AS step FROM titles
    UNION ALL
    SELECT r.* REPLACE (r.step + 1 AS step, 0.15 / n + 0.85 * (coalesce(inflow, 0)
               + sum(if(out_weight = 0, flow_rank, 0)) OVER () / n) AS flow_rank)
    FROM ranks r LEFT JOIN (
        SELECT target, sum(flow_rank * weight / out_weight) AS inflow
        FROM ranks JOIN links ON source = content_id GROUP BY target) ON target = content_id
    WHERE step < 20)
SELECT content_id, in_weight::BIGINT AS in_weight, out_weight::BIGINT AS out_weight, flow_rank
FROM ranks WHERE step = 20"""
