"""Named views of the daily user features. They are not materialized, so they are always current."""

from pyspark.sql import DataFrame, SparkSession

from watchlake.schemas import GOLD
from watchlake.sources import catalog
from watchlake.sources.lake import Lake

# Unlike the gold table, this view has no affinity score. It ranks genres by watch seconds, even if
# a user's total is not positive, and returns the event date as a timestamp.
_FEATURE_VIEW_SQL = """
    SELECT user_id, CAST(day AS TIMESTAMP_NTZ) AS event_date, total_watch_seconds,
           distinct_titles_watched, completions, abandons, top_genre,
           completions = 0 AND abandons > 0 AS churn_risk_flag
    FROM (
        SELECT user_id, to_date(event_ts) AS day,
               try_sum(watch_seconds) AS total_watch_seconds,
               count(DISTINCT content_id) AS distinct_titles_watched,
               count_if(event_type = 'play_complete') AS completions,
               count_if(event_type = 'abandon') AS abandons
        FROM {silver} GROUP BY ALL
    ) LEFT JOIN (
        SELECT user_id, min_by(genre, (seconds IS NULL, ~seconds, genre IS NULL, genre)) top_genre
        FROM (SELECT user_id, genre, try_sum(watch_seconds) AS seconds FROM {silver} GROUP BY ALL)
        GROUP BY ALL
    ) USING (user_id)
"""


def create_feature_view(
    spark: SparkSession, view_name: str, silver_table: str
) -> DataFrame:
    """Create the eight-column feature view over ``silver_table``."""
    catalog.create_view(spark, view_name, _FEATURE_VIEW_SQL.format(silver=silver_table))
    return spark.table(view_name)


def create_lake_view(lake: Lake, view_name: str) -> DataFrame:
    """Create the feature view over the lake's silver table. No gold job is required.

    The schema is inferred from the files, so if silver has none, an empty date-partitioned table
    is initialized first.
    """
    silver = lake.silver_by_date
    if not silver.has_partitions() and not lake.silver_by_batch.loads():
        silver.rewrite(silver.read([]), [(None,)])
    return create_feature_view(
        lake.spark, view_name, catalog.quoted("parquet", silver.path)
    )


def create_masked_view(
    spark: SparkSession, view_name: str, gold_table: str
) -> DataFrame:
    """Create a view of ``gold_table`` that replaces each user id with its SHA-256 digest.

    The hash is unsalted so that masked tables can be joined. It hides ids from a casual reader,
    but not from someone who can enumerate the possible ids.
    """
    feature_columns = ", ".join(column for column in GOLD.names if column != "user_id")
    query = f"SELECT sha2(user_id, 256) AS masked_user_id, {feature_columns} FROM {gold_table}"
    catalog.create_view(spark, view_name, query)
    return spark.table(view_name)
