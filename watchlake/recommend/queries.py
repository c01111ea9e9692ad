"""Personalisation queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from watchlake.recommend import lookalikes, shelves, titles
from watchlake.sources import inputs


def continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most recent unfinished titles.

    A title is unfinished unless the user's last event for it is a completion.
    """
    return shelves.continue_watching(inputs.silver(spark, data_dir))


def top_genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most popular unseen titles in each user's top genre.

    Catalog titles are ranked by viewer count. Users with no watch time in any genre get no
    recommendations.
    """
    catalog = inputs.read(spark, data_dir, "content_catalog")
    return shelves.recommend_top_genre_titles(inputs.silver(spark, data_dir), catalog)


def title_coview_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ten nearest neighbours by audience overlap.

    Uses Jaccard similarity (shared viewers divided by viewers of either title) and requires at
    least two shared viewers. The result is exact and includes every user.
    """
    return titles.find_coview_neighbours(inputs.silver(spark, data_dir))


def title_coview_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles with strongly overlapping audiences.

    Two titles are linked if they share at least three viewers and have a Jaccard similarity of at
    least 0.2. Each cluster is a connected component, identified by its smallest content ID, and can
    be used as a themed shelf.
    """
    return titles.find_coview_clusters(inputs.silver(spark, data_dir))


def title_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by PageRank over viewer transitions.

    Edges link each play start to the same user's next one. A title ranks highly if viewers reach
    it from other highly ranked titles.
    """
    return titles.flow_rank(inputs.silver(spark, data_dir))


def approx_lookalike_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five users with similar genre affinity for each user.

    The search is approximate, but the reported distances between genre shares are exact.
    """
    return lookalikes.find_lookalike_viewers(inputs.silver(spark, data_dir))
