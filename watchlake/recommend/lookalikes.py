"""Lookalike users based on genre affinity."""

from pyspark.sql import DataFrame

from watchlake.features.genres import build_genre_vectors
from watchlake.operators.neighbours import nearest_neighbours
from watchlake.schemas import GENRES
from watchlake.sources.scratch import materialize


def find_lookalike_viewers(silver: DataFrame, k: int = 5) -> DataFrame:
    """Find each user's approximate nearest neighbours by Euclidean distance between genre shares."""
    vectors = materialize(
        build_genre_vectors(silver).withColumnRenamed("user_id", "id")
    )
    neighbours = nearest_neighbours(vectors, len(GENRES), k)
    return neighbours.select("id", "position", "other", "distance").toDF(
        "user_id", "position", "neighbour_id", "distance"
    )
