"""Audience segments: k-means over the users' genre shares."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.features.genres import build_genre_vectors
from watchlake.schemas import GENRES
from watchlake.sources.scratch import materialize


@dataclass(frozen=True)
class Segments:
    """Each user's ``segment`` and distance to its centroid; each segment's ``centre`` and size."""

    members: DataFrame
    centres: DataFrame


def learn_segments(silver: DataFrame, num_segments: int = 8, seed: int = 1) -> Segments:
    """Cluster the users who watched a known genre into at most ``num_segments`` segments."""
    user_vectors = materialize(build_genre_vectors(silver))
    features = user_vectors.withColumn("features", array_to_vector(F.col("vector")))
    if user_vectors.isEmpty():
        assignments = features.withColumn("segment", F.lit(0))
    else:
        # The block solver fails if there are fewer distinct vectors than segments.
        k_means = KMeans(
            k=num_segments, seed=seed, tol=0.01, solver="row", predictionCol="segment"
        )
        assignments = k_means.fit(features).transform(features)

    dims = range(len(GENRES))
    mean_vector = F.array(*[F.avg(F.col("vector")[dim]) for dim in dims])
    centroids = materialize(
        assignments.groupBy("segment").agg(
            mean_vector.alias("centre"), F.count("*").alias("users")
        )
    )
    top_genre_index = F.array_position("vector", F.array_max("vector")).cast("int")
    squared_distance = sum(
        (F.col("vector")[dim] - F.col("centre")[dim]) ** 2 for dim in dims
    )
    members = assignments.join(F.broadcast(centroids), "segment").select(
        "user_id",
        F.element_at(F.lit(list(GENRES)), top_genre_index).alias("top_genre"),
        "segment",
        F.sqrt(squared_distance).alias("distance"),
    )
    return Segments(members, centroids)
