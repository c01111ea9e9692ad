"""Learn dense title embeddings from play starts by smoothing a random projection.

Titles are initialised with random vectors. Each pass averages title vectors per user, then user
vectors per title. After a few passes, titles with overlapping audiences have similar vectors (Chen
et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019). A pass is
two joins and two aggregations, so it is linear in the number of starts and needs no title pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.features.titles import starts
from watchlake.functions.columns import alias_columns
from watchlake.operators.alternating import run_alternating_updates
from watchlake.sources.scratch import materialize, materialize_with_metrics


def fit_title_embeddings(
    silver: DataFrame, dimensions: int = 16, min_starts: int = 5, passes: int = 3
) -> DataFrame:
    """Return a unit-length ``embedding`` for each title with at least ``min_starts`` starts."""
    edges = materialize(starts(silver).groupBy("user_id", "content_id").count())
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    # Log-scale the weights, since repeat starts add diminishing evidence of a user's preference.
    means = [
        F.expr(f"sum(log1p(count) * {x}) / sum(log1p(count)) AS {x}") for x in dim_cols
    ]

    start_counts = edges.groupBy("content_id").agg(F.sum("count").alias("starts"))
    random_init = {x: F.xxhash64("content_id", F.lit(x)) / 2.0**63 for x in dim_cols}
    smoothed = run_alternating_updates(
        edges,
        start_counts.select("content_id", *alias_columns(random_init)),
        means,
        passes,
    )

    titles, centroid = materialize_with_metrics(
        start_counts.filter(F.col("starts") >= min_starts).join(smoothed, "content_id"),
        **{x: F.zeroifnull(F.avg(x)) for x in dim_cols},
    )
    centred = F.array(*[F.col(x) - centroid[x] for x in dim_cols])
    norm = F.sqrt(F.aggregate("centred", F.lit(0.0), lambda acc, x: acc + x * x))
    # A title at the centroid (e.g. the only title) has zero norm, so use a constant unit vector.
    unit_vector = F.transform(
        "centred",
        lambda x: F.coalesce(F.try_divide(x, "length"), F.lit(dimensions**-0.5)),
    )
    return (
        titles.withColumn("centred", centred)
        .withColumn("length", norm)
        .select("content_id", "starts", unit_vector.alias("embedding"))
    )
