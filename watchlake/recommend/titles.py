"""Title relationships based on audience overlap and viewer transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.features.titles import get_title_viewers, starts
from watchlake.functions.columns import all_not_null, sum_columns
from watchlake.functions.times import time_bucket
from watchlake.operators import graph
from watchlake.operators.lookups import lookup_table
from watchlake.operators.overlap import Match, linked_sets, similar_sets
from watchlake.operators.running import BlockedOrder
from watchlake.sources.scratch import materialize

NEIGHBOUR_CRITERIA = Match(min_shared=2, top=10)
CLUSTER_EDGE_CRITERIA = Match(min_shared=3, min_similarity=0.2)


def find_coview_neighbours(
    silver: DataFrame, criteria: Match = NEIGHBOUR_CRITERIA
) -> DataFrame:
    """Find each title's nearest neighbours by the Jaccard similarity of their audiences."""
    return similar_sets(_build_audience_sets(silver), criteria).select(
        F.col("set_id").alias("content_id"),
        "position",
        F.col("other_id").alias("neighbour_id"),
        F.col("shared").alias("shared_viewers"),
        "similarity",
    )


def find_coview_clusters(
    silver: DataFrame, criteria: Match = CLUSTER_EDGE_CRITERIA
) -> DataFrame:
    """Cluster titles into connected components of the audience overlap graph."""
    edges = linked_sets(_build_audience_sets(silver), criteria)
    edges = materialize(edges.toDF("source", "target", "links"))
    components = graph.connected_components(edges)
    sizes = lookup_table(components.groupBy("component").count())
    titles = edges.filter(F.col("source") == F.col("target")).withColumnRenamed(
        "source", "node"
    )
    return titles.join(components.join(sizes, "component"), "node", "left").select(
        F.col("node").alias("content_id"),
        F.coalesce("component", "node").alias("cluster_id"),
        F.coalesce("count", F.lit(1)).alias("cluster_size"),
        "links",
    )


def flow_rank(
    silver: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute title PageRank, weighting edges by transitions between a user's consecutive starts."""
    hour_bucket = time_bucket("event_ts", timedelta(hours=1))
    event_order = BlockedOrder(["user_id"], ["event_ts", "content_id"], hour_bucket)
    with_previous = event_order.max_before(
        starts(silver), before=F.struct("event_ts", "content_id")
    )
    previous_title = F.nullif("before.content_id", "content_id")
    transitions = materialize(
        with_previous.groupBy(
            previous_title.alias("source"), F.col("content_id").alias("target")
        ).agg(F.count("*").alias("weight"))
    )
    edges = transitions.filter(all_not_null("source"))
    nodes = transitions.select(F.col("target").alias("node")).distinct()
    ranks = graph.page_rank(nodes, edges, iterations, damping)
    incoming = (
        edges.groupBy("target").agg(*sum_columns("weight")).toDF("node", "in_weight")
    )
    outgoing = (
        edges.groupBy("source").agg(*sum_columns("weight")).toDF("node", "out_weight")
    )
    return (
        ranks.join(incoming, "node", "left")
        .join(outgoing, "node", "left")
        .fillna(0, ["in_weight", "out_weight"])
        .select("node", "in_weight", "out_weight", "rank")
        .toDF("content_id", "in_weight", "out_weight", "flow_rank")
    )


def _build_audience_sets(silver: DataFrame) -> DataFrame:
    column_mapping = {"user_id": "member", "content_id": "set_id"}
    return materialize(get_title_viewers(silver).withColumnsRenamed(column_mapping))
