"""Iterative graph algorithms as joins and aggregations over an edge table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.lookups import lookup_table, make_lookup_factory
from watchlake.operators.matching import skew_safe_join
from watchlake.sources.scratch import materialize, materialize_with_metrics

_STEPS_PER_PLAN = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank and return each ``node`` with its ``rank``.

    ``nodes`` has non-null ids; ``edges`` has ``source``, ``target`` and ``weight``. Both are read
    several times. Dangling nodes distribute their rank evenly to all nodes through a virtual node
    with a null id, which receives a copy of their inflow and links to every node. Each iteration
    is therefore one join and one sum, with no global aggregation.
    """
    transitions = materialize(_build_transitions(nodes, edges, damping))
    inflow = F.sum(F.col("base") + F.col("share") * F.col("rank"))
    ranks = transitions.groupBy("target").agg(F.sum("initial")).toDF("source", "rank")
    as_lookup = make_lookup_factory(ranks)
    for step in range(1, iterations + 1):
        contributions = skew_safe_join(
            transitions, as_lookup(ranks), ["source"], "inner"
        )
        ranks = contributions.groupBy("target").agg(inflow).toDF("source", "rank")
        if step % _STEPS_PER_PLAN == 0:
            ranks = materialize(ranks)
    return ranks.filter(F.col("source").isNotNull()).toDF("node", "rank")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, the smallest node id reachable from it.

    ``input_edges`` has ``source`` and ``target``. The algorithm alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so
    the number of iterations is logarithmic rather than linear in the length of the longest path.
    """
    edges = input_edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("other"),
    )
    as_lookup = make_lookup_factory(_min_neighbours(_symmetrise_edges(edges)))
    changed = True
    while changed:
        edges = _small_star(_large_star(edges, as_lookup), as_lookup)
        edges, metrics = materialize_with_metrics(edges, moved=F.max("moved"))
        changed = metrics["moved"]
    endpoints = F.explode(F.array("node", "other")).alias("node")
    return edges.select(endpoints, F.col("other").alias("component")).distinct()


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition table: a source contributes ``base + share * rank`` to its target."""
    num_nodes = max(nodes.count(), 1)
    virtual_node = F.lit(None).cast(nodes.schema["node"].dataType)
    out_weights = lookup_table(
        edges.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    edge_transitions = edges.join(out_weights, "source").select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    teleport_transitions = nodes.select(
        virtual_node.alias("source"),
        F.col("node").alias("target"),
        F.lit(damping / num_nodes).alias("share"),
        F.lit((1 - damping) / num_nodes).alias("base"),
        F.lit(1 / num_nodes).alias("initial"),
    )
    transitions = teleport_transitions.unionByName(
        edge_transitions, allowMissingColumns=True
    )
    is_dangling = F.col("total").isNull()
    value_cols = ("share", "base", "initial")
    dangling_transitions = (
        transitions.join(out_weights.toDF("target", "total"), "target", "left")
        .groupBy("source")
        .agg(
            *[
                F.sum(F.when(is_dangling, F.col(name))).alias(name)
                for name in value_cols
            ]
        )
        .withColumn("target", virtual_node)
    )
    return transitions.unionByName(dangling_transitions).fillna(0.0, value_cols)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour.

    Uses an aggregate rather than a window to avoid skew: one node ends up adjacent to its whole
    component.
    """
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(
    edges: DataFrame, as_lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrise_edges(edges)
    return (
        symmetric_edges.filter(F.col("other") > F.col("node"))
        .join(as_lookup(_min_neighbours(symmetric_edges)), "node")
        .select(
            F.col("other").alias("node"),
            F.least("node", "least").alias("other"),
            (F.col("least") < F.col("node")).alias("moved"),
        )
    )


def _small_star(
    edges: DataFrame, as_lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_neighbour = F.col("other") == F.col("least")
    return (
        edges.join(as_lookup(_min_neighbours(edges)), "node")
        .groupBy(
            F.when(is_min_neighbour, F.col("node"))
            .otherwise(F.col("other"))
            .alias("node"),
            F.col("least").alias("other"),
        )
        .agg(F.max(F.col("moved") | ~is_min_neighbour).alias("moved"))
    )
