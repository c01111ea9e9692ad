"""Alternating updates over the bipartite graph of users and titles."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.operators.lookups import is_broadcastable, lookup_table
from watchlake.sources.scratch import materialize

_PASSES_PER_PLAN = 3
_LINKS_PER_TASK = 4_000_000

_JoinSide = Callable[[DataFrame], DataFrame]


def run_alternating_updates(
    edges: DataFrame, titles: DataFrame, update_exprs: Sequence[Column], passes: int
) -> DataFrame:
    """Return the title values after ``passes`` rounds of updating users and then titles.

    ``edges`` has one row per ``user_id`` and ``content_id``, and is read several times.
    ``update_exprs`` aggregate one side's values from its edges joined with the other side's values.

    If the titles can be broadcast, their count also bounds the edges per user. The edges are then
    partitioned by user once and never shuffled again. Otherwise each pass is two ordinary joins,
    whose skewed partitions Spark can split.
    """

    def iterate(
        edges: DataFrame, prepare_titles: _JoinSide, prepare_users: _JoinSide
    ) -> DataFrame:
        title_values = titles
        for remaining in reversed(range(passes)):
            user_values = (
                edges.join(prepare_titles(title_values), "content_id")
                .groupBy("user_id")
                .agg(*update_exprs)
            )
            title_values = (
                edges.join(prepare_users(user_values), "user_id")
                .groupBy("content_id")
                .agg(*update_exprs)
            )
            if remaining % _PASSES_PER_PLAN == 0:
                title_values = materialize(title_values)
        return title_values

    titles = materialize(titles)
    if not is_broadcastable(titles):
        return iterate(edges, lookup_table, lookup_table)

    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, edges.count() // _LINKS_PER_TASK)
    edges_by_user = (
        edges.repartition(num_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )
    try:
        # Spark reuses a cache's partitioning and sort order only once it has been materialized.
        edges_by_user.count()
        return iterate(edges_by_user, F.broadcast, lambda users: users.hint("merge"))
    finally:
        edges_by_user.unpersist()
