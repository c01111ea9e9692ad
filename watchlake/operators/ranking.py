"""Ranking operators that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.operators.tasks import repartition_across_cores
from watchlake.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33
_PAGE_SIZE = 1024


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle, so each group shuffles at most ``n`` rows per
    input partition regardless of its size.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= n)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group, order, 1).drop("position")


def with_global_index(
    rows: DataFrame, order: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a 0-based global row index using a distributed sort. ``order`` must have no ties."""
    sorted_df = materialize(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_id", _ROW_BITS))
    preceding = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # The unpartitioned window sees only one row per sort partition.
    offsets = (
        sorted_df.groupBy("_part")
        .count()
        .select(
            "_part",
            F.coalesce(F.sum("count").over(preceding), F.lit(0)).alias("_offset"),
        )
    )
    index = F.col("_offset") + F.col("_id").bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.join(F.broadcast(offsets), "_part").select(
        *rows.columns, index.alias(index_col)
    )


def top_unseen_titles(
    viewers: DataFrame,
    charts: DataFrame,
    seen: DataFrame,
    chart_keys: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` unseen titles from each viewer's chart.

    ``viewers`` maps each ``user_id`` to one chart, ``charts`` has a 0-based ``chart_rank`` for each
    chart's ``content_id``, and ``seen`` is unique per user and title. A viewer who has seen k titles
    needs only the first k + ``n`` candidates, so the cost scales with ``seen`` rather than viewers
    times titles. Candidates are paginated to spread heavy viewers across tasks and avoid skew.
    """
    max_rank = F.zeroifnull("count") + n - 1
    pages = F.explode(
        F.sequence(F.lit(0).cast("long"), max_rank, F.lit(_PAGE_SIZE).cast("long"))
    )
    ranks = F.explode(
        F.sequence("page", F.least(F.col("page") + _PAGE_SIZE - 1, max_rank))
    )
    viewers_with_counts = viewers.join(
        seen.groupBy("user_id").count(), "user_id", "left"
    )
    candidates = (
        repartition_across_cores(
            viewers_with_counts.withColumn("page", pages), "user_id", "page"
        )
        .select(*viewers.columns, ranks.alias("chart_rank"))
        .join(charts, [*chart_keys, "chart_rank"])
    )
    unseen = candidates.join(seen, ["user_id", "content_id"], "left_anti")
    return top_per_group(unseen, ["user_id"], ["chart_rank"], n)
