"""Exact percentiles of groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.lookups import lookup_table
from watchlake.operators.matching import skew_safe_join
from watchlake.operators.running import BlockedOrder

_BLOCK_BITS = 12


def exact_percentiles(
    histogram: DataFrame, group_col: str, value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Compute the named nearest-rank percentiles (0-100) of the integer ``value_col`` per group.

    ``histogram`` has the ``count`` of every non-null group and value. Spark's exact percentile
    collects a whole group in one buffer, whereas this computes cumulative counts in blocks.
    """
    ordering = BlockedOrder(
        [group_col], [value_col], F.shiftright(value_col, _BLOCK_BITS)
    )
    totals = lookup_table(
        histogram.groupBy(group_col).agg(F.sum("count").alias("_total"))
    )
    scaled_rank = (F.col("_smaller") + F.col("count")) * 100
    percentile_exprs = [
        F.min(F.when(scaled_rank >= F.col("_total") * percent, F.col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    cumulative_counts = ordering.sum_before(histogram, _smaller=F.col("count"))
    return (
        skew_safe_join(cumulative_counts, totals, [group_col], "inner")
        .groupBy(group_col)
        .agg(*percentile_exprs)
    )
