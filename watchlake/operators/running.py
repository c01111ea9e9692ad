"""Running aggregates over groups that are too large for one window partition.

Each group is split into consecutive blocks. One window runs within each block, and a second runs
over one summary row per block, so no window partition holds more than one block of rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BlockedOrder:
    """A sort order within each ``group``, split into blocks for running aggregates.

    ``block`` must be non-decreasing along ``order``, and group, order and block values must be
    non-null. Each method adds one column per keyword argument, aggregating that expression over
    the preceding or following rows. The current row is excluded.
    """

    group: Sequence[str]
    order: Sequence[str]
    block: Column

    def max_before(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add the maximum over the preceding rows, or null if there are none."""
        return self._scan(df, exprs, F.max, F.greatest, F.asc)

    def sum_before(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add the sum over the preceding rows, or 0 if there are none."""
        return self._scan(df, exprs, F.sum, _null_safe_add, F.asc)

    def sum_after(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add the sum over the following rows, or 0 if there are none."""
        return self._scan(df, exprs, F.sum, _null_safe_add, F.desc)

    def _scan(
        self,
        df: DataFrame,
        exprs: dict[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def preceding_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
            window = Window.partitionBy(*group).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        block_keys = [*self.group, "_block"]
        df = df.withColumn("_block", self.block)
        totals = df.groupBy(*block_keys).agg(
            *[aggregate(v).alias(n) for n, v in exprs.items()]
        )
        inter_block = preceding_window(self.group, ["_block"])
        intra_block = preceding_window(block_keys, self.order)
        prefix_totals = totals.select(
            *block_keys,
            *[
                aggregate(name).over(inter_block).alias(f"_carried_{name}")
                for name in exprs
            ],
        )
        running_cols = {
            name: combine(F.col(f"_carried_{name}"), aggregate(expr).over(intra_block))
            for name, expr in exprs.items()
        }
        joined = df.join(prefix_totals, block_keys, "left").withColumns(running_cols)
        return joined.drop("_block", *[f"_carried_{name}" for name in exprs])


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
