"""Generic column expressions, independent of the event schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchlake.schemas import WIDE_DECIMAL

_HALF_WORD = 2**32


def all_not_null(*names: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(
        lambda left, right: left & right, [F.col(name).isNotNull() for name in names]
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column of partial aggregates, keeping its name."""
    return [F.sum(name).alias(name) for name in names]


def decimal_sum(value: Column | str) -> Column:
    """Sum 64-bit integers exactly as a decimal, so that large values cannot overflow and fail a job.

    The high and low 32 bits are summed separately as integers to avoid per-row decimal arithmetic.
    """
    high, low = (
        F.sum(F.call_function(op, value, F.lit(_HALF_WORD))) for op in ("div", "mod")
    )
    return (high.cast("decimal(19)") * _HALF_WORD + low).cast(WIDE_DECIMAL)


def long_sum(name: str) -> Column:
    """Sum :func:`decimal_sum` results into a long column of the same name; null on overflow."""
    return F.sum(name).try_cast("long").alias(name)


def long_sum_or_zero(name: str) -> Column:
    """Like :func:`long_sum`, but return 0 if there are no non-null values."""
    return sum_or_zero(name).try_cast("long").alias(name)


def alias_columns(exprs: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expr.alias(name) for name, expr in exprs.items()]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer does not recompute it for each filter that uses it."""
    return F.explode(F.array(value))
