"""Hash-based sampling on row keys, deterministic across reruns and task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DRAW_BITS = 52


def uniform_draw(*key: Column | str) -> Column:
    """Hash ``key`` to a uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(*key), 64 - _DRAW_BITS) + 0.5
    ) / 2**_DRAW_BITS


def bounded_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample the ``sample_size`` rows with the smallest draws from roughly ``total_rows`` rows.

    A limit alone would send that many rows from every partition to a single task. Filtering first
    reduces the total to about twice the sample size.
    """
    draw = uniform_draw(key)
    return (
        df.filter(draw * total_rows < 2 * sample_size + 50)
        .orderBy(draw)
        .limit(sample_size)
    )
