"""Prepare the small side of a join: broadcast if its measured size allows, otherwise sort-merge.

By default, Spark estimates a stored table from its compressed size, which can be a tenth of the
real size, and may then broadcast the side that grows with event volume. It also cannot split skewed
partitions if the other side comes directly from an aggregation. These helpers avoid both problems.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.schemas import STRING
from watchlake.sources.scratch import materialize_with_metrics

_FIELD_BYTES = 8
_UNITS = ("", "k", "m", "g", "t", "p")


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast or merge join hint. The schema must be flat."""
    materialized, metrics = materialize_with_metrics(rows, size=_estimate_bytes(rows))
    return materialized.hint(
        "broadcast"
        if _fits_broadcast_threshold(rows.sparkSession, metrics["size"])
        else "merge"
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the session's broadcast threshold."""
    return _fits_broadcast_threshold(
        rows.sparkSession, rows.agg(_estimate_bytes(rows)).first()[0]
    )


def make_lookup_factory(reference_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`lookup_table` equivalent for iterations on tables sized like ``reference_df``.

    The size is checked once, and small tables are broadcast without being materialized.
    """
    return F.broadcast if is_broadcastable(reference_df) else lookup_table


def _estimate_bytes(rows: DataFrame) -> Column:
    string_bytes = [
        F.zeroifnull(F.octet_length(f.name))
        for f in rows.schema
        if f.dataType == STRING
    ]
    fixed_bytes = F.lit(_FIELD_BYTES * (len(rows.columns) + 1)).cast("long")
    return F.zeroifnull(F.sum(sum(string_bytes, fixed_bytes)))


def _fits_broadcast_threshold(spark: SparkSession, size_bytes: int) -> bool:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return size_bytes <= int(number) * 1024 ** _UNITS.index(unit)
