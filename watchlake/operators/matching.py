"""Null-safe joins and key filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words. False positives stay low up to ten million keys.
_SIEVE_WORDS = 1 << 19


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns (null-safe semi join)."""
    return skew_safe_join(rows, keys, keys.columns, "left_semi")


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_by_keys` drops (null-safe anti join)."""
    return skew_safe_join(rows, keys, keys.columns, "left_anti")


def find_existing_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct ``keys`` that occur in ``rows``.

    Partial aggregation reduces duplicates before any shuffle. If ``keys`` can be broadcast, Spark
    pushes the join below the aggregation, and only the matches are shuffled.
    """
    return filter_by_keys(rows.select(keys.columns).distinct(), keys)


def fingerprint(key: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. It depends on their types and may collide."""
    return F.xxhash64(*key).alias("fingerprint")


def find_duplicate_fingerprints(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return fingerprints shared by multiple rows: all duplicate keys, plus any hash collisions."""
    return (
        rows.groupBy(fingerprint(key)).count().filter(F.col("count") > 1).drop("count")
    )


def flag_possible_matches(
    rows: DataFrame, key: Sequence[str], lookup_keys: DataFrame
) -> DataFrame:
    """Add a ``may_match`` flag for keys in ``lookup_keys``, without shuffling ``rows``.

    ``lookup_keys`` has the key columns or their :func:`fingerprint`. It is broadcast as a Bloom
    filter of bounded size, so false positives are possible but false negatives are not. Only the
    flagged rows then need to be shuffled for an exact join.
    """

    def word_index(key_hash: Column) -> Column:
        return key_hash.bitwiseAND(_SIEVE_WORDS - 1)

    def bitmask(key_hash: Column) -> Column:
        positions = (
            F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in (40, 46, 52)
        )
        bit1, bit2, bit3 = (
            F.call_function("shiftleft", F.expr("1L"), pos) for pos in positions
        )
        return bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    row_hash = F.xxhash64(*key)
    lookup_hash = F.col("fingerprint")
    if lookup_keys.columns != ["fingerprint"]:
        lookup_hash = F.xxhash64(
            *[F.col(name).cast(rows.schema[name].dataType) for name in key]
        )
    bloom_filter = lookup_keys.groupBy(word_index(lookup_hash).alias("_word")).agg(
        F.bit_or(bitmask(lookup_hash)).alias("_bits")
    )
    joined = rows.join(
        F.broadcast(materialize(bloom_filter)),
        word_index(row_hash) == F.col("_word"),
        "left",
    )
    may_match = (
        F.col("_bits").bitwiseAND(bitmask(row_hash)).eqNullSafe(bitmask(row_hash))
    )
    return joined.withColumn("may_match", may_match).drop("_word", "_bits")


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on the ``on`` columns with null-safe equality, keeping the left side's join keys.

    No later step can reuse this join's partitioning, so Spark can always split skewed partitions.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
