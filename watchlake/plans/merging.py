"""Upserts into a partitioned table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.lookups import lookup_table
from watchlake.operators.matching import (
    find_existing_keys,
    filter_by_keys,
    find_duplicate_fingerprints,
    flag_possible_matches,
    without,
)
from watchlake.sources.scratch import cached, workspace
from watchlake.sources.tables import (
    STAYS,
    Table,
    get_partition_values,
    with_file_fragments,
    with_skip_shuffle_flag,
    build_partition_filter,
)

# Files under this size are compacted when their partition is rewritten, so they do not accumulate.
_TINY_FILE_BYTES = 128 << 10


def merge(
    table: Table,
    source_df: DataFrame,
    key: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> int:
    """Upsert ``source_df``, leaving one row per source key, and return the source row count.

    ``source_df`` must have unique keys and is evaluated once. The key must determine a non-null
    partition value, so that all rows with the same key are in one partition. Existing rows are
    matched by key only. Partitions with matches are rewritten, with ``deduplicate`` reducing the
    matches to one row per key. All other source rows are appended. Unrelated partitions are not
    listed, and no row is written twice. Existing rows that cannot match are copied without a
    shuffle.
    """
    table.finish_rewrites()
    source_df = source_df.select(*table.schema.names)
    if not table.has_partitions():
        return table.append(source_df)
    with workspace(table.spark), cached(source_df):
        return _upsert(table, _flag_for_shuffle(source_df), key, deduplicate)


def deduplicate_and_merge(
    table: Table,
    source_df: DataFrame,
    key: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> int:
    """Deduplicate ``source_df``, upsert it like :func:`merge`, and return its distinct key count.

    Duplicates are detected by fingerprint, so only candidate duplicates are sorted and shuffled for
    ``deduplicate``, which must leave unique rows unchanged. If a partition's remaining rows are
    already colocated in their input files, they are written without a shuffle.
    """
    table.finish_rewrites()
    columns = table.schema.names
    partition_col = table.partition_by
    source_df = with_file_fragments(source_df.select(columns), partition_col)
    with workspace(table.spark), cached(source_df):
        flagged_df = flag_possible_matches(
            with_skip_shuffle_flag(source_df, partition_col),
            key,
            find_duplicate_fingerprints(source_df, key),
        )
        unique_df = flagged_df.filter("NOT may_match").drop("may_match")
        with cached(
            deduplicate(flagged_df.filter("may_match").select(columns))
        ) as deduplicated_df:
            return _upsert(
                table,
                unique_df.unionByName(_flag_for_shuffle(deduplicated_df)),
                key,
                deduplicate,
            )


def _upsert(
    table: Table,
    source_df: DataFrame,
    key: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> int:
    """Upsert rows with unique keys and a ``STAYS`` column. The input is scanned several times."""
    partition_col = table.partition_by
    partition_counts = dict(
        source_df.groupBy(F.col(partition_col).cast("string")).count().collect()
    )
    overlapping_partitions = {*partition_counts} & {*table.partitions()}
    matched_partitions = []
    if overlapping_partitions:
        source_keys = source_df.filter(
            build_partition_filter(partition_col, overlapping_partitions)
        ).select(*key, partition_col)
        target_candidates_df = flag_possible_matches(
            table.read(overlapping_partitions), key, source_keys
        ).filter("may_match")
        matched_keys = lookup_table(
            find_existing_keys(target_candidates_df, source_keys)
        )
        matched_partitions = get_partition_values(matched_keys, partition_col)
    if matched_partitions:
        keys = matched_keys.select(*key)
        skip_compaction = F.col("_metadata.file_size") >= _TINY_FILE_BYTES
        target_df = table.read(matched_partitions).withColumn(STAYS, skip_compaction)
        combined_df = flag_possible_matches(
            target_df.unionByName(
                source_df.filter(
                    build_partition_filter(partition_col, matched_partitions)
                )
            ),
            key,
            keys,
        )
        candidates_df = combined_df.filter("may_match").select(table.schema.names)
        resolved_df = without(candidates_df, keys).unionByName(
            deduplicate(filter_by_keys(candidates_df, keys))
        )
        merged_df = (
            combined_df.filter("NOT may_match")
            .drop("may_match")
            .unionByName(_flag_for_shuffle(resolved_df))
        )
        table.rewrite(_arrange_for_write(table, merged_df), arranged=True)
    if len(matched_partitions) < len(partition_counts) or not table.exists():
        inserts_df = source_df.filter(
            ~build_partition_filter(partition_col, matched_partitions)
        )
        table.append(_arrange_for_write(table, inserts_df), arranged=True)
    return sum(partition_counts.values())


def _flag_for_shuffle(df: DataFrame) -> DataFrame:
    return df.withColumn(STAYS, F.lit(False))


def _arrange_for_write(table: Table, df: DataFrame) -> DataFrame:
    return table.arrange(df.filter(F.col(STAYS)), df.filter(~F.col(STAYS)))
