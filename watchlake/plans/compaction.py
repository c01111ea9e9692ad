"""Compact the small files that appends and late-arriving events create in silver."""

import logging
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.matching import skew_safe_join
from watchlake.schemas import DATE
from watchlake.sources.lake import Lake
from watchlake.sources.tables import Table

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 << 20
_SMALL_FILES_PER_FILE = 8


@dataclass(frozen=True)
class CompactionResult:
    """Number of date partitions rewritten by a compaction run."""

    dates: int


def list_data_files(lake: Lake) -> DataFrame:
    """List the ``event_date`` and ``length`` of each silver data file without opening it."""
    silver = lake.silver_by_date
    if not silver.has_partitions():
        return silver.read([]).select(
            "event_date", F.lit(0).cast("long").alias("length")
        )
    listing = lake.spark.read.format("binaryFile").load(silver.path)
    return listing.select(F.col("event_date").cast(DATE), "length")


def compact(lake: Lake, small_bytes: int = SMALL_FILE_BYTES) -> CompactionResult:
    """Compact date partitions until each has at most one file smaller than ``small_bytes``.

    Row contents and other partitions are unchanged. Merged rows compress better, so a partition
    may need a second pass based on its actual compressed size.
    """
    silver = lake.silver_by_date
    silver.finish_rewrites()
    if lake.silver_by_batch.loads():
        raise ValueError(
            "Silver is laid out by batch; remove its repeats before compacting it."
        )
    compacted_dates = set()
    while file_counts := _target_file_counts(lake, small_bytes):
        silver.rewrite(
            _repartition_for_compaction(silver, file_counts),
            [(day,) for day in file_counts],
            arranged=True,
        )
        compacted_dates |= file_counts.keys()
    log.info("%s", CompactionResult(len(compacted_dates)))
    return CompactionResult(len(compacted_dates))


def _target_file_counts(lake: Lake, small_bytes: int) -> dict[str | None, int]:
    """Return the target file count for each date partition that needs compaction.

    The target is always below the current count, which guarantees that compaction terminates.
    """
    full_size_files = F.floor(F.sum("length") / (small_bytes * _SMALL_FILES_PER_FILE))
    by_date = list_data_files(lake).groupBy(F.col("event_date").cast("string"))
    partition_stats = by_date.agg(
        F.least(F.greatest(full_size_files, F.lit(1)), F.count("*") - 1).alias("files"),
        F.count_if(F.col("length") < small_bytes).alias("small"),
    )
    return dict(partition_stats.filter(F.col("small") > 1).drop("small").collect())


def _repartition_for_compaction(
    silver: Table, file_counts: dict[str | None, int]
) -> DataFrame:
    """Repartition to one task per output file.

    Rows are distributed by source file and row index so that duplicates also spread evenly.
    """
    offsets = accumulate(file_counts.values(), initial=0)
    plan = silver.spark.createDataFrame(
        list(zip(file_counts, file_counts.values(), offsets)),
        "event_date string, files int, first int",
    ).withColumn("event_date", F.col("event_date").cast(DATE))
    distribution_key = F.hash("_metadata.file_name") + F.col("_metadata.row_index")
    df = silver.read(file_counts).withColumn("place", distribution_key)
    partition_id = F.col("first") + F.pmod("place", "files").cast("int")
    joined = skew_safe_join(df, F.broadcast(plan), ["event_date"], "inner")
    return joined.repartitionById(sum(file_counts.values()), partition_id)
