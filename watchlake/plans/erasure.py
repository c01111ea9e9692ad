"""Process right-to-be-forgotten requests by erasing users from every layer of the lake.

Layers are purged in order from landing to gold, so reprocessing cannot restore an erased row. Each
step is idempotent, so an interrupted erasure can simply be rerun.
"""

import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions import json_lines
from watchlake.functions.columns import all_not_null
from watchlake.operators.lookups import lookup_table
from watchlake.operators.matching import skew_safe_join, flag_possible_matches
from watchlake.plans import gold
from watchlake.sources import files, landing
from watchlake.sources.lake import Lake
from watchlake.sources.scratch import workspace
from watchlake.sources.tables import LOAD, LoadTable, Table

log = logging.getLogger(__name__)

_STAGING_PREFIX = "_erasing-"
# File extensions that Spark's reader recognises as compressed, mapped to their codecs.
_CODECS = {
    "bz2": "bzip2",
    "deflate": "deflate",
    "gz": "gzip",
    "lz4": "lz4",
    "snappy": "snappy",
}


@dataclass(frozen=True)
class ErasureResult:
    """Row counts ``removed`` per layer, and staging directories (``leftovers``) of killed jobs.

    No job reads these directories, but they may contain erased rows. The library never deletes
    another run's staging data, so an operator must delete them to complete the erasure.
    """

    removed: dict[str, int]
    leftovers: list[str]


def erase_users(lake: Lake, landing_dir: str, requests: DataFrame) -> ErasureResult:
    """Erase all data for each non-empty ``user_id`` in ``requests``, regardless of event time.

    A row is deleted if its ``user_id`` or an ID in its raw line matches; see
    :func:`extract_user_ids`. Landing files keep their names so bronze does not re-ingest them.
    """
    with workspace(lake.spark):
        users = requests.filter(F.col("user_id") != "").select("user_id").distinct()
        users = lookup_table(users.withColumn("erased", F.lit(True)))
        removed_counts = {
            "landing": _erase_from_landing(lake, landing_dir, users),
            "bronze": _erase_from_loads(lake.bronze, users),
            "quarantine": _erase_from_loads(lake.quarantine, users)
            + _erase_from_table(lake.rejected_lines, users)
            + _erase_from_table(lake.undated, users),
            "silver": _erase_from_date_partitions(lake.silver_by_date, users)
            + _erase_from_loads(lake.silver_by_batch, users),
        }
    gold.refresh(lake)
    result = ErasureResult(
        removed_counts, _find_orphaned_staging_dirs(lake, landing_dir)
    )
    log.log(logging.WARNING if result.leftovers else logging.INFO, "%s", result)
    return result


def extract_user_ids(lines: DataFrame) -> DataFrame:
    """Return one row for each candidate ``user_id`` found in each ``raw_line``.

    For JSON objects, extract the string values of top-level ``user_id`` keys (case-insensitive).
    For any other line, extract every substring between consecutive double quotes.
    """

    def get_user_id(entry: Column) -> Column:
        is_id = json_lines.ascii_lower(entry.key) == f"{json_lines.STRING_TAG}user_id"
        is_string = entry.value.startswith(json_lines.STRING_TAG)
        return F.when(
            is_id & is_string,
            F.substr(entry.value, F.lit(len(json_lines.STRING_TAG) + 1)),
        )

    json_ids = F.array_compact(F.transform(F.map_entries("entries"), get_user_id))
    quoted_strings = F.regexp_extract_all("raw_line", F.lit('"([^"]*+)(?=")'))
    parsed = json_lines.with_entries(lines, json_lines.tagged)
    return parsed.select(
        "raw_line", F.explode(F.coalesce(json_ids, quoted_strings)).alias("user_id")
    )


def _flag_rows_to_erase(df: DataFrame, users: DataFrame) -> DataFrame:
    should_erase = F.lit(False)
    for line_col in {"raw_line", "corrupt_record"}.intersection(df.columns):
        matches = extract_user_ids(df.select(F.col(line_col).alias("raw_line"))).join(
            users, "user_id"
        )
        digests = lookup_table(
            matches.select(F.sha2("raw_line", 256).alias("digest")).distinct()
        )
        df = df.join(digests, F.sha2(line_col, 256).eqNullSafe(F.col("digest")), "left")
        should_erase = F.col("digest").isNotNull()
    if "user_id" in df.columns:
        df = skew_safe_join(df, users, ["user_id"], "left")
        should_erase |= F.col("erased").isNotNull()
    return df.withColumn("erased", should_erase)


def _count_flagged_rows(flagged: DataFrame, group_col: str) -> dict[str | None, int]:
    return dict(
        flagged.filter("erased")
        .groupBy(F.col(group_col).cast("string"))
        .count()
        .collect()
    )


def _get_retained_rows(table: Table, df: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rows to retain, laid out for writing. Only erasure candidates are shuffled."""
    if not table.partition_by:
        return _flag_rows_to_erase(df, users).filter("NOT erased")
    df = flag_possible_matches(df, ["user_id"], users)
    is_candidate = F.col("may_match")
    if "corrupt_record" in df.columns:
        is_candidate |= all_not_null("corrupt_record")
    retained_candidates = _flag_rows_to_erase(df.filter(is_candidate), users).filter(
        "NOT erased"
    )
    return table.arrange(df.filter(~is_candidate), retained_candidates)


def _erase_from_table(table: Table, users: DataFrame) -> int:
    table.finish_rewrites()
    if not table.exists():
        return 0
    flagged = _flag_rows_to_erase(table.read(), users)
    if removed_count := flagged.filter("erased").count():
        table.rewrite_whole(flagged.filter("NOT erased"))
    return removed_count


def _erase_from_loads(table: LoadTable, users: DataFrame) -> int:
    for load in table.rewritten():
        load.finish_rewrites()
    if not table.loads():
        return 0
    match_counts = _count_flagged_rows(_flag_rows_to_erase(table.read(), users), LOAD)
    for load in map(table.load, map(int, match_counts)):
        load.rewrite_whole(_get_retained_rows(load, load.read(), users), arranged=True)
    return sum(match_counts.values())


def _erase_from_date_partitions(table: Table, users: DataFrame) -> int:
    table.finish_rewrites()
    if not table.has_partitions():
        return 0
    if match_counts := _count_flagged_rows(
        _flag_rows_to_erase(table.read(), users), "event_date"
    ):
        retained = _get_retained_rows(table, table.read(match_counts), users)
        table.rewrite(retained, [(day,) for day in match_counts], arranged=True)
    return sum(match_counts.values())


def _erase_from_landing(lake: Lake, landing_dir: str, users: DataFrame) -> int:
    lines = _flag_rows_to_erase(
        landing.read_lines_with_paths(lake.spark, landing_dir), users
    )
    match_counts = _count_flagged_rows(lines, "path")
    paths_by_codec = defaultdict(list)
    for path in match_counts:
        paths_by_codec[_CODECS.get(path.rpartition(".")[2], "none")].append(path)
    for codec, paths in paths_by_codec.items():
        _rewrite_files(lines.filter("NOT erased"), paths, codec)
    return sum(match_counts.values())


def _rewrite_files(lines: DataFrame, paths: list[str], codec: str) -> None:
    """Replace each file with its retained lines via an atomic rename. Line order is not preserved.

    Each file must be written by a single task; producers split large deliveries across files.
    """
    spark = lines.sparkSession
    file_ids = spark.createDataFrame(list(enumerate(paths)), "number int, path string")
    retained = lines.join(lookup_table(file_ids), "path").select("number", "line")
    with files.staging_folder(
        spark, f"{paths[0].rpartition('/')[0]}/{_STAGING_PREFIX}"
    ) as staging_dir:
        writer = retained.repartitionById(len(paths), "number").write.partitionBy(
            "number"
        )
        writer.mode("append").text(staging_dir, codec)
        for file_id, path in enumerate(paths):
            folder = f"{staging_dir}/number={file_id}"
            (part_file,) = files.list_folder(spark, folder, "part-") or ["empty"]
            files.touch(spark, f"{folder}/{part_file}")
            files.replace_file(spark, f"{folder}/{part_file}", path)


def _find_orphaned_staging_dirs(lake: Lake, landing_dir: str) -> list[str]:
    """Find staging directories left by Spark or this library in table, load and landing paths."""
    staging_glob = "{_temporary,.spark-staging-*,.*.rewrites/*}"
    patterns = [f"{lake.root}{'/*' * depth}/{staging_glob}" for depth in (1, 2, 3)]
    patterns += [
        f"{landing_dir}{level}/{_STAGING_PREFIX}*" for level in ("/..", "", "/*")
    ]
    return sorted(
        {path for pattern in patterns for path in files.glob_paths(lake.spark, pattern)}
    )
