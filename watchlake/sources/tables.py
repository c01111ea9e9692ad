"""Parquet tables with explicit schemas and idempotent write operations.

Each table supports only one writer job at a time.
"""

import json
import secrets
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from watchlake.schemas import INT, STRING, build_schema
from watchlake.session import MAX_FILE_WRITERS, MAX_FILE_WRITERS_SETTING
from watchlake.sources import files
from watchlake.sources.catalog import quoted
from watchlake.sources.scratch import materialize_with_metrics

LOAD = "load_id"
STAYS = "_stays"
TRIGGER_BYTES = "spark.watchlake.maxBytesPerTrigger"

# The string values of a table's partition column and optional subpartition column.
Partition = tuple[str | None, ...]

# Not every string works as a directory name: an empty one reads back as null and a long one fails.
# These rows go to the null partition, with the original value preserved in a data column.
_FOLDER_SAFE = r"\A[0-9A-Za-z][0-9A-Za-z:.+-]{0,63}\z"
UNFILED = "unfiled_partition_value"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SPARK_STAGING = ".spark-staging-"
_REWRITES = ".rewrites"
_PUBLISHED = "_PUBLISHED"
_DAMAGED = "_DAMAGED"
_WRITER = "_WRITER-"
_PIECE = "_piece"
_DEFAULT_TRIGGER_BYTES = 256 << 30
_PARTS_PER_CORE = 4
# A fragment gets its own output file if it is large, or holds a sizeable share of its partition.
_MANY_ROWS = 50_000
_LEAST_ROWS = 10_000
_GOOD_SHARE = 1 / 16
_ROWS_PER_READ = 4_000_000


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes every file once, regardless of age.

    By default, Spark skips files over a week older than the newest one. The ``TRIGGER_BYTES``
    setting limits the size of a micro-batch; remaining files are deferred to later ones.
    """
    max_bytes = spark.conf.get(TRIGGER_BYTES, str(_DEFAULT_TRIGGER_BYTES))
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=max_bytes)


def get_partition_values(rows: DataFrame, column: str) -> list[str | None]:
    """Return the distinct values of a partition column as strings."""
    return [
        row[0] for row in rows.select(F.col(column).cast("string")).distinct().collect()
    ]


def parse_partition_value(dir_name: str) -> str | None:
    """Parse the value from a partition directory name, returning None for the null partition."""
    value = unquote(dir_name.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def build_partition_filter(column: str, values: Iterable[str | None]) -> Column:
    """Build a null-safe ``IN`` predicate that supports partition pruning."""
    values, partition_col = set(values), F.col(column)
    is_match = partition_col.isNotNull() & partition_col.isin(sorted(values - {None}))
    return is_match | partition_col.isNull() if None in values else is_match


def rebalanced(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by ``columns`` for writing, splitting skewed groups across tasks.

    Uses several shuffle partitions per core, because a few dozen dates hash too unevenly with
    only one per core.
    """
    spark = rows.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        configured, _PARTS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return rows.hint("rebalance", num_partitions, *columns)


def rebalance_if_needed(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance like :func:`rebalanced`, but skip the shuffle for large Parquet file fragments.

    Measuring the fragments means ``rows`` is evaluated several times, so it must be deterministic.
    """
    tagged_df = with_file_fragments(rows, column)
    if (large_fragments := _find_large_fragments(tagged_df, column)) is None:
        return rebalanced(rows, column)
    large_df, small_df = (
        tagged_df.join(large_fragments, _PIECE, how) for how in ("semi", "anti")
    )
    return large_df.drop(_PIECE).unionByName(rebalanced(small_df.drop(_PIECE), column))


def with_file_fragments(rows: DataFrame, column: str) -> DataFrame:
    """Tag each row with a fragment ID, if source file metadata is available.

    A fragment is the set of rows that share a ``column`` value within one row range of a Parquet
    file. Call this before caching, which drops the file metadata.
    """
    if not rows.inputFiles():
        return rows
    try:
        metadata = rows.metadataColumn("_metadata")
        chunk_index = F.floor(metadata.row_index / _ROWS_PER_READ)
        return rows.withColumn(
            _PIECE, F.xxhash64(metadata.file_path, chunk_index, column)
        )
    except AnalysisException:
        return rows


def with_skip_shuffle_flag(tagged_df: DataFrame, column: str) -> DataFrame:
    """Replace the fragment ID from :func:`with_file_fragments` with the ``STAYS`` flag.

    The flag is true for rows whose fragment is large enough to write without a shuffle.
    """
    if (large_fragments := _find_large_fragments(tagged_df, column)) is None:
        return tagged_df.drop(_PIECE).withColumn(STAYS, F.lit(False))
    flagged_df = tagged_df.join(
        large_fragments.withColumn(STAYS, F.lit(True)), _PIECE, "left"
    )
    return flagged_df.drop(_PIECE).fillna(False, STAYS)


def _find_large_fragments(tagged_df: DataFrame, column: str) -> DataFrame | None:
    """Return the distinct large fragment IDs with a broadcast hint, or None if there are none."""
    if _PIECE not in tagged_df.columns:
        return None
    row_count = F.col("count")
    share = row_count / F.sum(row_count).over(Window.partitionBy(column))
    is_large = (row_count >= _MANY_ROWS) | (row_count >= _LEAST_ROWS) & (
        share >= _GOOD_SHARE
    )
    fragments = (
        tagged_df.groupBy(_PIECE, column).count().withColumn("is_large", is_large)
    )
    large_fragments = fragments.filter("is_large").select(_PIECE).distinct()
    large_fragments, metrics = materialize_with_metrics(large_fragments, n=F.count("*"))
    return F.broadcast(large_fragments) if metrics["n"] else None


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session configures them."""
    if spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(MAX_FILE_WRITERS_SETTING, MAX_FILE_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(MAX_FILE_WRITERS_SETTING)


@dataclass(frozen=True)
class _TableFolder:
    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    cluster_by: str | None = None
    subpartition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def claim(self) -> None:
        """Register the current streaming query as the table's only writer.

        A different query would restart its load IDs at 1.
        """
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not query_id:
            return
        if set(files.list_folder(self.spark, self.path, _WRITER)) - {
            _WRITER + query_id
        }:
            raise ValueError(
                f"{self.path} was filled from another checkpoint; restore that one."
            )
        files.touch(self.spark, f"{self.path}/{_WRITER}{query_id}")

    @property
    def _has_text_partitions(self) -> bool:
        return (
            self.partition_by is not None
            and self.schema[self.partition_by].dataType == STRING
        )

    def _scan(self, reader, schema: StructType, *paths: str) -> DataFrame:
        if not self._has_text_partitions:
            return (
                reader.schema(schema).parquet(*paths).select(*map(quoted, schema.names))
            )
        rows = reader.schema(build_schema(schema, **{UNFILED: STRING})).parquet(*paths)
        restored = F.coalesce(self.partition_by, UNFILED)
        return rows.withColumn(self.partition_by, restored).select(
            *map(quoted, schema.names)
        )

    def _nothing(self, schema: StructType) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        null_struct = f"CAST(NULL AS STRUCT<{schema.toDDL()}>)"
        return self.spark.sql(
            f"SELECT nothing.* FROM (SELECT {null_struct} AS nothing) LIMIT 0"
        )

    def _write(
        self, rows: DataFrame, mode: str, scope: str = "static", arranged: bool = False
    ) -> tuple[int, set[Partition]]:
        rows = rows.select(*map(quoted, self.schema.names))
        if self._has_text_partitions:
            value = F.col(self.partition_by)
            is_safe = value.rlike(_FOLDER_SAFE)
            rows = rows.withColumns(
                {
                    self.partition_by: F.when(is_safe, value),
                    UNFILED: F.when(~is_safe, value),
                }
            )
        layout_cols = [name for name in (*self._levels, self.cluster_by) if name]
        if layout_cols and not arranged:
            rows = rebalanced(rows, *layout_cols)
        observation = Observation()
        metric_exprs = [F.count("*").alias("rows")]
        if scope == "dynamic":
            partitions_type = ArrayType(
                build_schema(**dict.fromkeys(self._levels, STRING))
            )
            written_partitions = F.collect_set(F.struct(*self._levels)).cast(
                partitions_type
            )
            metric_exprs.append(F.to_json(written_partitions).alias("filled"))
        rows = rows.observe(observation, *metric_exprs)
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*layout_cols)
        writer = rows.write.mode(mode).option("partitionOverwriteMode", scope)
        # With a shared attempt ID, the commit would also publish files left by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        with (
            _enable_concurrent_writers(rows.sparkSession)
            if self._levels
            else nullcontext()
        ):
            writer.parquet(self.path, partitionBy=self._levels)
        metrics = observation.get
        partitions = json.loads(metrics.get("filled", "[]"))
        return metrics["rows"], {
            tuple(map(values.get, self._levels)) for values in partitions
        }

    @property
    def _levels(self) -> list[str]:
        return [name for name in (self.partition_by, self.subpartition_by) if name]

    def _folder_of(self, partition: Partition) -> str:
        escaped = [
            _NULL_PARTITION if value is None else quote(value, "+ ")
            for value in partition
        ]
        return "/".join([self.path, *map("=".join, zip(self._levels, escaped))])


class Table(_TableFolder):
    """A table that supports appends, overwrites and rewrites. Writes return their row count."""

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                self._folder_of((value,))
                for value in {*partitions} & {*self.partitions()}
            ]
        if not paths:
            return self._nothing(self.schema)
        reader = self.spark.read
        if partitions is not None:
            reader = reader.option("basePath", self.path)
        return self._scan(reader, self.schema, *paths)

    def partitions(self) -> list[str | None]:
        """Return the values of the existing partition directories as strings."""
        dir_names = files.list_folder(self.spark, self.path, f"{self.partition_by}=")
        return [parse_partition_value(dir_name) for dir_name in dir_names]

    def has_partitions(self) -> bool:
        """Return whether any partition has been written."""
        return bool(self.partitions())

    def arrange(self, colocated_df: DataFrame, shuffle_df: DataFrame) -> DataFrame:
        """Union both inputs for an ``arranged`` write, rebalancing only ``shuffle_df``."""
        cols = list(map(quoted, self.schema.names))
        return colocated_df.select(cols).union(
            rebalanced(shuffle_df.select(cols), *self._levels)
        )

    def append(self, rows: DataFrame, *, arranged: bool = False) -> int:
        """Append rows. Set ``arranged`` to skip the shuffle if they are already partitioned."""
        return self._write(rows, "append", arranged=arranged)[0]

    def append_missing(self, rows: DataFrame) -> int:
        """Append the rows missing from the table, preserving duplicates (``EXCEPT ALL``)."""
        rows = rows.select(*map(quoted, self.schema.names))
        return self.append(rows.exceptAll(self.read()) if self.exists() else rows)

    def replace(self, rows: DataFrame, *, arranged: bool = False) -> int:
        """Overwrite the table, replacing all existing rows, partitions and columns."""
        # Finish interrupted rewrites first, since publishing them later would restore stale rows.
        for staging_dir in self._interrupted():
            self._publish(staging_dir)
        return self._write(rows, "overwrite", arranged=arranged)[0]

    def replace_partitions(self, rows: DataFrame) -> set[Partition]:
        """Overwrite the partitions present in ``rows`` and return their values."""
        return self._write(rows, "overwrite", "dynamic")[1]

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] = (),
        *,
        arranged: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``rows``, which may be derived from those partitions.

        Any of ``partitions`` that receive no rows are truncated. Set ``arranged`` to skip the
        shuffle if the rows are already partitioned. Uses Spark's dynamic partition overwrite, which
        writes each row once and then swaps the directories one by one. :meth:`finish_rewrites`
        completes an interrupted swap. If a file system rename fails, Spark discards that partition
        and the table is marked as damaged.
        """
        existing = set(self.partitions())
        try:
            row_count, written_partitions = self._write(
                rows, "overwrite", "dynamic", arranged
            )
        except Exception:
            if (
                missing := existing - set(self.partitions())
            ) and not self._interrupted():
                files.write_text(self.spark, f"{self.path}/{_DAMAGED}", str(missing))
            raise
        schema = StructType(
            [field for field in self.schema if field.name not in self._levels]
        )
        for partition in set(partitions) - written_partitions:
            Table(self.spark, self._folder_of(partition), schema).replace(
                self._nothing(schema)
            )
        return row_count

    def rewrite_whole(self, rows: DataFrame, *, arranged: bool = False) -> int:
        """Overwrite the whole table, regardless of its layout, with rows derived from it.

        The rows are first staged next to the table, so :meth:`finish_rewrites` can publish them
        after an interruption. Staging uses the table's layout, so publishing needs no shuffle.
        """
        with files.staging_folder(self.spark, f"{self._rewrites}/rows-") as staging_dir:
            replace(self, path=staging_dir).append(rows, arranged=arranged)
            return self._publish(staging_dir)

    def finish_rewrites(self) -> None:
        """Complete any interrupted rewrites. Call this before deriving new rows from the table."""
        for staging_dir in self._interrupted():
            self._publish(staging_dir)
        self.require_whole()

    def require_whole(self) -> None:
        """Raise if the table has an unfinished rewrite or is marked as damaged."""
        if self._interrupted():
            raise RuntimeError(
                f"A rewrite of {self.path} is unfinished; run its job again."
            )
        if lost := files.read_text(self.spark, f"{self.path}/{_DAMAGED}"):
            raise RuntimeError(
                f"Restore the partitions {lost} of {self.path}; see its {_DAMAGED}."
            )

    @property
    def _rewrites(self) -> str:
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return f"{parent or '.'}/.{name}{_REWRITES}"

    def _interrupted(self) -> list[str]:
        """Return the staging directories that were committed but not published."""
        staging_dirs = [
            f"{parent}/{name}"
            for parent, prefix in ((self._rewrites, ""), (self.path, _SPARK_STAGING))
            for name in files.list_folder(self.spark, parent, prefix)
        ]
        committed = [
            path for path in staging_dirs if files.is_committed(self.spark, path)
        ]
        return [
            path
            for path in committed
            if not files.exists(self.spark, f"{path}/{_PUBLISHED}")
        ]

    def _publish(self, path: str) -> int:
        scope = "dynamic" if _SPARK_STAGING in path else "static"
        count, _ = self._write(
            replace(self, path=path).read(), "overwrite", scope, arranged=True
        )
        files.touch(self.spark, f"{path}/{_PUBLISHED}")
        return count


class LoadTable(_TableFolder):
    """An append-only table partitioned by load ID, so that loads can be retried safely."""

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        dir_names = files.list_folder(self.spark, self.path, f"{LOAD}=")
        load_ids = sorted(
            int(parse_partition_value(dir_name)) for dir_name in dir_names
        )
        # Loads are written sequentially, so only the last one can be uncommitted.
        return (
            load_ids if not load_ids or self.has_load(load_ids[-1]) else load_ids[:-1]
        )

    def rewritten(self) -> list[Table]:
        """Return the loads that have ever been rewritten, and so may need recovery."""
        names = files.list_folder(self.spark, self.path, f".{LOAD}=")
        return [
            self.load(int(parse_partition_value(name.removesuffix(_REWRITES))))
            for name in names
        ]

    def has_load(self, load_id: int) -> bool:
        """Return whether the load is committed."""
        return files.is_committed(self.spark, self.load(load_id).path)

    def load(self, load_id: int) -> Table:
        """Return a single load as a :class:`Table`."""
        path = f"{self.path}/{LOAD}={load_id}"
        return Table(self.spark, path, self.schema, self.partition_by, self.cluster_by)

    def append_once(
        self, rows: DataFrame, load_id: int, *, arranged: bool = False
    ) -> int:
        """Write a load unless it is already committed, and return its row count."""
        self.claim()
        table = self.load(load_id)
        if self.has_load(load_id):
            return table.read().count()
        return table.replace(rows, arranged=arranged)

    def read(self, load_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads, including the ``load_id`` column.

        Files in other loads are not listed.
        """
        schema = build_schema(self.schema, **{LOAD: INT})
        paths = [
            self.load(i).path for i in (self.loads() if load_ids is None else load_ids)
        ]
        if not paths:
            return self._nothing(schema)
        return self._scan(self.spark.read.option("basePath", self.path), schema, *paths)

    def stream(self) -> DataFrame:
        """Read the table as a stream that emits each appended row once."""
        files.make_folder(self.spark, self.path)
        schema = build_schema(self.schema, **{LOAD: INT})
        return self._scan(
            create_file_stream_reader(self.spark), schema, self.path
        ).drop(LOAD)
