"""Write pages to byte-reproducible WARC archives and read them back.

Pages are range-partitioned and sorted by id into shards of roughly equal byte size. Boundaries are
computed from exact sizes rather than a sample, so they do not depend on input partitioning. A task
writes each shard as a series of files, rolled by compressed size. Files are renamed into place only
once complete, and every attempt writes the same bytes, so retried and duplicate tasks are
idempotent. The manifest is written last and commits the archive: readers open only listed files.

Executors access the folder through Arrow's file systems, so it can be a shared mount, HDFS or an
object store that Arrow supports.
"""

import hashlib
import io
import itertools
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchlake.llm.warc_records import (
    Page,
    Record,
    encode_warcinfo_record,
    encode_page_record,
    read_records,
)
from watchlake.operators.lookups import lookup_table
from watchlake.operators.running import BlockedOrder
from watchlake.sources import files
from watchlake.sources.scratch import materialize

MANIFEST = "manifest"

_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, records long, bytes long, sha256 string"
)
_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, "
    "refers_to string, payload_digest string, payload binary"
)
_HEADER_BYTES = 500
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Sizing, deduplication and compression settings for an archive.

    A shard holds about ``shard_bytes`` of records. A file holds at most ``file_bytes`` compressed,
    unless a single record exceeds the limit. Payloads of at least ``revisit_bytes`` are
    deduplicated. All records use ``date``, since pages have no timestamp.
    """

    date: str = "1970-01-01T00:00:00Z"
    shard_bytes: int = 64 << 20
    file_bytes: int = 16 << 20
    revisit_bytes: int = 0
    gzip_level: int = 4


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among pages with identical payloads, the lowest id becomes a response and the rest revisits.
    A null ``html`` becomes an empty payload, and a missing ``url`` defaults to ``urn:page:<id>``.
    Duplicate rows produce duplicate records. A failed write can be retried; writing to an already
    committed folder raises ``FileExistsError``.
    """
    spark = pages.sparkSession
    if files.is_committed(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive.")
    pages = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    pages = pages.withColumn("sha", F.unhex(F.sha2("payload", 256)))
    metadata = materialize(
        pages.select("page_id", "url", "sha", F.length("payload").alias("size"))
    )
    boundaries = _compute_shard_boundaries(metadata, settings.shard_bytes)
    sharded = _partition_by_shard(
        pages, _find_revisits(metadata, settings.revisit_bytes), boundaries
    )
    files.make_folder(spark, folder)
    write = partial(_write_shards, files.qualify_path(spark, folder), settings)
    sharded.mapInArrow(write, _MANIFEST_SCHEMA).write.mode("append").json(
        f"{folder}/{MANIFEST}"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id range, record count, size and SHA-256 of each file in a committed archive."""
    if not files.is_committed(spark, f"{folder}/{MANIFEST}"):
        raise FileNotFoundError(f"{folder} holds no committed archive.")
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}").distinct()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all response and revisit records, along with their source ``file``.

    A corrupt file or record fails the job. Files are streamed, so they need not fit in memory.
    """
    manifest = read_manifest(spark, folder)
    read = partial(_read_files, files.qualify_path(spark, folder))
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record metadata, resolving each revisit to its original's page id and payload size."""
    payload_size = F.length("payload").cast("long")
    records = materialize(
        records.withColumn("size", payload_size).drop("payload", "url")
    )
    responses = records.filter(F.col("record_type") == "response").selectExpr(
        "record_id AS refers_to", "page_id AS original_id", "size AS original_size"
    )
    originals = responses.join(
        records.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    revisits = records.filter(F.col("record_type") == "revisit")
    revisits = revisits.join(lookup_table(originals.distinct()), "refers_to", "left")
    return (
        records.filter(F.col("record_type") == "response")
        .withColumn("original_size", F.col("size"))
        .unionByName(revisits, allowMissingColumns=True)
        .selectExpr(
            "page_id",
            "original_size AS payload_bytes",
            "payload_digest",
            "record_type",
            "original_id AS refers_to",
            "file",
        )
    )


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages that duplicate an earlier page's payload, with the original's id and URL."""
    originals = (
        metadata.filter(F.col("size") >= min_bytes)
        .groupBy("sha")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.max("page_id").alias("last"),
        )
        .filter(F.col("first.page_id") < F.col("last"))
        .selectExpr("sha", "first.page_id AS original_id", "first.url AS original_url")
    )
    duplicates = metadata.join(lookup_table(originals), "sha")
    return duplicates.filter(F.col("page_id") > F.col("original_id")).drop(
        "url", "size"
    )


def _compute_shard_boundaries(metadata: DataFrame, shard_bytes: int) -> np.ndarray:
    """Collect the starting page id of every shard after the first (13 MB for 100 TB of pages)."""
    sizes = metadata.select(
        "page_id", (F.col("size").cast("long") + _HEADER_BYTES).alias("size")
    )
    sizes = (
        sizes.repartitionByRange("page_id")
        .groupBy("page_id")
        .agg(F.sum("size").alias("size"))
    )
    sizes = materialize(
        sizes.withColumns({"part": F.spark_partition_id(), "archive": F.lit(0)})
    )
    id_order = BlockedOrder(["archive"], ["page_id"], F.col("part"))
    first_ids = (
        id_order.sum_before(sizes, before=F.col("size"))
        .groupBy(F.expr(f"before DIV {shard_bytes}"))
        .agg(F.min("page_id").alias("first"))
    )
    return np.sort(first_ids.select("first").toArrow()["first"].to_numpy())[1:]


def _partition_by_shard(
    pages: DataFrame, revisits: DataFrame, boundaries: np.ndarray
) -> DataFrame:
    """Repartition pages into one sorted partition per shard.

    Revisit metadata is unioned into the same shuffle, as a join would shuffle all payloads twice.
    """
    page_window = Window.partitionBy("shard", "page_id", "sha")
    revisit_cols = {
        name: F.max(name).over(page_window) for name in ("original_id", "original_url")
    }
    return (
        pages.unionByName(revisits, allowMissingColumns=True)
        .withColumn("shard", _assign_shard(boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .withColumns(revisit_cols)
        .filter(F.col("payload").isNotNull())
        .sortWithinPartitions("shard", "page_id", "sha")
        .select("shard", *Page._fields)
    )


def _assign_shard(boundaries: np.ndarray) -> Column:
    def find_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, page_ids.to_numpy(), "right"), pa.int32()
        )

    return F.arrow_udf(find_shard, "int")("page_id")


def _write_shards(
    folder: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, shard_rows in itertools.groupby(rows, key=lambda row: row[0]):
        members = _assign_records_to_files(
            shard, (Page(*row[1:]) for row in shard_rows), settings
        )
        for name, file_members in itertools.groupby(
            members, key=lambda member: member[0]
        ):
            yield pa.RecordBatch.from_pylist([_write_file(folder, name, file_members)])


def _assign_records_to_files(
    shard: int, pages: Iterator[Page], settings: ArchiveSettings
) -> Iterator[tuple[str, int | None, bytes]]:
    """Yield the file name, page id and gzip member for each record in a shard.

    Each file starts with a warcinfo record, whose page id is ``None``.
    """
    names = (
        f"part-{shard:07d}-{file_index:04d}.warc.gz" for file_index in itertools.count()
    )
    name, size = None, 0
    for page_id, member in _encode_pages(pages, settings):
        if name is None or size + len(member) > settings.file_bytes:
            name = next(names)
            warcinfo = encode_warcinfo_record(name, settings.date, settings.gzip_level)
            size = len(warcinfo)
            yield name, None, warcinfo
        size += len(member)
        yield name, page_id, member


def _encode_pages(
    pages: Iterator[Page], settings: ArchiveSettings
) -> Iterator[tuple[int, bytes]]:
    """Encode pages as gzip members, breaking id ties by encoded bytes for a deterministic order."""
    for page_id, group in itertools.groupby(pages, key=lambda page: page.page_id):
        members = Counter(
            encode_page_record(page, settings.date, settings.gzip_level)
            for page in group
        )
        for member, count in sorted(members.items()):
            yield from itertools.repeat((page_id, member), count)


def _write_file(
    folder: str, name: str, members: Iterator[tuple[str, int | None, bytes]]
) -> dict:
    """Write a per-attempt temporary file, rename it into place and return its manifest entry."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.tmp"
    checksum, page_ids = hashlib.sha256(), []
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for _, page_id, member in members:
            stream.write(member)
            checksum.update(member)
            page_ids.append(page_id)
        size = stream.tell()
    filesystem.move(temp_path, f"{path}/{name}")
    return {
        "file": name,
        "first_id": page_ids[1],
        "last_id": page_ids[-1],
        "records": len(page_ids) - 1,
        "bytes": size,
        "sha256": checksum.hexdigest(),
    }


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    str_type = pa.string()
    types = [
        str_type,
        str_type,
        str_type,
        pa.int64(),
        str_type,
        str_type,
        str_type,
        pa.binary(),
    ]
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for records in _batch_records(_read_file(folder, entry)):
            columns = [[entry["file"]] * len(records), *zip(*records)]
            yield pa.record_batch(
                list(map(pa.array, columns, types)), ["file", *Record._fields]
            )


def _read_file(folder: str, entry: dict) -> Iterator[Record]:
    filesystem, path = _resolve_filesystem(folder)
    count = 0
    with filesystem.open_input_stream(
        f"{path}/{entry['file']}", compression="gzip"
    ) as stream:
        for count, record in enumerate(
            read_records(io.BufferedReader(stream, 1 << 20)), 1
        ):
            yield record
    if count != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {count} records instead of {entry['records']}."
        )


def _batch_records(records: Iterator[Record]) -> Iterator[list[Record]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record.payload) + _HEADER_BYTES
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI.

    Hadoop leaves URI paths unescaped, while Arrow requires them to be percent-encoded.
    """
    return FileSystem.from_uri(quote(folder, safe="/:@"))
