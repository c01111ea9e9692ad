"""Readers for newline-delimited JSON deliveries in the landing directory.

A delivery is a single file, or a directory of ``part-*`` files if the producer wrote it in
parallel. Names starting with ``_`` or ``.`` are in-progress uploads and are skipped. A byte order
mark is stripped from the start of any line, since concatenated files can contain several.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.functions.json_lines import strip_bom
from watchlake.sources import files
from watchlake.sources.tables import create_file_stream_reader


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every line in the directory as ``source_file``, ``file_name`` and ``raw_line``."""
    return _load_lines(spark.read, landing_dir)


def read_lines_with_paths(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read like :func:`read_lines`, adding the physical file ``path`` and unmodified ``line``."""
    path = _decode_uri(F.col("_metadata.file_path")).alias("path")
    return _load_lines(spark.read, landing_dir, path, F.col("value").alias("line"))


def stream_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the same rows as :func:`read_lines`, processing each file once regardless of age."""
    return _load_lines(create_file_stream_reader(spark), landing_dir)


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def _get_source_file(landing_dir: str) -> Column:
    """Return the path of each row's source delivery. ``landing_dir`` must be fully qualified."""
    uri = F.col("_metadata.file_path")
    parent_uri = F.substring(
        uri, 1, F.length(uri) - F.length("_metadata.file_name") - 1
    )
    # Deliveries are either direct children of a directory or the matches of a glob pattern.
    segments = re.split("/+", landing_dir)
    delivery_depth = len(segments) + (not re.search(r"[*?\[{]", segments[-1]))
    is_nested = F.size(F.split(uri, "/+")) > delivery_depth
    is_part = F.col("_metadata.file_name").startswith("part-") & is_nested
    return (
        F.when(is_part, _decode_uri(parent_uri))
        .otherwise(_decode_uri(uri))
        .alias("source_file")
    )


def _decode_uri(uri: Column) -> Column:
    # A plus sign is literal in a path, so escape it to keep it from being decoded as a space.
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def _load_lines(reader, landing_dir: str, *extra_cols: Column) -> DataFrame:
    text_df = reader.text(landing_dir, recursiveFileLookup=True)
    source_file = _get_source_file(
        files.qualify_path(text_df.sparkSession, landing_dir)
    )
    lines_df = text_df.select(
        source_file, strip_bom(F.col("value")).alias("raw_line"), *extra_cols
    )
    return lines_df.withColumn("file_name", file_name("source_file"))
