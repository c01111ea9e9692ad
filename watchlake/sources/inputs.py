"""Read-only access to the input tables in a data directory.

The directory contains one ``<table>.parquet`` file or directory per table. A lake root is also a
valid data directory: tables without such a file fall back to the lake's bronze, silver and
watermark tables, or to the JSON files in its ``landing`` subdirectory.
"""

from pyspark.sql import DataFrame, SparkSession

from watchlake import schemas
from watchlake.sources import catalog, files, landing
from watchlake.sources.lake import Lake
from watchlake.sources.tables import LOAD, create_file_stream_reader

SCHEMAS = {
    "landing_lines": schemas.LANDING_LINES,
    "landing_files": schemas.LANDING_FILES,
    "bronze_events": schemas.BRONZE,
    "silver_events": schemas.SILVER,
    "job_watermarks": schemas.JOB_WATERMARKS,
    "content_catalog": schemas.CONTENT_CATALOG,
    "feature_requests": schemas.FEATURE_REQUESTS,
    "churn_labels": schemas.CHURN_LABELS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
    "user_tenants": schemas.USER_TENANTS,
    "reader_roles": schemas.READER_ROLES,
}

_LAKE_TABLE_READERS = {
    "landing_lines": lambda lake: landing.read_lines(
        lake.spark, f"{lake.root}/landing"
    ),
    "bronze_events": lambda lake: lake.bronze.read().drop(LOAD),
    "silver_events": lambda lake: lake.silver().drop("event_date"),
    "job_watermarks": lambda lake: lake.marks.latest(),
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    if table in _LAKE_TABLE_READERS and _is_in_lake(spark, data_dir, table):
        return _LAKE_TABLE_READERS[table](Lake(spark, data_dir))
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze events."""
    return read(spark, data_dir, "bronze_events")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver events."""
    return read(spark, data_dir, "silver_events")


def sql_name(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a path-based SQL identifier for a table, so each query gets a fresh file listing."""
    if table == "silver_events" and _is_in_lake(spark, data_dir, table):
        return catalog.quoted("parquet", Lake(spark, data_dir).silver_by_date.path)
    return catalog.quoted("parquet", get_table_path(data_dir, table))


def stream(
    spark: SparkSession, data_dir: str, table: str, once: bool = False
) -> DataFrame:
    """Read a table as a stream.

    Merges rewrite the files of a lake's silver table, so a resumed stream would double-count their
    rows. Merged silver therefore requires ``once=True`` and a job that starts with no checkpoint.
    """
    lake = Lake(spark, data_dir)
    if table == "bronze_events" and _is_in_lake(spark, data_dir, table):
        return lake.bronze.stream()
    reader = create_file_stream_reader(spark).schema(SCHEMAS[table])
    if table == "silver_events" and _is_in_lake(spark, data_dir, table):
        if not lake.silver_by_date.has_partitions():
            return lake.silver_by_batch.stream()
        if not once:
            raise ValueError(
                "A stream cannot resume over merged silver; stream from its bronze."
            )
        return reader.option("recursiveFileLookup", True).parquet(
            lake.silver_by_date.path
        )
    if not files.exists(spark, get_table_path(data_dir, table)):
        raise FileNotFoundError(get_table_path(data_dir, table))
    # The file stream source only accepts a single file through a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def _is_in_lake(spark: SparkSession, data_dir: str, table: str) -> bool:
    has_file = files.exists(spark, get_table_path(data_dir, table))
    return not has_file and Lake(spark, data_dir).exists()
