"""Namespaces, tables and views in the session catalog."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from watchlake.sources import files


def quoted(*parts: str) -> str:
    """Return a qualified SQL identifier with each part escaped and backtick-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} {_build_location_clause(spark, location)}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    layout: str,
    **options: str,
) -> None:
    """Create a Parquet table with the given schema if it does not exist.

    ``layout`` is the partitioning or clustering clause. Overwrites replace the whole table,
    regardless of the session's partition overwrite mode.
    """
    options = {"partitionOverwriteMode": "static", **options}
    options_sql = ", ".join(
        f"{option} {text(value)}" for option, value in options.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
        f"OPTIONS ({options_sql}) {layout} {_build_location_clause(spark, location)}"
    )


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. An unqualified name creates a session-scoped temporary view."""
    spark.sql(
        f"CREATE OR REPLACE {'' if '.' in name else 'TEMPORARY'} VIEW {name} AS {query}"
    )


def _build_location_clause(spark: SparkSession, location: str) -> str:
    # Unlike readers and writers, the catalog resolves relative paths against its own directory.
    return f"LOCATION {text(files.qualify_path(spark, location))}"


def text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
