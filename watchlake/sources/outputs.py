"""Result tables for consumers outside the lake."""

import logging
import re

from pyspark.sql import DataFrame

from watchlake.sources import files
from watchlake.sources.scratch import new_scratch_path
from watchlake.sources.tables import Table

log = logging.getLogger(__name__)

# Matches the name prefixes of data files, marker files and partition directories.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|[_.]|\w+=")


def publish(
    df: DataFrame, path: str | None, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path``, or write a new scratch table, and return the stored rows.

    To guard against a mistyped ``path``, raises ``ValueError`` if it contains anything other than a
    table written by Spark.
    """
    spark = df.sparkSession
    if path and not all(
        map(_TABLE_ENTRY_PATTERN.match, files.list_folder(spark, path))
    ):
        raise ValueError(
            f"{path} holds something other than a table, and is not replaced."
        )
    table = Table(
        spark, path or new_scratch_path(spark, "table"), df.schema, partition_by
    )
    rows_written = table.replace(df)
    log.info("Wrote %d rows to %s", rows_written, table.path)
    return table.read()
