"""Helpers for stages that are compute-heavy relative to their input size."""

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` across all cores. Size-based planning would create too few tasks."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *key
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it."""
    spark.conf.set(
        _BATCH_BYTES_CONFIG_KEY,
        spark.conf.get(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES)),
    )


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
