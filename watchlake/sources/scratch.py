"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from watchlake.functions.columns import alias_columns
from watchlake.sources import files

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, within the current :func:`workspace`."""
    return (
        f"{_workspace.get() or _get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Scope intermediate results to a directory that is deleted when the block succeeds.

    Without this cleanup, an hourly job would fill the checkpoint directory. DataFrames that read
    these results must not be used outside the block.
    """
    with files.staging_folder(
        spark, f"{_get_checkpoint_dir(spark)}/workspace-"
    ) as workspace_dir:
        token = _workspace.set(workspace_dir)
        try:
            yield
        finally:
            _workspace.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back to truncate their lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` the rows and compute aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchlake-"))
    return sc.getCheckpointDir()
