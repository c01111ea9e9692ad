"""Helpers for processing document text in bounded chunks and filtering documents by id."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchlake.operators.tasks import limit_arrow_batch_size
from watchlake.sources.scratch import materialize_with_metrics

Columns = Mapping[str, Any]

_CHUNK_BYTES = 2 << 20
_MAX_BROADCAST_IDS = 1_000_000


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(F.col("doc_id").isNotNull())


def texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as valid UTF-8 (empty if null), and ``extra_columns``."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_columns
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return docs.join(_broadcast_ids_if_small(ids), "doc_id", "left_semi").to(
        docs.schema
    )


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    return (
        drop_null_ids(docs)
        .join(_broadcast_ids_if_small(ids), "doc_id", "left_anti")
        .to(docs.schema)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``; it returns ``schema``'s columns as lists or arrays.

    If there is a ``text`` column, each chunk holds up to 2 MiB of text plus at most one more row.
    This bounds task memory, which is many times the chunk size after tokenization. Arrow batches
    are also limited to a few chunks, unless the session configures a batch size.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                _split_batch(batch) if "text" in batch.schema.names else [batch]
            ):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    _, starts = np.unique((sizes.cumsum() - sizes) // _CHUNK_BYTES, return_index=True)
    return [batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])]


def _broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast the ids if there are at most one million, to avoid shuffling document text."""
    materialized_ids, metrics = materialize_with_metrics(
        ids.select("doc_id"), ids=F.count("*")
    )
    return materialized_ids.hint(
        "broadcast" if metrics["ids"] <= _MAX_BROADCAST_IDS else "merge"
    )
