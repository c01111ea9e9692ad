"""Exact top-k reranking by inner product for the queries and candidates in a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchlake.llm.documents import Columns
from watchlake.llm.words import to_list_array, lengths_to_offsets, concat_ranges

_MAX_SCORES_PER_BATCH = 1 << 20


class Points(NamedTuple):
    """Vector ids and a float64 matrix with one vector per row."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dim: int | None = None) -> "Points":
        """Build points from ``vec_id`` and ``embedding``, zero-padded or truncated to ``dim``."""
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        max_length = lengths.max(initial=dim or 0)
        matrix = np.zeros((len(lengths), max_length))
        matrix[np.arange(max_length) < lengths[:, None]] = pc.list_flatten(
            batch["embedding"]
        ).to_numpy()
        return cls(batch["vec_id"].to_numpy(), matrix[:, :dim])

    def take(self, indices: np.ndarray | slice) -> "Points":
        """Return the points selected by ``indices``."""
        return Points(self.ids[indices], self.vectors[indices])


def first_occurrences(ids: np.ndarray) -> np.ndarray:
    """Return the index of each distinct id's first occurrence, in input order."""
    return np.sort(np.unique(ids, return_index=True)[1])


def rerank_candidates(queries: Points, candidates: Points, k: int) -> Columns:
    """Return each query's top ``k`` candidates, excluding itself; ``loss`` is the negated score."""
    batches = _top_scores(queries, candidates, k)
    rows, ids, losses = (np.concatenate(arrays) for arrays in zip(*batches))
    top_k = pa.StructArray.from_arrays([losses, ids], ["loss", "vec_id"])
    counts = np.bincount(rows, minlength=len(queries.ids))
    return {"query_id": queries.ids, "best": to_list_array(top_k, counts)}


def _top_scores(
    queries: Points, candidates: Points, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query row indices, top-k candidate ids and losses in bounded batches of queries.

    Rounding in a matrix product varies by position, so the product is only used to shortlist
    candidates. Their scores are then summed in a fixed order so equal vectors tie across tasks.
    """
    ids, vectors = candidates
    batch_size = max(_MAX_SCORES_PER_BATCH // max(len(ids), 1), 1)
    tolerance = (
        1e-12 * np.abs(queries.vectors).sum(axis=1) * np.abs(vectors).max(initial=0)
    )
    for start in range(0, len(queries.ids), batch_size):
        batch = slice(start, start + batch_size)
        shortlisted = queries.ids[batch, None] != ids
        approx_scores = queries.vectors[batch] @ vectors.T
        if len(ids) > k:
            # Keep k + 1 scores because the query itself may be in the top k.
            threshold = (
                np.partition(approx_scores, -k - 1)[:, -k - 1] - tolerance[batch]
            )
            shortlisted &= ~(approx_scores < threshold[:, None])
        rows, columns = np.nonzero(shortlisted)
        losses = np.zeros(len(rows))
        for query_values, candidate_values in zip(queries.vectors[batch].T, vectors.T):
            losses -= query_values[rows] * candidate_values[columns]
        counts = np.bincount(rows, minlength=len(shortlisted))
        order = np.lexsort((ids[columns], losses, rows))
        top_k = order[
            concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
        ]
        yield start + rows[top_k], ids[columns[top_k]], losses[top_k]
