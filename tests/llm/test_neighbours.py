"""Test nearest-neighbour search against brute force and check the Hilbert curve's invariants."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from watchlake.llm.hilbert import hilbert_index
from watchlake.llm.neighbours import SearchSettings, search_neighbours

SMALL_BLOCKS = SearchSettings(block_rows=64, trial_queries=80)


def searched(spark, vectors: np.ndarray, settings: SearchSettings = SMALL_BLOCKS):
    """Query every 20th vector and return the search result and its recall over all queries."""
    vectors = vectors.astype(np.float32)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    is_query = F.col("vec_id") % 20 == 0
    result = search_neighbours(spark.createDataFrame(table), is_query, 20, settings)
    neighbours = np.array(collect_sorted_rows(result.neighbours)).reshape(-1, 20, 4)
    ids = neighbours[:, :, 2].astype(int)
    scores = neighbours[:, :, 3]
    exact_scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    exact_scores[np.arange(len(exact_scores)), np.arange(0, len(vectors), 20)] = -np.inf
    assert scores == pytest.approx(
        np.take_along_axis(exact_scores, ids, axis=1), rel=1e-12
    )
    assert ((np.diff(scores) < 0) | (np.diff(scores) == 0) & (np.diff(ids) > 0)).all()
    return result, np.mean(scores >= np.sort(exact_scores)[:, [-20]] - 1e-12)


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    indices = hilbert_index(cells, bits)
    assert np.array_equal(np.sort(indices), np.arange(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_need_only_a_narrow_window(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32))[rng.integers(0, 100, 8_000)]
    vectors += rng.normal(scale=0.1, size=vectors.shape)
    result, recall = searched(
        spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    assert recall >= 0.9 and result.reach <= 2


def test_window_widens_for_unclustered_unnormalized_vectors(spark):
    rng = np.random.default_rng(0)
    result, recall = searched(
        spark, rng.normal(size=(4_000, 32)) * rng.uniform(1, 3, (4_000, 1))
    )
    assert recall >= 0.9 and result.recall >= 0.95 and result.reach > 2


def test_meets_recall_target_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(1_500, 8))
    vectors[::3] = 2
    assert searched(spark, vectors)[1] >= 0.9


def test_meets_recall_target_on_real_embeddings(spark, large_dir):
    embeddings_pdf = (
        spark.read.parquet(f"{large_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    settings = SearchSettings(block_rows=128, trial_queries=50)
    assert searched(spark, np.stack(embeddings_pdf.embedding), settings)[1] >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (2, [1.0]),
        (4, [-1.0, 0.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vectors.withColumns(
        {name: F.lit("x") for name in ("is_query", "score", "block")}
    )
    is_query = (F.col("vec_id") == 0) | (F.col("vec_id") >= 10)
    neighbours = search_neighbours(vectors, is_query, 20).neighbours
    assert collect_sorted_rows(neighbours) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, -1.0),
    ]
    assert search_neighbours(
        vectors.where("vec_id = 0"), is_query, 20
    ).neighbours.isEmpty()
