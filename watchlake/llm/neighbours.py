"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Every vector is indexed on several curves. Spark range-sorts each curve and splits it into
equal-sized blocks, so duplicate vectors cannot cause skew. Each query searches a window of blocks
around its position on each curve, and the top candidates are merged by exact score.

How well a curve preserves locality depends on the data, so the window is calibrated: it is the
smallest one that reaches the target recall on a sample of queries, compared with brute force.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from watchlake.llm.documents import Columns, map_chunks
from watchlake.llm.hilbert import Curve
from watchlake.llm.reranking import Points, rerank_candidates, first_occurrences
from watchlake.llm.sampling import bounded_sample
from watchlake.operators.ranking import top_per_group
from watchlake.operators.running import BlockedOrder
from watchlake.operators.tasks import repartition_across_cores
from watchlake.sources.scratch import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, best array<struct<loss double, vec_id long>>"
_BLOCKS_PER_VISIT = 16
_QUERIES_PER_VISIT = 8_192
_SCORE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SearchSettings:
    """Index and calibration settings for the neighbour search.

    ``curves`` curves are fitted on ``fit_rows`` vectors and split into blocks of ``block_rows``.
    The search window is calibrated to reach ``recall`` on up to ``trial_queries`` sampled queries.
    """

    curves: int = 4
    block_rows: int = 1_024
    recall: float = 0.95
    fit_rows: int = 2_048
    trial_queries: int = 256


@dataclass(frozen=True)
class SearchResult:
    """The neighbours, the search radius in blocks (``reach``) and the recall on sampled queries."""

    neighbours: DataFrame
    reach: int
    recall: float


def search_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Find the top ``k`` other vectors by inner product for each row matching ``is_query``.

    ``vectors`` must have ``vec_id`` and ``embedding`` columns. The neighbours have ``query_id``,
    a 1-based ``rank``, ``vec_id`` and a double-precision ``score``; ties go to the smaller id.
    Vectors that are null, empty or zero, or have a null or non-finite component, are excluded.
    Shorter vectors are zero-padded, and duplicate rows count once.
    """
    if settings.block_rows <= k:
        raise ValueError("A block must be longer than the number of neighbours.")
    valid_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        is_query.eqNullSafe(True).alias("is_query"),
    ).filter(F.col("vec_id").isNotNull() & _is_valid_vector(F.col("embedding")))
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    stats = valid_vectors.agg(
        F.count("*").alias("size"),
        F.count_if("is_query").alias("queries"),
        F.max(F.size("embedding")).alias("width"),
        F.sqrt(F.max(squared_norm)).alias("longest"),
    ).first()
    if not stats.queries:
        return SearchResult(
            vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA), 0, 1.0
        )
    index, num_blocks = _build_index(valid_vectors, stats, settings)
    queries = valid_vectors.filter("is_query")
    query_sample = bounded_sample(
        queries, "vec_id", settings.trial_queries, stats.queries
    ).toArrow()
    ground_truth = _exact_neighbours(valid_vectors, Points.of(query_sample), k)
    radius, recall = _min_radius_for_recall(ground_truth, index, settings.recall)
    candidates = _search_blocks(
        index, valid_vectors.drop("is_query"), radius, num_blocks, k
    )
    return SearchResult(_merge_top_k(candidates, k), radius, recall)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _build_index(
    vectors: DataFrame, stats: Row, settings: SearchSettings
) -> tuple[DataFrame, int]:
    """Assign every vector and query a ``block`` on each ``curve``.

    Return the index and the number of blocks per curve. The ``turn`` column holds each query's
    sequence number along the curve.
    """
    num_vectors = stats.size
    dim = stats.width
    max_norm = stats.longest
    sample = bounded_sample(vectors, "vec_id", settings.fit_rows, num_vectors).toArrow()
    sample = _project_to_unit_sphere(Points.of(sample, dim).vectors, max_norm)
    curves = [Curve.fit(sample, seed) for seed in range(settings.curves)]

    def compute_curve_keys(batch: pa.RecordBatch) -> Columns:
        ids, embeddings = Points.of(batch, dim)
        query_rows = np.flatnonzero(batch["is_query"])
        norms = np.linalg.norm(embeddings[query_rows], axis=1, keepdims=True)
        points = np.vstack(
            [
                _project_to_unit_sphere(embeddings, max_norm),
                _project_to_unit_sphere(embeddings[query_rows], norms),
            ]
        )
        return {
            "curve": np.arange(len(curves)).repeat(len(points)),
            "key": np.concatenate([curve.keys(points) for curve in curves]),
            "vec_id": np.tile(np.append(ids, ids[query_rows]), len(curves)),
            "asks": np.tile(np.arange(len(points)) >= len(ids), len(curves)),
        }

    sort_cols = ["key", "vec_id", "asks"]
    keyed = map_chunks(
        vectors, compute_curve_keys, "curve long, key long, vec_id long, asks boolean"
    )
    partitioned = materialize(keyed).repartitionByRange("curve", *sort_cols)
    partitioned = materialize(partitioned.withColumn("part", F.spark_partition_id()))
    query_flag = F.col("asks").cast("long")
    curve_order = BlockedOrder(["curve"], sort_cols, F.col("part"))
    numbered = curve_order.sum_before(
        partitioned, place=1 - query_flag, turn=query_flag
    )
    num_blocks = max(num_vectors // settings.block_rows, 1)
    block = F.least(
        F.floor(F.col("place") / num_vectors * num_blocks), F.lit(num_blocks - 1)
    ).alias("block")
    return (
        materialize(numbered.select("curve", block, "vec_id", "asks", "turn")),
        num_blocks,
    )


def _project_to_unit_sphere(
    vectors: np.ndarray, radius: float | np.ndarray
) -> np.ndarray:
    """Divide the vectors by ``radius`` and append a dimension that gives them unit norm.

    When all candidates share one scale and each query is scaled by its own norm, maximising the
    inner product is equivalent to minimising the distance (Neyshabur and Srebro, 2015).
    """
    scaled = np.nan_to_num(vectors / radius, posinf=0, neginf=0)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _exact_neighbours(vectors: DataFrame, queries: Points, k: int) -> DataFrame:
    """Compute the exact top ``k`` neighbours of a small set of queries in one full scan."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        candidates = Points.of(batch, queries.vectors.shape[1])
        return rerank_candidates(
            queries, candidates.take(first_occurrences(candidates.ids)), k
        )

    scored = map_chunks(vectors, score_batch, _CANDIDATES_SCHEMA).select(
        "query_id", F.inline("best")
    )
    return top_per_group(scored, ["query_id"], ["loss", "vec_id"], k)


def _min_radius_for_recall(
    ground_truth: DataFrame, index: DataFrame, target_recall: float
) -> tuple[int, float]:
    """Return the smallest radius in blocks that meets ``target_recall``, and its actual recall."""
    endpoints = F.array(
        F.struct(F.col("query_id").alias("vec_id"), F.lit(True).alias("asks")),
        F.struct("vec_id", F.lit(False).alias("asks")),
    )
    pairs = ground_truth.select(
        F.struct("query_id", "vec_id").alias("pair"), F.inline(endpoints)
    )
    block_distances = (
        index.join(F.broadcast(pairs), ["vec_id", "asks"])
        .groupBy("pair", "curve")
        .agg((F.max("block") - F.min("block")).alias("apart"))
        .groupBy("pair")
        .agg(F.min("apart").alias("apart"))
        .toArrow()["apart"]
        .to_numpy()
    )
    if not len(block_distances):
        return 0, 1.0
    radius = int(np.quantile(block_distances, target_recall, method="higher"))
    return radius, float(np.mean(block_distances <= radius))


def _search_blocks(
    index: DataFrame, vectors: DataFrame, radius: int, num_blocks: int, k: int
) -> DataFrame:
    """Find each query's top ``k`` candidates in every block range that overlaps its windows.

    A block range with many queries is replicated, and each copy serves one batch of those queries.
    """
    group_keys = ["curve", "stretch", "visit"]
    blocks_per_range = min(2 * radius + 1, _BLOCKS_PER_VISIT)

    def block_range_id(offset: int) -> Column:
        block = F.least(
            F.greatest(F.col("block") + offset, F.lit(0)), F.lit(num_blocks - 1)
        )
        return F.floor(block / blocks_per_range)

    def assign_query_groups(entries: DataFrame) -> DataFrame:
        range_ids = F.explode(
            F.sequence(block_range_id(-radius), block_range_id(radius))
        )
        batch_id = F.floor(F.col("turn") / _QUERIES_PER_VISIT)
        return (
            entries.filter("asks")
            .withColumn("visit", batch_id)
            .withColumn("stretch", range_ids)
        )

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        is_query = group["asks"].to_numpy()
        block_ids = group["block"].to_numpy()
        points = Points.of(group)
        unique_rows = np.flatnonzero(~is_query)[
            first_occurrences(points.ids[~is_query])
        ]
        candidates, results = points.take(unique_rows), []
        for block_id in np.unique(block_ids[is_query]):
            window = slice(
                *np.searchsorted(
                    block_ids[unique_rows], [block_id - radius, block_id + radius + 1]
                )
            )
            queries = points.take(is_query & (block_ids == block_id))
            results.append(
                pa.table(rerank_candidates(queries, candidates.take(window), k))
            )
        return pa.concat_tables(results)

    with_embeddings = index.join(vectors, "vec_id")
    indexed_vectors = with_embeddings.filter(~F.col("asks")).withColumn(
        "stretch", block_range_id(0)
    )
    query_groups = assign_query_groups(index).select(group_keys).distinct()
    search_rows = indexed_vectors.join(query_groups, group_keys[:2]).unionByName(
        assign_query_groups(with_embeddings)
    )
    return (
        repartition_across_cores(search_rows.drop("turn"), *group_keys)
        .groupBy(group_keys)
        .applyInArrow(search_group, _CANDIDATES_SCHEMA)
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists into a deduplicated, ranked top ``k``.

    Candidates worse than the last entry of any full list cannot qualify, so they are pruned first.
    """
    cutoff = F.min(F.get("best", k - 1)).alias("bar")
    merged = candidates.groupBy("query_id").agg(
        F.flatten(F.collect_list("best")).alias("finds"), cutoff
    )
    within_cutoff = F.filter(
        "finds", lambda x: F.col("bar").isNull() | (x <= F.col("bar"))
    )
    top_k = F.slice(F.sort_array(F.array_distinct(within_cutoff)), 1, k)
    return merged.select("query_id", F.posexplode(top_k)).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )
