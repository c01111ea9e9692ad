"""Near-duplicate grouping using an exact Jaccard self-join on word shingles.

1. Deduplicate identical shingle sets, using the lowest document ID as the representative.
2. Bucket the representatives by PartEnum signature.
3. Compare each bucket's most typical member, its *pivot*, with all other members. This connects a
   cluster of near duplicates in time linear in its size.
4. Compare the remaining unconnected candidates that share a pivot in bounded tiles. Each tile
   emits a spanning forest instead of all matching pairs.

No link between two groups is missed, and no step enumerates all pairs in a bucket.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.llm import tiles
from watchlake.llm.collisions import find_duplicate_keys
from watchlake.llm.documents import (
    Columns,
    map_chunks,
    texts,
    filter_by_ids,
    exclude_by_ids,
)
from watchlake.llm.partenum import PartEnum
from watchlake.llm.words import WHITESPACE, hash_ngrams, to_list_array, split_words
from watchlake.operators.graph import connected_components
from watchlake.operators.lookups import lookup_table
from watchlake.sources.scratch import materialize, materialize_with_metrics


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest ID in its group.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets, compared as 64-bit hashes, is at least ``percent``.
    A text shorter than ``shingle_words`` counts as one shingle. A text with no words has no
    shingles and forms its own group.
    """
    doc_nodes, comparisons = _compare_documents(texts(docs), shingle_words, percent)
    unresolved = materialize(
        tiles.possibly_linked(
            _select_unresolved_members(comparisons, comparisons), percent
        )
    )
    return _assign_components(doc_nodes, comparisons, unresolved, percent).drop("node")


def count_links(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each ``doc_id`` with ``class_id`` (lowest ID with the same shingles) and ``n_links``.

    Links are defined in :func:`find_near_duplicate_groups`. Pairs are never materialized as rows,
    but unlike grouping, counting must compare every pair of distinct shingle sets in a cluster.
    """
    doc_nodes, comparisons = _compare_documents(texts(docs), shingle_words, percent)
    counts = _count_links_per_node(
        *_select_link_candidates(doc_nodes, comparisons, percent), percent
    )
    return doc_nodes.join(counts, "node").selectExpr(
        "doc_id", "node AS class_id", "n_links"
    )


def find_groups_with_link_counts(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Compute :func:`find_near_duplicate_groups` and ``n_links`` (see :func:`count_links`) in one join."""
    doc_nodes, comparisons = _compare_documents(texts(docs), shingle_words, percent)
    nodes, members = _select_link_candidates(doc_nodes, comparisons, percent)
    groups = _assign_components(
        doc_nodes,
        comparisons,
        _select_unresolved_members(comparisons, members),
        percent,
    )
    return groups.join(_count_links_per_node(nodes, members, percent), "node").drop(
        "node"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest ID in each group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, percent)
    return exclude_by_ids(docs, groups.filter(F.col("doc_id") != F.col("component_id")))


def build_shingle_sets(
    chunk: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, plus the set sizes."""
    words = split_words(chunk, WHITESPACE)
    hashes = words.hashes()
    ngrams = hash_ngrams(hashes, shingle_words)
    shingle_sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start < shingle_words:
            shingle_sets.append(hash_ngrams(hashes[start:end], end - start)[:1])
        else:
            sorted_hashes = np.sort(ngrams[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return np.concatenate(shingle_sets), np.array(
        [len(shingles) for shingles in shingle_sets]
    )


def _assign_components(
    doc_nodes: DataFrame, comparisons: DataFrame, unresolved: DataFrame, percent: int
) -> DataFrame:
    links = (
        comparisons.filter("linked").select("doc_id", "pivot").toDF("source", "target")
    )
    links = materialize(links.union(tiles.spanning_links(unresolved, percent)))
    return doc_nodes.join(
        lookup_table(connected_components(links)), "node", "left"
    ).select(
        "doc_id",
        "node",
        "n_shingles",
        F.coalesce("component", "node").alias("component_id"),
    )


def _select_link_candidates(
    doc_nodes: DataFrame, comparisons: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the representatives with their ``copies``, and members and pivots that may have links."""
    nodes = doc_nodes.groupBy("node", "n_shingles").agg(F.count_distinct("doc_id"))
    nodes = lookup_table(nodes.toDF("doc_id", "size", "copies"))
    pivots = (
        comparisons.select(F.col("pivot").alias("doc_id"))
        .distinct()
        .join(nodes, "doc_id")
    )
    members = comparisons.select(*tiles.MEMBER, "size", "delta").union(
        materialize(pivots).select("doc_id", "doc_id", "size", F.array())
    )
    return nodes.drop("size"), materialize(tiles.possibly_linked(members, percent))


def _count_links_per_node(
    nodes: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    members = members.join(nodes, "doc_id").dropDuplicates(tiles.MEMBER)
    linked_copies = tiles.count_linked_copies(members, percent)
    n_links = (F.sum("copies") - 1).alias("n_links")
    counts = (
        nodes.union(linked_copies).groupBy(F.col("doc_id").alias("node")).agg(n_links)
    )
    return lookup_table(counts)


def _compare_documents(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-representative mapping and the representatives' pivot comparisons."""
    scheme = PartEnum(percent)
    doc_nodes, metrics = materialize_with_metrics(
        _group_identical_sets(docs, shingle_words),
        shingles=F.zeroifnull(F.sum("n_shingles")),
    )
    shared_signatures = find_duplicate_keys(
        exclude_by_ids(docs, doc_nodes.filter(F.col("doc_id") != F.col("node"))),
        lambda chunk: scheme.signatures(
            *build_shingle_sets(chunk["text"], shingle_words)
        ),
        scheme.expected_signatures(metrics["shingles"]),
    )
    pivot_pairs = materialize(
        _build_pivot_pairs(
            _build_candidate_buckets(materialize(shared_signatures), scheme)
        )
    )
    return doc_nodes, materialize(
        _compare_with_pivots(pivot_pairs, docs, shingle_words, percent)
    )


def _group_identical_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``n_shingles`` and ``node``, the lowest ID with the same shingle set."""

    def compute_digests(chunk: pa.RecordBatch) -> Columns:
        shingles, sizes = build_shingle_sets(chunk["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, sizes.cumsum()[:-1])
        ]
        return {"doc_id": chunk["doc_id"], "n_shingles": sizes, "digest": digests}

    doc_digests = materialize(
        map_chunks(docs, compute_digests, "doc_id long, n_shingles long, digest binary")
    )
    duplicate_digests = (
        doc_digests.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return doc_digests.join(lookup_table(duplicate_digests), "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("node")
    )


def _build_candidate_buckets(
    shared_signatures: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Prune as many of each document's most frequent signatures as possible without losing matches.

    Most documents share only boilerplate and empty projections, so all their signatures are pruned.
    ``oddness`` is the fraction of a document's signatures that are unique to it.
    """

    def lookup_by_band(values: np.ndarray) -> Column:
        return F.lit(values)[F.col("tag").cast("int")]

    counts = lookup_table(shared_signatures.groupBy("key").count())
    band_window = Window.partitionBy("doc_id", "tag")
    frequency_window = band_window.orderBy(F.desc("count"), "key")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared_signatures.join(counts, "key").select(
        "key",
        "doc_id",
        (
            1
            - F.count("*").over(unbounded_window)
            / lookup_by_band(scheme.signature_count)
        ).alias("oddness"),
        (
            F.row_number().over(frequency_window) >= lookup_by_band(scheme.least_shared)
        ).alias("needed"),
    )
    return materialize(ranked.filter("needed").drop("needed"))


def _build_pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each ``pivot`` and its ``oddness`` with every other ``doc_id`` in its buckets."""
    pivot_id = F.min_by("doc_id", F.struct("oddness", "doc_id")).alias("pivot")
    pivots = buckets.groupBy("key").agg(pivot_id, F.min("oddness").alias("oddness"))
    return (
        buckets.drop("oddness")
        .join(lookup_table(pivots), "key")
        .filter(F.col("doc_id") != F.col("pivot"))
        .groupBy("pivot", "doc_id")
        .agg(F.min("oddness").alias("oddness"))
    )


def _compare_with_pivots(
    pivot_pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Add each member's ``size``, ``linked`` and ``delta`` (symmetric difference with the pivot)."""

    def extract_shingles(chunk: pa.RecordBatch) -> Columns:
        shingles, sizes = build_shingle_sets(chunk["text"], shingle_words)
        return {
            "doc_id": chunk["doc_id"],
            "own": to_list_array(shingles.view(np.int64), sizes),
        }

    candidate_ids = pivot_pairs.select(
        F.explode(F.array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    shingle_sets = map_chunks(
        filter_by_ids(docs, candidate_ids),
        extract_shingles,
        "doc_id long, own array<long>",
    )
    shingle_sets = materialize(shingle_sets).hint("merge")
    delta = F.concat(F.array_except("own", "other"), F.array_except("other", "own"))
    margin = tiles.similarity_margin(
        F.col("size") + F.size("other"), F.size("delta").cast("long"), percent
    )
    return (
        pivot_pairs.join(shingle_sets, "doc_id")
        .join(shingle_sets.toDF("pivot", "other"), "pivot")
        .withColumns({"delta": delta, "size": F.size("own").cast("long")})
        .select(
            "pivot", "oddness", "doc_id", "size", "delta", (margin >= 0).alias("linked")
        )
    )


def _select_unresolved_members(comparisons: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``members`` whose pivot is shared by more than one ``family``.

    A family is identified by a pivot that all its members are linked to.
    """
    best_pivot = F.min_by("pivot", F.struct("oddness", "pivot")).alias("family")
    families = lookup_table(
        comparisons.filter("linked").groupBy("doc_id").agg(best_pivot)
    )
    member_families = comparisons.join(families, "doc_id", "left").select(
        *tiles.MEMBER, F.coalesce("family", "doc_id").alias("family")
    )
    pivot_flags = member_families.groupBy("pivot").agg(
        (F.min("family") < F.max("family")).alias("mixed")
    )
    unresolved = member_families.join(
        lookup_table(pivot_flags.filter("mixed")), "pivot", "left_semi"
    ).distinct()
    members = members.select(*tiles.MEMBER, "size", "delta")
    return materialize(tiles.join_selected_members(members, unresolved, "inner"))
