"""Pairwise comparison of sets that share a pivot, partitioned into tiles of bounded size.

A *member* row has ``pivot``, ``doc_id``, its set's ``size`` and its ``delta``, the symmetric
difference between its set and the pivot's. The symmetric difference of two members equals that of
their deltas, which for near-duplicates are much smaller than the full sets. Two members are
*linked* if their Jaccard similarity is at least ``percent`` / 100.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from watchlake.operators.lookups import lookup_table
from watchlake.operators.matching import skew_safe_join, flag_possible_matches
from watchlake.operators.tasks import repartition_across_cores
from watchlake.sources.scratch import materialize

MEMBER = ["pivot", "doc_id"]

# A tile compares two blocks, each of about 500 members or a million shingles, whichever is less.
_BLOCK_WEIGHT = 1_000_000
_MEMBER_WEIGHT = 2_000
_COLUMNS_AT_ONCE = 4_096


def similarity_margin(total_size, difference, percent: int):
    """Return a margin that is non-negative if and only if two sets meet the Jaccard threshold.

    ``total_size`` is the sum of their sizes; ``difference`` is their symmetric difference's size.
    """
    return (100 - percent) * total_size - (100 + percent) * difference


def possibly_linked(members: DataFrame, percent: int) -> DataFrame:
    """Prune members that cannot be linked to any other. ``members`` is read three times.

    Shingles unique to one delta give a lower bound on the difference between two members. This
    prunes documents that only share a template, regardless of how many there are.
    """
    unique_counts = (
        members.select("pivot", "doc_id", F.explode("delta").alias("shingle"))
        .groupBy("pivot", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .filter(F.col("doc_id") == F.col("last"))
        .groupBy("pivot", "doc_id")
        .count()
    )
    slack = similarity_margin(F.col("size"), F.zeroifnull("count"), percent)
    scored = members.select(*MEMBER, "size").join(unique_counts, MEMBER, "left")
    scored = materialize(scored.select(*MEMBER, slack.alias("slack")))
    max_slack = lookup_table(scored.groupBy("pivot").agg(F.max("slack").alias("most")))
    scored = skew_safe_join(scored, max_slack, ["pivot"], "inner")
    return join_selected_members(
        members,
        scored.filter(F.col("slack") + F.col("most") >= 0).select(MEMBER),
        "semi",
    )


def join_selected_members(
    members: DataFrame, selected: DataFrame, how: str
) -> DataFrame:
    """Join ``members`` to ``selected``, pre-filtering to avoid shuffling unmatched deltas."""
    selected = lookup_table(selected)
    candidates = (
        flag_possible_matches(members, MEMBER, selected)
        .filter("may_match")
        .drop("may_match")
    )
    return candidates.join(selected, MEMBER, how)


def spanning_links(members: DataFrame, percent: int) -> DataFrame:
    """Return enough ``source``-``target`` edges to connect the ``family`` ids of linked members."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        family_ids = tile["family"].to_numpy()
        adjacency = _adjacency_matrix(tile, percent) | (
            family_ids[:, None] == family_ids
        )
        roots, prev_roots = np.arange(len(tile)), None
        while not np.array_equal(roots, prev_roots):
            prev_roots = roots
            roots = np.where(adjacency, roots, len(tile)).min(axis=1)
            roots = roots[roots]
        edges = np.unique(np.stack([family_ids, family_ids[roots]]), axis=1)
        source, target = edges[:, edges[0] != edges[1]]
        return pa.table({"source": source, "target": target})

    return _group_into_tiles(members).applyInArrow(
        find_spanning_edges, "source long, target long"
    )


def count_linked_copies(members: DataFrame, percent: int) -> DataFrame:
    """Sum ``copies`` over the members linked to each ``doc_id``.

    A pair that shares several pivots is counted only under the smallest one.
    """

    def count_tile_copies(tile: pa.Table) -> pa.Table:
        block_ids = tile["block"].to_numpy()
        is_tile_pair = (block_ids[:, None] != block_ids) | (
            tile["low"][0] == tile["high"][0]
        )
        is_first_pivot = _intersection_sizes(tile["earlier"].combine_chunks()) == 0
        pair_mask = _adjacency_matrix(tile, percent) & is_tile_pair & is_first_pivot
        np.fill_diagonal(pair_mask, False)
        return pa.table(
            {"doc_id": tile["doc_id"], "copies": pair_mask @ tile["copies"].to_numpy()}
        )

    window = Window.partitionBy("doc_id").orderBy("pivot")
    prev_pivots = F.collect_list("pivot").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    members = materialize(
        members.withColumns({"earlier": prev_pivots, "family": F.col("doc_id")})
    )
    counts = _group_into_tiles(members).applyInArrow(
        count_tile_copies, "doc_id long, copies long"
    )
    return counts.groupBy("doc_id").agg(F.sum("copies").alias("copies"))


def _group_into_tiles(members: DataFrame) -> GroupedData:
    """Build tiles covering all of a pivot's member pairs except those within its largest ``family``.

    Members of other families are hashed to blocks 0 to ``outer`` - 1, and the largest family to
    the next ``inner`` blocks. Each tile contains the blocks ``low`` and ``high``.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / _BLOCK_WEIGHT)

    layouts = (
        members.groupBy("pivot", "family")
        .agg(F.sum(F.size("delta") + _MEMBER_WEIGHT).alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max_by("family", F.struct("weight", "family")).alias("largest"),
            count_blocks(F.max("weight")).alias("inner"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        .filter(F.col("outer") > 0)
    )
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    doc_hash = F.xxhash64("doc_id")
    in_largest_family = F.col("family") == F.col("largest")
    block_id = F.when(
        in_largest_family, num_outer + F.pmod(doc_hash, num_inner)
    ).otherwise(F.pmod(doc_hash, num_outer))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest_family, num_outer).otherwise(num_outer + num_inner) - 1,
    )
    tiled = (
        members.join(lookup_table(layouts), "pivot")
        .select(
            *members.columns,
            block_id.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    return repartition_across_cores(tiled, "pivot", "low", "high").groupBy(
        "pivot", "low", "high"
    )


def _adjacency_matrix(tile: pa.Table, percent: int) -> np.ndarray:
    deltas = tile["delta"].combine_chunks()
    sizes = tile["size"].to_numpy()
    delta_sizes = deltas.value_lengths().to_numpy().astype(np.int64)
    difference = delta_sizes[:, None] + delta_sizes - 2 * _intersection_sizes(deltas)
    return similarity_margin(sizes[:, None] + sizes, difference, percent) >= 0


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes; only off-diagonal entries are valid."""
    rows = sets.value_parent_indices().to_numpy()
    _, codes, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = rows[is_shared[codes]]
    columns = (is_shared.cumsum() - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMNS_AT_ONCE):
        in_batch = (columns >= start) & (columns < start + _COLUMNS_AT_ONCE)
        incidence = np.zeros(
            (len(sets), columns[in_batch].max() - start + 1), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
