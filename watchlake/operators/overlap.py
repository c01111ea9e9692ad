"""Exact Jaccard similarity between sets, without materializing all pairs.

Intersection sizes are the product of the sparse member-by-set matrix with its transpose. That
product is partitioned into tiles by member shard and set block. A task accumulates each set's
intersection counts in one array, a stripe (Lin and Dyer, "Data-Intensive Text Processing with
MapReduce", 2010). Only the requested matches are emitted as rows.

A set that contains most members is spread over all shards. A member of most sets, such as a shared
account, would make the product dense. The eight most frequent (hot) members are therefore excluded
from the product and stored in a bitmask per set, and the common bits are added to the intersection
counts. The similarity of two sets that share only hot members depends only on their bitmasks and
sizes, so a few representative sets per bitmask stand in for all others in every stripe.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.lookups import lookup_table
from watchlake.operators.ranking import with_global_index, top_per_group
from watchlake.operators.tasks import limit_arrow_batch_size, pickle_module_by_value

pickle_module_by_value(__name__)

# A set's stripe has one cell per overlapping set, including itself, sorted by index (``number``).
# In a representative's cell, ``alike`` counts the sets with the same bitmask and size.
_CELL = np.dtype(
    [
        ("number", "i4"),
        ("size", "i8"),
        ("bits", "u1"),
        ("shared", "i8"),
        ("alike", "i4"),
    ]
)
_MAX_ASIDE = 8 * _CELL["bits"].itemsize
# A packed stripe (tally) uses a third of the bytes: the set index above this many count bits.
_COUNT_BITS = 32
_COUNT = (1 << _COUNT_BITS) - 1
_STRIPES = "number long, cells binary"
_MATCHES = "number long, position int, other int, shared long, similarity double"
_LINKS = "number long, other long, links long"

# Limits on per-task runtime and memory. They do not affect the result.
_CELLS_PER_TILE = 500_000_000
_CELLS_IN_MEMORY = 4_000_000
_ENTRIES_PER_CHUNK = 250_000
_CHUNKS_PER_SHARD = 32
_MAX_SPARE_BLOCKS = 8
_BYTES_PER_BATCH = 2**23

_Stripe = tuple[int, np.ndarray]
_Finish = Callable[[Iterable[_Stripe]], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Match:
    """Similarity thresholds. ``top`` limits the matches per set, breaking ties by smaller id."""

    min_shared: int = 1
    min_similarity: float = 0.0
    top: int | None = None


@dataclass(frozen=True)
class _Tiling:
    """Partitioning of the matrix product. Each task processes its shard's entries in chunks."""

    shards: int
    blocks: int
    entries_per_chunk: int
    is_one_chunk: bool

    @classmethod
    def choose(
        cls,
        num_entries: int,
        num_sets: int,
        max_degree: int,
        num_cores: int,
        entries_per_chunk: int,
    ) -> "_Tiling":
        """Choose a tiling that uses all cores with few shards and blocks.

        Each shard shuffles its own stripes, and each block replicates input. Blocks are preferred
        as long as they help a task aggregate its stripes in memory.
        """
        num_chunks = max(math.ceil(num_entries / entries_per_chunk), 1)
        target_blocks = max(
            num_cores // num_chunks, math.ceil(num_sets**2 / _CELLS_IN_MEMORY)
        )
        num_blocks = max(
            min(target_blocks, _MAX_SPARE_BLOCKS),
            math.ceil(max_degree**2 / _CELLS_PER_TILE),
        )
        num_shards = max(
            min(num_chunks, math.ceil(num_cores / num_blocks)),
            math.ceil(num_chunks / _CHUNKS_PER_SHARD),
        )
        return cls(
            num_shards, num_blocks, entries_per_chunk, num_entries < entries_per_chunk
        )


def similar_sets(
    entries: DataFrame, criteria: Match, entries_per_chunk: int = _ENTRIES_PER_CHUNK
) -> DataFrame:
    """Find each set's matches. ``entries`` must be unique by ``set_id`` and string ``member``.

    The result has ``set_id``, ``set_size``, ``position``, ``other_id``, ``shared`` and
    ``similarity``. ``entries`` is read several times. No stripe is longer than the number of sets.
    """
    # Without ``top``, exclude fewer than ``min_shared`` members so no representatives are needed.
    num_hot = _MAX_ASIDE if criteria.top else min(criteria.min_shared - 1, _MAX_ASIDE)
    sets, inverted_index, tiling = _arranged(entries, num_hot, entries_per_chunk)
    eligible_sets = sets.filter(F.bit_count("bits") >= criteria.min_shared).withColumn(
        "alike", F.lit(1)
    )
    representatives = _cells(
        top_per_group(
            eligible_sets, ["bits"], ["size", "number"], (criteria.top or 0) + 1
        )
    )

    def finalize(stripes: Iterable[_Stripe]) -> Iterable[pa.RecordBatch]:
        return (
            _matches(set_index, cells, representatives, criteria)
            for set_index, cells in stripes
        )

    other_sets = sets.select(
        F.col("number").alias("other"), F.col("set_id").alias("other_id")
    )
    return (
        _multiplied(inverted_index, tiling, finalize, _MATCHES)
        .join(sets.withColumnRenamed("size", "set_size"), "number")
        .join(other_sets, "other")
        .select("set_id", "set_size", "position", "other_id", "shared", "similarity")
    )


def linked_sets(
    entries: DataFrame, criteria: Match, entries_per_chunk: int = _ENTRIES_PER_CHUNK
) -> DataFrame:
    """Return enough ``set_id`` to ``other_id`` matches to preserve the connected components.

    Each set also has a self-edge, whose ``links`` column holds the set's total number of matches.
    """
    if criteria.top or criteria.min_similarity <= 0:
        raise ValueError("Links need a positive least similarity, and no top.")
    sets, inverted_index, tiling = _arranged(entries, _MAX_ASIDE, entries_per_chunk)
    hot_count = F.bit_count("bits")
    eligible_sets = sets.filter(
        (hot_count >= criteria.min_shared)
        & (hot_count / F.col("size") >= criteria.min_similarity)
    )
    agg_exprs = F.min("number").alias("number"), F.count("*").alias("alike")
    representatives = _cells(eligible_sets.groupBy("bits", "size").agg(*agg_exprs))
    other_sets = sets.select(
        F.col("number").alias("other"), F.col("set_id").alias("other_id")
    )
    edges = _multiplied(
        inverted_index,
        tiling,
        lambda stripes: _forest(stripes, representatives, criteria),
        _LINKS,
    )
    return (
        edges.join(sets, "number")
        .join(other_sets, "other")
        .select("set_id", "other_id", "links")
    )


def _arranged(
    entries: DataFrame, num_hot: int, entries_per_chunk: int
) -> tuple[DataFrame, DataFrame, _Tiling]:
    """Build the indexed sets, a member-to-sets index without hot members, and the tiling."""
    degrees = entries.groupBy("member").count().orderBy(F.desc("count"), "member")
    *hot_rows, (_, max_degree) = degrees.take(num_hot + 1) or [(None, 1)]
    hot_members = F.lit([row.member for row in hot_rows]).cast("array<string>")
    tagged_entries = entries.withColumn(
        "place", F.array_position(hot_members, F.col("member"))
    )
    member_bit = F.expr("if(place > 0, shiftleft(1L, int(place) - 1), 0)")

    sets = tagged_entries.groupBy("set_id").agg(
        F.count("*").alias("size"), F.bit_or(member_bit).alias("bits")
    )
    sets = lookup_table(with_global_index(sets, ["set_id"], "number"))
    cell = F.struct("number", "size", "bits")
    by_member = (
        tagged_entries.filter("place = 0").join(sets, "set_id").groupBy("member")
    )
    # Give each set with only hot members a synthetic member, so that it still gets a stripe.
    hot_only_sets = sets.filter(F.bit_count("bits") == F.col("size"))
    inverted_index = by_member.agg(F.collect_list(cell).alias("sets")).union(
        hot_only_sets.select(F.col("number").cast("string"), F.array(cell))
    )
    num_cores = entries.sparkSession.sparkContext.defaultParallelism
    counts = sets.agg(F.zeroifnull(F.sum("size")), F.count("*")).first()
    return (
        sets,
        inverted_index,
        _Tiling.choose(*counts, max_degree, num_cores, entries_per_chunk),
    )


def _cells(representatives: DataFrame) -> np.ndarray:
    """Collect the representatives to the driver. Each of the 256 bitmasks has only a few."""
    cells = (
        representatives.withColumn("shared", F.lit(0)).select(*_CELL.names).collect()
    )
    return np.array(list(map(tuple, cells)), _CELL)


def _multiplied(
    inverted_index: DataFrame, tiling: _Tiling, finalize: _Finish, schema: str
) -> DataFrame:
    """Compute each tile's product; with multiple chunks, shuffle and sum the stripes by set."""
    num_shards = tiling.shards
    num_blocks = tiling.blocks
    limit_arrow_batch_size(inverted_index.sparkSession)

    def multiply_tile(
        tile: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = tile[0].as_py() % num_blocks
        chunks = _gathered(
            batches, lambda x: len(x["sets"].flatten()), tiling.entries_per_chunk
        )
        stripes = _stripes(chunks, block, num_blocks)
        if tiling.is_one_chunk:
            return _batched(finalize(stripes))
        return _batched(_encoded(*stripe) for stripe in stripes)

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = (
            (set_index, reduce(_added, (cells for _, cells in partials)))
            for set_index, partials in groupby(
                _decoded(batches), key=lambda stripe: stripe[0]
            )
        )
        return _batched(finalize(stripes))

    # Replicate a member's set list only to the blocks that contain one of its sets.
    first_tile = F.pmod(F.xxhash64("member"), F.lit(num_shards)) * num_blocks
    tile_ids = F.transform(
        "sets", lambda cell: (first_tile + cell.number % num_blocks).cast("int")
    )
    tile = F.explode(F.array_distinct(tile_ids)).alias("tile")
    tiles = (
        inverted_index.select("sets", tile)
        .repartitionById(num_shards * num_blocks, "tile")
        .groupBy("tile")
    )
    if tiling.is_one_chunk:
        return tiles.applyInArrow(multiply_tile, schema)
    by_set = tiles.applyInArrow(multiply_tile, _STRIPES).repartition("number")
    return by_set.sortWithinPartitions("number").mapInArrow(merge_stripes, schema)


def _stripes(
    chunks: Iterable[pa.RecordBatch], block: int, num_blocks: int
) -> Iterator[_Stripe]:
    """Yield the block's stripes, summing across chunks and flushing at the memory limit."""
    sets = np.zeros(0, _CELL)
    totals = {}
    buffered_cells = 0
    for chunk in chunks:
        chunk_sets, positions = _listed_sets(chunk["sets"])
        sets = _added(sets, chunk_sets)
        degrees = chunk["sets"].value_lengths().to_numpy()
        for set_index, packed in _tallies(
            chunk_sets["number"], positions, degrees, block, num_blocks
        ):
            if set_index in totals:
                buffered_cells -= len(totals[set_index])
                packed = _added_tallies(totals[set_index], packed)
            totals[set_index] = packed
            buffered_cells += len(packed)
            if buffered_cells > _CELLS_IN_MEMORY:
                yield from _spelled_out(totals, sets)
                sets, totals, buffered_cells = chunk_sets, {}, 0
    yield from _spelled_out(totals, sets)


def _listed_sets(set_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one cell per distinct set in ``set_lists``, and each entry's position among them."""
    columns = [field.to_numpy() for field in set_lists.flatten().flatten()]
    set_indices, first_indices, positions = np.unique(
        columns[0], return_index=True, return_inverse=True
    )
    sets = np.zeros(len(set_indices), _CELL)
    for name, column in zip(_CELL.names, columns):
        sets[name] = column[first_indices]
    return sets, positions


def _tallies(
    set_indices: np.ndarray,
    positions: np.ndarray,
    degrees: np.ndarray,
    block: int,
    num_blocks: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a packed stripe for each set in the block, from one chunk of members."""
    offsets = np.cumsum(degrees) - degrees
    high_bits = set_indices.astype(np.int64) << _COUNT_BITS
    block_entries = np.flatnonzero((set_indices % num_blocks == block)[positions])
    block_entries = block_entries[np.argsort(positions[block_entries])]
    block_positions, group_starts = np.unique(
        positions[block_entries], return_index=True
    )
    members_by_set = np.split(
        np.repeat(np.arange(len(degrees)), degrees)[block_entries], group_starts[1:]
    )
    for position, members in zip(block_positions, members_by_set):
        lengths = degrees[members]
        shifts = offsets[members] - (np.cumsum(lengths) - lengths)
        overlapping, shared = _counted(
            positions[np.repeat(shifts, lengths) + np.arange(lengths.sum())]
        )
        yield int(set_indices[position]), high_bits[overlapping] | shared


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their counts, in time independent of the value range."""
    if values.max() > 8 * len(values):
        return np.unique(values, return_counts=True)
    counts = np.bincount(values)
    return np.flatnonzero(counts), counts[counts > 0]


def _added(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two stripes of the same set, summing their intersection counts."""
    combined = np.concatenate([left, right])
    _, first_indices, positions = np.unique(
        combined["number"], return_index=True, return_inverse=True
    )
    cells = combined.take(first_indices)
    cells["shared"] = np.bincount(positions, combined["shared"])
    return cells


def _added_tallies(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = np.sort(np.concatenate([left, right]), kind="stable")
    duplicates = np.flatnonzero(np.diff(combined >> _COUNT_BITS) == 0)
    combined[duplicates] += combined[duplicates + 1] & _COUNT
    return np.delete(combined, duplicates + 1)


def _spelled_out(
    packed_stripes: dict[int, np.ndarray], sets: np.ndarray
) -> Iterator[_Stripe]:
    set_indices = sets["number"].astype(np.int64)
    for set_index, packed in packed_stripes.items():
        cells = sets.take(np.searchsorted(set_indices, packed >> _COUNT_BITS))
        cells["shared"] = packed & _COUNT
        yield set_index, cells


def _compared(
    query_cell: np.void, cells: np.ndarray, criteria: Match
) -> tuple[np.ndarray, ...]:
    """Return the match mask, intersection sizes and Jaccard similarities against ``query_cell``."""
    shared = cells["shared"] + np.bitwise_count(cells["bits"] & query_cell["bits"])
    similarity = shared / (
        cells["size"] + query_cell["size"] - np.minimum(shared, query_cell["size"])
    )
    return (
        (shared >= criteria.min_shared) & (similarity >= criteria.min_similarity),
        shared,
        similarity,
    )


def _forest(
    stripes: Iterable[_Stripe], representatives: np.ndarray, criteria: Match
) -> Iterator[pa.RecordBatch]:
    """Yield each set's match count and spanning forest edges, using a task-local union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for set_index, cells in stripes:
        query_cell = cells[np.argmax(cells["number"] == set_index)]
        bitmask_cells = cells.copy()
        bitmask_cells["shared"] = 0
        matched_groups = representatives[
            _compared(query_cell, representatives, criteria)[0]
        ]
        matched_sets = cells["number"][
            _compared(query_cell, cells, criteria)[0] & (cells["number"] != set_index)
        ]
        num_matches = (
            len(matched_sets)
            + matched_groups["alike"].sum()
            - _compared(query_cell, bitmask_cells, criteria)[0].sum()
        )
        merged_roots = list(
            {
                find_root(int(other))
                for other in (*matched_sets, *matched_groups["number"])
            }
            - {find_root(set_index)}
        )
        parents |= dict.fromkeys(merged_roots, find_root(set_index))
        columns = (
            [set_index] * (len(merged_roots) + 1),
            [set_index, *merged_roots],
            [num_matches] + [0] * len(merged_roots),
        )
        yield pa.record_batch(list(columns), ["number", "other", "links"])


def _matches(
    set_index: int, cells: np.ndarray, representatives: np.ndarray, criteria: Match
) -> pa.RecordBatch:
    """Return the matches in a fully aggregated stripe, by descending similarity."""
    query_cell = cells[np.argmax(cells["number"] == set_index)]
    if np.bitwise_count(query_cell["bits"]) >= criteria.min_shared:
        cells = _added(cells, representatives)
    is_match, shared, similarity = _compared(query_cell, cells, criteria)
    match_indices = np.flatnonzero(is_match & (cells["number"] != set_index))
    match_indices = match_indices[
        np.argsort(-similarity[match_indices], kind="stable")
    ][: criteria.top]
    return pa.record_batch(
        {
            "number": np.full(len(match_indices), set_index),
            "position": np.arange(1, len(match_indices) + 1, dtype=np.int32),
            "other": cells["number"][match_indices],
            "shared": shared[match_indices],
            "similarity": similarity[match_indices],
        }
    )


def _encoded(set_index: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"number": [set_index], "cells": [cells.tobytes()]})


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[_Stripe]:
    for batch in batches:
        for set_index, cells in zip(*batch.columns):
            yield set_index.as_py(), np.frombuffer(cells.as_py(), _CELL)


def _batched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches, since each has about a kilobyte of overhead even when empty."""
    return _gathered(
        batches, lambda batch: batch.get_total_buffer_size() + 1024, _BYTES_PER_BATCH
    )


def _gathered(
    batches: Iterable[pa.RecordBatch],
    size_of: Callable[[pa.RecordBatch], int],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += size_of(batch)
        if size >= target_size:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
