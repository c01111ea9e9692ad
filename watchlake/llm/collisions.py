"""Find duplicate hash keys across a corpus.

A corpus has about as many signatures or seeds as words, and nearly all are unique. As rows they
would be several times larger than the text, so they are shuffled as compressed payloads
(``parcels``), one per sender and shard, and only duplicates are expanded into rows.

To avoid hot keys, a sender retains entries whose keys are duplicated locally and sends one marker
per key instead. Fan-out is limited to ``2 ** hop_bits`` shards per sender. With more shards,
payloads are routed over multiple hops, each resolving ``hop_bits`` bits of the shard id.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchlake.llm.documents import Columns, map_chunks
from watchlake.llm.words import to_list_array, mix

_PAYLOAD_SCHEMA = "shard long, entries long, parcel binary"
_ANCHOR_SCHEMA = "start long, end long, source_id long, source_start long"
_MIN_SHARD_BITS = 6
_SHORT_KEY_BITS = 32
_MARKER = -1


class KeyBatch(NamedTuple):
    """64-bit keys, each with its text's row index in the chunk and a non-negative tag."""

    keys: np.ndarray
    rows: np.ndarray
    tags: np.ndarray


def find_duplicate_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyBatch],
    estimated_entries: int,
    shorten: bool = True,
    entries_per_shard: int = 1_500_000,
    hop_bits: int = 11,
) -> DataFrame:
    """Return the ``key``, ``doc_id`` and ``tag`` of every entry whose key occurs more than once.

    ``estimated_entries`` determines the number of shards. With ``shorten``, keys are truncated to
    32 bits within their shard, giving fewer than one false positive per 2,000 unique keys.
    Otherwise, keys retain 63 bits in total.
    """
    shard_bits = max(
        (estimated_entries // entries_per_shard).bit_length(), _MIN_SHARD_BITS
    )
    key_bits = _SHORT_KEY_BITS if shorten else 63 - shard_bits
    shard_mask = (1 << shard_bits) - 1
    hop_masks = [
        ((1 << hop_bits) - 1) << bit_offset & shard_mask
        for bit_offset in range(0, shard_bits, hop_bits)
    ]

    def build_payloads(chunk: pa.RecordBatch) -> Columns:
        ids = chunk["doc_id"].to_numpy()
        key_batch = extract_keys(chunk)
        keys = (key_batch.keys >> (64 - key_bits - shard_bits)).view(np.int64)
        source_shard = int(mix(ids[:1].view(np.uint64))[0]) & shard_mask
        return _route_entries(
            np.stack([keys, ids[key_batch.rows], key_batch.tags]),
            source_shard,
            hop_masks[0],
            key_bits,
        )

    parcels = map_chunks(docs, build_payloads, _PAYLOAD_SCHEMA)
    for hop_mask in hop_masks[1:]:
        parcels = _forward_payloads(parcels, hop_mask, key_bits)
    return parcels.groupBy("shard").applyInArrow(
        _emit_duplicate_entries, "key long, doc_id long, tag long"
    )


def find_first_occurrences(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyBatch],
    estimated_entries: int,
    seed_length: int,
    entries_per_shard: int = 750_000,
) -> DataFrame:
    """Return ``anchors`` per ``doc_id``, linking cross-document keys to their first occurrences.

    Each key is tagged with its position and covers ``seed_length`` words. Consecutive keys with
    consecutive first occurrences merge into one anchor. Each sender looks up a key only once, which
    avoids hot keys, and gets batched responses. Keys are truncated as in :func:`find_duplicate_keys`.
    """
    shard_bits = max(
        (estimated_entries // entries_per_shard).bit_length(), _MIN_SHARD_BITS
    )
    schema = f"{_PAYLOAD_SCHEMA}, sender long, held boolean"

    def build_requests(chunk: pa.RecordBatch) -> Columns:
        ids = chunk["doc_id"].to_numpy()
        key_batch = extract_keys(chunk)
        keys = (key_batch.keys >> (64 - _SHORT_KEY_BITS - shard_bits)).view(np.int64)
        entries = np.stack([keys, ids[key_batch.rows], key_batch.tags])
        first_indices, is_shared = _find_first_indices(*entries)
        is_first = first_indices == np.arange(len(keys))
        requests = np.vstack([entries, is_shared]).compress(is_first, axis=1)
        shards, partitions = _partition_entries(
            requests, requests[0] >> _SHORT_KEY_BITS
        )
        partitions.append(entries.compress(~is_first, axis=1))
        return {
            "shard": [
                *shards,
                int(mix(ids[:1].view(np.uint64))[0]) % (1 << shard_bits),
            ],
            "entries": [partition.shape[1] for partition in partitions],
            "parcel": [_pack(partition) for partition in partitions],
            "sender": ids[:1].repeat(len(partitions)),
            "held": [False] * len(shards) + [True],
        }

    def build_sender_anchors(parcels: pa.Table) -> pa.Table:
        return _build_anchors(parcels, seed_length)

    responses = (
        map_chunks(docs, build_requests, schema)
        .groupBy("shard")
        .applyInArrow(_resolve_first_occurrences, schema)
    )
    return responses.groupBy("sender").applyInArrow(
        build_sender_anchors, f"doc_id long, anchors array<struct<{_ANCHOR_SCHEMA}>>"
    )


def _find_first_indices(
    keys: np.ndarray, ids: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's first-occurrence index and whether its key is in multiple documents."""
    unique_keys, key_codes = np.unique(keys, return_inverse=True)
    candidates = np.arange(len(keys))
    for values in (ids, tags, candidates):
        group_min = np.full(len(unique_keys), np.iinfo(np.int64).max)
        groups = key_codes[candidates]
        values = values[candidates]
        np.minimum.at(group_min, groups, values)
        candidates = candidates[values == group_min[groups]]
    first_indices = group_min[key_codes]
    is_shared = np.zeros(len(unique_keys), bool)
    is_shared[key_codes[ids != ids[first_indices]]] = True
    return first_indices, is_shared[key_codes]


def _partition_entries(
    entries: np.ndarray, partition_ids: np.ndarray
) -> tuple[list[int], list[np.ndarray]]:
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        stable=True,
    )
    unique_ids, sizes = np.unique(partition_ids, return_counts=True)
    return (
        unique_ids.tolist(),
        np.split(entries.take(order, axis=1), sizes.cumsum(), axis=1)[:-1],
    )


def _resolve_first_occurrences(parcels: pa.Table) -> pa.Table:
    """Resolve the first occurrences of each sender's shared keys; pass ``held`` rows through."""
    is_deferred = parcels["held"].to_numpy()
    requests = parcels.filter(~is_deferred)
    rows = parcels.filter(is_deferred).to_pylist()
    keys, ids, tags, is_shared_locally = _unpack(requests, 4)
    first_indices, is_shared = _find_first_indices(keys, ids, tags)
    indices = np.flatnonzero(is_shared | is_shared_locally)
    responses = np.stack(
        [
            keys[indices],
            ids[indices],
            tags[indices],
            ids[first_indices[indices]],
            tags[first_indices[indices]] - tags[indices],
        ]
    )
    sender_indices = np.arange(len(requests)).repeat(requests["entries"].to_numpy())[
        indices
    ]
    for index, partition in zip(*_partition_entries(responses, sender_indices)):
        header = {
            "shard": 0,
            "sender": requests["sender"][index].as_py(),
            "held": False,
        }
        rows.append(
            header | {"entries": partition.shape[1], "parcel": _pack(partition)}
        )
    return pa.Table.from_pylist(rows, parcels.schema)


def _build_anchors(parcels: pa.Table, seed_length: int) -> pa.Table:
    is_deferred = parcels["held"].to_numpy()
    responses = _unpack(parcels.filter(~is_deferred), 5)
    deferred = _unpack(parcels.filter(is_deferred))
    responses, deferred = (
        responses[:, np.argsort(responses[0])],
        deferred[:, np.isin(deferred[0], responses[0])],
    )
    _, _, position, source_id, diagonal = responses[
        :, np.searchsorted(responses[0], deferred[0])
    ]
    matches = np.hstack(
        [
            responses[1:],
            np.vstack([deferred[1:], source_id, position + diagonal - deferred[2]]),
        ]
    )
    matches = matches[:, np.lexsort(matches[[1, 3, 2, 0]])]
    deltas = np.diff(matches)
    is_run_start = np.ones(matches.shape[1], bool)
    is_run_start[1:] = deltas[[0, 2, 3]].any(axis=0) | (deltas[1] > 1)
    runs = np.vstack(
        [matches[:, is_run_start], matches[1, np.roll(is_run_start, -1)] + seed_length]
    )
    ids, starts, source_ids, diagonals, ends = runs[:, np.lexsort(runs[[1, 0]])]
    names = ["start", "end", "source_id", "source_start"]
    anchors = pa.StructArray.from_arrays(
        [starts, ends, source_ids, starts + diagonals], names
    )
    ids, counts = np.unique(ids, return_counts=True)
    return pa.table({"doc_id": ids, "anchors": to_list_array(anchors, counts)})


def _forward_payloads(parcels: DataFrame, hop_mask: int, key_bits: int) -> DataFrame:
    def route_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            _route_entries(
                _unpack(shard), shard["shard"][0].as_py(), hop_mask, key_bits
            )
        )

    return parcels.groupBy("shard").applyInArrow(route_shard, _PAYLOAD_SCHEMA)


def _emit_duplicate_entries(parcels: pa.Table) -> pa.Table:
    keys, ids, tags = _unpack(parcels)
    should_emit = _find_duplicates(keys) & (tags != _MARKER)
    return pa.table(
        {"key": keys[should_emit], "doc_id": ids[should_emit], "tag": tags[should_emit]}
    )


def _route_entries(
    entries: np.ndarray, source_shard: int, hop_mask: int, key_bits: int
) -> Columns:
    """Route entries to ``source_shard`` with its ``hop_mask`` bits taken from above ``key_bits``."""
    is_duplicate = _find_duplicates(entries[0])
    duplicate_keys = np.unique(entries[0, is_duplicate])
    markers = np.stack(
        [
            duplicate_keys,
            np.zeros_like(duplicate_keys),
            np.full_like(duplicate_keys, _MARKER),
        ]
    )
    entries = np.concatenate([entries, markers], axis=1)
    shards = (entries[0] >> key_bits) & hop_mask | source_shard & ~hop_mask
    shards[np.flatnonzero(is_duplicate)] = source_shard
    order = np.argsort(
        shards.astype(np.min_scalar_type(source_shard | hop_mask)), kind="stable"
    )
    target_shards, sizes = np.unique(shards, return_counts=True)
    partitions = np.split(entries.take(order, axis=1), sizes.cumsum(), axis=1)[:-1]
    return {
        "shard": target_shards,
        "entries": sizes,
        "parcel": [_pack(partition) for partition in partitions],
    }


def _find_duplicates(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    tie_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[tie_indices]] = is_duplicate[order[tie_indices + 1]] = True
    return is_duplicate


def _pack(entries: np.ndarray) -> bytes:
    """Compress entries, grouping bytes by significance first so constant bytes compress well."""
    byte_planes = np.ascontiguousarray(entries).view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.ravel(), "zstd", asbytes=True)


def _unpack(parcels: pa.Table, num_fields: int = 3) -> np.ndarray:
    arrays = [np.empty((num_fields, 0), np.int64)]
    for size, payload in zip(
        parcels["entries"].to_pylist(), parcels["parcel"].to_pylist()
    ):
        byte_planes = np.frombuffer(
            pa.decompress(payload, num_fields * 8 * size, "zstd"), np.uint8
        )
        arrays.append(
            byte_planes.reshape(8, -1)
            .T.ravel()
            .view(np.int64)
            .reshape(num_fields, size)
        )
    return np.concatenate(arrays, axis=1)
