"""Substring deduplication: remove exact and near-duplicate passages of earlier documents.

Seeds are all word k-mers, with k small enough that some survive wherever a passage is edited. Every
occurrence of a seed is joined to its first occurrence in the corpus, so the number of comparisons
is linear in the number of documents sharing a passage. A document's matches with each source are
chained collinearly, and each chain is aligned against only the source range it needs.

The document where a seed first occurs may contain less of a passage than a later one, or only quote
it. Runs of shared seeds where no chain verifies a passage are therefore self-joined in a second
pass, on two kinds of key: seed pairs up to a passage length apart, which tolerate edits but do not
fit in shorter quotes, and passage-length seeds, which cover every word of an exact duplicate.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.llm.chaining import Match, align, chains, find_similar_segments
from watchlake.llm.collisions import (
    KeyBatch,
    find_first_occurrences,
    find_duplicate_keys,
)
from watchlake.llm.documents import Columns, map_chunks, texts, filter_by_ids
from watchlake.llm.words import (
    WHITESPACE,
    Words,
    hash_ngrams,
    to_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from watchlake.operators.lookups import lookup_table
from watchlake.sources.scratch import materialize, materialize_with_metrics

_BYTES_PER_WORD = 5
_PAIRS_PER_SEED = 4
_CHAIN_SCHEMA = "source_id long, low int, high int, matches array<array<int>>"
_DOC_CHAINS_SCHEMA = f"doc_id long, chains array<struct<{_CHAIN_SCHEMA}>>"
_RUNS_TYPE = "array<struct<start int, places int>>"
_CHAIN_RESULT_SCHEMA = (
    f"{_DOC_CHAINS_SCHEMA}, unproven {_RUNS_TYPE}, unsettled {_RUNS_TYPE}"
)
_PASSAGE_SCHEMA = "start int, end int, source_id long, source_start int, source_end int, identity double"
_RESULT_SCHEMA = f"doc_id long, text string, n_removed long, passages array<struct<{_PASSAGE_SCHEMA}>>"


class Passage(NamedTuple):
    """A duplicated word range, its range in the source, and the fraction of words that match."""

    start: int
    end: int
    source_id: int
    source_start: int
    source_end: int
    identity: float


class _Chain(NamedTuple):
    """A chain of matches against ``words``, the source's word hashes starting at offset ``low``."""

    source_id: int
    low: int
    matches: list[Match]
    words: np.ndarray


Anchor = tuple[int, int, int, int]
Span = TypeVar("Span", Match, Passage)


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for detecting duplicate passages.

    A passage needs at least ``min_words`` words, with at least the fraction ``identity`` matching
    its source. Chaining costs ``gap_cost`` per skipped word and allows gaps of up to ``max_gap``.
    """

    min_words: int = 50
    identity: float = 0.8
    gap_cost: float = 0.1
    max_gap: int = 32

    def __post_init__(self):
        if not 0 < self.identity < 1 or self.min_words < 1:
            raise ValueError(
                "A passage must hold a word, and its identity lie between 0 and 1."
            )

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the longest exact match guaranteed in a passage, wherever it is edited."""
        return min(
            math.ceil(num_matched / num_runs)
            for num_matched, num_runs in self._worst_cases()
        )

    @cached_property
    def least_seeds(self) -> int:
        """The minimum number of seeds that a passage shares with its source."""
        return min(
            num_matched - num_runs * (self.seed_words - 1)
            for num_matched, num_runs in self._worst_cases()
        )

    def _worst_cases(self) -> Iterator[tuple[int, int]]:
        """Yield (minimum matching words, maximum runs) for passage lengths too short to halve."""
        for length in range(self.min_words, 2 * self.min_words):
            num_matched = math.ceil(round(length * self.identity, 9))
            yield num_matched, length - num_matched + 1

    def is_long(self, span: Match | Passage) -> bool:
        """Return whether the span has at least ``min_words`` words."""
        return span.end - span.start >= self.min_words

    def could_agree(self, num_matched: int) -> bool:
        """Return whether ``num_matched`` matching words suffice for a minimum-length passage."""
        return num_matched / self.min_words >= self.identity

    def accepts(self, passage: Passage) -> bool:
        """Return whether the passage meets the length and identity thresholds."""
        return self.is_long(passage) and passage.identity >= self.identity


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages from each ``text`` that also occur in a document with a smaller ``doc_id``.

    ``passages`` lists their end-exclusive word ranges in the document and in its source; ranges can
    overlap. ``n_removed`` counts the removed words. Words are split on ASCII whitespace, with A-Z
    lower-cased. First occurrences, repeats within one document and texts shorter than a passage are
    kept. Every word in an exact ``min_words``-word match with an earlier document is removed,
    barring 63-bit hash collisions. A near-duplicate is compared with the documents where its seeds
    or seed pairs first occur, and is kept if none of them contains the passage.
    """
    docs = texts(docs)
    total_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    extract_seeds = partial(_extract_seeds, rule)
    anchors = find_first_occurrences(
        docs, extract_seeds, total_bytes // _BYTES_PER_WORD, rule.seed_words
    )
    chained = materialize(
        map_chunks(anchors, partial(_chain_anchors, rule), _CHAIN_RESULT_SCHEMA)
    )
    all_chains = chained.select("doc_id", "chains").union(
        _find_paired_seed_chains(chained, docs, rule)
    )
    chains_by_doc = (
        _with_source_words(all_chains.select("doc_id", F.inline("chains")), docs)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("source_id", "low", "matches", "words")).alias(
                "chains"
            )
        )
    )
    joined = docs.join(chains_by_doc, "doc_id", "left")
    joined = joined.join(_find_long_anchors(chained, docs, rule), "doc_id", "left")
    return map_chunks(joined, partial(_remove_passages, rule), _RESULT_SCHEMA)


def _extract_seeds(rule: PassageRule, chunk: pa.RecordBatch) -> KeyBatch:
    """Return the hash of every seed, tagged with its word position in the document."""
    words = split_words(chunk["text"], WHITESPACE)
    ngrams = hash_ngrams(words.hashes(), rule.seed_words)
    offsets = np.flatnonzero(words.remaining() >= rule.seed_words)
    rows = words.owners()[offsets]
    return KeyBatch(ngrams[offsets], rows, offsets - words.bounds[rows])


def _find_anchors(seeds: DataFrame, seed_length: int) -> DataFrame:
    """Collect each document's shared seeds as (start, end, source_id, source_start) anchors.

    The source is the first document that contains the seed.
    """
    seeds = materialize(seeds)
    first_occurrences = (
        seeds.groupBy("key")
        .agg(
            F.min(F.struct("doc_id", "tag")).alias("first"),
            F.max("doc_id").alias("last"),
        )
        .filter(F.col("first.doc_id") < F.col("last"))
        .selectExpr("key", "first.doc_id AS source_id", "first.tag AS source_start")
    )
    start = F.col("tag").alias("start")
    end = (F.col("tag") + seed_length).alias("end")
    anchor = F.struct(start, end, "source_id", "source_start")
    return (
        seeds.join(lookup_table(first_occurrences), "key")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(anchor)).alias("anchors"))
    )


def _chain_anchors(rule: PassageRule, batch: pa.RecordBatch) -> Columns:
    """Chain each document's matches with earlier documents and find runs needing a second pass."""
    chains_by_doc, unverified, unresolved = [], [], []
    for doc_id, anchors in zip(
        batch["doc_id"].to_pylist(), _decode_anchors(batch["anchors"])
    ):
        earlier = _filter_earlier_anchors(doc_id, anchors)
        candidates = _filter_candidate_anchors(anchors, rule)
        matches = _matches(
            candidates
            if earlier == anchors
            else _filter_candidate_anchors(earlier, rule)
        )
        chains_by_doc.append(
            [
                row
                for item in matches.items()
                for row in _chains_with_source_ranges(*item, rule)
            ]
        )
        unverified.append(_find_unverified_runs(anchors, matches, rule))
        unresolved.append(_find_unresolved_runs(candidates, chains_by_doc[-1], rule))
    return dict(
        doc_id=batch["doc_id"],
        chains=chains_by_doc,
        unproven=unverified,
        unsettled=unresolved,
    )


def _chains_with_source_ranges(
    source_id: int, matches: list[Match], rule: PassageRule
) -> Iterator[tuple]:
    """Yield each chain with the source range, ``low`` to ``high``, to align it against."""
    margin = rule.min_words + rule.max_gap
    if len(matches) > 1:
        matches = list(
            {
                *_minimal_span_cover(matches),
                *_minimal_span_cover(filter(rule.is_long, matches)),
            }
        )
    for chain in chains(matches, rule.gap_cost, rule.max_gap):
        low, high = (
            max(chain[0].source_start - margin, 0),
            chain[-1].source_end + margin,
        )
        yield source_id, low, high, [
            [start, source_start - low, length] for start, source_start, length in chain
        ]


def _find_unverified_runs(
    anchors: Sequence[Anchor], matches: dict[int, list[Match]], rule: PassageRule
) -> list[tuple[int, int]]:
    """Return runs of start positions of possible exact duplicates that no single match covers."""
    trim = rule.min_words - rule.seed_words
    start_ranges = [
        (start, end - trim)
        for start, end in _seed_start_ranges(anchors, rule)
        if end - start > trim
    ]
    long_matches = (
        match
        for source_matches in matches.values()
        for match in filter(rule.is_long, source_matches)
    )
    return _subtract_spans(
        start_ranges,
        ((match.start, match.end - rule.min_words + 1) for match in long_matches),
    )


def _find_unresolved_runs(
    anchors: Sequence[Anchor], doc_chains: Iterable[tuple], rule: PassageRule
) -> list[tuple[int, int]]:
    """Return runs of shared seeds outside the passages that the chains verify without alignment."""
    passages = (
        _build_passage(segment, source_id, low)
        for source_id, low, _, matches in doc_chains
        if len(matches) > 1 or matches[0][2] >= rule.min_words
        for segment in find_similar_segments(
            [Match(*match) for match in matches], rule.identity
        )
    )
    verified = (
        (passage.start, passage.end - rule.seed_words + 1)
        for passage in filter(rule.accepts, passages)
    )
    return _subtract_spans(_seed_start_ranges(anchors, rule), verified)


def _seed_start_ranges(anchors: Sequence[Anchor], rule: PassageRule) -> list[list[int]]:
    """Merge the seed start positions of sorted anchors into [start, end) ranges."""
    runs, trim = [], rule.seed_words - 1
    for start, end, _, _ in anchors:
        if not runs or start > runs[-1][1]:
            runs.append([start, end - trim])
        elif end - trim > runs[-1][1]:
            runs[-1][1] = end - trim
    return runs


def _subtract_spans(
    spans: Sequence[Sequence[int]], excluded: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Subtract ``excluded`` from the sorted ``spans``, returning (start, length) runs."""
    if not spans:
        return []
    runs = []
    pending = sorted(excluded, reverse=True)
    cursor = 0
    for start, end in spans:
        cursor = max(cursor, start)
        while pending and pending[-1][0] < end:
            low, high = pending.pop()
            if cursor < low:
                runs.append((cursor, low - cursor))
            cursor = max(cursor, high)
        if cursor < end:
            runs.append((cursor, end - cursor))
    return runs


def _find_paired_seed_chains(
    chained: DataFrame, docs: DataFrame, rule: PassageRule
) -> DataFrame:
    """Chain unresolved seeds against the documents where their seed pairs first occur."""
    unresolved_docs, num_positions = _select_docs_with_runs(chained, docs, "unsettled")
    extract_pairs = partial(_extract_paired_seeds, rule)
    anchors = find_first_occurrences(
        unresolved_docs, extract_pairs, num_positions * _PAIRS_PER_SEED, rule.seed_words
    )
    anchors = anchors.join(chained.select("doc_id", "chains").hint("merge"), "doc_id")
    return materialize(
        map_chunks(anchors, partial(_chain_remaining_anchors, rule), _DOC_CHAINS_SCHEMA)
    )


def _extract_paired_seeds(rule: PassageRule, chunk: pa.RecordBatch) -> KeyBatch:
    """Pair each unresolved seed with a later one in each distance band, as in randstrobes.

    The second seed is selected by the two hashes rather than by distance, which edits can change.
    """
    words = split_words(chunk["text"], WHITESPACE)
    rows, positions = _run_positions(chunk["unsettled"], words, rule.seed_words)
    ngrams = hash_ngrams(words.hashes(), rule.seed_words)
    offsets = words.bounds[rows] + positions
    is_unresolved = np.zeros(len(ngrams) + rule.min_words, bool)
    is_unresolved[offsets] = True
    seed_hashes = mix(ngrams[offsets])
    remaining_words = words.counts()[rows] - positions
    pairs = []
    distances = np.arange(1, rule.min_words - rule.seed_words + 1)
    # Skip the nearest band: seeds that close share a phrase, so pairing them adds no information.
    for band in np.array_split(distances, _PAIRS_PER_SEED + 1)[1:]:
        keys = np.zeros(len(offsets), np.uint64)
        for distance in band:
            indices = np.flatnonzero(
                is_unresolved[offsets + distance] & (distance < remaining_words)
            )
            keys[indices] = np.maximum(
                keys[indices],
                seed_hashes[indices] ^ ngrams[offsets[indices] + distance],
            )
        indices = np.flatnonzero(keys)
        seed_hashes = mix(seed_hashes)
        pairs.append((mix(keys[indices]), rows[indices], positions[indices]))
    return KeyBatch(*map(np.concatenate, zip(*pairs)))


def _chain_remaining_anchors(rule: PassageRule, batch: pa.RecordBatch) -> Columns:
    """Chain the anchors not already covered by the document's ``chains``."""
    chains_by_doc = []
    doc_ids = batch["doc_id"].to_pylist()
    anchors_by_doc = _decode_anchors(batch["anchors"])
    for doc_id, anchors, existing_chains in zip(
        doc_ids, anchors_by_doc, batch["chains"].to_pylist()
    ):
        covered = defaultdict(list)
        for chain in existing_chains:
            for start, source_start, length in chain["matches"]:
                diagonal = chain["source_id"], chain["low"] + source_start - start
                covered[diagonal].append((start, start + length))
        matches = _matches(
            (start, end, source_id, source_start)
            for start, end, source_id, source_start in _filter_earlier_anchors(
                doc_id, anchors
            )
            if not any(
                low <= start and end <= high
                for low, high in covered[source_id, source_start - start]
            )
        )
        chains_by_doc.append(
            [
                row
                for item in matches.items()
                for row in _chains_with_source_ranges(*item, rule)
            ]
        )
    return {"doc_id": batch["doc_id"], "chains": chains_by_doc}


def _select_docs_with_runs(
    chained: DataFrame, docs: DataFrame, runs_col: str
) -> tuple[DataFrame, int]:
    """Return the documents with a non-empty ``runs_col``, and the total length of their runs."""
    num_positions = F.aggregate(f"{runs_col}.places", F.lit(0), lambda acc, x: acc + x)
    doc_runs, metrics = materialize_with_metrics(
        chained.filter(F.size(runs_col) > 0).select("doc_id", runs_col),
        places=F.zeroifnull(F.sum(num_positions)),
    )
    return filter_by_ids(docs, doc_runs).join(doc_runs, "doc_id"), metrics["places"]


def _run_positions(
    runs: pa.ListArray, words: Words, seed_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``runs`` into rows and word positions, keeping those where a full seed fits."""
    starts, lengths = (field.to_numpy() for field in runs.flatten().flatten())
    rows = np.arange(len(runs)).repeat(runs.value_lengths().to_numpy()).repeat(lengths)
    positions = concat_ranges(starts, lengths)
    in_bounds = positions + seed_length <= words.counts()[rows]
    return rows[in_bounds], positions[in_bounds]


def _find_long_anchors(
    chained: DataFrame, docs: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find passage-length anchors at the unverified positions.

    A passage's first occurrence is always included, since no match can verify it.
    """
    unverified_docs, num_positions = _select_docs_with_runs(chained, docs, "unproven")
    seeds = find_duplicate_keys(
        unverified_docs,
        partial(_extract_long_seeds, rule),
        num_positions,
        shorten=False,
    )
    return _find_anchors(seeds, rule.min_words)


def _extract_long_seeds(rule: PassageRule, chunk: pa.RecordBatch) -> KeyBatch:
    words = split_words(chunk["text"], WHITESPACE)
    rows, positions = _run_positions(chunk["unproven"], words, rule.min_words)
    ngrams = hash_ngrams(words.hashes(), rule.seed_words)
    offsets = words.bounds[rows] + positions
    keys = ngrams[offsets + rule.min_words - rule.seed_words]
    for step in range(0, rule.min_words - rule.seed_words, rule.seed_words):
        keys = mix(keys) + ngrams[offsets + step]
    return KeyBatch(mix(keys), rows, positions)


def _list_slices(list_array: pa.ListArray) -> list[slice]:
    """Return each list's slice of the flattened values, treating null lists as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return [slice(*bounds) for bounds in pairwise(lengths_to_offsets(lengths).tolist())]


def _decode_anchors(list_array: pa.ListArray) -> Iterator[list[Anchor]]:
    """Decode an Arrow list column into one list of anchors per row."""
    fields = np.stack([field.to_numpy() for field in list_array.flatten().flatten()])
    return (
        list(zip(*fields[:, row_slice].tolist()))
        for row_slice in _list_slices(list_array)
    )


def _decode_chains(list_array: pa.ListArray) -> Iterator[list[_Chain]]:
    """Decode each row's chains, converting whole columns because Arrow scalar access is slow."""
    source_ids, source_offsets, matches, words = list_array.flatten().flatten()
    flat_matches = list(
        map(Match._make, matches.flatten().flatten().to_numpy().reshape(-1, 3).tolist())
    )
    hashes = words.flatten().to_numpy()
    sources = source_ids.to_numpy().tolist(), source_offsets.to_numpy().tolist()
    flat_chains = [
        _Chain(source_id, low, flat_matches[match_slice], hashes[word_slice])
        for source_id, low, match_slice, word_slice in zip(
            *sources, _list_slices(matches), _list_slices(words)
        )
    ]
    return (flat_chains[row_slice] for row_slice in _list_slices(list_array))


def _filter_earlier_anchors(doc_id: int, anchors: Sequence[Anchor]) -> list[Anchor]:
    """Return the anchors whose source is an earlier document."""
    return [anchor for anchor in anchors if anchor[2] < doc_id]


def _filter_candidate_anchors(
    anchors: Sequence[Anchor], rule: PassageRule
) -> list[Anchor]:
    """Keep anchors in runs with enough seeds for a passage, across all sources or within one."""
    by_source = defaultdict(list)
    for anchor in anchors:
        by_source[anchor[2]].append(anchor)
    candidates = set(_filter_by_seed_count(anchors, rule.seed_words, rule))
    for source_anchors in by_source.values():
        if len(source_anchors) > 1 and not candidates.issuperset(source_anchors):
            candidates.update(
                _filter_by_seed_count(source_anchors, rule.min_words, rule)
            )
    return sorted(candidates)


def _filter_by_seed_count(
    anchors: Sequence[Anchor], max_gap: int, rule: PassageRule
) -> Iterator[Anchor]:
    """Yield anchors from runs with enough seeds for a passage. Gaps over ``max_gap`` end a run."""
    run_start = num_seeds = max_end = 0
    for next_index, (start, end, _, _) in enumerate(anchors, 1):
        num_seeds = num_seeds + end - start - rule.seed_words + 1
        max_end = max(max_end, end)
        if next_index == len(anchors) or anchors[next_index][0] - max_end > max_gap:
            if num_seeds >= rule.least_seeds:
                yield from anchors[run_start:next_index]
            run_start, num_seeds = next_index, 0


def _matches(anchors: Iterable[Anchor]) -> dict[int, list[Match]]:
    """Merge adjacent or overlapping seeds on each diagonal into exact matches, keyed by source."""
    diagonals: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
    for start, end, source_id, source_start in anchors:
        runs = diagonals[source_id, source_start - start]
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    matches = defaultdict(list)
    for (source_id, shift), runs in diagonals.items():
        matches[source_id] += [
            Match(start, start + shift, end - start) for start, end in runs
        ]
    return matches


def _minimal_span_cover(spans: Iterable[Span]) -> list[Span]:
    """Return the smallest subset of spans that covers the same words, sorted by start."""
    cover: list[Span] = []
    for span in sorted(spans, key=lambda x: (x.start, -x.end, x)):
        if not cover or span.end > cover[-1].end:
            if len(cover) > 1 and span.start <= cover[-2].end:
                cover.pop()
            cover.append(span)
    return cover


def _with_source_words(doc_chains: DataFrame, docs: DataFrame) -> DataFrame:
    def hash_words(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"], WHITESPACE)
        hashes = to_list_array(words.hashes().astype(np.int32), words.counts())
        return {"source_id": chunk["doc_id"], "words": hashes}

    source_docs = filter_by_ids(
        docs, doc_chains.select(F.col("source_id").alias("doc_id")).distinct()
    )
    source_words = map_chunks(
        source_docs, hash_words, "source_id long, words array<int>"
    )
    word_slice = F.slice("words", F.col("low") + 1, F.col("high") - F.col("low"))
    return doc_chains.join(source_words.hint("merge"), "source_id").withColumn(
        "words", word_slice
    )


def _remove_passages(rule: PassageRule, chunk: pa.RecordBatch) -> Columns:
    output_texts = chunk["text"].cast(pa.binary()).to_pylist()
    removed_counts = [0] * len(chunk)
    passages = [[] for _ in output_texts]
    rows = np.flatnonzero(
        np.logical_or(chunk["chains"].is_valid(), chunk["anchors"].is_valid())
    )
    words = split_words(chunk["text"].take(rows), WHITESPACE)
    hashes = words.hashes().astype(np.int32)
    candidates = chunk.drop_columns("text").take(rows)
    ids_and_chains = candidates["doc_id"].to_pylist(), _decode_chains(
        candidates["chains"]
    )
    for row, (start, end), doc_id, doc_chains, anchors in zip(
        rows.tolist(),
        pairwise(words.bounds.tolist()),
        *ids_and_chains,
        _decode_anchors(candidates["anchors"]),
    ):
        doc_passages = list(
            _find_passages(hashes[start:end].tolist(), doc_chains, rule)
        )
        exact_matches = _matches(_filter_earlier_anchors(doc_id, anchors))
        doc_passages += [
            _build_passage([match], source_id, 0)
            for source_id in exact_matches
            for match in exact_matches[source_id]
        ]
        if not doc_passages:
            continue
        passages[row], is_duplicate = _minimal_span_cover(doc_passages), np.zeros(
            end - start, bool
        )
        for passage in passages[row]:
            is_duplicate[passage.start : passage.end] = True
        output_texts[row] = _remove_words(
            output_texts[row], words.starts[start:end], is_duplicate
        )
        removed_counts[row] = is_duplicate.sum()
    return {
        "doc_id": chunk["doc_id"],
        "text": output_texts,
        "n_removed": removed_counts,
        "passages": passages,
    }


def _find_passages(
    doc_words: list[int], doc_chains: Iterable[_Chain], rule: PassageRule
) -> Iterator[Passage]:
    """Align each chain with its source and yield the duplicate passages.

    These include the best segments and those that only qualify with lower-identity regions added.
    Long exact matches are also yielded on their own, as alignment may clip them in repetitive text.
    """
    covered = bytearray(len(doc_words))
    for chain in sorted(doc_chains, key=_chain_sort_key):
        source, matches, source_words = (
            (chain.source_id, chain.low),
            chain.matches,
            chain.words.tolist(),
        )
        low = max(matches[0].start - matches[0].source_start - rule.min_words, 0)
        high = (
            matches[-1].end
            + len(source_words)
            - matches[-1].source_end
            + rule.min_words
        )
        if covered.find(0, low, high) < 0:
            continue
        passages = [
            _build_passage([match], *source)
            for match in filter(rule.is_long, matches)
            if doc_words[match.start : match.end]
            == source_words[match.source_start : match.source_end]
        ]
        if not passages and not _has_enough_word_overlap(
            doc_words[low:high], source_words, rule
        ):
            continue
        blocks = align(
            matches, doc_words, source_words, max(rule.min_words, rule.max_gap)
        )
        if not rule.could_agree(sum(block.length for block in blocks)):
            continue
        strict_passages, relaxed_passages = (
            [
                _build_passage(segment, *source)
                for segment in find_similar_segments(blocks, identity)
            ]
            for identity in (rule.identity, rule.identity**2)
        )
        passages += list(filter(rule.accepts, strict_passages)) or _accepted_spans(
            blocks, source, rule
        )
        passages += filter(rule.accepts, relaxed_passages)
        for passage in passages:
            covered[passage.start : passage.end] = b"\1" * (passage.end - passage.start)
        yield from passages


def _chain_sort_key(chain: _Chain) -> tuple:
    return -len(chain.words), chain.source_id, chain.low, chain.matches[0]


def _has_enough_word_overlap(
    doc_words: list[int], source_words: list[int], rule: PassageRule
) -> bool:
    """Return whether any window of ``min_words`` or more has enough source words, in any order."""
    in_source = bytes(map(set(source_words).__contains__, doc_words))
    if not rule.could_agree(in_source.count(1)):
        return False
    scores = lengths_to_offsets(
        np.frombuffer(in_source, np.uint8)
    ) - rule.identity * np.arange(len(doc_words) + 1)
    gains = scores[rule.min_words :] - np.minimum.accumulate(scores)[: -rule.min_words]
    return bool((gains > -1e-6).any())


def _accepted_spans(
    blocks: Sequence[Match], source: tuple[int, int], rule: PassageRule
) -> Iterator[Passage]:
    """Yield the longest valid passage, if any, that starts at each alignment block."""
    ends = np.array([block.end for block in blocks])
    source_ends = np.array([block.source_end for block in blocks])
    cum_matched = lengths_to_offsets([block.length for block in blocks])
    for first, block in enumerate(blocks):
        if not rule.could_agree(cum_matched[-1] - cum_matched[first]):
            return
        min_end_index = bisect_left(ends, block.start + rule.min_words)
        lengths = np.maximum(
            ends[min_end_index:] - block.start,
            source_ends[min_end_index:] - block.source_start,
        )
        valid_ends = np.flatnonzero(
            (cum_matched[min_end_index + 1 :] - cum_matched[first]) / lengths
            >= rule.identity
        )
        if len(valid_ends):
            yield _build_passage(
                blocks[first : min_end_index + valid_ends[-1] + 1], *source
            )


def _build_passage(
    blocks: Sequence[Match], source_id: int, source_offset: int
) -> Passage:
    start, end = blocks[0].start, blocks[-1].end
    source_start = source_offset + blocks[0].source_start
    source_end = source_offset + blocks[-1].source_end
    identity = sum(block.length for block in blocks) / max(
        end - start, source_end - source_start
    )
    return Passage(start, end, source_id, source_start, source_end, identity)


def _remove_words(
    text: bytes, word_starts: np.ndarray, is_duplicate: np.ndarray
) -> bytes:
    """Remove the words flagged in ``is_duplicate``, along with their trailing whitespace."""
    byte_lengths = np.diff(word_starts, prepend=0, append=len(text))
    return np.frombuffer(text, np.uint8)[
        np.append(True, ~is_duplicate).repeat(byte_lengths)
    ].tobytes()
