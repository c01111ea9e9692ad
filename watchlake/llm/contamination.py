"""Detect benchmark contamination in training data by winnowing (Schleimer, Wilkerson, Aiken, 2003).

Each window of words is fingerprinted by its minimum-hash k-gram. A document and a benchmark item
that share a window also share its fingerprint, so joining on fingerprints has no false negatives.
Each fingerprint includes its context words. A hit is extended while the contexts match, and counts
only if it spans a full window. No text is shuffled.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.llm.documents import Columns, map_chunks, texts, exclude_by_ids
from watchlake.llm.words import (
    NOT_ALPHANUMERIC,
    hash_ngrams,
    to_list_array,
    concat_ranges,
    split_words,
    winnow,
)
from watchlake.sources.scratch import materialize, materialize_with_metrics

_GRAMS_PER_WINDOW = 5
_FILTER_BITS = 1 << 26
_FINGERPRINT_SCHEMA = "width int, hash long, place long, before array<long>, gram array<long>, after array<long>"


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_percent: int = 5,
) -> DataFrame:
    """Report ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` for each ``doc_id``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is split into words on ASCII
    punctuation, whitespace and control characters, with A-Z lower-cased, and words are compared as
    64-bit hashes. A window is ``window_words`` consecutive words of an item, or the whole item if
    shorter; items without words have no windows. A document word is a hit if a matching window
    covers it. A document is contaminated if it has hits and they make up at least
    ``threshold_percent`` percent of its words. Item ids are deduplicated and cast to strings; items
    with a null id contribute hits but are not listed.
    """
    items = benchmark.select(
        F.lit(0).alias("doc_id"), "text", F.col("item_id").cast("string")
    )
    items, metrics = materialize_with_metrics(
        _compute_fingerprints(
            texts(items, "item_id"),
            "item_id string",
            partial(_select_benchmark_fingerprints, window_words),
        ),
        widths=F.collect_set(F.least("n_words", F.lit(window_words))),
    )
    benchmark_fingerprints = items.select("item_id", F.inline("prints"))
    select_fingerprints = partial(
        _select_document_fingerprints,
        sorted(set(metrics["widths"]) - {0}),
        _build_bloom_filter(benchmark_fingerprints),
    )
    fingerprinted_docs = materialize(
        _compute_fingerprints(texts(docs), "doc_id long", select_fingerprints)
    )
    hits = _aggregate_hits_by_document(
        _extend_hits(
            fingerprinted_docs.select("doc_id", F.inline("prints")),
            benchmark_fingerprints,
        )
    )
    n_hit = F.zeroifnull("n_hit")
    return fingerprinted_docs.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_percent: int = 5,
) -> DataFrame:
    """Drop contaminated documents, preserving all columns."""
    report = contamination_report(docs, benchmark, window_words, threshold_percent)
    return exclude_by_ids(docs, report.filter("contaminated"))


class _TokenizedChunk:
    """A chunk of tokenized texts that can be fingerprinted at any window width."""

    def __init__(self, chunk: pa.Array):
        self.words = split_words(chunk, NOT_ALPHANUMERIC)
        self.hashes, self.remaining = self.words.hashes(), self.words.remaining()

    def fingerprints(
        self, width: int, start_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return (width, hash, position) rows for windows starting where ``start_mask`` is true."""
        gram_hashes = hash_ngrams(self.hashes, width - _margin(width))
        positions = winnow(
            gram_hashes, _margin(width) + 1, (self.remaining >= width) & start_mask
        )
        return np.stack(
            [
                np.full_like(positions, width),
                gram_hashes[positions].view(np.int64),
                positions,
            ],
            1,
        )

    def described(self, fingerprints: list[np.ndarray]) -> pa.ListArray:
        """Group fingerprints by text, adding k-gram and context words; ``before`` is reversed."""
        fingerprints = np.concatenate([np.zeros((0, 3), np.int64), *fingerprints])
        widths, hashes, positions = fingerprints[np.argsort(fingerprints[:, 2])].T
        rows = np.searchsorted(self.words.bounds, positions, "right") - 1
        text_offsets = positions - self.words.bounds[rows]
        margins = _margin(widths)
        gram_lengths = widths - margins
        before_lengths = np.minimum(margins, text_offsets)
        after_lengths = np.minimum(margins, self.remaining[positions] - gram_lengths)
        word_hashes = self.hashes.view(np.int64)
        fields = {
            "width": widths.astype(np.int32),
            "hash": hashes,
            "place": text_offsets,
            "before": to_list_array(
                word_hashes[-concat_ranges(1 - positions, before_lengths)],
                before_lengths,
            ),
            "gram": to_list_array(
                word_hashes[concat_ranges(positions, gram_lengths)], gram_lengths
            ),
            "after": to_list_array(
                word_hashes[concat_ranges(positions + gram_lengths, after_lengths)],
                after_lengths,
            ),
        }
        structs = pa.RecordBatch.from_pydict(fields).to_struct_array()
        return to_list_array(
            structs, np.bincount(rows, minlength=len(self.words.counts()))
        )


def _margin(width):
    """Return the window width minus the k-gram length. Short windows use half for the k-gram."""
    return np.minimum(width // 2, _GRAMS_PER_WINDOW - 1)


def _select_benchmark_fingerprints(
    window_words: int, chunk: _TokenizedChunk
) -> list[np.ndarray]:
    widths = np.minimum(chunk.words.counts(), window_words)[chunk.words.owners()]
    return [chunk.fingerprints(width, widths == width) for width in np.unique(widths)]


def _select_document_fingerprints(
    widths: list[int], known: np.ndarray, chunk: _TokenizedChunk
) -> list[np.ndarray]:
    candidates = []
    for width in widths:
        fingerprints = chunk.fingerprints(width)
        bits = fingerprints[:, 1] % _FILTER_BITS
        candidates.append(fingerprints[known[bits >> 6] >> (bits & 63) & 1 == 1])
    return candidates


def _compute_fingerprints(
    df: DataFrame,
    key: str,
    select_fingerprints: Callable[[_TokenizedChunk], list[np.ndarray]],
) -> DataFrame:
    key_column = key.split()[0]

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        chunk = _TokenizedChunk(batch["text"])
        fingerprints = chunk.described(select_fingerprints(chunk))
        return {
            key_column: batch[key_column],
            "n_words": chunk.words.counts(),
            "prints": fingerprints,
        }

    return map_chunks(
        df,
        fingerprint_batch,
        f"{key}, n_words long, prints array<struct<{_FINGERPRINT_SCHEMA}>>",
    )


def _build_bloom_filter(known: DataFrame) -> np.ndarray:
    """Build an 8 MiB single-hash Bloom filter to drop most unmatched fingerprints before the join.

    A larger benchmark only increases the false positive rate.
    """
    bits = known.select(F.pmod("hash", F.lit(_FILTER_BITS)).cast("int").alias("bit"))
    bitmasks = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, bit))")
    )
    indices, values = bitmasks.toArrow().columns
    bloom_filter = np.zeros(_FILTER_BITS // 64, np.int64)
    bloom_filter[indices.to_numpy()] = values.to_numpy()
    return bloom_filter


def _extend_hits(fingerprints: DataFrame, known: DataFrame) -> DataFrame:
    """Return the word spans, ``start`` to ``end``, that documents share with benchmark items."""

    def count_matching_words(side: str) -> Column:
        is_equal = F.zip_with(
            side,
            f"item_{side}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    join_keys = ["width", "hash", "gram"]
    known = known.selectExpr(
        *join_keys, "item_id", "before AS item_before", "after AS item_after"
    )
    start = F.col("place") - count_matching_words("before")
    end = F.col("place") + F.size("gram") + count_matching_words("after")
    return (
        fingerprints.join(known.hint("merge"), join_keys)
        .withColumns({"start": start, "end": end})
        .filter(F.col("end") - F.col("start") >= F.col("width"))
        .select("doc_id", "item_id", "start", "end")
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("end") - F.greatest("start", previous_max_end), F.lit(0)
    )
    item_ids = F.sort_array(F.collect_set("item_id"))
    return (
        hits.withColumn("fresh", new_hit_count)
        .groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"), item_ids.alias("item_ids"))
    )
