"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, HeLI, 2016).

A word in any language's vocabulary is scored by its log frequency in each language.
Out-of-vocabulary (OOV) words back off to the mean score of their longest known character n-grams.
Each text is assigned the language with the highest total word score.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.llm.documents import Columns, map_chunks, texts
from watchlake.llm.words import (
    NOT_ALPHABETIC,
    hash_ngrams,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from watchlake.operators.lookups import lookup_table
from watchlake.sources.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"

_WHOLE_WORD = 0
_FEATURES_SCHEMA = "lang string, length int, key long, count long"


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram log frequencies in compressed sparse row (CSR) layout.

    Entries for the feature with hash ``keys[i]`` occupy the slice ``bounds[i]:bounds[i + 1]``.
    For each entry, ``columns`` holds the language index and ``gains`` holds the log frequency
    relative to the baseline for unseen features. If these arrays hold only the common features,
    ``all_features`` contains every ``key`` with its ``entries``.
    """

    languages: list[str]
    keys: np.ndarray
    bounds: np.ndarray
    columns: np.ndarray
    gains: np.ndarray
    longest_gram: int
    all_features: DataFrame | None = None

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Return a row of in-memory gains per word; zeros if it is empty or has no known letters."""
        scores, is_known = self.mean_gains(
            hash_strings(words), np.arange(len(words)), len(words)
        )
        oov_indices = np.flatnonzero(
            ~is_known & (pc.binary_length(words).to_numpy() > 0)
        )
        for length in range(self.longest_gram, 0, -1):
            ngrams, word_indices = _hash_character_ngrams(
                words.take(oov_indices), length
            )
            scores[oov_indices], is_known = self.mean_gains(
                ngrams, word_indices, len(oov_indices)
            )
            oov_indices = oov_indices[~is_known]
        return scores

    def mean_gains(
        self, hashes: np.ndarray, word_indices: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gains over its known features, and a mask of words that have any."""
        unique_keys, inverse = np.unique(hashes.view(np.int64), return_inverse=True)
        starts, ends = (
            np.searchsorted(self.keys, unique_keys, side) for side in ("left", "right")
        )
        starts, sizes = (
            self.bounds[starts][inverse],
            (self.bounds[ends] - self.bounds[starts])[inverse],
        )
        entries = concat_ranges(starts, sizes)
        n_languages = len(self.languages)
        flat_indices = word_indices.repeat(sizes) * n_languages + self.columns[entries]
        sums = np.bincount(
            flat_indices, self.gains[entries], n_words * n_languages
        ).reshape(n_words, n_languages)
        match_counts = np.bincount(word_indices[sizes > 0], minlength=n_words)
        return sums / np.maximum(match_counts, 1)[:, None], match_counts > 0


def fit_language_model(
    docs: DataFrame, max_ngram_length: int = 5, max_entries: int = 12_000_000
) -> LanguageModel:
    """Fit a model on word and n-gram counts from all documents with a non-null ``lang``.

    No features are pruned. The most common ones, up to ``max_entries`` entries, are held in
    memory, and the rest stay in a table in the shared scratch directory.
    """
    labeled_docs = texts(docs, "lang").filter(F.col("lang").isNotNull())
    word_counts = map_chunks(
        labeled_docs, _count_words, "lang string, text string, count long"
    )
    word_counts = word_counts.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    features = map_chunks(
        word_counts,
        lambda chunk: _count_features(chunk, max_ngram_length),
        _FEATURES_SCHEMA,
    )
    features = materialize(
        features.groupBy("lang", "length", "key").agg(F.sum("count").alias("n"))
    )
    totals = lookup_table(
        features.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    )
    totals_rows = totals.collect()
    languages = sorted({row.lang for row in totals_rows})
    min_frequency = max(len(totals_rows), 1) / max_entries
    unseen_frequency = (
        min([min_frequency, *(1 / row.total for row in totals_rows)]) / 10
    )
    frequency = F.col("n") / F.col("total")
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    gain = F.log(frequency / unseen_frequency).cast("float")
    entry = F.struct(language_index.cast("int").alias("column"), gain.alias("gain"))
    feature_table, metrics = materialize_with_metrics(
        features.join(totals, ["lang", "length"])
        .groupBy("key")
        .agg(
            F.collect_list(entry).alias("entries"),
            (F.avg(frequency) >= min_frequency).alias("common"),
        ),
        rare=F.count_if(~F.col("common")),
    )
    common_features = feature_table.filter("common").toArrow().sort_by("key")
    entries = common_features["entries"].combine_chunks()
    columns, gains = (field.to_numpy() for field in entries.flatten().flatten())
    keys = common_features["key"].to_numpy()
    bounds = lengths_to_offsets(entries.value_lengths().to_numpy())
    all_features = feature_table.drop("common") if metrics["rare"] else None
    return LanguageModel(
        languages, keys, bounds, columns, gains, max_ngram_length, all_features
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with its predicted language, ``lang_pred``, and a ``score`` from 0 to 1.

    Ties, such as for text in an unknown script, resolve to the first language in code point order.
    If the text has no letters or the model has no languages, the result is ``und`` with score 0.
    """
    docs = texts(docs)
    if not model.languages:
        defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        return docs.select("doc_id").withColumns(defaults)
    schema = "doc_id long, lang_pred string, score double"
    if model.all_features is None:
        return map_chunks(
            docs, lambda chunk: _identify_chunk_languages(chunk, model), schema
        )
    features, model = model.all_features, replace(model, all_features=None)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        totals = batch["gains"].flatten().to_numpy().reshape(-1, len(model.languages))
        return _select_best_language(
            batch["doc_id"], batch["size"].to_numpy(), totals, model
        )

    return map_chunks(
        _score_documents_with_join(docs, model, features), predict_batch, schema
    )


def _score_documents_with_join(
    docs: DataFrame, model: LanguageModel, features: DataFrame
) -> DataFrame:
    """Return each text's ``size`` and total ``gains``, scoring common words in memory, others by join."""
    schema = "doc_id long, size long, gains array<double>, others array<string>"
    doc_scores = map_chunks(
        docs, lambda chunk: _score_common_words(chunk, model), schema
    )
    doc_scores = materialize(
        doc_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_words = doc_scores.select("row", F.explode("others").alias("text"))
    word_scores = materialize(
        _score_words(rare_words.select("text").distinct(), model, features)
    )
    rare_gains = (
        rare_words.join(word_scores.hint("merge"), "text")
        .groupBy("row")
        .agg(_aggregate_per_language(F.sum, model))
    )
    gains = F.coalesce(F.zip_with("gains", "more", lambda x, y: x + y), "gains")
    doc_scores = doc_scores.join(rare_gains.toDF("row", "more"), "row", "left")
    return doc_scores.select("doc_id", "size", gains.alias("gains"))


def _score_words(
    words: DataFrame, model: LanguageModel, features: DataFrame
) -> DataFrame:
    """Return each word's ``text`` and ``gains``, backing off to the mean of its longest known n-grams."""
    gain_by_language = F.map_from_entries("entries")
    gains = [
        F.try_element_at(gain_by_language, F.lit(index))
        for index in range(len(model.languages))
    ]
    gains = F.array(*(F.zeroifnull(gain).cast("double") for gain in gains)).alias(
        "gains"
    )

    def add_join_keys(chunk: pa.RecordBatch) -> Columns:
        return {
            "text": chunk["text"],
            "key": hash_strings(chunk["text"]).view(np.int64),
        }

    words = map_chunks(words, add_join_keys, "text string, key long")
    words = materialize(words.join(features.hint("merge"), "key", "left").drop("key"))
    oov_words = words.filter(F.isnull("entries"))
    schema = "text string, length int, key long"
    backoff_scores = (
        map_chunks(
            oov_words,
            lambda chunk: _extract_backoff_ngrams(chunk["text"], model),
            schema,
        )
        .join(features.hint("merge"), "key")
        .select("text", "length", gains)
        .groupBy("text", "length")
        .agg(_aggregate_per_language(F.avg, model))
        .groupBy("text")
        .agg(F.max_by("gains", "length"))
    )
    return (
        words.filter(F.isnotnull("entries")).select("text", gains).union(backoff_scores)
    )


def _aggregate_per_language(
    aggregate: Callable[[Column], Column], model: LanguageModel
) -> Column:
    language_indices = range(len(model.languages))
    return F.array(
        *(aggregate(F.col("gains")[index]) for index in language_indices)
    ).alias("gains")


def _extract_backoff_ngrams(words: pa.Array, model: LanguageModel) -> Columns:
    """Extract each word's n-grams, longest first, down to the first length with an in-memory match."""
    batches, oov_indices = [], np.arange(len(words))
    for length in range(model.longest_gram, 0, -1):
        ngrams, word_indices = _hash_character_ngrams(words.take(oov_indices), length)
        batches.append(
            (
                oov_indices[word_indices],
                np.full(len(ngrams), length, np.int32),
                ngrams.view(np.int64),
            )
        )
        oov_indices = oov_indices[
            ~model.mean_gains(ngrams, word_indices, len(oov_indices))[1]
        ]
    word_indices, lengths, keys = map(np.concatenate, zip(*batches))
    return {"text": words.take(word_indices), "length": lengths, "key": keys}


def _score_common_words(chunk: pa.RecordBatch, model: LanguageModel) -> Columns:
    words = split_words(chunk["text"], NOT_ALPHABETIC)
    vocabulary = _normalize_tokens(words.vocabulary)
    doc_indices = words.owners()
    hashes = hash_strings(vocabulary)
    is_nonempty = pc.binary_length(vocabulary).to_numpy() > 0
    scores, is_known = model.mean_gains(hashes, np.arange(len(hashes)), len(hashes))
    totals = [
        np.bincount(doc_indices, gains[words.codes], len(chunk)) for gains in scores.T
    ]
    is_rare = (is_nonempty & ~is_known)[words.codes]
    rare_words = vocabulary.cast(pa.string()).take(words.codes[is_rare])
    return {
        "doc_id": chunk["doc_id"],
        "size": np.bincount(
            doc_indices[is_nonempty[words.codes]], minlength=len(chunk)
        ),
        "gains": np.stack(totals, axis=1).tolist(),
        "others": to_list_array(
            rare_words, np.bincount(doc_indices[is_rare], minlength=len(chunk))
        ),
    }


def _identify_chunk_languages(chunk: pa.RecordBatch, model: LanguageModel) -> Columns:
    words = split_words(chunk["text"], NOT_ALPHABETIC)
    vocabulary = _normalize_tokens(words.vocabulary)
    doc_indices = words.owners()

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values[words.codes], len(chunk))

    word_counts = sum_per_document(pc.binary_length(vocabulary).to_numpy() > 0)
    totals = np.stack(
        [sum_per_document(gains) for gains in model.score_words(vocabulary).T], axis=1
    )
    return _select_best_language(chunk["doc_id"], word_counts, totals, model)


def _select_best_language(
    doc_ids: pa.Array, word_counts: np.ndarray, totals: np.ndarray, model: LanguageModel
) -> Columns:
    # Words in a text are not independent, so confidence grows only with the square root of the count.
    logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
        np.maximum(word_counts, 1)
    )[:, None]
    best_indices = np.where(
        word_counts > 0, totals.argmax(axis=1), len(model.languages)
    )
    return {
        "doc_id": doc_ids,
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(best_indices),
        "score": (word_counts > 0) / np.exp(logits).sum(axis=1),
    }


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Lowercase the tokens and keep only letters and their combining marks."""
    tokens = pc.utf8_lower(tokens)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(tokens))
    cleaned = pc.replace_substring_regex(
        tokens.filter(has_non_alpha), r"^\PL+|[^\pL\pM]+", ""
    )
    return pc.replace_with_mask(tokens, has_non_alpha, cleaned)


def _count_words(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"], NOT_ALPHABETIC)
    languages = chunk["lang"].dictionary_encode()
    language_indices = languages.indices.to_numpy().astype(np.int64)[words.owners()]
    packed_keys, counts = np.unique(
        language_indices << 32 | words.codes, return_counts=True
    )
    vocabulary = _normalize_tokens(words.vocabulary).take(packed_keys & 0xFFFFFFFF)
    is_nonempty = pc.binary_length(vocabulary).to_numpy() > 0
    return {
        "lang": languages.dictionary.take(packed_keys[is_nonempty] >> 32),
        "text": vocabulary.filter(is_nonempty),
        "count": counts[is_nonempty],
    }


def _count_features(chunk: pa.RecordBatch, max_ngram_length: int) -> Columns:
    """Convert word counts to counts of word and n-gram hashes."""
    hashes_by_length = {
        _WHOLE_WORD: (hash_strings(chunk["text"]), np.arange(len(chunk)))
    }
    hashes_by_length |= {
        n: _hash_character_ngrams(chunk["text"], n)
        for n in range(1, max_ngram_length + 1)
    }
    feature_counts = pa.Table.from_batches(
        chunk.select(["lang", "count"])
        .take(word_indices)
        .append_column("length", pa.array(np.full(len(word_indices), length, np.int32)))
        .append_column("key", pa.array(hashes.view(np.int64)))
        for length, (hashes, word_indices) in hashes_by_length.items()
    )
    group_keys = ["lang", "length", "key"]
    sums = feature_counts.group_by(group_keys, use_threads=False).aggregate(
        [("count", "sum")]
    )
    sums = sums.rename_columns({"count_sum": "count"})
    return {name: sums[name].combine_chunks() for name in sums.column_names}


def _hash_character_ngrams(
    words: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and their word indices. Words are space-padded for n > 1."""
    padding = " " if length > 1 else ""
    joined = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    sizes = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    counts = np.maximum(sizes - length + 1, 0)
    ngrams = hash_ngrams(np.frombuffer(joined.encode("utf-32-le"), np.uint32), length)
    return ngrams[concat_ranges(lengths_to_offsets(sizes)[:-1], counts)], np.arange(
        len(words)
    ).repeat(counts)
