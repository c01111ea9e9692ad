"""Toxicity scoring with a weighted lexicon.

A text's evidence is the sum of its match weights, normalised by length. Its score is
``1 - exp(-(background + evidence))``, a noisy-OR model in which each match can independently make
the text toxic. Labelled data extends a small seed lexicon with terms in any language and is used
to fit all weights.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from watchlake.functions.columns import sum_columns
from watchlake.llm.documents import Columns, map_chunks, texts, exclude_by_ids
from watchlake.llm.lexicon import STROKE, Matcher, fold
from watchlake.llm.sampling import bounded_sample
from watchlake.llm.words import hash_strings, split_words
from watchlake.sources.scratch import materialize, materialize_with_metrics

# English insults and threats with their prior weights.
SEED_TERMS = {
    "asshole": 1.5,
    "bastard": 1.0,
    "bitch": 1.5,
    "dumb": 0.3,
    "fuck you": 2.5,
    "go to hell": 1.0,
    "idiot": 1.0,
    "imbecile": 1.0,
    "jerk": 0.5,
    "kill you": 1.5,
    "kill yourself": 3.0,
    "moron": 1.0,
    "piece of shit": 2.5,
    "scum": 1.0,
    "shut up": 0.5,
    "stupid": 0.5,
}
# Allowlist of harmless phrases that contain potentially toxic words.
EXCEPTIONS = (
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
THRESHOLD = 0.5

_WORD_COUNTS_SCHEMA = "word string, toxic long, clean long, first long, last long"
_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_WORD_LENGTH = 40
_REFERENCE_WORD_COUNT = 100
_LENGTH_POWERS = (0.1, 0.25, 0.5, 1.0)
_MIN_SURPRISAL = math.log(1e4)
_COVERAGE_THRESHOLD = 0.95
_PRIOR_MATCHES = 0.25
_EM_ITERATIONS = 60


@dataclass(frozen=True)
class Lexicon:
    """Normalised terms with their weights, and normalised exception phrases.

    Evidence is divided by ``(word_count / 100) ** length_power``.
    """

    terms: Sequence[str]
    weights: np.ndarray
    exceptions: Sequence[str]
    length_power: float = 0.25
    background: float = 0.01

    @classmethod
    def of(
        cls,
        weights: Mapping[str, float] = SEED_TERMS,
        exceptions: Sequence[str] = EXCEPTIONS,
    ) -> "Lexicon":
        """Build a lexicon by normalising raw words and phrases."""
        return cls(
            fold(list(weights)),
            np.array(list(weights.values()), float),
            fold(exceptions),
        )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon | None = None,
    max_labels: int = 200_000,
) -> Lexicon:
    """Extend ``seed`` with words and stems that predict toxicity, then fit all term weights.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other values are ignored, and conflicting
    labels resolve to 1. Training uses a hash-based sample of at most ``max_labels`` labels. The
    seed lexicon is returned unchanged unless the sample contains both classes.
    """
    seed = seed or Lexicon.of()
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample, metrics = materialize_with_metrics(
        bounded_sample(valid_labels, "doc_id", max_labels, valid_labels.count()),
        rate=F.avg(F.col("toxic").cast("int")),
    )
    if metrics["rate"] in (None, 0, 1):
        return seed
    examples = texts(docs).join(F.broadcast(sample), "doc_id")
    new_terms = sorted(
        set(_select_predictive_terms(examples, metrics["rate"])) - set(seed.terms)
    )
    weights = np.append(seed.weights, np.zeros(len(new_terms)))
    return _fit_lexicon_weights(
        replace(seed, terms=[*seed.terms, *new_terms], weights=weights), examples
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return a toxicity ``score`` from 0 to 1 and ``n_matches`` for each ``doc_id``.

    Texts without matches, including null or empty texts, get the lexicon's background score.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        matches, word_counts = _match(chunk["text"], lexicon)
        evidence = np.array([lexicon.weights[term_ids].sum() for term_ids in matches])
        rates = lexicon.background + evidence * _length_factors(
            word_counts, lexicon.length_power
        )
        match_counts = [len(term_ids) for term_ids in matches]
        return {
            "doc_id": chunk["doc_id"],
            "score": -np.expm1(-rates),
            "n_matches": match_counts,
        }

    return map_chunks(
        texts(docs), score_chunk, "doc_id long, score double, n_matches long"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop documents that score at or above ``threshold``, preserving all columns."""
    return exclude_by_ids(
        docs, score_toxicity(docs, lexicon).filter(F.col("score") >= threshold)
    )


def _match(chunk: pa.Array, lexicon: Lexicon) -> tuple[list[list[int]], np.ndarray]:
    """Return the matched term indices and the word count of each text."""
    matcher = Matcher(lexicon.terms, lexicon.exceptions)
    normalised = fold(chunk.to_pylist(), STROKE)
    return list(map(matcher.find, normalised)), np.array(
        [text.count(" ") - 1 for text in normalised]
    )


def _length_factors(word_counts: np.ndarray, power: float) -> np.ndarray:
    return (np.maximum(word_counts, 1) / _REFERENCE_WORD_COUNT) ** -power


def _select_predictive_terms(examples: DataFrame, base_rate: float) -> list[str]:
    """Select terms that occur mostly in toxic documents, significantly above ``base_rate``.

    A document counts once towards a word, and towards a stem once per distinct word with that stem.
    """
    toxic = F.col("toxic")
    clean = F.col("clean")
    precision = F.col("share")
    surprisal = toxic * F.log(precision / base_rate) + F.zeroifnull(
        clean * F.log((1 - precision) / (1 - base_rate))
    )
    aggregations = [
        *sum_columns("toxic", "clean"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    padded_word = F.format_string(" %s ", "word")
    terms = F.array_distinct(
        F.array(padded_word, *[padded_word.substr(1, n + 1) for n in _STEM_LENGTHS])
    )
    in_multiple_toxic_docs = F.col("first") < F.col("last")
    predictive_terms = (
        map_chunks(examples, _count_words, _WORD_COUNTS_SCHEMA)
        .filter(F.length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(*aggregations)
        .withColumn("term", F.explode(terms))
        .groupBy("term")
        .agg(*aggregations)
        .withColumn("share", toxic / (toxic + clean))
        .filter(
            (precision > (1 + base_rate) / 2)
            & (surprisal >= _MIN_SURPRISAL)
            & in_multiple_toxic_docs
        )
        .collect()
    )
    return _drop_redundant_terms({row.term: row for row in predictive_terms})


def _drop_redundant_terms(stats: dict[str, Row]) -> list[str]:
    """Drop stems dominated by one longer term, and terms covered by a comparably precise stem."""

    def get_stems(term: str) -> list[Row]:
        stems = {term[: length + 1] for length in _STEM_LENGTHS} - {term}
        return [stats[stem] for stem in stems if stem in stats]

    redundant_stems = {
        stem.term
        for term, row in stats.items()
        for stem in get_stems(term)
        if row.toxic >= _COVERAGE_THRESHOLD * stem.toxic
    }
    return [
        term
        for term in stats.keys() - redundant_stems
        if all(
            s.term in redundant_stems
            or s.share < _COVERAGE_THRESHOLD * stats[term].share
            for s in get_stems(term)
        )
    ]


def _count_words(chunk: pa.RecordBatch) -> Columns:
    """Return each word's toxic and clean document counts and its min and max toxic ``doc_id``."""
    words = split_words(pa.array(fold(chunk["text"].to_pylist())), b" ")
    rows, codes = np.divmod(
        pc.unique(words.owners() << 32 | words.codes).to_numpy(), 1 << 32
    )
    is_toxic = chunk["toxic"].take(rows)
    toxic_id = pc.if_else(is_toxic, chunk["doc_id"].take(rows), None)
    occurrences = pa.table(
        {"code": codes, "toxic": is_toxic, "clean": pc.invert(is_toxic), "id": toxic_id}
    )
    aggregations = [("toxic", "sum"), ("clean", "sum"), ("id", "min"), ("id", "max")]
    word_stats = occurrences.group_by("code", use_threads=False).aggregate(aggregations)
    codes, *columns = (column.combine_chunks() for column in word_stats.columns)
    names = ("word", "toxic", "clean", "first", "last")
    return dict(zip(names, [words.vocabulary.take(codes), *columns]))


def _fit_lexicon_weights(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit the weights and length power by maximum likelihood on deduplicated examples."""

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        matches, word_counts = _match(chunk["text"], lexicon)
        term_counts = [list(Counter(term_ids).items()) for term_ids in matches]
        digests = hash_strings(chunk["text"]).view(np.int64)
        return {
            "digest": digests,
            "toxic": chunk["toxic"],
            "size": word_counts,
            "found": term_counts,
        }

    schema = "digest long, toxic boolean, size long, found array<struct<term int, times int>>"
    features = map_chunks(examples, extract_features, schema).distinct().toArrow()
    features = features.sort_by([("digest", "ascending"), ("toxic", "ascending")])
    fits = [
        _run_em(replace(lexicon, length_power=power), features)
        for power in _LENGTH_POWERS
    ]
    return max(fits, key=lambda fit: fit[0])[1]


def _run_em(prior: Lexicon, examples: pa.Table) -> tuple[float, Lexicon]:
    """Run expectation-maximisation and return the log-likelihood and the fitted lexicon.

    Each toxic label is attributed to the document's matches in proportion to their weights.
    Frequent terms get higher initial weights, so a term that only co-occurs with them converges
    to zero weight.
    """
    matches = examples["found"].combine_chunks()
    is_toxic = examples["toxic"].to_numpy()
    rows = matches.value_parent_indices().to_numpy()
    term_ids, term_counts = (field.to_numpy() for field in matches.flatten().flatten())
    scaled_counts = (
        term_counts
        * _length_factors(examples["size"].to_numpy(), prior.length_power)[rows]
    )
    exposure = np.bincount(term_ids, scaled_counts, len(prior.terms)) + _PRIOR_MATCHES
    weights = exposure / exposure.max(initial=1)
    background = prior.background
    for _ in range(_EM_ITERATIONS):
        rates = background + np.bincount(
            rows, weights[term_ids] * scaled_counts, len(is_toxic)
        )
        posterior_scale = is_toxic / -np.expm1(-rates)
        expected_counts = weights * np.bincount(
            term_ids, posterior_scale[rows] * scaled_counts, len(weights)
        )
        weights = (expected_counts + _PRIOR_MATCHES * prior.weights) / exposure
        background = (background * posterior_scale.sum() + prior.background) / (
            len(is_toxic) + 1
        )
    log_likelihood = np.where(is_toxic, np.log(-np.expm1(-rates)), -rates).sum()
    return log_likelihood, replace(prior, weights=weights, background=background)
