"""Personal data (PII) detection using weak supervision.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each. Expectation-maximisation over the votes of the whole corpus estimates each labeler's
reliability per entity type. The resulting soft labels train a classifier that also uses a span's
shape and the words in and around it, so it can classify spans on which the labelers abstain.
"""

import re
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlake.llm import labelers
from watchlake.llm.documents import Columns, map_chunks, texts
from watchlake.llm.sampling import uniform_draw
from watchlake.llm.spans import redact
from watchlake.llm.weak_supervision import LabelModel, classify, fit_classifier
from watchlake.sources.scratch import materialize

_SPAN_SCHEMA = "doc_id long, kind string, start int, end int, certain boolean"
_FEATURE_WIDTH = 1 << 18
_FEATURES_PER_SPAN = 10
_SHAPE_PATTERNS = ((re.compile(r"[^\W\d]+"), "a"), (re.compile(r"\d"), "9"))


def find_personal_data(docs: DataFrame, max_training_spans: int = 50_000) -> DataFrame:
    """Return the detected personal data spans, each with the classifier's ``probability``.

    E-mail addresses, IP addresses, card numbers and international phone numbers are reported if and
    only if they are well-formed. Other entity types are reported if their probability exceeds 0.5
    and they are not nested in one of those spans. The classifier is trained on at most
    ``max_training_spans`` spans, stratified equally by entity type and vote pattern. Null or empty
    texts produce no spans.
    """
    schema = f"{_SPAN_SCHEMA}, votes array<int>, features array<int>"
    spans = materialize(map_chunks(texts(docs), _find_candidate_spans, schema))
    weights = _train_span_classifier(
        spans, _estimate_soft_labels(spans), max_training_spans
    )

    def score_spans(batch: pa.RecordBatch) -> Columns:
        columns = dict(zip(batch.schema.names, batch.columns))
        return columns | {"probability": classify(_feature_matrix(batch), weights)}

    is_certain = F.col("certain")
    is_likely = (F.col("probability") > 0.5) & ~F.col("kind").isin(
        *labelers.HIGH_CONFIDENCE_TYPES
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    max_certain_end = F.max(F.when(is_certain, F.col("end"))).over(doc_window)
    return (
        map_chunks(spans, score_spans, f"{_SPAN_SCHEMA}, probability double")
        .filter(is_certain | is_likely)
        .withColumn("reached", F.zeroifnull(max_certain_end))
        .filter(is_certain | (F.col("end") > F.col("reached")))
        .drop("certain", "reached")
        .distinct()
    )


def redact_personal_data(docs: DataFrame, placeholder: str = "[PERSONAL]") -> DataFrame:
    """Replace all detected personal data in the documents with ``placeholder``."""
    return redact(docs, find_personal_data(docs), placeholder)


def _find_candidate_spans(chunk: pa.RecordBatch) -> Columns:
    column_names = ("doc_id", "kind", "start", "end", "certain", "votes", "features")
    columns = {name: [] for name in column_names}
    for doc_id, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()):
        for span in labelers.find_candidates(text):
            votes = labelers.votes(span)
            is_certain = (
                span.kind in labelers.HIGH_CONFIDENCE_TYPES and votes[0] == labelers.YES
            )
            row = (
                doc_id,
                span.kind,
                span.start,
                span.end,
                is_certain,
                votes,
                _hash_features(span, votes),
            )
            for name, value in zip(column_names, row):
                columns[name].append(value)
    return columns


def _hash_features(span: labelers.Candidate, votes: list[int]) -> list[int]:
    """Hash a bias term, the span's shape, its votes and five words, namespaced by entity type."""
    shape = span.text
    for pattern, symbol in _SHAPE_PATTERNS:
        shape = pattern.sub(symbol, shape)
    words = span.words or [""]
    before = ["", "", *span.before]
    after = [*span.after, ""]
    values = ["", shape, *votes, words[0], words[-1], before[-2], before[-1], after[0]]
    feature_keys = (
        f"{span.kind} {slot} {value}".encode() for slot, value in enumerate(values)
    )
    return [zlib.crc32(key) % _FEATURE_WIDTH for key in feature_keys]


def _feature_matrix(spans: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(spans["features"]).to_numpy().reshape(-1, _FEATURES_PER_SPAN)


def _estimate_soft_labels(spans: DataFrame) -> DataFrame:
    """Return a ``count`` and soft ``label`` per ``kind`` and vote pattern (at most 27 per kind)."""
    vote_counts = sorted(spans.groupBy("kind", "votes").count().collect())
    label_rows = []
    for kind, rows in groupby(vote_counts, key=lambda row: row.kind):
        _, votes, counts = zip(*rows)
        labels = LabelModel.fit(np.array(votes), np.array(counts)).probabilities(
            np.array(votes)
        )
        label_rows += [(kind, *row) for row in zip(votes, counts, labels.tolist())]
    schema = "kind string, votes array<int>, count long, label double"
    return spans.sparkSession.createDataFrame(label_rows, schema)


def _train_span_classifier(
    spans: DataFrame, labels: DataFrame, sample_size: int
) -> np.ndarray:
    sample_rank = uniform_draw("doc_id", "kind", "start") * F.col("count")
    sample = (
        spans.join(F.broadcast(labels), ["kind", "votes"])
        .filter(sample_rank * labels.count() < sample_size)
        .orderBy(sample_rank)
        .limit(sample_size)
        .select("features", "label")
        .toArrow()
    )
    return fit_classifier(
        _feature_matrix(sample), sample["label"].to_numpy(), _FEATURE_WIDTH
    )
