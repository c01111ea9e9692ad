"""Test language identification against a per-word reference scorer and on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm import corpus
from watchlake.llm import queries
from watchlake.llm.language import fit_language_model, identify_languages

TRAINING_TEXTS = {
    "de": "die schöne zeitung und die wohnung sind nicht hier",
    "en": "the thing with nothing that they think is here",
    "ru": "это простой русский текст",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, text, lang) for lang, text in TRAINING_TEXTS.items()] + [
        (1, "the the the", None)
    ]
    return fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def features(word: str, length: int) -> list[str]:
    padded, length = f" {word} " if length > 1 else word, length or len(word)
    return [padded[pos : pos + length] for pos in range(len(padded) - length + 1)]


def test_word_scores_back_off_to_longest_known_ngrams(model):
    counts = defaultdict(Counter)
    for lang, text in TRAINING_TEXTS.items():
        for length in range(6):
            counts[lang, length].update(
                f for word in text.split() for f in features(word, length)
            )

    def compute_gain(lang: str, length: int, feature: str) -> float:
        frequency = counts[lang, length][feature] / counts[lang, length].total()
        return math.log(frequency / (len(counts) / 12_000_000 / 10)) if frequency else 0

    def score_word(word: str) -> list[float]:
        for length in (0, 5, 4, 3, 2, 1):
            vocabulary = {
                feature for lang in TRAINING_TEXTS for feature in counts[lang, length]
            }
            if known := [
                feature for feature in features(word, length) if feature in vocabulary
            ]:
                return [
                    np.mean([compute_gain(lang, length, f) for f in known])
                    for lang in TRAINING_TEXTS
                ]
        return [0] * len(TRAINING_TEXTS)

    words = ["the", "die", "leitung", "thinking", "ung", "qöq", "тексты", "qqq", "hi"]
    assert model.score_words(pa.array(words)) == pytest.approx(
        np.array(list(map(score_word, words)))
    )


def test_predictions_for_unseen_words_ties_and_texts_without_letters(spark, model):
    texts = [
        "Leitung, Schönheit!",
        "«ТЕКСТЫ»",
        "something",
        "漢字",
        "12 … 🙂 \u0301",
        "",
        None,
    ]
    predictions = (
        identify_languages(corpus.documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "de",
        "ru",
        "en",
        "de",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in predictions[3:]] == pytest.approx([1 / 3, 0, 0, 0])
    assert all(0.9 < row.score <= 1 for row in predictions[:3])


def test_features_beyond_memory_limit_still_contribute_to_scores(spark):
    rows = [
        (0, "the thing think " * 500, "en"),
        (1, "die zeitung " * 500 + "things quark", "de"),
    ]
    training_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = corpus.documents(
        spark, ["things", "quarks", "the thinker quark the", "漢字", ""]
    )
    small_model, full_model = (
        fit_language_model(training_df, max_entries=size) for size in (200, 90_000)
    )
    assert len(small_model.gains) < len(full_model.gains)
    actual = collect_sorted_rows(identify_languages(docs.union(docs), small_model))[::2]
    assert [lang for _, lang, _ in actual] == ["de", "de", "en", "de", "und"]
    expected = collect_sorted_rows(identify_languages(docs, full_model))
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=0.01
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).filter("held_out")
    labelled_df = predictions.join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.95
    )


def test_fits_and_predicts_on_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(spark)
    predictions = identify_languages(docs, fit_language_model(docs))
    assert [
        lang for _, lang in collect_sorted_rows(predictions, "doc_id", "lang_pred")
    ] == ["und"] * 3 + ["en"] * 4


def test_language_is_undetermined_without_training_data(spark):
    docs = corpus.documents(spark, ["some words"])
    predictions = identify_languages(docs, fit_language_model(docs.filter("false")))
    assert collect_sorted_rows(predictions) == [(0, "und", 0.0)]
