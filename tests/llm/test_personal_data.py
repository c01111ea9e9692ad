"""Tests for PII detection, the weak supervision label model and the classifier.

All names, addresses and numbers in this module are synthetic test data.
"""

import random
import re

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm import corpus
from watchlake.llm import labelers
from watchlake.llm.personal_data import find_personal_data, redact_personal_data
from watchlake.llm.weak_supervision import LabelModel, classify, fit_classifier

TEXT_FRAGMENTS = (
    "a|Zo|@|@b.c|.|.|_|-| |+|+1 (986) |1|25|300|10.0.|4111 1111 |1111 1111|555-4218|é|🙂"
).split("|")


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_digits = "".join(
        str(d * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def test_high_confidence_spans_match_regex_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=200)) for _ in range(400)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "300.1.2.3.4", "0001.02.3.000255"]
    expected = sorted(
        (doc_id, kind, *match.span())
        for doc_id, text in enumerate(texts)
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    spans_df = find_personal_data(corpus.documents(spark, texts))
    high_confidence_df = spans_df.filter(spans_df.kind.isin(*RULES))
    assert (
        collect_sorted_rows(high_confidence_df, "doc_id", "kind", "start", "end")
        == expected
    )
    assert {row[1] for row in expected} == set(labelers.HIGH_CONFIDENCE_TYPES)


def test_classifier_detects_pii_and_ignores_similar_non_pii(spark):
    cases = {
        "please call 415-555-0134 today": "please call _ today",
        "order 115-055-0134 has shipped": None,
        "my ssn is 219-09-9999": "my ssn is _",
        "part 900-00-1234": None,
        "iban DE89 3704 0044 0532 0130 00 please": "iban _ please",
        "code XY12 AAAA BBBB CCCC": None,
        "born on 1984-03-12": "born on _",
        "released on 2019-03-12": None,
        "lives at 12 Linden Street": "lives at _",
        "we met Maria Garcia there": "we met _ there",
        "ask Dr. Quill Farrow": "ask Dr. _",
        "under the General Public License": None,
        "at Blue Mountain": None,
        "dial +1 (986) 555-4218": "dial _",
    }
    redacted_df = redact_personal_data(corpus.documents(spark, list(cases) * 10), "_")
    actual = [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")]
    assert actual == [expected or text for text, expected in cases.items()] * 10


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(50_000) < 0.3, 1, -1)
    accuracies = np.array([0.95, 0.8, 0.6])
    votes = true_labels[:, None] * np.where(rng.random((50_000, 3)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.share == pytest.approx(0.3, abs=0.03)
    assert model.reliability[:, 1, 2] / 0.8 == pytest.approx(accuracies, abs=0.05)
    model_accuracy = np.mean((model.probabilities(votes) > 0.5) == (true_labels > 0))
    assert model_accuracy > np.mean((votes.sum(axis=1) > 0) == (true_labels > 0)) + 0.02


def test_classifier_generalizes_soft_labels_to_unseen_feature_combinations():
    features = np.array([[0, 1, 3], [0, 1, 4], [0, 2, 3], [0, 2, 4]]).repeat(
        100, axis=0
    )
    weights = fit_classifier(features, np.repeat([0.9, 0.2], 200), 8)
    unseen_features = np.array([[0, 1, 7], [0, 2, 7]])
    assert classify(unseen_features, weights) == pytest.approx([0.9, 0.2], abs=0.03)


def test_handles_edge_case_rows_and_pathological_regex_inputs(spark):
    assert find_personal_data(corpus.make_edge_case_documents(spark)).isEmpty()
    docs = corpus.documents(spark, ["a" * 300_000 + " @ a@b.c", "1" * 300_000 + ".1.1"])
    assert collect_sorted_rows(
        find_personal_data(docs.union(docs)), "kind", "start"
    ) == [("email", 300_003)]
