"""Tests for secret detection against a Python regex reference, and randomness test error rates.

All credentials in this module are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm import corpus
from watchlake.llm import randomness, secrets
from watchlake.llm.spans import build_span_report

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
TEXT_FRAGMENTS = (
    "token|Secret|API_KEY|apikey|pasſword|=|=|: | = \"|'|AKIA|AKIA01234567|ABCDEFGH|"
    "0123456789ab|c|x|é|🙂| |\n"
).split("|")
SAMPLE_SECRET = "Zx9Qm2Lw7Rt4Yb8Kc3Vn6Hd1Pf5Js0Ge"


def base_spans(text: str) -> list[tuple[int, int, str, int]]:
    return sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )


def build_secrets_report(docs):
    spans_df = secrets.find_secrets(docs)
    return build_span_report(
        docs, spans_df, secrets.KINDS, secrets.PATTERN_KINDS, by_kind=False
    )


def with_p_values(spark, tokens: list[str]):
    return randomness.with_p_values(spark.createDataFrame(zip(tokens), "token string"))


def random_tokens(encoding: str, count: int) -> list[str]:
    rng = random.Random(encoding)
    alphabet = randomness.ALPHABETS[encoding]
    return ["".join(rng.choices(alphabet, k=rng.randint(24, 90))) for _ in range(count)]


def test_pattern_spans_match_regex_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=150)) for _ in range(300)]
    texts += [
        "token=token = abcdefgh",
        "a" * 24,
        "a" * 23,
        "AKIA" + "X" * 15,
        "AKIA" + "X" * 16,
    ]
    expected = []
    for doc_id, spans in enumerate(map(base_spans, texts)):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert (
        collect_sorted_rows(
            build_secrets_report(corpus.documents(spark, texts)).drop("spans")
        )
        == expected
    )
    assert all(
        sum(row[column_index] for row in expected) > 20 for column_index in (1, 2, 3)
    )


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62"])
def test_random_token_rejection_rate_is_near_significance_level(spark, encoding):
    p_values_pdf = with_p_values(spark, random_tokens(encoding, 2_000)).toPandas()
    assert (p_values_pdf.encoding == encoding).mean() > 0.95
    for column in (*randomness.TESTS, "p"):
        assert 0.02 < (p_values_pdf[column] < 0.05).mean() < 0.08


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = ["0f0f0f0f0f0f0f0f0f0f0f0f", "00112233445566778899aabbccddeeff" * 2]
    tokens.append("abstractSingletonProxyFactoryBeanConfiguration")
    alternating, sequential, identifier = with_p_values(spark, tokens).collect()
    assert alternating.p_symbols < 1e-6 and alternating.p_runs < 1e-4
    assert sequential.p_symbols > 0.9 and sequential.p_serial < 1e-6
    assert identifier.p_classes < 1e-6


def test_applies_benjamini_hochberg_cutoff_per_token_length(spark):
    rng = np.random.default_rng(0)
    exponents_by_length = {
        20: rng.integers(-60, 0, 200),
        70: np.ceil(20 * np.log10(rng.random(200))),
    }
    rows, expected = [], []
    for length, exponents in exponents_by_length.items():
        sorted_p_values = np.sort(10.0 ** (exponents / 20))
        cutoff = sorted_p_values[sorted_p_values <= 0.05 * np.arange(1, 201) / 200].max(
            initial=0
        )
        rows += [
            (f"{i:0{length}}", "hex", 0.999 * p)
            for i, p in enumerate(sorted_p_values.tolist())
        ]
        expected += [
            (f"{i:0{length}}",) for i, p in enumerate(sorted_p_values) if p > cutoff
        ]
    p_values_df = spark.createDataFrame(rows, "token string, encoding string, p double")
    assert collect_sorted_rows(
        randomness.filter_random_tokens(p_values_df, 0.05), "token"
    ) == sorted(expected)


def test_detects_unlabelled_keys_and_ignores_identifiers(spark):
    rng = random.Random(0)
    parts = "get user account manager factory event handler table".split()
    identifiers = [
        "".join(part.title() for part in rng.sample(parts, 5)) for _ in range(200)
    ]
    texts = [
        f"see {token} here" for token in random_tokens("base62", 200) + identifiers
    ]
    flagged_ids = {
        row.doc_id
        for row in secrets.find_secrets(corpus.documents(spark, texts)).collect()
    }
    assert len(flagged_ids & set(range(200))) >= 190
    assert len(flagged_ids - set(range(200))) <= 4


def test_redaction_replaces_only_secrets(spark):
    texts = [
        f'🙂 token = "{"ab12" * 8}", then {SAMPLE_SECRET}',
        f"{SAMPLE_SECRET}== é",
        "nothing",
        None,
    ]
    redacted_df = secrets.redact_secrets(corpus.documents(spark, texts))
    assert [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")] == [
        '🙂 token = "[SECRET]", then [SECRET]',
        "[SECRET] é",
        "nothing",
        None,
    ]
    assert secrets.find_secrets(redacted_df).isEmpty()


def test_handles_duplicate_rows_and_documents_with_many_secrets(spark):
    docs = corpus.documents(spark, ["password=hunter22 " * 20_000, "Ab1" * 100_000])
    assert collect_sorted_rows(build_secrets_report(docs.union(docs)), "n_assign") == [
        (0,),
        (0,),
        (20_000,),
        (20_000,),
    ]


def test_edge_case_rows_have_no_secrets(spark):
    docs = corpus.make_edge_case_documents(spark)
    assert collect_sorted_rows(build_secrets_report(docs), "doc_id", "spans") == [
        (i, "") for (i,) in corpus.EDGE_CASE_IDS
    ]
    assert (
        collect_sorted_rows(secrets.redact_secrets(docs))
        == collect_sorted_rows(docs)[:-1]
    )
