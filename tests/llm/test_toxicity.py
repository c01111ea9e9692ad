"""Tests for text normalization, term matching, toxicity scoring and held-out accuracy.

The insults in this module are synthetic test data.
"""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm import corpus
from watchlake.llm import queries
from watchlake.llm.lexicon import Matcher, fold
from watchlake.llm.toxicity import Lexicon, drop_toxic, fit_lexicon, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "ïdíôt",
        "id\u200biot",
        "«𝐢𝐝𝐢𝐨𝐭»",
    ],
)
def test_normalizes_obfuscated_text(text):
    assert fold([text]) == [" idiot "]


def test_digit_one_matches_i_or_l_but_letters_remain_distinct(spark):
    lexicon = Lexicon.of(
        {"clown": 2.0, "kill you": 2.0, "ill": 2.0, "fail": 2.0}, ["class clown"]
    )
    obfuscated_texts = ["c1own", "k111 y0u", "k1ll you", "fa11"]
    benign_texts = ["ciown", "fall", "room 111", "c1ass c1own"]
    filtered_df = drop_toxic(
        corpus.documents(spark, obfuscated_texts + benign_texts), lexicon
    )
    assert [
        text for _, text in collect_sorted_rows(filtered_df, "doc_id", "text")
    ] == benign_texts


def test_normalizes_case_sensitive_homoglyphs_and_leetspeak_digits():
    obfuscated_texts = ["ΜΟRΟΝ", "SΗUT UP", "CRAΖΥ", "νile", "bi9ot", "cra2y"]
    assert fold(obfuscated_texts) == fold(
        ["moron", "shut up", "crazy", "vile", "bigot", "crazy"]
    )


def test_normalization_preserves_numbers():
    assert fold(["455 items, $5!", ""]) == [" 455 items $5 ", " "]


@given(
    st.lists(st.text("ab ", min_size=1, max_size=4), unique=True),
    st.text("ab ", max_size=30),
)
def test_matcher_returns_only_outermost_matches(terms, text):
    spans = [
        (start, start + len(term), index)
        for start in range(len(text))
        for index, term in enumerate(terms)
        if text.startswith(term, start)
    ]
    outermost = [
        a for a in spans if sum(b[0] <= a[0] and a[1] <= b[1] for b in spans) == 1
    ]
    assert Matcher(terms, []).find(text) == [index for _, _, index in outermost]


def test_scores_account_for_weights_length_and_exceptions(spark):
    lexicon = Lexicon.of({"scum": 1.0, "shut up": 0.5}, ["pond scum"])
    texts = ["$cum, shut-up", "pond scum here", "scumble and more", "pond scum scum"]
    texts = [f"{text} {corpus.random_text(0, 97)}" for text in texts] + [
        f"scum {corpus.random_text(0, 1_599)}"
    ]
    scores = collect_sorted_rows(
        score_toxicity(corpus.documents(spark, texts), lexicon)
    )
    expected = [1 - math.exp(-0.01 - evidence) for evidence in (1.5, 0, 0, 1, 0.5)]
    assert [score for _, score, _ in scores] == pytest.approx(expected)


def test_fit_lexicon_learns_new_stems_without_overfitting_to_duplicates(spark):
    toxic_texts = [
        f"{corpus.random_text(i, 60)} zorbl{corpus.words(i, 1)[0]}" for i in range(40)
    ]
    duplicate_texts = [f"harmless zorblat {corpus.random_text(0, 60)}"] * 40
    texts = (
        toxic_texts
        + duplicate_texts
        + [corpus.random_text(i, 60) for i in range(100, 500)]
    )
    labels_df = spark.createDataFrame(
        [(i, int(i < 80)) for i in range(len(texts))], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(corpus.documents(spark, texts), labels_df)
    unseen_texts = [
        f"{word} {corpus.random_text(900, 60)}"
        for word in ("Z0RBLEX", "harmless", "other")
    ]
    assert collect_sorted_rows(
        drop_toxic(corpus.documents(spark, unseen_texts), lexicon), "doc_id"
    ) == [(1,), (2,)]


def test_fit_lexicon_learns_all_predictive_words_in_large_vocabulary(spark):
    predictive_words = [
        a + b for a, b in zip(corpus.words(0, 6_000), corpus.words(1, 6_000))
    ]
    toxic_texts = [" ".join([*predictive_words, str(i)]) for i in range(5)]
    texts = toxic_texts + [f"a calm day {i}" for i in range(100)]
    labels_df = spark.createDataFrame(
        [(i, int(i < 5)) for i in range(len(texts))], LABELS_SCHEMA
    )
    matcher = Matcher(fit_lexicon(corpus.documents(spark, texts), labels_df).terms, [])
    assert all(map(matcher.find, fold(predictive_words)))


def test_held_out_precision_and_recall_exceed_thresholds(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    predictions_pdf = scores_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    assert predictions_pdf.toxic[predictions_pdf.predicted == 1].mean() > 0.95
    assert predictions_pdf.predicted[predictions_pdf.toxic == 1].mean() > 0.9


def test_edge_case_rows_and_labels_yield_seed_lexicon_and_baseline_score(spark):
    docs = corpus.make_edge_case_documents(spark)
    labels_df = spark.createDataFrame(
        [(1, None), (None, 1), (2, 0), (2, 0), (3, 7), (99, 1)], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(docs, labels_df)
    assert lexicon.terms == Lexicon.of().terms
    baseline_score = pytest.approx(1 - math.exp(-0.01))
    assert collect_sorted_rows(score_toxicity(docs, lexicon)) == [
        (i, baseline_score, 0) for (i,) in corpus.EDGE_CASE_IDS
    ]
    two_class_labels_df = spark.createDataFrame(
        [(i, int(i == corpus.NULL_TEXT)) for i in range(7)], LABELS_SCHEMA
    )
    assert (
        collect_sorted_rows(drop_toxic(docs, fit_lexicon(docs, two_class_labels_df)))
        == collect_sorted_rows(docs)[:-1]
    )
