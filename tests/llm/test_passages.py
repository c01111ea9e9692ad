"""Test passage deduplication: synthetic cases, brute-force checks and the chaining recurrence."""

import random
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm import corpus
from watchlake.llm import chaining, passages
from watchlake.llm.chaining import Match, score_chains, chains
from watchlake.llm.passages import remove_repeated_passages

MATCHES = st.lists(
    st.builds(Match, st.integers(0, 80), st.integers(0, 80), st.integers(1, 12)),
    max_size=25,
).map(sorted)


def deduplicate_passages(spark, docs: list[list[str]]) -> list:
    df = corpus.documents(spark, [" ".join(words) for words in docs])
    return remove_repeated_passages(df).orderBy("doc_id").collect()


def find_repeated_positions(
    words: list[str], width: int, seen_hashes: set[int]
) -> set[int]:
    """Return the word positions covered by previously seen n-grams and update ``seen_hashes``."""
    ngram_hashes = [
        hash(tuple(words[pos : pos + width])) for pos in range(len(words) - width + 1)
    ]
    starts = [
        pos for pos, ngram_hash in enumerate(ngram_hashes) if ngram_hash in seen_hashes
    ]
    seen_hashes.update(ngram_hashes)
    return {pos + offset for pos in starts for offset in range(width)}


def get_removed_positions(row) -> set[int]:
    return {pos for span in row.passages for pos in range(span.start, span.end)}


def test_removes_duplicate_passages_from_all_but_first_document(spark):
    passage = corpus.words(0, 120)
    edited = [
        *passage[:30],
        "new",
        *passage[31:55],
        *passage[57:90],
        "an",
        "aside",
        *passage[90:],
    ]
    inserts = [
        passage,
        passage[10:60],
        passage[10:59],
        edited,
        passage[60:] + passage[:60],
        [],
    ]
    contexts = [
        (corpus.words(10 + i, 40), corpus.words(20 + i, 40))
        for i in range(len(inserts))
    ]
    actual = deduplicate_passages(
        spark, [a + insert + b for (a, b), insert in zip(contexts, inserts)]
    )

    assert [row.n_removed for row in actual] == [0, 50, 0, 120, 120, 0]
    assert [tuple(span) for span in actual[1].passages] == [(40, 90, 0, 50, 100, 1.0)]
    assert [tuple(span) for span in actual[3].passages] == [
        (40, 160, 0, 40, 160, 117 / 120)
    ]
    assert len(actual[4].passages) == 2
    assert actual[3].text == " ".join(contexts[3][0] + contexts[3][1])


def test_detects_passage_across_rewritten_phrase(spark):
    passage = corpus.words(0, 72)
    actual = deduplicate_passages(
        spark, [passage, passage[:18] + corpus.words(1, 9) + passage[27:]]
    )
    assert [tuple(span) for span in actual[1].passages] == [(0, 72, 0, 0, 72, 63 / 72)]


def test_detects_passage_regardless_of_edit_positions(spark):
    cases = [(51, [6, 44]), (50, [1, 48]), (50, range(3, 40, 4)), (50, range(3, 44, 4))]
    cases += [
        (12 * step - 1, range(step - 1, 11 * step, step)) for step in (5, 7, 8, 13)
    ]
    docs = []
    for seed, (length, edits) in enumerate(cases):
        passage = corpus.words(seed, length)
        docs += [
            passage,
            [f"new{pos}" if pos in edits else word for pos, word in enumerate(passage)],
        ]
    removed_counts = [row.n_removed for row in deduplicate_passages(spark, docs)]
    assert removed_counts[1::2] == [51, 50, 50, 0, 59, 83, 95, 155]
    assert not any(removed_counts[::2])


def test_keeps_unique_words_between_duplicate_passages(spark):
    first = corpus.words(0, 300)
    second = corpus.words(1, 300)
    unique_words = corpus.words(2, 60)
    actual = deduplicate_passages(
        spark, [first + corpus.words(3, 60) + second, first + unique_words + second]
    )
    assert actual[1].text.split() == unique_words


def test_detects_passage_when_fragments_first_occur_in_other_documents(spark):
    passage = corpus.words(0, 70)
    actual = deduplicate_passages(
        spark, [passage[:25], passage[45:], passage, ["Über", *passage, "🙂"]]
    )
    assert [row.n_removed for row in actual] == [0, 0, 0, 70]
    assert actual[3].text == "Über 🙂"


def test_detects_passage_when_all_seeds_first_occur_in_short_quotes(spark):
    passage = corpus.words(0, 70)
    quotes = [passage[pos : pos + 25] for pos in range(0, 60, 10)]
    actual = deduplicate_passages(
        spark, [*quotes, passage, ["before", *passage, "after"]]
    )
    assert [row.n_removed for row in actual] == [0] * 7 + [70]
    assert [tuple(span) for span in actual[7].passages] == [(1, 71, 6, 0, 70, 1.0)]


def test_detects_edited_passages_when_all_seeds_first_occur_in_quotes(spark):
    docs, expected = [], []
    for seed, quote_length in enumerate([25, 25, 45]):
        passage = corpus.words(seed, 70)
        edited = [*passage[:35], "new", *passage[36:]]
        if seed == 1:
            edited = [*edited[:15], "an", "aside", *edited[15:52], *edited[53:]]
        docs += [
            *[passage[pos : pos + quote_length] for pos in range(0, 60, 10)] * 3,
            passage,
            edited,
        ]
        expected += [0] * 19 + [len(edited)]
    assert [row.n_removed for row in deduplicate_passages(spark, docs)] == expected


def test_fully_removes_exact_duplicates_in_overlapping_excerpts(spark):
    rng = random.Random(0)
    source_words = corpus.words(0, 500) + ["tra", "la", "la"] * 40
    docs = []
    for seed in range(1, 150):
        starts = [rng.randrange(len(source_words)) for _ in range(rng.randint(1, 3))]
        excerpts = [
            source_words[pos : pos + rng.randint(15, 20 + seed)] for pos in starts
        ]
        docs.append(sum(excerpts, corpus.words(seed, seed % 3)))
    seen_hashes = set()
    for words, row in zip(docs, deduplicate_passages(spark, docs)):
        assert find_repeated_positions(words, 50, seen_hashes) <= get_removed_positions(
            row
        )
        for start, end, source_id, source_start, source_end, identity in row.passages:
            assert source_id < row.doc_id
            assert (
                identity < 1
                or words[start:end] == docs[source_id][source_start:source_end]
            )


def test_removes_exact_duplicates_from_corpus_and_keeps_unique_text(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows_by_id = {row.doc_id: row for row in remove_repeated_passages(docs).collect()}
    seen_hashes = {7: set(), 50: set()}
    for doc_id, text in collect_sorted_rows(docs, "doc_id", "text"):
        words, removed = corpus.split(text), get_removed_positions(rows_by_id[doc_id])
        repeated = {
            width: find_repeated_positions(words, width, seen_hashes[width])
            for width in seen_hashes
        }
        assert repeated[50] <= removed and len(removed) == rows_by_id[doc_id].n_removed
        assert corpus.split(rows_by_id[doc_id].text) == [
            w for i, w in enumerate(words) if i not in removed
        ]
        assert len(repeated[7]) >= len(removed) / 2
    assert sum(row.n_removed > 0 for row in rows_by_id.values()) > 50


def test_preserves_text_of_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(spark)
    actual = remove_repeated_passages(docs)
    expected = [
        (doc_id, text or "", 0)
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert collect_sorted_rows(actual, "doc_id", "text", "n_removed") == expected[:-1]


def test_removes_long_single_word_run_in_linear_time(spark):
    actual = deduplicate_passages(spark, [["la"] * 20_000] * 2)
    assert [row.n_removed for row in actual] == [0, 20_000]


@given(MATCHES)
def test_tree_based_scores_match_quadratic_recurrence(matches):
    expected = []
    for match in matches:
        gains = [
            score
            - 0.25 * (match.start - prev.end + match.source_start - prev.source_end)
            for prev, score in zip(matches, expected)
            if prev.end <= match.start and prev.source_end <= match.source_start
        ]
        expected.append(match.length + max([0, *gains]))
    assert [score for score, _ in score_chains(matches, 0.25)] == pytest.approx(
        expected
    )


@given(MATCHES)
def test_chains_are_collinear_and_use_every_match_once(matches):
    actual = list(chains(matches, 0.25, 20))
    assert sorted(match for chain in actual for match in chain) == matches
    for chain in actual:
        for prev, current in zip(chain, chain[1:]):
            assert prev.end <= current.start and prev.source_end <= current.source_start
            assert current.gap_after(prev) <= 20


def test_only_gaps_with_a_common_word_are_aligned(monkeypatch):
    matcher_spy = Mock(wraps=chaining.SequenceMatcher)
    monkeypatch.setattr(chaining, "SequenceMatcher", matcher_spy)
    text = [10, 11, 1, 2, 3, 4, 12, 5, 13]
    source = [20, 21, 1, 2, 3, 4, 22, 5, 23]
    assert chaining.align([Match(2, 2, 4)], text, source, 9) == [
        Match(2, 2, 4),
        Match(7, 7, 1),
    ]
    assert matcher_spy.call_count == 1


@given(
    st.sets(st.integers(0, 40)),
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 15))),
)
def test_subtract_spans_matches_set_difference(boundaries, excluded):
    spans = list(zip(sorted(boundaries)[::2], sorted(boundaries)[1::2]))
    excluded = [(start, start + length) for start, length in excluded]
    positions, excluded_positions = (
        {pos for span in group for pos in range(*span)} for group in (spans, excluded)
    )
    runs = [
        range(start, start + length)
        for start, length in passages._subtract_spans(spans, excluded)
    ]
    assert all(runs) and [pos for run in runs for pos in run] == sorted(
        positions - excluded_positions
    )
