"""Test the Jaccard similarity join against brute force and check its components' invariants."""

import itertools
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm import corpus
from watchlake.llm import jaccard, tiles
from watchlake.llm.collisions import KeyBatch, find_duplicate_keys
from watchlake.llm.documents import texts
from watchlake.llm.partenum import PartEnum
from watchlake.llm.words import WHITESPACE, split_words


def shingles(text: str | None, width: int) -> set[str]:
    words = corpus.split(text)
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    return {" ".join(words[pos : pos + width]) for pos in starts}


def brute_force_similar_pairs(
    shingle_sets: list[set[str]], percent: int
) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]


def brute_force_groups(
    docs: list[str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets, group_ids = [shingles(text, width) for text in docs], list(
        range(len(docs))
    )
    for left_id, right_id in brute_force_similar_pairs(shingle_sets, percent):
        low, high = sorted((group_ids[left_id], group_ids[right_id]))
        group_ids = [low if group_id == high else group_id for group_id in group_ids]
    return list(zip(range(len(docs)), map(len, shingle_sets), group_ids))


def make_near_duplicate_texts() -> list[str]:
    """Generate variants of texts of many lengths, above and below the similarity threshold."""
    variants = []
    for seed, length in enumerate([3, 6, 9, 12, 17, 25, 40, 60, 90, 150, 400]):
        original = corpus.words(seed, length)
        for i in range(25):
            n_edits = i % (2 + length // 25)
            variant = corpus.apply_random_edits(original, 100 * seed + i, n_edits) + [
                "more"
            ] * (i % 3)
            variants.append(" ".join(variant))
    random.Random(0).shuffle(variants)
    return variants


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 65)])
def test_groups_match_brute_force(spark, width, percent):
    docs = [*make_near_duplicate_texts(), "A b", "a\tB", "É", "é", "", None]
    actual = jaccard.find_near_duplicate_groups(
        corpus.documents(spark, docs), width, percent
    )
    assert collect_sorted_rows(actual) == brute_force_groups(docs, width, percent)


def test_finds_non_pivot_links_across_many_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_WEIGHT", 8_000)
    words = corpus.words(0, 700)
    docs = [
        " ".join(words[pos : pos + 104]) for pos in range(0, 600, 10)
    ] + make_near_duplicate_texts()[:120]
    actual = collect_sorted_rows(
        jaccard.find_near_duplicate_groups(corpus.documents(spark, docs))
    )
    assert actual == brute_force_groups(docs)
    assert {group_id for _, _, group_id in actual[:60]} == {0}


def test_every_link_is_counted_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_WEIGHT", 20_000)
    docs = [*make_near_duplicate_texts(), "", None]
    link_counts = Counter(
        itertools.chain(
            *brute_force_similar_pairs([shingles(text, 5) for text in docs], 80)
        )
    )
    df = corpus.documents(spark, docs)
    actual = collect_sorted_rows(
        jaccard.count_links(df.union(df)).distinct(), "doc_id", "n_links"
    )
    assert actual == [(doc_id, link_counts[doc_id]) for doc_id in range(len(docs))]


def test_grouping_with_link_counts_prunes_candidates_once(spark, monkeypatch):
    prune_spy = Mock(wraps=tiles.possibly_linked)
    monkeypatch.setattr(tiles, "possibly_linked", prune_spy)
    docs = make_near_duplicate_texts()
    link_counts = Counter(
        itertools.chain(
            *brute_force_similar_pairs([shingles(text, 5) for text in docs], 80)
        )
    )
    actual = collect_sorted_rows(
        jaccard.find_groups_with_link_counts(corpus.documents(spark, docs))
    )
    assert actual == [(*row, link_counts[row[0]]) for row in brute_force_groups(docs)]
    assert prune_spy.call_count == 1


def test_threshold_is_inclusive_and_first_document_per_group_is_kept(spark):
    words = corpus.words(0, 105)
    docs = corpus.documents(
        spark, [" ".join(part) for part in (words[:104], words[:84], words[22:])]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (2,)]


def test_edge_case_rows_form_singleton_groups(spark):
    actual = jaccard.find_near_duplicate_groups(corpus.make_edge_case_documents(spark))
    sizes = [0, 0, 0, 399_996, 1, 76, 76]
    assert collect_sorted_rows(actual) == [
        (i, size, i) for (i,), size in zip(corpus.EDGE_CASE_IDS, sizes)
    ]


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 600), st.integers(50, 99), st.floats(0, 1), st.integers(0, 2**32))
def test_sets_at_threshold_share_minimum_signature_count(
    n_common, percent, split_ratio, seed
):
    scheme = PartEnum(percent)
    n_different = n_common * (100 - percent) // percent
    elements = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_different, dtype=np.uint64
    )
    n_left_only = int(n_different * split_ratio)
    sets = [
        np.sort(elements[: n_common + n_left_only]),
        np.sort(elements[n_left_only:]),
    ]
    signatures = scheme.signatures(
        np.concatenate(sets), np.array([len(s) for s in sets])
    )
    band = np.searchsorted(scheme.tops, min(map(len, sets)))
    left, right = (
        signatures.keys[(signatures.rows == row) & (signatures.tags == band)]
        for row in (0, 1)
    )
    assert (
        not n_different
        or len(np.intersect1d(left, right)) >= scheme.least_shared[band] >= 1
    )


@pytest.mark.parametrize("hop_bits", [2, 11])
def test_finds_duplicate_keys_regardless_of_hop_count(spark, hop_bits):
    def extract_word_keys(batch):
        words = split_words(batch["text"], WHITESPACE)
        return KeyBatch(words.hashes(), words.owners(), words.remaining())

    docs = [["hot", *corpus.words(seed, 50)] for seed in range(60)]
    counts = Counter(word for words in docs for word in words)
    df = texts(corpus.documents(spark, [" ".join(words) for words in docs], 8))
    actual = find_duplicate_keys(df, extract_word_keys, 3_000, hop_bits=hop_bits)
    assert collect_sorted_rows(actual, "doc_id", "tag") == sorted(
        (doc_id, len(words) - pos)
        for doc_id, words in enumerate(docs)
        for pos, word in enumerate(words)
        if counts[word] > 1
    )
