"""Test decontamination against a brute-force sliding-window scan."""

import random

import pytest

from tests.compare import collect_sorted_rows
from tests.llm import corpus
from watchlake.llm.contamination import contamination_report, drop_contaminated

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    words = corpus.split(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = corpus.split(item, WORD_PATTERN)
        width = min(len(item), window)
        ngrams = {
            tuple(item[pos : pos + width]) for pos in range(len(item) - width + 1)
        }
        for pos in range(len(words) - width + 1) if width else []:
            if tuple(words[pos : pos + width]) in ngrams:
                hit_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("window", [13, 4])
def test_report_matches_brute_force_with_many_random_matches(spark, window):
    rng = random.Random(window)

    def random_text(length: int) -> str:
        words = rng.choices(["a", "A", "é", "é", "É"], [4, 4, 4, 4, 1], k=length)
        return "".join(word + rng.choice([" ", ", ", "-", "\n"]) for word in words)

    items = [
        (i, random_text(length)) for i, length in enumerate([*range(6, 16), 40, 60, 60])
    ]
    items += [
        (None, random_text(30)),
        (2, random_text(30)),
        (20, "Rare"),
        (21, "rare pair"),
    ]
    items += [(22, None), (23, "?")]
    texts = [random_text(rng.randint(0, 120)) for _ in range(200)] + [
        "a rare pair",
        "rare",
        "pair",
        None,
    ]
    report = contamination_report(
        corpus.documents(spark, texts),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        window,
    )
    expected = [
        (i, *brute_force_contamination(text, items, window))
        for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(report) == expected


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    item = corpus.words(0, 30)
    cases = [(13, 247), (13, 248), (12, 0), (30, 0)]
    texts = [
        " ".join(item[:n_quoted] + corpus.words(1, n_clean))
        for n_quoted, n_clean in cases
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item))], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(corpus.documents(spark, texts), benchmark)
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,), (2,)]


def test_handles_edge_case_rows_and_empty_benchmark(spark):
    docs = corpus.make_edge_case_documents(spark)
    benchmark = spark.createDataFrame(
        [(1, corpus.random_text(2, 20))] * 2, BENCHMARK_SCHEMA
    )
    hits = collect_sorted_rows(contamination_report(docs, benchmark), "doc_id", "n_hit")
    assert hits == [
        (i, 20 * (i == corpus.REPEATED_ROW)) for (i,) in corpus.EDGE_CASE_IDS
    ]
    assert (
        collect_sorted_rows(drop_contaminated(docs, benchmark.filter("false")))
        == collect_sorted_rows(docs)[:-1]
    )
