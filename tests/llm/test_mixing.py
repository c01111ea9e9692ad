"""Test source mixing: target sizes, Pareto sampling order and inclusion probabilities."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm import corpus
from watchlake.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from watchlake.llm.queries import production_mix

WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        (source, "w\t" * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, source string, text string"
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = make_sized_documents(
        spark, {source: [1] for source in [None, "🙂", "～", "a", "Z", ""]}
    )
    weights = dict(collect_sorted_rows(assign_round_robin_weights(docs, (3, 1, 2))))
    assert weights == {"": 3, "Z": 1, "a": 2, "～": 3, "🙂": 1, None: 2}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": [10] * 5, "b": [10] * 45, "c": [10] * 20, "d": [0], None: [10] * 30}
    plan = production_mix(make_sized_documents(spark, sizes))
    sampled_size = F.sum(F.col("copies") * F.col("size"))
    actual = collect_sorted_rows(
        plan.groupBy("source", "target").agg(sampled_size, F.max("copies"))
    )
    assert actual == [
        ("a", 100, 100, 2),
        ("b", 500, 500, 2),
        ("c", 400, 400, 2),
        ("d", 0, 0, 0),
        (None, 500, 500, 2),
    ]


def test_sample_is_prefix_of_pareto_order(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 400) for _ in range(500)] + [6_000]
    docs = make_sized_documents(spark, {"web": sizes})
    remainder = 0.3 * sum(sizes)
    moment = sum(math.ceil(size**1.5) for size in sizes)

    def pareto_rank(doc_id: int, hash_value: int) -> float:
        uniform = hash_value % 2**64 / 2**64
        inclusion_prob = remainder * sizes[doc_id] ** 0.5 / moment
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    hashes = collect_sorted_rows(docs.select("doc_id", F.xxhash64("doc_id", F.lit(0))))
    expected, cumulative_size = [], 0
    for doc_id, _ in sorted(hashes, key=lambda row: pareto_rank(*row)):
        expected.append(
            (doc_id, 1 + (cumulative_size + sizes[doc_id] / 2 <= remainder))
        )
        cumulative_size += sizes[doc_id]
    weights = spark.createDataFrame([("web", 1.0)], WEIGHTS_SCHEMA)
    for input_df in (docs, docs.repartition(5)):
        assert collect_sorted_rows(
            plan_mix(input_df, weights, 1.3, 2), "doc_id", "copies"
        ) == sorted(expected)
    assert expected[0] == (500, 2)


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs = make_sized_documents(spark, {"web": [1, 4, 9] * 3_000, "unlisted": [42_000]})
    plan = plan_mix(
        docs, spark.createDataFrame([("web", 2.0)], WEIGHTS_SCHEMA), 0.18, 2
    )
    actual = dict(collect_sorted_rows(plan.groupBy("size").agg(F.avg("copies"))))
    assert actual == pytest.approx({1: 0.14, 4: 0.28, 9: 0.42, 42_000: 0}, abs=0.02)


def test_plans_and_applies_mix_for_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(spark)
    plan = production_mix(docs)
    assert collect_sorted_rows(plan, "doc_id") == corpus.EDGE_CASE_IDS
    mixed = apply_mix(docs, plan)
    assert mixed.columns == [*docs.columns, "copy_"]
    copies = dict(collect_sorted_rows(mixed.groupBy("doc_id").agg(F.max("copy_"))))
    assert copies == {
        corpus.NULL_TEXT: 1,
        corpus.BLANK_TEXT: 2,
        corpus.LONG_TEXT: 1,
        corpus.LONG_WORD: 2,
        corpus.REPEATED_ROW: 4,
    }
