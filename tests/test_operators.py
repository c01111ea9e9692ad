"""Test the generic operators against brute-force reference implementations."""

import random
import tracemalloc
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.compare import collect_sorted_rows
from tests.rows import make_dataframe, march
from watchlake.operators import copies, graph, overlap
from watchlake.operators.alternating import run_alternating_updates
from watchlake.operators.neighbours import nearest_neighbours
from watchlake.operators.overlap import Match, linked_sets, similar_sets
from watchlake.operators.percentiles import exact_percentiles
from watchlake.operators.ranking import top_unseen_titles, with_global_index
from watchlake.operators.running import BlockedOrder


def test_deduplicates_identical_events(spark):
    assert copies.one_copy(copies.clean(rows.bronze(spark, {}, {}))).count() == 1


def test_clean_fills_null_device_and_preserves_empty_string(spark):
    cleaned_df = copies.clean(rows.bronze(spark, {"device": None}, {"device": ""}))
    assert collect_sorted_rows(cleaned_df, "device") == [("",), ("unknown",)]


def test_deduplication_keeps_latest_record_including_nulls(spark):
    later_record = {
        "bronze_ingested_at": march(3),
        "watch_seconds": None,
        "genre": None,
    }
    equivalent_ts = {"event_ts": "2025-03-01 11:00:00+01:00"}
    deduplicated_df = copies.one_copy(
        copies.clean(rows.bronze(spark, {}, later_record | equivalent_ts))
    )
    assert collect_sorted_rows(deduplicated_df, "watch_seconds", "genre") == [
        (None, None)
    ]


def test_global_index_is_consecutive_across_partitions(spark, configure):
    configure({"adaptive.coalescePartitions.enabled": "false"})
    values = random.Random(0).sample(range(10_000), 500)
    result_df = with_global_index(
        make_dataframe(spark, "value int", [(v,) for v in values]), ["value"], "number"
    )
    assert collect_sorted_rows(result_df) == [
        (value, index) for index, value in enumerate(sorted(values))
    ]


def test_top_unseen_titles_skips_all_watched_titles(spark):
    chart_df = make_dataframe(
        spark, "content_id string, chart_rank long", [(f"C{n}", n) for n in range(9)]
    )
    watched = [("avid", f"C{n}") for n in range(8)] + [("picky", "C0"), ("picky", "C2")]
    viewers_df = make_dataframe(
        spark, "user_id string", [("avid",), ("new",), ("picky",)]
    )
    history_df = make_dataframe(spark, "user_id string, content_id string", watched)
    result_df = top_unseen_titles(viewers_df, chart_df, history_df, [], 2)
    assert collect_sorted_rows(result_df, "user_id", "position", "content_id") == [
        ("avid", 1, "C8"),
        ("new", 1, "C0"),
        ("new", 2, "C1"),
        ("picky", 1, "C1"),
        ("picky", 2, "C3"),
    ]


@pytest.mark.parametrize(
    "method, expect",
    [
        ("max_before", lambda before, _: max(before, default=None)),
        ("sum_before", lambda before, _: sum(before)),
        ("sum_after", lambda _, after: sum(after)),
    ],
)
def test_running_aggregates_carry_over_between_blocks(spark, method, expect):
    rng = random.Random(1)
    data = [
        (rng.choice("ab"), n, rng.choice([None, rng.randint(-9, n)]))
        for n in range(200)
    ]
    order = BlockedOrder(["owner"], ["n"], F.floor(F.col("n") / 7))
    df = make_dataframe(spark, "owner string, n int, value long", data)

    def filter_values(owner, predicate):
        return [v for o, n, v in data if o == owner and v is not None and predicate(n)]

    assert collect_sorted_rows(
        getattr(order, method)(df, result=F.col("value")), "n", "result"
    ) == [
        (n, expect(filter_values(owner, n.__gt__), filter_values(owner, n.__lt__)))
        for owner, n, _ in data
    ]


def test_percentiles_are_exact(spark):
    values = np.random.default_rng(0).integers(-300, 300, 2001) ** 3
    df = make_dataframe(spark, "g int, v long", [(0, int(v)) for v in values])
    histogram_df = df.groupBy("g", "v").count()
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    expected = np.percentile(values, list(percentiles.values()), method="inverted_cdf")
    assert collect_sorted_rows(
        exact_percentiles(histogram_df, "g", "v", percentiles)
    ) == [(0, *expected)]


@pytest.mark.parametrize("entries_per_chunk", [10**6, 40, 1])
@pytest.mark.parametrize(
    "match", [Match(top=2), Match(2, top=3), Match(3, min_similarity=0.25)]
)
def test_similar_sets_match_brute_force_for_any_chunk_size(
    spark, configure, monkeypatch, match, entries_per_chunk
):
    configure({"execution.arrow.maxRecordsPerBatch": "1"})
    monkeypatch.setattr("watchlake.operators.overlap._CELLS_IN_MEMORY", 300)
    rng = random.Random(2)
    sets = {
        index
        * 3: {"in all", *map(str, rng.sample(range(25), rng.choice([0, 2, 5, 25])))}
        for index in range(40)
    }
    entries = [(member, n) for n, members in sets.items() for member in members]
    expected = []
    for n, query_set in sets.items():
        scored = [
            (len(query_set & x) / len(query_set | x), m, len(query_set & x))
            for m, x in sets.items()
            if m != n
        ]
        matches = [
            s
            for s in scored
            if s[2] >= match.min_shared and s[0] >= match.min_similarity
        ]
        top_matches = sorted(matches, key=lambda s: (-s[0], s[1]))[: match.top]
        expected += [
            (n, len(query_set), rank, m, shared, s)
            for rank, (s, m, shared) in enumerate(top_matches, 1)
        ]

    entries_df = make_dataframe(spark, "member string, set_id long", entries)
    assert (
        collect_sorted_rows(similar_sets(entries_df, match, entries_per_chunk))
        == expected
    )


def test_chunk_aggregation_uses_bounded_memory_per_cell():
    sets = [{"number": index, "size": 9, "bits": 0} for index in range(1000)]
    list_type = pa.list_(pa.struct([(name, pa.int64()) for name in sets[0]]))
    chunks = [pa.record_batch({"sets": pa.array([sets], list_type)})] * 5
    tracemalloc.start()
    try:
        sums = [cells["shared"].sum() for _, cells in overlap._stripes(chunks, 0, 1)]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sums == [5 * len(sets)] * len(sets)
    assert peak_bytes < 12 * len(sets) ** 2


@pytest.mark.parametrize("cores", [1, 12])
@pytest.mark.parametrize("entries", [10**6, 10**8, 10**10])
def test_tile_size_stays_bounded_as_input_grows(entries, cores):
    tiling = overlap._Tiling.choose(
        entries, 5000, 300, cores, overlap._ENTRIES_PER_CHUNK
    )
    assert 5000**2 / tiling.blocks <= 4_000_000 and entries / tiling.shards <= 8_000_000
    assert not tiling.is_one_chunk


def test_sets_linked_only_by_frequent_members_match_brute_force(spark):
    rng = random.Random(6)
    sets = [
        {
            *rng.sample("ABCDE", rng.randint(2, 5)),
            *map(str, rng.sample(range(900), n % 14)),
        }
        for n in range(400)
    ]
    entries = [(member, n) for n, members in enumerate(sets) for member in members]
    entries_df = make_dataframe(spark, "member string, set_id long", entries)
    scored = [
        sorted(
            (-len(a & b) / len(a | b), m, len(a & b))
            for m, b in enumerate(sets)
            if m != n
        )
        for n, a in enumerate(sets)
    ]
    top_matches = [
        [m for _, m, shared in candidates if shared >= 2][:4] for candidates in scored
    ]
    actual = collect_sorted_rows(
        similar_sets(entries_df, Match(2, top=4)), "set_id", "position", "other_id"
    )
    assert actual == [
        (n, *ranked)
        for n, match_ids in enumerate(top_matches)
        for ranked in enumerate(match_ids, 1)
    ]

    adjacency = [
        [m for s, m, shared in candidates if shared >= 3 and -s >= 0.45]
        for candidates in scored
    ]
    forest_df = linked_sets(entries_df, Match(3, 0.45)).toDF(
        "source", "target", "links"
    )
    degrees = collect_sorted_rows(forest_df.where("source = target"), "source", "links")
    assert degrees == list(enumerate(map(len, adjacency)))
    edges = [(n, m) for n, neighbours in enumerate(adjacency) for m in neighbours]
    expected_df = graph.connected_components(
        make_dataframe(spark, "source long, target long", edges)
    )
    assert collect_sorted_rows(
        graph.connected_components(forest_df)
    ) == collect_sorted_rows(expected_df)


def test_linked_sets_avoids_quadratic_output_for_frequent_members(spark):
    entries_df = spark.range(20_000).select(F.explode(F.lit(list("ABCDEFGHI"))), "id")
    entries_df = entries_df.toDF("member", "set_id").where(
        "member <= 'E' OR set_id = 0"
    )
    forest_pdf = linked_sets(entries_df, Match(3, 0.2)).toPandas()
    assert (
        len(forest_pdf) <= 2 * 20_000 + 8 and forest_pdf.links.sum() == 20_000 * 19_999
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_alternating_means_match_matrix_products(spark, configure, threshold):
    configure({"autoBroadcastJoinThreshold": threshold})
    adjacency = np.random.default_rng(5).random((12, 6)) < 0.4
    adjacency[0] = adjacency[:, 0] = True
    expected = np.arange(6.0)
    for _ in range(4):
        expected = (
            adjacency.T
            @ (adjacency @ expected / adjacency.sum(axis=1))
            / adjacency.sum(axis=0)
        )

    edges_df = make_dataframe(
        spark, "user_id long, content_id long", np.argwhere(adjacency).tolist()
    )
    titles_df = spark.range(6).selectExpr("id AS content_id", "double(id) AS value")
    result_df = run_alternating_updates(
        edges_df, titles_df, [F.avg("value").alias("value")], passes=4
    )
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(
        dict(enumerate(expected))
    )


def test_connected_components_span_long_shuffled_chains(spark):
    nodes = random.Random(3).sample(range(1000), 130)
    groups = [nodes[:120], nodes[120:128], nodes[128:]]
    edges = [edge for group in groups for edge in pairwise(group)] + [
        (nodes[120], nodes[127])
    ]
    result_df = graph.connected_components(
        make_dataframe(spark, "source int, target int", edges)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(group)) for group in groups for node in group
    )


@pytest.mark.parametrize("size", [3, 5], ids=["without dead ends", "with dead ends"])
def test_page_rank_matches_power_iteration(spark, size):
    all_edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (2, 1, 2), (2, 3, 5)]
    edges = [edge for edge in all_edges if edge[1] < size]
    weights = np.zeros((size, size))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(size, 1 / size)
    for _ in range(6):
        expected = 0.15 / size + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = make_dataframe(spark, "source long, target long, weight long", edges)
    ranks_df = graph.page_rank(
        spark.range(size).toDF("node"), edges_df, iterations=6, damping=0.85
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        dict(enumerate(expected)), abs=1e-12
    )


@pytest.mark.parametrize("size", [1, 4, 600])
def test_nearest_neighbours_are_distinct_with_duplicate_vectors(spark, size):
    vectors = np.random.default_rng(4).random((size, 2))
    vectors[: size // 2] = 1.0
    points = [(str(n), vector.tolist()) for n, vector in enumerate(vectors)]
    points_df = make_dataframe(spark, "id string, vector array<double>", points)

    actual = defaultdict(dict)
    result_df = nearest_neighbours(points_df, dimensions=2, count=5, run_length=40)
    for point_id, other_id, distance in collect_sorted_rows(
        result_df, "id", "other", "distance"
    ):
        actual[int(point_id)][int(other_id)] = distance
    for point_id in range(size):
        assert point_id not in actual[point_id] and len(actual[point_id]) == min(
            5, size - 1
        )
        expected = np.linalg.norm(vectors - vectors[point_id], axis=1)
        assert actual[point_id] == pytest.approx(
            {other_id: expected[other_id] for other_id in actual[point_id]}
        )
