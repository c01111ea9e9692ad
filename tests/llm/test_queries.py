"""Tests for the queries (SQL parity, empty input, shuffle loss) and the corpus pipeline stages."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_arrow_tables_equal, collect_sorted_rows
from tests.llm import corpus
from tests.losses import losing_shuffles
from watchlake.llm import duckdb_sql, queries
from watchlake.llm.__main__ import main
from watchlake.sources.scratch import materialize

TABLES = ("documents", "benchmark", "labels", "embeddings", "pages")


@pytest.fixture
def no_rows_dir(tmp_path, small_dir):
    for table in TABLES:
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_contamination]
)
def test_query_matches_duckdb_reference(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            getattr(duckdb_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_arrow_tables_equal(query(spark, medium_dir).toArrow(), expected)


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


@pytest.mark.parametrize(
    "query", [queries.embedding_neighbours, queries.archived_pages, corpus_pipeline.run]
)
def test_results_are_unchanged_after_shuffle_loss(spark, small_dir, query):
    with losing_shuffles(spark):
        actual = query(spark, small_dir).toArrow()
    assert_arrow_tables_equal(actual, query(spark, small_dir).toArrow())


def test_near_duplicate_groups_include_link_count_per_document(spark, tmp_path):
    words = corpus.words(0, 124)
    texts = [" ".join(words[start : start + 104]) for start in (0, 10, 20, 20)] + [
        "alone"
    ]
    corpus.documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    groups_df = queries.near_duplicate_groups(spark, str(tmp_path))
    expected = [(0, 0, 1), (1, 0, 3), (2, 0, 2), (3, 0, 2), (4, 4, 0)]
    assert (
        collect_sorted_rows(groups_df, "doc_id", "component_id", "n_links") == expected
    )


def test_cli_saves_query_result(spark, small_dir, tmp_path):
    main(["source_mix", small_dir, str(tmp_path / "mix")])
    docs = queries.read_table(spark, small_dir, "documents")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "mix")), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_each_pipeline_stage_takes_effect(spark, no_rows_dir):
    benchmark_text = corpus.random_text(0, 40)
    original_words = corpus.words(1, 200)
    # The insult and the password are synthetic test data.
    texts = [
        " ".join(original_words),
        f"you idiot, you moron {corpus.random_text(2, 50)}",
        " ".join(corpus.apply_random_edits(original_words, 0, 2)),
        f"{corpus.random_text(3, 100)} {benchmark_text}",
        f"password=hunter2hunter2 {corpus.random_text(4, 50)}",
        corpus.random_text(5, 200),
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        f"{no_rows_dir}/benchmark.parquet",
    )
    docs, doc_ids_by_stage = corpus.documents(spark, texts), []
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, no_rows_dir))
        doc_ids_by_stage.append(
            sorted({doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")})
        )

    assert doc_ids_by_stage == [
        [0, 2, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
    ]
    redacted = docs.filter("doc_id = 4").first()
    assert redacted.text.startswith("password=[SECRET] ") and redacted.n_chars == len(
        redacted.text
    )
    assert abs(sum(len(row.text.split()) for row in docs.collect()) - 1.5 * 451) <= 100


def test_edge_case_rows_pass_all_pipeline_filters(spark, no_rows_dir):
    docs = corpus.make_edge_case_documents(spark)
    expected = collect_sorted_rows(docs)[:-1]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert collect_sorted_rows(stage(spark, docs, no_rows_dir)) == expected
    assert corpus_pipeline.STAGES[-1][1](spark, docs, no_rows_dir).count() == 10
