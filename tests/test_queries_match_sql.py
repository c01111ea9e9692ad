"""Check that queries match their reference SQL, where defined, on typical and edge-case data."""

from importlib import import_module

import pytest

from tests.compare import assert_matches_sql
from watchlake.cli import available_queries


def _get_reference_sql(name, query_fn):
    module = import_module(query_fn.__module__.replace(".queries", ".duckdb_sql"))
    return getattr(module, name.upper(), None)


QUERIES = available_queries()
SQL = {
    name: sql
    for name, query_fn in QUERIES.items()
    if (sql := _get_reference_sql(name, query_fn))
}


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "completion_bias_fit",
        "gold_change_feed",
        "silver_upsert_events",
        "title_coview_clusters",
        "title_flow_rank",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, configure, name
):
    configure({"autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(QUERIES[name](spark, awkward_dir), SQL[name], awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in SQL:
        assert_matches_sql(result_df, SQL[name], empty_dir)
    else:
        assert result_df.count() == (1 if name == "approx_feature_quantiles" else 0)
