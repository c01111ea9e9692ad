"""Test that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests import rows
from tests.compare import collect_sorted_rows, fetch_sql_rows
from watchlake.features.daily import activity, compute_daily_metrics
from watchlake.features.genres import build_genre_vectors
from watchlake.recommend.queries import approx_lookalike_viewers
from watchlake.reports import queries
from watchlake.reports.estimates import QUANTILES, estimate_watch_time_quantiles
from watchlake.sources import inputs


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_title_reach_is_close_to_exact_distinct_viewer_count(spark, data_dir):
    sql = """
        SELECT content_id, date_trunc('week', event_ts)::DATE AS week,
               count(DISTINCT event_ts::DATE), count(DISTINCT user_id)
        FROM silver_events WHERE (user_id || content_id || event_ts) IS NOT NULL
        GROUP BY content_id, ROLLUP (week) ORDER BY ALL"""
    exact = fetch_sql_rows(sql, data_dir)
    approx = collect_sorted_rows(queries.approx_title_reach(spark, data_dir))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(
        abs(a[3] - e[3]) <= max(2, 0.05 * e[3]) and a[3] for a, e in zip(approx, exact)
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT day, list(seconds ORDER BY seconds)
        FROM (SELECT event_ts::DATE AS day, user_id, sum(watch_seconds) AS seconds
              FROM silver_events GROUP BY ALL)
        WHERE (user_id || day || seconds) IS NOT NULL GROUP BY ROLLUP (day)"""
    exact = dict(fetch_sql_rows(sql, data_dir))
    approx = collect_sorted_rows(queries.approx_feature_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in approx} == {
        day: len(values) for day, values in exact.items()
    }
    for day, row_count, *estimates in approx:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(exact[day], estimate) + 1
            max_rank = bisect_right(exact[day], estimate)
            tolerance = 0.005 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )


def test_heavy_keys_include_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    sql = """
        SELECT name, value, count(*) FROM bronze_events
        UNPIVOT (value FOR name IN (user_id, content_id)) GROUP BY ALL"""
    exact = {
        (name, value): count for name, value, count in fetch_sql_rows(sql, data_dir)
    }
    row_count = inputs.bronze(spark, data_dir).count()
    approx = collect_sorted_rows(queries.approx_heavy_keys(spark, data_dir))
    assert {key for key, count in exact.items() if count >= 0.005 * row_count} <= {
        r[:2] for r in approx
    }
    for name, value, estimate, total in approx:
        assert total == row_count and exact[name, value] >= 0.003 * row_count
        assert abs(estimate - exact[name, value]) <= 0.001 * row_count


def test_lookalike_distances_are_close_to_exact_nearest_neighbours(spark, data_dir):
    user_vectors = dict(
        collect_sorted_rows(build_genre_vectors(inputs.silver(spark, data_dir)))
    )
    vectors = np.array(list(user_vectors.values()))
    user_index = {user: i for i, user in enumerate(user_vectors)}
    lookalikes = approx_lookalike_viewers(spark, data_dir).toArrow().to_pandas()
    within_tolerance = []
    for user, ranked in lookalikes.sort_values("position").groupby("user_id"):
        exact_distances = np.linalg.norm(vectors - user_vectors[user], axis=1)
        assert (
            list(ranked.position) == [1, 2, 3, 4, 5]
            and len({user, *ranked.neighbour_id}) == 6
        )
        assert ranked.distance.is_monotonic_increasing
        assert np.allclose(
            ranked.distance,
            exact_distances[[user_index[n] for n in ranked.neighbour_id]],
            0,
            1e-9,
        )
        within_tolerance.append(
            ranked.distance.max() <= 1.25 * np.sort(exact_distances)[5] + 0.01
        )
    assert (
        len(within_tolerance) == len(user_vectors) and np.mean(within_tolerance) >= 0.95
    )


def test_quantile_preserves_integers_beyond_double_precision(spark):
    daily_df = compute_daily_metrics(
        activity(rows.silver(spark, {"watch_seconds": 2**53 + 1}))
    )
    assert (
        collect_sorted_rows(estimate_watch_time_quantiles(daily_df), "p50")
        == [(2**53 + 1,)] * 2
    )
