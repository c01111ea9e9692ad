"""Test that the models beat their baselines on held-out data, without data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import awkward, rows
from tests.compare import assert_dataframes_equal, collect_sorted_rows, fetch_sql_rows
from tests.rows import make_dataframe
from watchlake.features.genres import build_genre_vectors
from watchlake.models import churn, embeddings, queries, recommender, segments
from watchlake.models.forecast import build_weekly_features
from watchlake.schemas import CHURN_LABELS, GENRES
from watchlake.sources import inputs


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def test_churn_model_ranks_churned_users_higher(spark, large_dir):
    sql = """
        SELECT user_id, bool_or(churned), (SELECT count(*) FROM silver_events s
            WHERE s.user_id = c.user_id AND event_ts < '2025-03-31')
        FROM churn_labels c WHERE label_date = '2025-03-31' GROUP BY user_id ORDER BY user_id"""
    labels = pd.DataFrame(
        fetch_sql_rows(sql, large_dir), columns=["user_id", "churned", "prior_events"]
    )
    scored = to_pandas(queries.churn_model_scores(spark, large_dir))
    eval_set = scored.merge(labels)
    assert (
        len(eval_set) == len(labels) == len(scored)
        and eval_set.churn_probability.between(0, 1).all()
    )
    eval_set = eval_set.dropna()
    assert roc_auc(eval_set.churn_probability, eval_set.churned.astype(bool)) >= 0.68


@pytest.mark.parametrize("churned", [True, False, None])
def test_churn_model_handles_single_class_or_missing_labels(spark, tmp_path, churned):
    scoring_date = date(2025, 3, 31)
    labels_df = make_dataframe(
        spark,
        CHURN_LABELS,
        [("U1", date(2025, 3, 3), churned), ("new", scoring_date, None)],
    )
    scored_df = churn.train_and_score(
        rows.silver(spark, {}), labels_df, scoring_date, str(tmp_path / "model")
    )
    expected = {True: 1.0, False: 0.0, None: 0.5}[churned]
    assert collect_sorted_rows(scored_df, "prior_events", "churn_probability") == [
        (0, expected)
    ]


def test_completion_model_ranks_completed_plays_higher(spark, medium_dir):
    scored = to_pandas(queries.completion_model_scores(spark, medium_dir))
    sql = """
        SELECT count(*), count_if(completed) FROM (
            SELECT bool_or(event_type = 'play_complete') AS completed FROM silver_events
            WHERE event_ts >= '2025-03-17' AND event_type IN ('play_complete', 'abandon')
                AND (user_id || content_id) IS NOT NULL
            GROUP BY user_id, content_id, event_ts)"""
    assert [(len(scored), scored.completed.sum())] == fetch_sql_rows(sql, medium_dir)
    assert scored.completion_probability.between(0, 1).all()
    assert roc_auc(scored.completion_probability, scored.completed) >= 0.63


@pytest.mark.parametrize("folder, lift", [("medium_dir", 1.2), ("awkward_dir", 0)])
def test_recommender_returns_unseen_titles_and_beats_popularity(
    spark, request, folder, lift
):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT user_id, list(DISTINCT content_id) FROM silver_events
        WHERE (user_id || content_id) IS NOT NULL AND watch_seconds > 0 AND event_ts {} '2025-03-17'
        GROUP BY user_id"""
    history, holdout = (
        dict(fetch_sql_rows(sql.format(op), data_dir)) for op in ("<", ">=")
    )
    viewer_counts = pd.Series(
        [title for titles in history.values() for title in titles]
    ).value_counts()
    popular_titles = sorted(
        viewer_counts.index, key=lambda title: (-viewer_counts[title], title)
    )
    recommendations = to_pandas(queries.title_recommender(spark, data_dir)).sort_values(
        "position"
    )

    hits = baseline_hits = 0
    for user, seen in history.items():
        user_recs = recommendations[recommendations.user_id == user]
        candidates = [t for t in popular_titles if t not in seen]
        assert list(user_recs.position) == list(range(1, min(10, len(candidates)) + 1))
        assert (
            user_recs.content_id.is_unique
            and user_recs.content_id.isin(candidates).all()
        )
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )
        hits += user_recs.content_id.isin(holdout.get(user, [])).any()
        baseline_hits += not set(candidates[:10]).isdisjoint(holdout.get(user, []))
    assert hits >= lift * baseline_hits


def test_hit_rate_counts_only_users_with_a_candidate_title_in_holdout(spark):
    def make_pairs(text):
        return make_dataframe(
            spark, "user_id string, content_id string", [tuple(p) for p in text.split()]
        )

    recommendations_df = make_pairs("aY bX cX").selectExpr("*", "1 AS position")
    assert (
        recommender.hit_rate(
            recommendations_df, make_pairs("aX bY cZ"), make_pairs("aY aZ bZ cZ cN nX")
        )
        == 0.5
    )


def test_segments_explain_most_genre_vector_variance(spark, medium_dir, tmp_path):
    centroids_path = str(tmp_path / "centres")
    members = to_pandas(
        queries.viewer_segments(spark, medium_dir, centroids_path)
    ).set_index("user_id")
    user_vectors = dict(
        collect_sorted_rows(build_genre_vectors(inputs.silver(spark, medium_dir)))
    )
    vectors = pd.DataFrame.from_dict(user_vectors, "index", columns=GENRES).loc[
        members.index
    ]
    clusters = vectors.groupby(members.segment)

    assert len(members) == len(user_vectors) and members.segment.between(0, 7).all()
    assert members.top_genre.equals(vectors.idxmax(axis=1))
    assert np.allclose(
        members.distance, np.linalg.norm(vectors - clusters.transform("mean"), axis=1)
    )
    assert (members.distance**2).sum() <= 0.45 * (
        (vectors - vectors.mean()) ** 2
    ).sum().sum()
    assert (
        dict(
            collect_sorted_rows(spark.read.parquet(centroids_path), "segment", "users")
        )
        == clusters.size().to_dict()
    )


def test_users_with_identical_genre_vectors_form_one_segment(spark):
    segmentation = segments.learn_segments(rows.silver(spark, {}, {"user_id": "U2"}))
    assert (
        collect_sorted_rows(segmentation.members, "segment", "distance")
        == [(0, 0.0)] * 2
    )


def test_forecast_beats_last_week_and_constant_baselines(spark, medium_dir):
    sql = """
        WITH timed AS (
            SELECT *, if(watch_seconds BETWEEN 1 AND 3600, watch_seconds / 3600, 0) AS hours,
                   date_trunc('week', event_ts) AS week FROM silver_events)
        SELECT sum(if(week = '2025-03-17', hours, 0)), sum(if(week = '2025-03-24', hours, 0))
        FROM timed WHERE user_id IS NOT NULL GROUP BY user_id
        HAVING min(event_ts) < '2025-03-24' ORDER BY user_id"""
    last_week, actual = np.log1p(fetch_sql_rows(sql, medium_dir)).T
    forecast = to_pandas(queries.watch_time_forecast(spark, medium_dir)).sort_values(
        "user_id"
    )

    assert np.allclose(np.log1p(forecast.last_week_hours), last_week)
    assert (forecast.predicted_hours >= 0).all()
    msle = np.mean((np.log1p(forecast.predicted_hours.to_numpy()) - actual) ** 2)
    assert msle < min(np.mean((last_week - actual) ** 2), np.var(actual))


def test_embeddings_cluster_titles_by_genre(spark, medium_dir):
    titles = to_pandas(queries.title_embeddings(spark, medium_dir))
    sql = """
        SELECT content_id, count(DISTINCT (user_id, event_ts)) AS starts FROM silver_events
        WHERE event_type = 'play_start' AND (user_id || content_id || event_ts) IS NOT NULL
        GROUP BY content_id HAVING starts >= 5"""
    assert dict(zip(titles.content_id, titles.starts)) == dict(
        fetch_sql_rows(sql, medium_dir)
    )
    assert np.allclose(np.linalg.norm(np.stack(titles.embedding), axis=1), 1)

    eval_set = titles[(titles.starts >= 20) & titles.genre.notna()]
    vectors = np.stack(eval_set.embedding)
    genres = eval_set.genre.to_numpy()
    nearest = (vectors @ vectors.T - 2 * np.eye(len(eval_set))).argmax(axis=1)
    assert vectors.shape[1] == 16 and np.mean(genres[nearest] == genres) >= 0.8


def test_single_title_embedding_has_unit_norm(spark):
    start_events = [{"event_type": "play_start", "user_id": f"U{n}"} for n in range(5)]
    vector = (
        embeddings.fit_title_embeddings(rows.silver(spark, *start_events))
        .first()
        .embedding
    )
    assert np.linalg.norm(vector) == pytest.approx(1)


@pytest.mark.parametrize(
    "name, cutoff",
    [
        ("churn_model_scores", datetime(2025, 3, 31)),
        ("completion_model_scores", datetime(2025, 3, 17)),
        ("title_recommender", datetime(2025, 3, 17)),
        ("watch_time_forecast", datetime(2025, 3, 24)),
    ],
)
def test_data_after_cutoff_does_not_leak_into_scores(
    spark, awkward_dir, tmp_path, name, cutoff
):
    tables = awkward.generate_tables()
    flipped_types = {"abandon": "play_complete", "play_complete": "abandon"}
    for event in tables["silver_events"]:
        if (event["event_ts"] or cutoff) >= cutoff:
            event.update(
                watch_seconds=777, event_type=flipped_types.get(event["event_type"])
            )
    for label in tables["churn_labels"]:
        if label["label_date"] >= cutoff.date():
            label["churned"] = not label["churned"]

    altered_dir = awkward.write_tables(tmp_path, tables)
    query = getattr(queries, name)
    assert_dataframes_equal(
        *[
            query(spark, data_dir).drop("completed")
            for data_dir in (awkward_dir, altered_dir)
        ]
    )


def test_forecast_training_set_includes_every_week_with_events(spark):
    forecast_start = date(2025, 3, 24)
    weeks = [datetime(2025, 3, 24) + timedelta(weeks=week) for week in range(-12, 1)]
    weekly_events = [{"event_ts": ts, "watch_seconds": 3600} for ts in weeks]
    sparse_events = [
        {"user_id": "U2", "event_ts": ts} for ts in (datetime(1970, 1, 1), weeks[-3])
    ]
    train_df = build_weekly_features(
        rows.silver(spark, *weekly_events, *sparse_events), forecast_start
    ).where("weight > 0")
    assert collect_sorted_rows(
        train_df.where("user_id = 'U1'"), "week", "weight", "true_hours"
    ) == [(week, 1, 1.0) for week in range(-11, 0)]
    weights = collect_sorted_rows(train_df.where("user_id = 'U2'"), "week", "weight")
    assert [weight for _, weight in weights] == [10, 1, 1]
