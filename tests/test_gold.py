from datetime import date
from hashlib import sha256
from pathlib import Path

import pytest

from tests import rows
from tests.compare import assert_dataframes_equal, collect_sorted_rows
from tests.rows import Stop, march, stop
from watchlake.features.daily import user_features
from watchlake.functions.events import event_date
from watchlake.plans import gold, registration, silver, views
from watchlake.plans.tenants import AccessControlTables
from watchlake.schemas import READER_ROLES, USER_TENANTS
from watchlake.sources import catalog, files, inputs
from watchlake.sources.tables import Table
from watchlake.streaming.layers import GoldFeatures


def test_top_genre_has_an_answer_for_every_kind_of_total(spark):
    watched = {
        "clear": [("drama", 30), ("comedy", 10)],
        "debtor": [("sports", -1), ("drama", -5)],
        "mute": [("sports", None), (None, None)],
        "partly mute": [("comedy", None), (None, 4)],
        "tied": [("sports", 5), ("drama", 5), (None, 5), ("comedy", 1)],
        None: [("drama", 30)],
    }
    events = [
        {"user_id": user, "genre": genre, "watch_seconds": seconds}
        for user, times in watched.items()
        for genre, seconds in times
    ]
    columns = "user_id", "total_watch_seconds", "top_genre", "genre_affinity_score"
    assert collect_sorted_rows(
        user_features(rows.silver(spark, *events)), *columns
    ) == [
        ("clear", 40, "drama", 0.75),
        ("debtor", -6, "drama", 0.0),
        ("mute", None, "sports", 0.0),
        ("partly mute", 4, None, 1.0),
        ("tied", 16, "drama", 5 / 16),
        (None, 30, None, None),
    ]


def test_a_day_is_flagged_for_an_abandonment_without_a_completion(spark):
    days = [
        (1, "abandon"),
        (2, "abandon"),
        (2, "play_complete"),
        (3, "ABANDON"),
        (4, None),
    ]
    events = [{"event_ts": march(day), "event_type": kind} for day, kind in days]
    flags = collect_sorted_rows(
        user_features(rows.silver(spark, *events)), "event_date", "churn_risk_flag"
    )
    assert [flag for _, flag in flags] == [True, False, False, False]


def test_a_rebuild_replaces_earlier_dates(spark, lake):
    gold.rebuild(lake, rows.silver(spark, {}, {"event_ts": None}))
    assert gold.rebuild(lake, rows.silver(spark, {"event_ts": march(5)})).rows == 1
    assert collect_sorted_rows(lake.gold.read(), "event_date") == [(date(2025, 3, 5),)]


@pytest.mark.parametrize("job", [silver.append_new, silver.merge_new])
def test_a_refresh_equals_a_rebuild_and_spares_other_users_days(
    spark, lake, job, monkeypatch
):
    def on(day, **changes):
        return {"event_ts": march(day).isoformat(), **changes}

    job(
        lake, rows.bronze(spark, on(1), on(2), on(2, user_id="U2"), on(3, user_id="U2"))
    )
    gold.refresh(lake)
    spared = set(Path(lake.gold.path).glob("event_date=2025-03-03/*/*"))

    late = {"bronze_ingested_at": march(9), "genre": "sports", "watch_seconds": 500}
    job(lake, rows.bronze(spark, on(1, **late), on(4, user_id=None, **late)))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "write_text", stop)
        gold.refresh(lake)
    gold.refresh(lake)

    assert gold.refresh(lake).rows == 0
    assert_dataframes_equal(lake.gold.read(), user_features(lake.silver()))
    assert (
        collect_sorted_rows(lake.gold.read().filter("user_id = 'U1'"), "top_genre")
        == [("sports",)] * 2
    )
    assert set(Path(lake.gold.path).glob("event_date=2025-03-03/*/*")) == spared


def test_one_event_of_the_busiest_account_rewrites_only_its_bucket(
    spark, lake, small_dir
):
    events = inputs.silver(spark, small_dir)
    lake.adopt_silver(events, by_date=True)
    all_rows = gold.refresh(lake).rows
    account = (
        events.groupBy("user_id")
        .count()
        .orderBy("count", ascending=False)
        .first()
        .user_id
    )
    late = rows.silver(spark, {"user_id": account})
    lake.silver_by_date.append(late.select("*", event_date()))
    for path in Path(lake.silver_by_date.path).rglob("*.parquet"):
        if path.parent.name != "event_date=2025-03-01":
            path.write_text("made unreadable for the test")

    before = set(Path(lake.gold.path).rglob("*.parquet"))
    written = gold.refresh(lake).rows
    new_files = set(Path(lake.gold.path).rglob("*.parquet")) - before
    assert len({path.parent.name for path in new_files}) == 1
    assert written == spark.read.parquet(*map(str, new_files)).count() < all_rows / 2
    assert_dataframes_equal(lake.gold.read(), user_features(events.union(late)))


def test_a_refresh_between_the_two_writes_of_a_merge_loses_nothing(
    spark, lake, monkeypatch
):
    silver.merge_new(lake, rows.bronze(spark, {}))
    gold.refresh(lake)
    later = {"bronze_ingested_at": march(3), "watch_seconds": 99}
    bronze = rows.bronze(
        spark, later, later | {"user_id": "U2", "event_ts": march(2).isoformat()}
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "append", stop)
        silver.merge_new(lake, bronze)
    gold.refresh(lake)
    silver.merge_new(lake, bronze)
    gold.refresh(lake)
    assert collect_sorted_rows(lake.gold.read(), "user_id", "total_watch_seconds") == [
        ("U1", 99),
        ("U2", 99),
    ]


@pytest.mark.parametrize("job", [gold.rebuild, gold.refresh])
def test_gold_is_not_built_from_half_of_silver(spark, lake, monkeypatch, job):
    lake.adopt_silver(rows.silver(spark, {}), by_date=True)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "_publish", stop)
        lake.silver_by_date.rewrite_whole(lake.silver())
    with pytest.raises(RuntimeError, match="unfinished"):
        job(lake)


@pytest.mark.parametrize("job", [gold.rebuild, gold.refresh])
def test_seconds_beyond_64_bits_are_null_and_spoil_no_other_user(spark, lake, job):
    events = rows.silver(spark, {}, {"watch_seconds": 2**63 - 1}, {"user_id": "U2"})
    lake.adopt_silver(events, by_date=True)
    job(lake)
    found = collect_sorted_rows(
        lake.gold.read(), "user_id", "total_watch_seconds", "genre_affinity_score"
    )
    assert found == [("U1", None, 0.0), ("U2", 10, 1.0)]


def test_seconds_beyond_64_bits_stop_neither_the_stream_nor_the_change_feed(
    spark, tmp_path
):
    events = rows.silver(spark, {}, {"watch_seconds": 2**63 - 1}, {"user_id": "U2"})
    changes = gold.changes_since(events, march(1))
    assert_dataframes_equal(changes.drop("change_type"), user_features(events))
    stream = GoldFeatures(spark, str(tmp_path))
    for load in (1, 2):
        stream.fold(stream.prepare(events), load)
        found = collect_sorted_rows(
            stream.read(), "user_id", "total_watch_seconds", "genre_affinity_score"
        )
        assert found == [("U1", None, 0.0), ("U2", 10 * load, 1.0)]


def test_the_view_over_a_lake_follows_silver_from_its_first_run(spark, lake):
    assert views.create_lake_view(lake, "from_the_start").count() == 0
    for day in (2, 3):
        event = {"bronze_ingested_at": march(day), "watch_seconds": day}
        silver.merge_new(lake, rows.bronze(spark, event))
        assert collect_sorted_rows(
            spark.table("from_the_start"), "total_watch_seconds"
        ) == [(day,)]


def test_a_role_reads_only_its_tenants_users_as_they_change(spark):
    def define(name, schema, *values):
        rows.make_dataframe(spark, schema, list(values)).createOrReplaceTempView(name)

    rows.silver(spark, {}, {"user_id": "U2"}).createOrReplaceTempView("guarded")
    define("assigned", USER_TENANTS, ("U1", "a"), ("U1", "b"), ("U2", "c"))
    define("rights", READER_ROLES, ("o'hara", ["a", "b"], None, True))
    access = AccessControlTables(spark, "assigned", "rights")
    access.create_view_by_role("guarded_by_role", "guarded")
    assert (
        access.create_role_view("nothing", "guarded_by_role", "unlisted").count() == 0
    )
    own = access.create_role_view("own", "guarded_by_role", "o'hara")
    assert (
        collect_sorted_rows(own, "shown_user_id") == [("U1",)]
        and "user_id" not in own.columns
    )

    define("rights", READER_ROLES, ("o'hara", ["c"], False, None))
    assert collect_sorted_rows(spark.table("own"), "shown_user_id") == [
        (sha256(b"U2").hexdigest(),)
    ]


def test_the_view_shows_rows_that_are_added_later(spark, tmp_path):
    path = str(tmp_path / "silver")
    rows.silver(spark, {}).write.parquet(path)
    views.create_feature_view(spark, "live_features", catalog.quoted("parquet", path))
    assert collect_sorted_rows(spark.table("live_features"), "top_genre") == [
        ("drama",)
    ]

    rows.silver(spark, {"genre": "sports", "watch_seconds": 20}).write.parquet(
        path, mode="append"
    )
    assert collect_sorted_rows(spark.table("live_features"), "top_genre") == [
        ("sports",)
    ]


def test_registering_again_replaces_the_rows_of_the_catalog_tables(spark, tmp_path):
    bronze = rows.bronze(spark, {}, {}, {"user_id": None})
    for day in (1, 2):
        events = rows.silver(
            spark, {"event_ts": march(day)}, {"event_ts": march(day, 1)}
        )
        registration.register_layers(bronze, events, str(tmp_path), prefix="moved_")

    assert collect_sorted_rows(registration.layer_totals(spark, "moved_")) == [
        ("bronze", "events", 3, 1, 30),
        ("gold", "user_features", 1, 1, 20),
        ("silver", "events", 2, 1, 20),
    ]
    columns = spark.catalog.listColumns
    assert [c.name for c in columns("moved_silver.events") if c.isCluster] == [
        "ingestion_batch_ts"
    ]
    assert [c.name for c in columns("moved_gold.user_features") if c.isPartition] == [
        "event_date"
    ]
    assert "user_id" not in spark.table("moved_gold.user_features_masked").columns
