"""Streaming jobs that track viewer activity from silver events, which may arrive out of order.

Each job pre-aggregates a micro-batch, then merges it with the stored rows it can affect.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchlake.features.plays import USER_TITLE_KEY, outcome
from watchlake.features.sessions import SESSION_GAP, SESSION_TOTALS, session_aggregates
from watchlake.functions.columns import all_not_null, alias_columns, sum_columns
from watchlake.functions.events import is_event_type
from watchlake.functions.times import at, span, time_bucket, utc_now
from watchlake.operators.spans import time_bounds, gap_block, number_spans
from watchlake.schemas import (
    ABANDON,
    COMPLETE,
    BOOLEAN,
    LONG,
    START,
    STRING,
    TIMESTAMP_NTZ,
    WIDE_DECIMAL,
    build_schema,
)
from watchlake.sources.scratch import materialize_with_metrics
from watchlake.streaming.revisions import ChangelogTable, to_day_number
from watchlake.streaming.runner import StreamJob


class DeviceSessions(StreamJob):
    """Sessionize events per user and device. A late event can extend a session or merge two."""

    OWNER = ["user_id", "device"]
    SCHEMA = build_schema(
        user_id=STRING,
        device=STRING,
        first_ts=TIMESTAMP_NTZ,
        last_ts=TIMESTAMP_NTZ,
        **dict.fromkeys(SESSION_TOTALS, LONG) | {"watch_seconds": WIDE_DECIMAL},
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        # The rare session longer than a day gets a null partition, so every load considers it.
        is_short = F.col("last_ts") <= F.col("first_ts") + span(timedelta(days=1))
        partition_expr = F.when(is_short, to_day_number("first_ts"))
        self.sessions = ChangelogTable(
            spark, f"{root}/sessions", self.SCHEMA, partition_expr
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(all_not_null("user_id", "event_ts"))
        return events.select(*self.OWNER, "event_ts", "event_type", "watch_seconds")

    def fold(self, rows: DataFrame, load_id: int) -> None:
        block_aggs = rows.groupBy(*self.OWNER, gap_block(SESSION_GAP)).agg(
            *session_aggregates()
        )
        updates = block_aggs.drop("block")
        self.sessions.absorb(
            load_id, updates, self._fuse, self.OWNER, days_before=2, days_after=1
        )

    def read(self) -> DataFrame:
        renames = {"first_ts": "session_start", "last_ts": "session_end"}
        seconds = F.col("watch_seconds").try_cast(LONG)
        return (
            self.sessions.read()
            .withColumn("watch_seconds", seconds)
            .withColumnsRenamed(renames)
        )

    def _fuse(self, partial_sessions: DataFrame) -> DataFrame:
        spans = number_spans(partial_sessions, self.OWNER, SESSION_GAP)
        return spans.groupBy(*self.OWNER, "span_number").agg(
            *time_bounds(), *sum_columns(*SESSION_TOTALS)
        )


class InactivityAlerts(StreamJob):
    """Report an alert each time a user is inactive for a week, as of ``clock`` (default: now).

    The state holds one row per activity period. The end of a period is a pending alert, which is
    due a week later unless an event, however late it arrives, extends the period.

    Periods are partitioned by user hash bucket, with each user's latest period stored separately
    from their closed ones. A micro-batch reads the latest periods in its users' buckets, and closed
    periods only for buckets where it has an event that predates a user's latest period.
    """

    SILENCE = timedelta(days=7)
    BUCKETS = 4096
    SCHEMA = build_schema(
        user_id=STRING,
        first_ts=TIMESTAMP_NTZ,
        last_ts=TIMESTAMP_NTZ,
        returned_at=TIMESTAMP_NTZ,
        last_abandon_ts=TIMESTAMP_NTZ,
    )

    def __init__(self, spark: SparkSession, root: str, clock: datetime | None = None):
        super().__init__(spark, root)
        self.clock = clock
        self.bucket = F.pmod(F.xxhash64("user_id"), F.lit(self.BUCKETS))
        partition_expr = self.bucket + F.when(
            all_not_null("returned_at"), self.BUCKETS
        ).otherwise(0)
        self.spells = ChangelogTable(
            spark, f"{root}/spells", self.SCHEMA, partition_expr
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        abandoned_at = F.when(is_event_type(ABANDON), F.col("event_ts")).alias(
            "last_abandon_ts"
        )
        events = stream.filter(all_not_null("user_id", "event_ts"))
        return events.select("user_id", "event_ts", abandoned_at)

    def fold(self, rows: DataFrame, load_id: int) -> None:
        updates = (
            rows.groupBy("user_id", gap_block(self.SILENCE))
            .agg(
                *time_bounds("event_ts", "event_ts"),
                F.max("last_abandon_ts").alias("last_abandon_ts"),
            )
            .withColumn("returned_at", at(None))
            .drop("block")
        )
        if load_id == 1:
            self.spells.revise(load_id, lambda _: self._fuse(updates))
            return
        updates, metrics = materialize_with_metrics(
            updates, buckets=F.collect_set(self.bucket)
        )
        users = updates.groupBy("user_id").agg(F.min("first_ts").alias("earliest"))
        latest_periods = self.spells.on_shelves(
            metrics["buckets"], users.select("user_id")
        )
        late_arrivals = latest_periods.join(users, "user_id").filter(
            F.col("earliest") < F.col("first_ts")
        )
        closed_partitions = late_arrivals.select(
            F.collect_set(self.bucket + self.BUCKETS)
        ).first()[0]
        self.spells.revise(
            load_id,
            lambda stored: self._fuse(updates.unionByName(stored)),
            metrics["buckets"] + closed_partitions,
            users.select("user_id"),
        )

    def read(self) -> DataFrame:
        alerts = self.spells.read().select(
            "user_id",
            F.col("last_ts").alias("last_event_ts"),
            (F.col("last_ts") + span(self.SILENCE)).alias("alert_at"),
            "returned_at",
            F.col("last_abandon_ts")
            .eqNullSafe(F.col("last_ts"))
            .alias("ended_on_abandon"),
        )
        return alerts.filter(F.col("alert_at") <= at(self.clock or utc_now()))

    def _fuse(self, partial_periods: DataFrame) -> DataFrame:
        next_start_ts = F.lead("first_ts").over(
            Window.partitionBy("user_id").orderBy("first_ts")
        )
        return (
            number_spans(partial_periods, ["user_id"], self.SILENCE)
            .groupBy("user_id", "span_number")
            .agg(*time_bounds(), F.max("last_abandon_ts").alias("last_abandon_ts"))
            .withColumn("returned_at", next_start_ts)
        )


class StartOutcomes(StreamJob):
    """Match each start to the first completion or abandonment that follows within four hours.

    The state holds one row per timestamp at which a user started or ended a title, with the
    earliest known completion and abandonment at or after that timestamp. Late-arriving events can
    only move those earlier.
    """

    HORIZON = timedelta(hours=4)
    ENDS = {"completed_at": COMPLETE, "abandoned_at": ABANDON}
    SCHEMA = build_schema(
        user_id=STRING,
        content_id=STRING,
        event_ts=TIMESTAMP_NTZ,
        started=BOOLEAN,
        **dict.fromkeys(ENDS, TIMESTAMP_NTZ),
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.moments = ChangelogTable(
            spark, f"{root}/moments", self.SCHEMA, to_day_number("event_ts")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(
            all_not_null(*USER_TITLE_KEY, "event_ts")
            & is_event_type(START, COMPLETE, ABANDON)
        )
        end_times = {
            name: F.when(is_event_type(event_type), F.col("event_ts"))
            for name, event_type in self.ENDS.items()
        }
        return events.select(
            *USER_TITLE_KEY,
            "event_ts",
            is_event_type(START).alias("started"),
            *alias_columns(end_times),
        )

    def fold(self, rows: DataFrame, load_id: int) -> None:
        updates = self._per_moment(rows)
        self.moments.absorb(
            load_id, updates, self._match, USER_TITLE_KEY, days_before=1, days_after=1
        )

    def read(self) -> DataFrame:
        ended_at = F.least(*self.ENDS)
        was_abandoned = F.when(
            ended_at.isNotNull(), ~ended_at.eqNullSafe(F.col("completed_at"))
        )
        starts = self.moments.read().filter("started")
        return starts.select(
            *USER_TITLE_KEY,
            F.col("event_ts").alias("started_at"),
            outcome(was_abandoned, unfinished="unresolved"),
            ended_at.alias("ended_at"),
        )

    def _per_moment(self, events: DataFrame) -> DataFrame:
        earliest_ends = {name: F.min(name) for name in self.ENDS}
        started = F.bool_or("started").alias("started")
        return events.groupBy("event_ts", *USER_TITLE_KEY).agg(
            started, *alias_columns(earliest_ends)
        )

    def _match(self, events: DataFrame) -> DataFrame:
        """Find the next end events per time bucket, replicating early ones to the previous bucket.

        A timestamp may appear twice, once stored and once new. Deduplication keeps its last row in
        window order, whose frame covers both.
        """
        event_ts = F.col("event_ts")
        horizon = span(self.HORIZON)
        earliest_match_ts = F.when(F.least(*self.ENDS).isNull(), event_ts).otherwise(
            event_ts - horizon
        )
        first_bucket, event_bucket = (
            time_bucket(ts, 2 * self.HORIZON) for ts in (earliest_match_ts, event_ts)
        )
        desc_window = Window.partitionBy("searched", *USER_TITLE_KEY).orderBy(
            event_ts.desc(), "started"
        )
        running_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        next_ends = {name: F.min(name).over(running_window) for name in self.ENDS}
        is_last = ~F.lead(event_ts).over(desc_window).eqNullSafe(event_ts)
        ends_within_horizon = {
            name: F.when(F.col(name) <= event_ts + horizon, F.col(name))
            for name in self.ENDS
        }
        return (
            events.withColumn(
                "searched", F.explode(F.sequence(first_bucket, event_bucket))
            )
            .withColumns(next_ends | {"is_last": is_last})
            .filter(F.col("is_last") & (F.col("searched") == event_bucket))
            .withColumns(ends_within_horizon)
        )
