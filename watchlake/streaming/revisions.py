"""A changelog table for streaming results, in which late events can update or retract rows."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchlake.operators.matching import filter_by_keys
from watchlake.schemas import INT, LONG, build_schema
from watchlake.sources import files
from watchlake.sources.scratch import materialize_with_metrics
from watchlake.sources.tables import LoadTable


def to_day_number(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to days since the Unix epoch."""
    return F.unix_date(F.to_date(timestamp))


def materialize_with_days(
    df: DataFrame, day_col: Column | str
) -> tuple[DataFrame, set[int]]:
    """Materialize ``df`` and collect its distinct days in the same pass."""
    df, metrics = materialize_with_metrics(df, days=F.collect_set(day_col))
    return df, set(metrics["days"])


def expand_days(days: Iterable[int], before: int, after: int) -> list[int]:
    """Return ``days`` plus the ``before`` preceding and ``after`` following days of each."""
    return sorted(
        {day + offset for day in days for offset in range(-before, after + 1)}
    )


class ChangelogTable:
    """A table of distinct rows, stored as a changelog of inserts and retractions.

    Each load appends inserts with ``change`` +1 and retractions with -1, so consumers can follow
    the changes and no load modifies an earlier load's files. A full snapshot is written every
    ``snapshot_every`` loads, and readers start from the latest one. A running stream deletes the
    loads it wrote once they are two snapshots old. Rows are clustered by the integer key ``shelf``,
    usually their day number, so a load can skip rows it cannot affect.
    """

    snapshot_every = 48

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, shelf: Column
    ):
        log_schema = build_schema(schema, shelf=INT, change=LONG)
        self.log = LoadTable(spark, path, log_schema, cluster_by="shelf")
        self._columns = schema.names
        self._shelf = shelf.cast(INT)
        self._own_loads: dict[int, files.OwnedFolder] = {}

    def read(self) -> DataFrame:
        """Return the current rows as of the last committed load."""
        changes = self._since_snapshot()
        if self._is_snapshot(max(self.log.loads(), default=1)):
            return changes.select(*self._columns)
        return self._standing(changes)

    def absorb(
        self,
        load_id: int,
        new_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        key_cols: Sequence[str],
        days_before: int = 0,
        days_after: int = 0,
    ) -> None:
        """Merge ``new_df`` with existing rows from nearby days that match on ``key_cols``."""
        if not self.log.loads():
            self.revise(load_id, lambda _: merge_fn(new_df))
            return
        new_df, days = materialize_with_days(new_df, self._shelf)
        scan_days = expand_days(days, days_before, days_after)
        keys_df = new_df.select(*key_cols).distinct()
        self.revise(
            load_id,
            lambda stored: merge_fn(new_df.unionByName(stored)),
            scan_days,
            keys_df,
        )

    def on_shelves(
        self, cluster_ids: Iterable[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows whose clustering key is null or in ``cluster_ids``.

        If ``keys_df`` is given, return only rows that match one of its keys.
        """
        cluster_filter = (
            F.col("shelf").isin(list(cluster_ids)) | F.col("shelf").isNull()
        )
        changes = self._since_snapshot().filter(cluster_filter)
        return self._standing(
            changes if keys_df is None else filter_by_keys(changes, keys_df)
        )

    def revise(
        self,
        load_id: int,
        update_fn: Callable[[DataFrame], DataFrame],
        cluster_ids: Iterable[int] = (),
        keys_df: DataFrame | None = None,
    ) -> None:
        """Replace the rows selected by :meth:`on_shelves` with the result of ``update_fn`` on them.

        The write is skipped if the load is already committed.
        """
        self.log.claim()
        if self.log.has_load(load_id):
            return
        existing_df = self.on_shelves(cluster_ids, keys_df)
        changes = update_fn(existing_df).select(
            *self._columns, F.lit(1).cast(LONG).alias("change")
        )
        if self.log.loads():
            changes = changes.unionByName(existing_df.withColumn("change", F.lit(-1)))
            if self._is_snapshot(load_id):
                changes = changes.unionByName(
                    self._since_snapshot().select(changes.columns)
                )
            changes = self._net(changes)
        if not self.log.load(load_id).exists():
            self._own_loads[load_id] = files.OwnedFolder(
                self.log.spark, self.log.load(load_id).path
            )
        self.log.append_once(changes.withColumn("shelf", self._shelf), load_id)
        if self._is_snapshot(load_id):
            for expired_id in [
                i for i in self._own_loads if i < load_id - self.snapshot_every
            ]:
                self._own_loads.pop(expired_id).remove()

    def _is_snapshot(self, load_id: int) -> bool:
        return (load_id - 1) % self.snapshot_every == 0

    def _since_snapshot(self) -> DataFrame:
        load_ids = self.log.loads()
        snapshot_id = max(filter(self._is_snapshot, load_ids), default=0)
        return self.log.read(load_id for load_id in load_ids if load_id >= snapshot_id)

    def _net(self, changes: DataFrame) -> DataFrame:
        net_changes = changes.groupBy(*self._columns).agg(
            F.sum("change").alias("change")
        )
        return net_changes.filter(F.col("change") != 0)

    def _standing(self, changes: DataFrame) -> DataFrame:
        return self._net(changes).drop("change")
