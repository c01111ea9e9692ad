"""Silver: clean and deduplicate the bronze rows that arrived since the last run.

Both jobs commit their watermark last, and all earlier steps are idempotent. A run that fails at
any point can safely be retried.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from watchlake.functions.events import event_date
from watchlake.functions.times import at
from watchlake.operators import copies
from watchlake.plans.merging import deduplicate_and_merge
from watchlake.schemas import EVENT_KEY
from watchlake.sources.lake import SILVER_JOB, Lake
from watchlake.sources.marks import Watermark
from watchlake.sources.scratch import cached

log = logging.getLogger(__name__)

_STAMP = "bronze_ingested_at"


@dataclass(frozen=True)
class SilverRun:
    """The loaded event count, quarantined row count and resulting watermark of a silver run."""

    rows: int
    quarantined: int
    mark: datetime | None


def append_new(lake: Lake, bronze: DataFrame | None = None) -> SilverRun:
    """Deduplicate the new bronze rows and append them to silver without reading existing events.

    This is the cheapest mode, but an event that arrives in two runs is stored twice. ``bronze``
    defaults to the lake's bronze table.
    """
    lake.silver_by_date.finish_rewrites()
    if lake.silver_by_date.has_partitions():
        raise ValueError(
            "Silver is laid out by event date; merge into it instead of appending."
        )

    def append_events(events: DataFrame, run_number: int) -> int:
        return lake.silver_by_batch.load(run_number).replace(copies.one_copy(events))

    return _process_pending_rows(lake, bronze, append_events)


def merge_new(lake: Lake, bronze: DataFrame | None = None) -> SilverRun:
    """Upsert the new bronze rows into silver, keeping the latest record per event across runs.

    ``bronze`` defaults to the lake's bronze table.
    """
    lake.silver_by_date.finish_rewrites()
    if lake.silver_by_batch.loads():
        raise ValueError(
            "Silver is laid out by batch; remove its repeats before merging into it."
        )
    return _process_pending_rows(
        lake, bronze, lambda events, _: merge_events(lake, events)
    )


def merge_events(lake: Lake, events: DataFrame) -> int:
    """Upsert cleaned events, keeping the latest record of each, and return their distinct count."""
    source_df = events.select("*", event_date())
    return deduplicate_and_merge(
        lake.silver_by_date, source_df, EVENT_KEY, copies.one_copy
    )


def _process_pending_rows(
    lake: Lake, bronze: DataFrame | None, write_events: Callable[[DataFrame, int], int]
) -> SilverRun:
    """Load pending rows in two scans: one for the watermark and rejects, one for valid events."""
    mark = lake.marks.get(SILVER_JOB)
    pending_df, next_load = (
        _read_pending_loads(lake, mark)
        if bronze is None
        else (_filter_after_watermark(bronze, mark), 0)
    )
    pending_df = lake.sound(pending_df)
    observation = Observation()
    result = SilverRun(0, 0, mark.last_ingested_at)
    with cached(
        copies.get_rejected_rows(
            pending_df.observe(observation, F.max(_STAMP).alias("last"))
        )
    ) as rejected_df:
        rejected_df.write.format("noop").mode("append").save()
        if observation.get["last"]:
            last_ingested_at = max(
                observation.get["last"], mark.last_ingested_at or datetime.min
            )
            run_number = mark.run_number + 1
            quarantined_count = lake.quarantine.load(run_number).replace(rejected_df)
            events = copies.clean(
                pending_df.filter(F.col(_STAMP) <= at(last_ingested_at))
            )
            result = SilverRun(
                write_events(events, run_number), quarantined_count, last_ingested_at
            )
            lake.marks.save(
                SILVER_JOB, Watermark(last_ingested_at, run_number, next_load)
            )
    log.info("%s", result)
    return result


def _filter_after_watermark(bronze: DataFrame, mark: Watermark) -> DataFrame:
    if mark.last_ingested_at is None:
        return bronze
    return bronze.filter(F.col(_STAMP) > at(mark.last_ingested_at))


def _read_pending_loads(lake: Lake, mark: Watermark) -> tuple[DataFrame, int]:
    """Return the pending rows of the lake's bronze table and the next load id.

    Once the watermark has a load id, rows are selected by load rather than by ingestion time,
    because one bronze run can write several loads.
    """
    for rewritten_load in lake.bronze.rewritten():
        rewritten_load.require_whole()
    load_ids = [load_id for load_id in lake.bronze.loads() if load_id >= mark.next_load]
    df = lake.bronze.read(load_ids)
    return df if mark.next_load else _filter_after_watermark(df, mark), max(
        load_ids, default=-1
    ) + 1
