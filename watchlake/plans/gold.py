"""Gold: write the daily user features with a full rebuild or an incremental refresh."""

import hashlib
import json
import logging
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.features import daily
from watchlake.features.daily import USER_DAY_KEY
from watchlake.functions.events import event_date
from watchlake.functions.times import at
from watchlake.operators.lookups import lookup_table
from watchlake.operators.matching import skew_safe_join, filter_by_keys
from watchlake.plans import gold_buckets
from watchlake.schemas import GOLD
from watchlake.sources import files
from watchlake.sources.lake import Lake
from watchlake.sources.scratch import materialize
from watchlake.sources.tables import (
    LOAD,
    parse_partition_value,
    get_partition_values,
    build_partition_filter,
)

log = logging.getLogger(__name__)

_SILVER_FOLDER = re.compile(rf".*/((?:event_date|{LOAD})=[^/]+)/")

# Maps each silver date or load directory to a hash of its file names.
Listing = dict[str, str]


@dataclass(frozen=True)
class GoldRun:
    """Number of feature rows written by a run."""

    rows: int


def rebuild(lake: Lake, silver: DataFrame | None = None) -> GoldRun:
    """Overwrite gold with features from all of ``silver``, which defaults to the lake's table."""
    events = lake.silver() if silver is None else silver
    _reset_progress(lake)
    rows_written = lake.gold.replace(daily.user_features(events))
    if silver is None:
        _save_progress(lake, silver=_fingerprint_folders(events))
    return _build_run_report(rows_written)


def refresh(lake: Lake) -> GoldRun:
    """Incrementally update gold for users whose silver rows changed, matching a full rebuild.

    A checkpoint tracks the processed silver files, so a refresh reads only dates whose files
    changed. This catches every change, including appends, repairs and partially applied merges.
    The first refresh, and the first after a rebuild, scans all of silver.
    """
    progress = json.loads(files.read_text(lake.spark, _progress_path(lake)) or "{}")
    silver = lake.silver()
    listing = _fingerprint_folders(silver)
    if listing == progress.get("silver") and lake.gold.exists():
        return GoldRun(0)
    can_resume = progress.get("buckets") == lake.user_buckets and lake.gold.exists()
    changed_dates = (
        _find_changed_dates(lake, progress["silver"], listing) if can_resume else None
    )
    if changed_dates is None:
        _reset_progress(lake)
        rows_written = gold_buckets.build(lake, daily.activity(silver))
    else:
        activity = daily.activity(
            silver.filter(build_partition_filter("event_date", changed_dates))
        )
        try:
            rows_written = gold_buckets.update(lake, activity, changed_dates)
        except Exception:
            # Unlike a killed write, a failed write cannot be resumed, so force a full rebuild.
            _reset_progress(lake)
            raise
    _save_progress(lake, silver=listing, buckets=lake.user_buckets)
    return _build_run_report(rows_written)


def build_as_of(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Build a point-in-time snapshot of gold from rows ingested at or before ``as_of``."""
    return daily.user_features(silver.filter(F.col("bronze_ingested_at") <= at(as_of)))


def changes_since(silver: DataFrame, since: datetime) -> DataFrame:
    """Return the gold changes caused by rows ingested at or after ``since``.

    Only users with new rows can change, so both versions passed to :func:`detect_changes` are
    built from a single activity summary of those users.
    """
    events = silver.withColumn("is_new", F.col("bronze_ingested_at") >= at(since))
    users = lookup_table(events.filter("is_new").select("user_id").distinct())
    summary = materialize(
        filter_by_keys(daily.roll_up_activity(daily.activity(events, "is_new")), users)
    )
    return detect_changes(
        daily.build_features_from_activity(summary.filter(~F.col("is_new"))),
        daily.build_features_from_activity(summary),
    )


def detect_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return gold rows inserted or updated between ``old`` and ``new``, with a ``change_type``."""
    features = F.struct(*[name for name in GOLD.names if name not in USER_DAY_KEY])
    joined = skew_safe_join(
        new, old.select(*USER_DAY_KEY, features.alias("old")), USER_DAY_KEY, "left"
    )
    change_type = F.when(F.col("old").isNull(), "insert").otherwise("update")
    return joined.filter(~features.eqNullSafe(F.col("old"))).select(
        *GOLD.names, change_type.alias("change_type")
    )


def preview(gold: DataFrame, rows: int = 20) -> DataFrame:
    """Return the first rows of gold, ordered by user and date."""
    return gold.orderBy(*map(F.asc_nulls_last, USER_DAY_KEY)).limit(rows)


def _build_run_report(rows: int) -> GoldRun:
    log.info("%s", GoldRun(rows))
    return GoldRun(rows)


def _fingerprint_folders(silver: DataFrame) -> Listing:
    digests = defaultdict(hashlib.sha256)
    for path in sorted(silver.inputFiles()):
        folder_match = _SILVER_FOLDER.match(path)
        digests[folder_match[1]].update(path[folder_match.end() :].encode())
    return {folder: digest.hexdigest() for folder, digest in digests.items()}


def _find_changed_dates(
    lake: Lake, processed: Listing, listing: Listing
) -> list[str | None] | None:
    """Return the silver dates that may have changed, or ``None`` if a processed load changed."""
    changed_folders = {folder for folder, _ in processed.items() ^ listing.items()}
    loads = {folder for folder in changed_folders if folder.startswith(LOAD)}
    if loads & processed.keys():
        return None
    dates = [parse_partition_value(folder) for folder in changed_folders - loads]
    if loads:
        appended = lake.silver_by_batch.read(
            int(parse_partition_value(folder)) for folder in loads
        )
        dates += get_partition_values(appended.select(event_date()), "event_date")
    return dates


def _progress_path(lake: Lake) -> str:
    return f"{lake.root}/progress/gold.json"


def _save_progress(lake: Lake, **progress: Listing | int) -> None:
    files.write_text(lake.spark, _progress_path(lake), json.dumps(progress))


def _reset_progress(lake: Lake) -> None:
    if files.exists(lake.spark, _progress_path(lake)):
        _save_progress(lake)
