"""Scheduled pipeline that runs the bronze, silver and gold stages in order."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from watchlake.plans import bronze, gold, silver
from watchlake.sources.lake import Lake

log = logging.getLogger(__name__)

_Report = TypeVar("_Report")


@dataclass(frozen=True)
class DailyRunResult:
    """Run summary for each pipeline stage."""

    bronze: bronze.BronzeRun
    silver: silver.SilverRun
    gold: gold.GoldRun


def run_all(
    lake: Lake,
    landing_dir: str,
    retry_delay_seconds: float = 0,
    incremental: bool = False,
) -> DailyRunResult:
    """Ingest new files, merge the backlog into silver, and rebuild or incrementally refresh gold.

    A failed stage is retried once. If the retry fails, the error propagates and downstream stages
    are skipped.
    """

    def run_with_retry(name: str, stage: Callable[[], _Report]) -> _Report:
        try:
            return stage()
        except Exception:
            log.warning(
                "The %s stage failed and will be tried once more", name, exc_info=True
            )
        time.sleep(retry_delay_seconds)
        return stage()

    return DailyRunResult(
        run_with_retry("bronze", lambda: bronze.ingest(lake, landing_dir)),
        run_with_retry("silver", lambda: silver.merge_new(lake)),
        run_with_retry(
            "gold", lambda: gold.refresh(lake) if incremental else gold.rebuild(lake)
        ),
    )
