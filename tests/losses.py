"""Fault injection that simulates shuffle output loss from a worker failure during running jobs."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.02


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Report the only worker as lost to the scheduler whenever a new shuffle produces output.

    Spark then unregisters all shuffle output, fails the dependent tasks and recomputes it.
    """
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    def inject_failures(seen_ids: set[int]) -> int:
        failure_count = 0
        while not stop_event.wait(_POLL_SECONDS):
            if ids_with_output := set(
                filter(tracker.getNumAvailableOutputs, get_shuffle_ids() - seen_ids)
            ):
                sc.dagScheduler().workerRemoved("worker", host, "lost on purpose")
                seen_ids |= ids_with_output
                failure_count += 1
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
        assert future.result() > 0
