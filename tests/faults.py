"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.005


@contextmanager
def losing_shuffle_files(spark: SparkSession, every_nth_job: int = 3) -> Iterator[None]:
    """Drop all shuffle output once during every n-th job while the context is active.

    This causes fetch failures, which force Spark to recompute upstream stages.
    """
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    faulted_jobs = set()

    def inject_faults() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            target_jobs = {
                job
                for job in status_tracker.getActiveJobsIds()
                if job % every_nth_job == 0
            } - faulted_jobs
            if target_jobs:
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                faulted_jobs.update(target_jobs)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert faulted_jobs, "no job ran long enough to lose anything"
