"""Fault injection that simulates worker loss by discarding shuffle output of running jobs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.01


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Report the only worker as lost while jobs run, forcing Spark to recompute earlier stages.

    Each job gets at most one injected failure, which keeps every stage within Spark's retry limit.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    affected_jobs = set()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            active_jobs = set(spark.sparkContext.statusTracker().getActiveJobsIds())
            if active_jobs and active_jobs.isdisjoint(affected_jobs):
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "taken away by a test"
                )
                affected_jobs.update(active_jobs)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_jobs, "No job ran long enough to lose anything"
