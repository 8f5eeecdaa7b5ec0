"""Simulate executor loss by discarding shuffle output."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from tests.events import recorded


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output once during each Spark job run inside the context."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    output_tracker = jvm_context.env().mapOutputTracker()
    scheduler = jvm_context.dagScheduler()

    def drop_shuffle_outputs(last_job_count):
        while not stop_event.wait(0.005):
            if (job_count := scheduler.numTotalJobs()) > last_job_count:
                last_job_count = job_count
                output_tracker.removeOutputsOnExecutor("driver")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs, scheduler.numTotalJobs())
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def assert_recovers(spark, query, input_dir, log_dir):
    """Assert that a query recomputes lost shuffle output and returns the same rows."""
    with recorded(spark, log_dir) as baseline_metrics:
        expected = sorted(map(repr, query(spark, str(input_dir)).collect()))
    with recorded(spark, log_dir) as recovery_metrics, losing_shuffles(spark):
        actual = sorted(map(repr, query(spark, str(input_dir)).collect()))
    assert expected and actual == expected
    assert recovery_metrics.shuffled_rows > baseline_metrics.shuffled_rows
