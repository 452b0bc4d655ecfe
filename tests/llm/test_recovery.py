"""Test that jobs return the same rows after repeated shuffle output loss, as happens when executors fail."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import corpus_pipeline
from storepulse.llm import queries
from tests.support import rows

JOBS_BETWEEN_FAILURES = 3


@contextmanager
def losing_shuffle_outputs(spark) -> Iterator[list[int]]:
    """Unregister all shuffle outputs every few Spark jobs. Yield a list that collects the affected job IDs."""
    spark_env = spark._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = []

    def inject_failures() -> None:
        while not stop_event.wait(0.005):
            active_job_ids = list(status_tracker.getActiveJobsIds())
            if active_job_ids and (
                not affected_job_ids
                or min(active_job_ids) >= affected_job_ids[-1] + JOBS_BETWEEN_FAILURES
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.append(max(active_job_ids))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.documents_without_duplicate_lines]
)
def test_shuffle_output_loss_does_not_change_results(spark, sample_data, job):
    data_dir = str(sample_data / "sf0.001")
    expected = rows(job(spark, data_dir))
    with losing_shuffle_outputs(spark) as affected_job_ids:
        assert rows(job(spark, data_dir)) == expected
    assert expected and affected_job_ids
