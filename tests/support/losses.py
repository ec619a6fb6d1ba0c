"""Fault injection that drops shuffle output while jobs run, simulating executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession, every: int = 3) -> Iterator[None]:
    """Drop all shuffle output of a local session once per ``every`` jobs run inside the ``with`` block.

    Fails on exit unless at least one task hit a fetch failure that forced Spark to retry a stage.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event, seen_job_ids = Event(), set()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.002):
            for job_id in set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.add(job_id)
                if len(seen_job_ids) % every == 0:
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    retained_jobs = filter(None, map(status_tracker.getJobInfo, seen_job_ids))
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job in retained_jobs
        for stage_id in job.stageIds
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "No stage had to be repeated"
