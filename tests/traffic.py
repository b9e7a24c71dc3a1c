"""Collect data transfer metrics for a block of code from the Spark status store."""

from contextlib import contextmanager, suppress
from types import SimpleNamespace
from uuid import uuid4

from py4j.protocol import Py4JJavaError


@contextmanager
def traffic(spark):
    """Yield job metrics, set on exit: ``jobs``, ``shuffled_rows``, ``shuffled_bytes``, ``collected_bytes`` and table ``broadcasts``."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    status_store = jvm_sc.statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    attempts = []
    for stage_id in stage_ids:
        # Long sessions evict skipped stages from the status store first. They transfer no data, so ignore them.
        with suppress(Py4JJavaError):
            attempts.append(status_store.lastStageAttempt(stage_id))
    metrics.jobs = len(job_ids)
    metrics.shuffled_rows = sum(attempt.shuffleWriteRecords() for attempt in attempts)
    metrics.shuffled_bytes = sum(attempt.shuffleWriteBytes() for attempt in attempts)
    metrics.collected_bytes = sum(attempt.resultSize() for attempt in attempts)
    metrics.broadcasts = sum(
        "broadcast exchange" in status_store.job(job_id).jobTags().toString()
        for job_id in job_ids
    )
