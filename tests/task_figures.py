"""Helpers for measuring Spark shuffle writes and cache usage."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of shuffle records written by each stage, in descending order."""
    context = spark.sparkContext
    job_group = str(uuid.uuid4())
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # A long-running session evicts skipped stages from the status store.
    retained_stages = filter(tracker.getStageInfo, stages)
    return sorted(
        (
            store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in retained_stages
        ),
        reverse=True,
    )


def get_cached_rdd_ids(spark: SparkSession) -> set[int]:
    """Return the ids of the RDDs cached in executor memory."""
    return {
        info.id()
        for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        if info.memSize()
    }
