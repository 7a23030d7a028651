"""Collect shuffle, task count and peak memory metrics from Spark's status store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TaskIOMetrics:
    shuffled_bytes: int = 0
    most_tasks: int = 0
    largest_task_bytes: float = 0


@contextmanager
def traffic(spark: SparkSession) -> Iterator[TaskIOMetrics]:
    """Yield metrics for the jobs run in the ``with`` block, populated only when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = TaskIOMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    for stage_id in {
        job_stage_id
        for job_id in status_tracker.getJobIdsForGroup(job_group_id)
        for job_stage_id in status_tracker.getJobInfo(job_id).stageIds
    }:
        # Skipped stages are evicted from the status store first, so their info may be missing.
        if status_tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.most_tasks = max(metrics.most_tasks, stage.numTasks())
            task_summary = status_store.taskSummary(
                stage_id, stage.attemptId(), quantiles
            )
            if task_summary.isDefined():
                metrics.largest_task_bytes = max(
                    metrics.largest_task_bytes,
                    task_summary.get().peakExecutionMemory().apply(0),
                )
