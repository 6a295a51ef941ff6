"""Count the rows Spark reads and shuffles using stage metrics from the session's status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """Counts of jobs, input rows (from files or checkpoints), their CSV subset and shuffled rows.

    `per_task` is the highest average number of shuffle records read per task in any stage.
    `writing_bytes` is the sum of peak execution memory across tasks that write files.
    """

    jobs: int = 0
    read: int = 0
    read_from_csv: int = 0
    shuffled: int = 0
    per_task: float = 0
    writing_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics for the Spark jobs run in a `with` block, populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()
    first_job_id = context.dagScheduler().nextJobId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, context.dagScheduler().nextJobId())
    metrics.jobs = len(job_ids)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions quickly evict skipped stages. They ran no tasks, so can be ignored.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = store.lastStageAttempt(stage_id)
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.per_task = max(
            metrics.per_task, stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        )
        if stage.outputRecords():
            metrics.writing_bytes += stage.peakExecutionMemory()
        operations = (
            store.operationGraphForStage(stage_id).rootCluster().childClusters()
        )
        if any("csv" in operations.apply(i).name() for i in range(operations.size())):
            metrics.read_from_csv += stage.inputRecords()
