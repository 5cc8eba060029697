"""Collect stage metrics from the Spark status store for the jobs run in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    tasks: int
    shuffled_bytes: int
    written_rows: int
    memory_bytes: int
    read_rows: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated with the block's stage metrics when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics = (
            stage.shuffleWriteBytes(),
            stage.outputRecords(),
            stage.peakExecutionMemory(),
            stage.inputRecords(),
        )
        stages.append(StageMetrics(stage.numCompleteTasks(), *metrics))
