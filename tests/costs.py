"""Collect Spark stage metrics for a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage executed in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += [
        stage
        for stage in map(scala_sc.statusStore().lastStageAttempt, stage_ids)
        if stage.numCompleteTasks()
    ]


def total_shuffle_bytes(stages: list) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)
