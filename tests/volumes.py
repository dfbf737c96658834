"""Test helper for measuring the shuffle volume of Spark jobs."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the shuffle `bytes` and `rows` written by the block's jobs.

    Automatic broadcast joins are disabled to simulate joins between large tables.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
            )
    assert metrics["rows"]
