"""Helpers for measuring the I/O of an action using Spark task metrics."""

import uuid


def _collect_stages(spark, action):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert stages
    return stages


def measure_io_bytes(spark, action):
    """Run `action` and return the sum of its shuffle write, disk spill and output bytes."""
    stages = _collect_stages(spark, action)
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )


def measure_io_rows(spark, action):
    """Run `action` and return its input and output record counts."""
    stages = _collect_stages(spark, action)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )
