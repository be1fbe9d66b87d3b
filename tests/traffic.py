"""Test helpers for collecting shuffle metrics and tracking checkpoint files."""

import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse


@contextmanager
def traffic(spark):
    """Collect shuffle metrics for the jobs run inside the `with` block.

    The yielded object is populated on exit: `bytes` and `rows` are shuffle write totals, and
    `into_one_task` is the number of shuffle records read by single-task stages.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.into_one_task = sum(
        stage.shuffleReadRecords() for stage in stages if stage.numTasks() == 1
    )


def checkpoint_exists(checkpointed_df):
    """Return whether the DataFrame's checkpoint files still exist."""
    return Path(
        urlparse(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        ).path
    ).exists()


def track_checkpoints(spark, monkeypatch):
    """Return a list that records every DataFrame subsequently checkpointed in this session."""
    dataframe_cls = type(spark.range(0))
    checkpoints = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_record(df):
        checkpointed_df = original_checkpoint(df)
        if df.sparkSession is spark:
            checkpoints.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record)
    return checkpoints
