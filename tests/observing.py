"""Test helpers for inspecting Spark job execution and exposing a directory through a Hadoop-only URI."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from moodtape.session import session_settings


def get_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum task count across the stages it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return max(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    )


@contextmanager
def unmounted(spark: SparkSession, folder: Path) -> Iterator[str]:
    """Yield a ViewFS URI for ``folder`` that Hadoop can resolve but local file APIs cannot open."""
    mount_table = f"store{uuid.uuid4().hex}"
    with session_settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./files": folder.as_uri()}
    ):
        yield f"viewfs://{mount_table}/files"
