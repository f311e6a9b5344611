"""Track the Spark jobs and stages triggered by a block of code."""

import uuid
from contextlib import contextmanager


@contextmanager
def recorded_jobs(spark):
    """Yield a list that is populated on exit with one list of completed stages per Spark job."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    jobs = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield jobs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in sorted(tracker.getJobIdsForGroup(group_id)):
        stages = map(tracker.getStageInfo, sorted(tracker.getJobInfo(job_id).stageIds))
        jobs.append([stage for stage in stages if stage and stage.numCompletedTasks])
