"""Results stay correct when shuffle output is lost mid-stage, as happens on executor failure.

These jobs are the most at risk: they sample range partition boundaries, depend on partition IDs,
or maintain streaming state.
"""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from feirascope.plans import ingestion, ingestion_sql, sales, sales_sql
from feirascope.streaming import jobs, jobs_sql
from tests.compare import assert_matches_sql, settings

# Use more tasks than cores so some tasks in a stage read the original output and the rest read the recomputed output.
MULTI_WAVE_SETTINGS = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output once per Spark job, as soon as a task completes. Yield the retried stage IDs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    injected_job_ids = set()
    retried_stages = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.002):
            stages = list(
                filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
            )
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId > 0
            )
            target_job_ids = set(tracker.getActiveJobsIds()) - injected_job_ids
            if target_job_ids and any(stage.numCompletedTasks for stage in stages):
                injected_job_ids.update(target_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stages
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            sales.product_revenue_concentration,
            sales_sql.PRODUCT_REVENUE_CONCENTRATION,
            id="ranking",
        ),
        pytest.param(
            ingestion.order_status_history,
            ingestion_sql.ORDER_STATUS_HISTORY,
            id="status history",
        ),
        pytest.param(
            jobs.stream_category_revenue,
            jobs_sql.STREAM_CATEGORY_REVENUE,
            id="category stream",
        ),
        pytest.param(
            jobs.stream_revenue_by_month,
            jobs_sql.STREAM_REVENUE_BY_MONTH,
            id="revenue stream",
        ),
    ],
)
def test_job_recomputes_lost_shuffle_output(spark, typical_dir, job, sql):
    with settings(spark, MULTI_WAVE_SETTINGS), losing_shuffle_output(
        spark
    ) as retried_stages:
        assert_matches_sql(job(spark, typical_dir), sql, typical_dir)

    assert retried_stages
