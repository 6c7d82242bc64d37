"""Tests that results are unchanged when shuffle output is lost mid-stage, as happens on executor loss.

These jobs are the most sensitive to retries: they assign row numbers, sample range boundaries, or write files from tasks.
"""

import pytest

from feirascope.llm import jobs
from tests.compare import assert_rows, collect_sorted_rows, settings
from tests.test_lost_executors import MULTI_WAVE_SETTINGS, losing_shuffle_output


@pytest.mark.parametrize(
    "job", [jobs.language_model_scores, jobs.stored_token_ids, jobs.simhash_classes]
)
def test_job_recovers_from_lost_shuffle_output(spark, typical_dir, job):
    expected = collect_sorted_rows(job(spark, typical_dir))

    with settings(spark, MULTI_WAVE_SETTINGS), losing_shuffle_output(
        spark
    ) as retried_stages:
        assert_rows(job(spark, typical_dir), expected)

    assert retried_stages
