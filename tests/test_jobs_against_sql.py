"""Every job expressible in SQL returns the same rows as its reference query in DuckDB."""

import pytest

from feirascope.plans import (
    advice,
    advice_sql,
    forecasts,
    forecasts_sql,
    ingestion,
    ingestion_sql,
    planning,
    planning_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    sales,
    sales_sql,
    service,
    service_sql,
)
from feirascope.sources.marketplace import MissingTableError
from feirascope.streaming import jobs, jobs_sql
from tests.compare import assert_matches_sql

MODULES = {
    sales: sales_sql,
    service: service_sql,
    forecasts: forecasts_sql,
    planning: planning_sql,
    quality: quality_sql,
    ingestion: ingestion_sql,
    reports: reports_sql,
    advice: advice_sql,
    jobs: jobs_sql,
}

# Pair each reference query with the job of the same name.
CASES = [
    pytest.param(getattr(job_module, name.lower()), sql, id=name.lower())
    for job_module, sql_module in MODULES.items()
    for name, sql in vars(sql_module).items()
    if name.isupper() and callable(getattr(job_module, name.lower(), None))
]


@pytest.mark.parametrize(("job", "sql"), CASES)
def test_job_matches_sql(spark, data_dir, empty_dir, job, sql):
    if job is reports.csv_to_published_outputs and data_dir == empty_dir:
        with pytest.raises(MissingTableError, match="orders, payments"):
            job(spark, data_dir)
    else:
        assert_matches_sql(job(spark, data_dir), sql, data_dir)
