"""Streams give the batch answer however their input is divided, ordered and interrupted."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feirascope import MissingTableError, Outputs
from feirascope.plans import ingestion, service_sql
from feirascope.sources import filesystem, schemas
from feirascope.sources.keyed_table import KeyedTable
from feirascope.streaming import jobs, jobs_sql
from tests import markets
from tests.compare import assert_matches_sql, collect_sorted_rows, settings

SOURCE_TABLES_BY_JOB = {
    jobs.stream_order_files: [schemas.CSV_FILES],
    jobs.stream_monthly_demand: [schemas.ORDERS],
    jobs.stream_revenue_by_month: [schemas.ORDERS, schemas.PAYMENTS],
    jobs.stream_category_revenue: [schemas.ORDER_ITEMS],
    jobs.stream_weekly_reviews: [schemas.REVIEWS],
    jobs.stream_delivery_performance: [schemas.ORDERS],
    jobs.stream_accepted_responses: [schemas.MODEL_RESPONSES],
}
NUM_FILES = 4


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_JOB)
def test_shuffled_batches_and_restarts(spark, awkward_dir, tmp_path, monkeypatch, job):
    tables = markets.make_edge_case_market()
    arriving = {
        table.name: tables.pop(table.name) for table in SOURCE_TABLES_BY_JOB[job]
    }
    for table_rows in arriving.values():
        random.Random(3).shuffle(table_rows)
    data, out = tmp_path / "data", tmp_path / "out"
    markets.write(data, tables, only_given=True)

    def land(*numbers):
        for table in SOURCE_TABLES_BY_JOB[job]:
            folder = data / f"{table.stored_name}.parquet"
            folder.mkdir(exist_ok=True)
            for n in numbers:
                pq.write_table(
                    markets.make_arrow_table(table, arriving[table.name][n::NUM_FILES]),
                    folder / f"{n}.parquet",
                )

    def run():
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            return job(spark, str(data), str(out), batch_bytes=1)

    def run_and_crash(at_write, after_publishing):
        writes, touch = count(1), filesystem.touch

        def failing_touch(*arguments):
            crash = next(writes) == at_write
            if after_publishing or not crash:
                touch(*arguments)
            if crash:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(filesystem, "touch", failing_touch)
            run()

    land()
    assert run().isEmpty()
    land(0, 1)
    run_and_crash(at_write=2, after_publishing=True)
    land(2)
    run_and_crash(at_write=2, after_publishing=False)
    land(3)
    for _ in range(2):
        assert_matches_sql(run(), getattr(jobs_sql, job.__name__.upper()), awkward_dir)

    if job is jobs.stream_delivery_performance:
        alerts = spark.read.parquet(f"{out}/late_delivery_alerts").select("order_id")
        assert_matches_sql(
            alerts,
            f"SELECT order_id FROM ({service_sql.DELIVERY_FACTS}) WHERE is_late",
            awkward_dir,
        )
    if job is jobs.stream_order_files:
        ingestion.load_orders_csv(spark, awkward_dir, tmp_path / "batch")
        rejected = Outputs(spark, tmp_path / "batch").read("rejected_records")
        quarantine = KeyedTable(
            Outputs(spark, out), "rejected_order_records", ["file_id", "record_no"]
        ).read()
        assert (
            collect_sorted_rows(quarantine.select(rejected.columns))
            == collect_sorted_rows(rejected)
            != []
        )


def test_a_stream_leaves_the_session_as_it_was(spark, empty_dir):
    before = spark.conf.getAll

    jobs.stream_accepted_responses(spark, empty_dir)

    assert spark.conf.getAll == before and not spark.streams.active


def test_an_absent_table_cannot_be_streamed(spark, tmp_path):
    with pytest.raises(MissingTableError, match="order_reviews"):
        jobs.stream_weekly_reviews(spark, str(tmp_path))
