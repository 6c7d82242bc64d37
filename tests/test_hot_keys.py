"""Data skew tests: no single task reads all rows of a hot key, even with automatic broadcast joins disabled.

The jobs run on a dataset in which one value of each non-unique key accounts for a third of the rows.
Spark's skew thresholds are scaled down to match, and per-task shuffle metrics are read from the event log.
"""

import json

import pytest
from pyspark.sql import SparkSession

from feirascope import Marketplace, build_session
from feirascope.plans import (
    advice,
    estimates,
    forecasts,
    ingestion,
    modelling,
    planning,
    quality,
    reports,
    sales,
    service,
)
from feirascope.streaming import jobs
from tests import markets
from tests.compare import settings

NUM_ROWS = 60_000
# A hot key has NUM_ROWS / 3 rows. Evenly distributed, the largest shuffle has about NUM_ROWS / 8 rows per task.
MAX_ROWS_PER_TASK = NUM_ROWS / 4

JOBS = [
    sales.customer_value,
    sales.cohort_retention,
    sales.item_revenue_cube,
    sales.order_fact_table,
    sales.payment_mix_by_state_month,
    sales.product_revenue_concentration,
    sales.revenue_reconciliation,
    sales.seller_scorecard,
    service.delivery_stage_times,
    service.late_delivery_review_impact,
    service.open_order_backlog,
    service.shipping_lanes,
    service.zip_centroids,
    forecasts.demand_forecast_by_category,
    forecasts.demand_forecast_by_seller,
    forecasts.forecast_accuracy_by_product,
    planning.category_supply_risk,
    planning.delivery_promises_by_lane,
    planning.forecast_ranges_by_seller,
    planning.payment_friction,
    planning.products_bought_together,
    planning.seller_reach_by_zip,
    planning.seller_record_at_checkout,
    reports.state_briefs,
    reports.seller_briefs,
    advice.final_recommendations,
    advice.recommendation_figure_check,
    quality.join_path_audit,
    ingestion.append_new_payments,
    ingestion.merge_exports,
    ingestion.order_status_history,
    ingestion.refresh_monthly_series,
    estimates.approx_distinct_buyers,
    modelling.delivery_time_model,
    modelling.zip_median_points,
    jobs.stream_category_revenue,
    jobs.stream_monthly_demand,
    jobs.stream_order_files,
    jobs.stream_revenue_by_month,
    jobs.stream_weekly_reviews,
]


@pytest.fixture(scope="module")
def event_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="module")
def spark(session_settings, event_dir):
    if active_session := SparkSession.getActiveSession():
        active_session.stop()
    skew_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
    }
    with build_session("local[8]", session_settings | skew_conf) as session:
        yield session


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    def key(entity, seed=None):
        id_expr = (
            "id"
            if seed is None
            else f"IF(pmod(hash(id, {seed}), 3) = 0, 0, pmod(hash({seed}, id), {NUM_ROWS}))"
        )
        return f"md5(concat('{entity}', {id_expr}))"

    def ts(max_offset_days=0):
        seconds = f"pmod(hash(id), 700 * 86400) + {max_offset_days} * pmod(hash(id, {max_offset_days}), 86400)"
        return f"TIMESTAMP_NTZ '2016-10-01' + make_dt_interval(0, 0, 0, {seconds})"

    state = "IF(id % 3 = 0, 'SP', string(id % 26))"
    amount = "id % 997"
    zip_prefix = "IF(id % 3 = 0, '01001', string(10000 + id % 500))"
    header = "order_id,order_status,payment_sequential,payment_value"
    export_csv = f"concat_ws(',', concat('{header}\\n', {key('o', 8)}), pmod(hash(id), 2), -id, {amount})"
    column_exprs = {
        "orders": [
            key("o"),
            key("c", 1),
            "'delivered'",
            ts(),
            ts(1),
            ts(5),
            ts(20),
            ts(21),
        ],
        "order_items": [
            key("o", 2),
            "id",
            key("p", 3),
            key("s", 4),
            ts(4),
            amount,
            amount,
        ],
        "payments": [key("o", 5), "id", "id % 4", "1", amount],
        "reviews": [key("r"), key("o", 6), "1 + id % 5", "NULL", "NULL", ts(), ts(2)],
        "customers": [key("c"), key("u", 7), zip_prefix, "NULL", state],
        "products": [key("p"), "id % 40", *["1"] * 7],
        "sellers": [key("s"), zip_prefix, "NULL", state],
        "geolocation": [zip_prefix, "hash(id) / 1e9", "hash(-id) / 1e9", "id", state],
        "category_translation": ["id", "-id"],
        "csv_files": ["id", "IF(id % 4 = 1, 'payments', 'orders')", ts(), export_csv],
        "stored_briefs": ["id", "NULL", ts(), "'model'", "NULL"],
        "model_responses": ["id", "1", "NULL", "500", key("b")],
    }
    folder = tmp_path_factory.mktemp("hot")
    for table in markets.TABLES:
        ids = spark.range(0, NUM_ROWS, numPartitions=8)
        if table.name in ("reviews", "csv_files", "model_responses"):
            ids = ids.selectExpr("IF(id % 3 = 0, 0, id) AS id")
        column_specs = zip(column_exprs[table.name], table.columns.items(), strict=True)
        df = ids.selectExpr(
            *(
                f"CAST({expr} AS {dtype}) AS {name}"
                for expr, (name, dtype) in column_specs
            )
        )
        df.write.parquet(f"{folder}/{table.stored_name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def events(spark, hot_dir, event_dir):
    """Yield a shared handle to the event log, positioned at the first unread event."""
    (path,) = event_dir.glob("*.inprogress")
    with path.open() as log:
        yield log


def rows_per_task(df, events):
    """Execute the DataFrame and return the shuffle records read by each task since the last call."""
    df.write.format("noop").mode("append").save()
    df.sparkSession.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tasks = [
        json.loads(line)
        for line in events
        if line.startswith('{"Event":"SparkListenerTaskEnd"')
    ]
    return [
        task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
        for task in tasks
    ]


def test_naive_window_sends_hot_key_to_one_task(spark, hot_dir, events):
    units = Marketplace.at(spark, hot_dir).items.selectExpr(
        "count(*) OVER (PARTITION BY product_id)"
    )

    assert max(rows_per_task(units, events)) > MAX_ROWS_PER_TASK


@pytest.mark.parametrize("job", JOBS)
def test_jobs_distribute_hot_keys_across_tasks(spark, hot_dir, events, job):
    assert max(rows_per_task(job(spark, hot_dir), events)) <= MAX_ROWS_PER_TASK


def test_incremental_refresh_shuffles_only_affected_orders(
    spark, hot_dir, events, tmp_path
):
    for name in ("market_orders.parquet", "order_payments.parquet"):
        (tmp_path / name).symlink_to(f"{hot_dir}/{name}")
    order_id = (
        Marketplace.at(spark, hot_dir).orders.selectExpr("max(order_id)").first()[0]
    )
    correction = (
        1,
        "orders",
        "2018-09-01",
        f"order_id,order_purchase_timestamp\n{order_id},2019-01-01",
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        for exports in ([], [correction]):
            folder = markets.write(tmp_path, {"csv_files": exports}, only_given=True)
            refreshed = ingestion.refresh_monthly_series(
                spark, folder, tmp_path / "out"
            )
            shuffled_rows = sum(rows_per_task(refreshed, events))

    assert shuffled_rows < 500 and refreshed.filter("changed").count() == 2
