"""Streaming jobs. Each job incrementally updates its output tables and returns the current result.

Rerun a job with the same `output_dir` to process files that arrived since the last run. Results
are independent of micro-batch boundaries, batch order and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from feirascope.functions.measures import (
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivery_days,
    is_delivered,
    is_late,
)
from feirascope.functions.numbers import to_money
from feirascope.operators import delivery, responses, reviews, series
from feirascope.operators.categories import enrich_items
from feirascope.operators.customers import STATE_KEY, with_customer
from feirascope.operators.ranking import rank_globally
from feirascope.operators.reshaping import merge_on_keys, union_by_name
from feirascope.sources import csv_exports, schemas
from feirascope.sources.keyed_table import KeyedTable
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.scratch import materialize
from feirascope.streaming.runner import (
    DEFAULT_BATCH_BYTES,
    StreamRun,
    deduplicate_stream,
)


def stream_order_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Return the latest exported record and the version count for each order.

    Redelivered files are skipped, and malformed records are quarantined in `rejected_order_records`.
    The state store holds only file IDs.
    """
    run = StreamRun(spark, data_dir, output_dir, batch_bytes)
    current_orders = KeyedTable(
        run.outputs,
        "current_orders",
        ["order_id"],
        combine={"versions": "sum", "latest": "max"},
    )
    quarantine = KeyedTable(
        run.outputs, "rejected_order_records", ["file_id", "record_no"]
    )
    # The export ordering columns lead the struct, so max() picks the latest version regardless of arrival order.
    version = struct(*csv_exports.EXPORT_ORDER, "order_status", PURCHASED_AT, DELIVERED)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        new_files = merge_on_keys([batch], ["file_id"]).filter("is_new")
        records = materialize(csv_exports.split_records(new_files, [schemas.ORDERS]))
        quarantine.upsert(csv_exports.rejected_records(records), batch_id)
        orders = (
            csv_exports.parse_records(records, schemas.ORDERS)
            .filter("order_id IS NOT NULL")
            .groupBy("order_id")
        )
        current_orders.upsert(
            orders.agg(count("*").alias("versions"), F.max(version).alias("latest")),
            batch_id,
        )

    files = run.source(schemas.CSV_FILES).filter(
        f"table_name = '{schemas.ORDERS.name}'"
    )
    new_file_ids = deduplicate_stream(files.select("file_id")).withColumn(
        "is_new", lit(True)
    )
    run.each_batch(
        current_orders.name, union_by_name([files, new_file_ids]), ingest_batch
    )
    run.drain()
    output_columns = ("order_status", PURCHASED_AT, DELIVERED, "file_id", "exported_at")
    return current_orders.read().select(
        "order_id", "versions", *(f"latest.{column}" for column in output_columns)
    )


def stream_monthly_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Return gap-filled monthly order counts for each customer state.

    Counts are stored in the result table instead of the state store. Spark applies adaptive query
    execution only to stateless streams, and needs it to split skewed keys in the customer join.
    """
    run = StreamRun(spark, data_dir, output_dir, batch_bytes)
    customer_orders = with_customer(
        run.source(schemas.ORDERS), Marketplace.at(spark, data_dir).customers
    )
    table = run.accumulate(
        "monthly_demand_by_state",
        series.order_months(customer_orders, STATE_KEY).selectExpr(
            *STATE_KEY, "month", "1L AS order_count"
        ),
        key=[*STATE_KEY, "month"],
        finish=lambda counts: series.unpack_series(
            series.pack_series(counts, STATE_KEY), STATE_KEY
        ),
    )
    run.drain()
    return table.read()


def stream_revenue_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Return order counts, payment counts and revenue per purchase month, even if either stream lags.

    A stream-stream join would retain every payment indefinitely and send all of an order's payments
    to one task. Unioning and aggregating the streams instead keeps one small state row per order.
    """
    run = StreamRun(spark, data_dir, output_dir, batch_bytes)
    payments = run.source(schemas.PAYMENTS).selectExpr(
        "order_id", "coalesce(payment_value, 0) AS payment"
    )
    events = union_by_name([series.order_months(run.source(schemas.ORDERS)), payments])
    order_totals = events.groupBy("order_id").agg(
        F.max("month").alias("account_month"),
        count("payment").alias("account_payments"),
        F.sum("payment").alias("account_revenue"),
    )
    table = run.accumulate(
        "monthly_revenue",
        union_by_name([events, order_totals]),
        key=["month"],
        amounts=_newly_matched_deltas,
    )
    run.drain()
    return table.read()


def _newly_matched_deltas(batch: DataFrame) -> DataFrame:
    """Compute each order's delta to its month from a batch of events and updated per-order totals.

    A new order contributes all of its payments so far, while a previously seen order contributes
    only this batch's payments. Unmatched payments contribute nothing until their order arrives.
    """
    return (
        batch.groupBy("order_id")
        .agg(
            F.max("account_month").alias("month"),
            count("month").alias("orders"),
            expr(
                "IF(count(month) > 0, sum(account_payments), count(payment)) AS payments"
            ),
            to_money("IF(count(month) > 0, sum(account_revenue), sum(payment))").alias(
                "revenue"
            ),
        )
        .filter("month IS NOT NULL")
        .drop("order_id")
    )


def stream_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Return all categories ranked by item revenue, with exact distinct order counts.

    Items are enriched in a separate stateless query so that Spark can split skewed product keys.
    The stateful ranking query then streams from that query's output table.
    """
    run = StreamRun(spark, data_dir, output_dir, batch_bytes)
    market = Marketplace.at(spark, data_dir)
    enriched_items = enrich_items(
        run.source(schemas.ORDER_ITEMS), market.products, market.translation
    )
    enriched_items = enriched_items.select("order_id", "category", "item_revenue")
    path = run.append("labelled_items", enriched_items)
    run.drain()

    items = run.follow(path, enriched_items.schema.toDDL())
    distinct_orders = deduplicate_stream(
        items.select("category", "order_id")
    ).selectExpr("category", "1L AS orders")
    deltas = union_by_name(
        [
            items.select("category", to_money("item_revenue").alias("item_revenue")),
            distinct_orders,
        ]
    )

    def rank_categories(totals: DataFrame) -> DataFrame:
        ranking = rank_globally(totals, "item_revenue", "category")
        return ranking.selectExpr(
            "category", "int(rank) AS rank", "item_revenue", "orders"
        )

    table = run.accumulate(
        "category_ranking", deltas, key=["category"], finish=rank_categories
    )
    run.drain()
    return table.read()


def stream_weekly_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Return metrics for deduplicated reviews over seven-day sliding windows starting each midnight."""
    run = StreamRun(spark, data_dir, output_dir, batch_bytes)
    # The state store holds a hash of each row. Casting to string preserves microseconds that JSON would drop.
    string_columns_sql = ", ".join(
        f"CAST({column} AS STRING)" for column in schemas.REVIEWS.columns
    )
    hashed_reviews = (
        run.source(schemas.REVIEWS)
        .filter("review_answer_timestamp IS NOT NULL")
        .selectExpr(
            f"unhex(sha2(to_json(array({string_columns_sql})), 256)) AS digest",
            "date(review_answer_timestamp) AS day",
            "review_score",
        )
    )

    def compute_window_deltas(new_reviews: DataFrame) -> DataFrame:
        daily_totals = new_reviews.groupBy("day").agg(*reviews.score_aggregates())
        return daily_totals.selectExpr(
            "* EXCEPT (day)",
            "explode(transform(sequence(0, 6), n -> day - n)) AS window_start",
        )

    table = run.accumulate(
        "weekly_reviews",
        deduplicate_stream(hashed_reviews),
        ["window_start"],
        amounts=compute_window_deltas,
        finish=reviews.with_score_rates,
    )
    run.drain()
    return table.read().select(
        "window_start", "review_rows", "avg_review_score", "low_score_share"
    )


def stream_delivery_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Delivery figures per day of arrival. Every late order adds one row to `late_delivery_alerts`."""
    run = StreamRun(spark, data_dir, output_dir, batch_bytes)
    delivered = run.source(schemas.ORDERS).filter(is_delivered())
    daily_totals = delivered.groupBy(expr(f"date({DELIVERED}) AS delivery_date")).agg(
        *delivery.delivery_aggregates()
    )
    daily_metrics = delivery.with_delivery_rates(daily_totals).drop("delivery_seconds")
    table = run.upsert("daily_deliveries", daily_metrics, key=["delivery_date"])
    alerts = delivered.filter(is_late()).select(
        "order_id",
        ESTIMATED_DELIVERY_AT,
        DELIVERED,
        delivery_days().alias("delivery_days"),
    )
    run.append("late_delivery_alerts", alerts)
    run.drain()
    return table.read()


def stream_accepted_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Return the decision (accepted, pending or fallback) for each brief that has a model response."""
    run = StreamRun(spark, data_dir, output_dir, batch_bytes)
    table = run.upsert(
        "decisions",
        responses.resolve_brief_status(run.source(schemas.MODEL_RESPONSES)),
        key=["brief_id"],
    )
    run.drain()
    return table.read()
