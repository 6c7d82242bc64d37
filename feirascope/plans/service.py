"""Service quality jobs: reviews, delivery performance and shipping geography."""

from pyspark.sql import DataFrame, SparkSession

from feirascope.analysis import Analysis
from feirascope.operators import delivery, geography, reviews
from feirascope.operators.customers import STATE_KEY, with_customer
from feirascope.operators.profile import time_coverage
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, average score and share of low scores.

    These are the brief's satisfaction metrics. The result has one row, or is empty if there are no reviews.
    """
    return Analysis(Marketplace.at(spark, data_dir)).review_summary()


def late_delivery_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly review scores for late, on-time and undelivered orders.

    Use this to track how missed delivery estimates affect customer satisfaction over time.
    """
    market = Marketplace.at(spark, data_dir)
    return reviews.scores_by_delivery_outcome(market.reviews, market.orders)


def delivery_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery time in days and a late flag for each delivered order.

    Delivery is determined from timestamps because order statuses are unreliable.
    """
    return delivery.delivery_facts(Marketplace.at(spark, data_dir).orders)


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery count, average delivery time in days and share of late deliveries.

    These are the brief's logistics metrics. The result has one row, or is empty if there are no deliveries.
    """
    return delivery.delivery_summary(
        Marketplace.at(spark, data_dir).orders.agg(*delivery.delivery_aggregates())
    )


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval, handling and transit durations in days per state, with exact percentiles.

    Use this to attribute delays to payment, sellers or carriers. An order is included in each stage for
    which it has both timestamps, and 'total' runs from purchase to delivery.
    """
    market = Marketplace.at(spark, data_dir)
    return delivery.stage_duration_stats(
        with_customer(market.orders, market.customers), STATE_KEY
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day counts of open and overdue orders per state.

    This covers pending orders, which the delivery metrics exclude. Cancelled and unavailable orders
    are never counted as open.
    """
    market = Marketplace.at(spark, data_dir)
    customer_orders = with_customer(market.orders, market.customers)
    return delivery.open_order_backlog(
        customer_orders, time_coverage(market.orders), STATE_KEY
    )


def zip_centroids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one centroid per zip prefix, avoiding the join fan-out of the raw points.

    Prefixes without a valid point are retained with null coordinates.
    """
    centroids = geography.zip_centroids(Marketplace.at(spark, data_dir).geolocation)
    return Outputs(spark, output_dir).table("zip_centroids", centroids)


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance, freight and late delivery metrics by seller state and customer state.

    Use this to find lanes with high costs or delays for their distance. Distances are measured between zip
    prefix centroids and cover only items that have both centroids (`located_items`).
    """
    market = Marketplace.at(spark, data_dir)
    return geography.shipping_lanes(
        market.items,
        market.orders,
        market.customers,
        market.sellers,
        market.geolocation,
    )
