"""Approximate aggregation jobs that trade a small, known error for bounded memory usage."""

from pyspark.sql import DataFrame, SparkSession

from feirascope.operators import profile, sketches
from feirascope.operators.customers import STATE_KEY, with_customer
from feirascope.plans.sales import labelled_items
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a buyer sketch per category and month, and estimate all rollups from those sketches.

    Distinct counts are not additive, but sketches are mergeable, so rollups do not need to rescan the
    items. Estimates are typically within 1%.
    """
    market = Marketplace.at(spark, data_dir)
    buyer_sketches = sketches.buyer_sketches(
        labelled_items(market), market.orders, market.customers
    )
    return sketches.distinct_buyers(
        Outputs(spark, output_dir).table("buyer_sketches", buyer_sketches)
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per state and month.

    Averages hide the long tail of slow deliveries that customers complain about. The rank error is at
    most 0.05%.
    """
    market = Marketplace.at(spark, data_dir)
    return sketches.delivery_percentiles(
        with_customer(market.orders, market.customers), STATE_KEY
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 0.2% of units sold.

    There is no shuffle by product, so this stays cheap for any catalogue size. Products with a share as
    low as 0.1% may also be included.
    """
    return sketches.frequent_products(Marketplace.at(spark, data_dir).items)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and estimate distinct values for every column of the nine tables.

    Identifies key, categorical and mostly empty columns in a single scan, without shuffling the input rows.
    """
    return profile.profile_columns(
        Marketplace.at(spark, data_dir, as_stored=True).business_tables()
    )
