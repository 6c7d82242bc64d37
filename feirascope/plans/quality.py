"""Data profiling and quality check jobs to run before the data is used downstream."""

from pyspark.sql import DataFrame, SparkSession

from feirascope.operators import calendar, profile, quality
from feirascope.session import run_concurrently
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and missing cells in each of the nine business tables.

    Tables are profiled as stored. Null and NaN values count as missing; blank strings do not.
    """
    return profile.table_profile(
        Marketplace.at(spark, data_dir, as_stored=True).business_tables()
    )


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest purchase timestamps and months.

    Check this before choosing a cutoff. Always returns one row, all null if no order has a purchase timestamp.
    """
    return profile.time_coverage(Marketplace.at(spark, data_dir).orders)


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each purchase month as complete, empty, partial or unusually low in volume.

    A partial month looks like a sharp drop in reports and biases forecasts downward. `--cutoff auto`
    ends the holdout at the last month classified as complete.
    """
    return calendar.month_completeness(Marketplace.at(spark, data_dir).orders)


def validate_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid orders, quarantine invalid ones and return one row per rule violation.

    The rules are defined in `operators.quality.ORDER_RULES`. Each order is written unchanged to exactly
    one of `valid_orders` and `invalid_orders`.
    """
    outputs = Outputs(spark, output_dir)
    valid_df, invalid_df = quality.split_valid_orders(
        Marketplace.at(spark, data_dir).orders
    )
    _, quarantine_df = run_concurrently(
        spark,
        lambda: outputs.table("valid_orders", valid_df),
        lambda: outputs.table("invalid_orders", invalid_df),
    )
    return quarantine_df.selectExpr("order_id", "explode(broken_rules) AS rule")


def join_path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null join keys, orphan rows and fan-out for each join path between the tables.

    This shows where an inner join would drop rows and where any join would multiply them.
    """
    return quality.audit_join_paths(Marketplace.at(spark, data_dir).business_tables())
