"""Data profiling: table sizes, missing values, distinct counts and date range."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from feirascope.functions.dates import month_start
from feirascope.functions.measures import PURCHASED_AT
from feirascope.functions.text import quote_identifier, sql_string
from feirascope.operators.reshaping import union_by_name
from feirascope.operators.sketches import distinct_sketch


def _values(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL expression for its value, with NaN converted to null."""
    value_exprs = {}
    for field in df.schema:
        column = quote_identifier(field.name)
        is_floating_point = isinstance(field.dataType, DoubleType | FloatType)
        value_exprs[field.name] = (
            f"nanvl({column}, NULL)" if is_floating_point else column
        )
    return value_exprs


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, columns and missing values per table, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        value_exprs = _values(df).values()
        return df.selectExpr(
            f"{sql_string(table_name)} AS table_name",
            "count(*) AS row_count",
            f"{len(value_exprs)} AS column_count",
            f"{' + '.join(f'count_if({expr} IS NULL)' for expr in value_exprs)} AS missing_cells",
        )

    return union_by_name(
        profile_table(table_name, df) for table_name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute missing and approximate distinct counts per column, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = (f"""struct(
                {sql_string(column)} AS column_name,
                count(*) AS row_count,
                count_if({expr} IS NULL) AS missing_cells,
                hll_sketch_estimate({distinct_sketch(expr)}) AS distinct_values
            )""" for column, expr in _values(df).items())
        return df.selectExpr(f"array({', '.join(column_stats)}) AS columns").selectExpr(
            f"{sql_string(table_name)} AS table_name", "inline_outer(columns)"
        )

    return union_by_name(
        profile_table(table_name, df) for table_name, df in tables.items()
    )


def time_coverage(orders: DataFrame) -> DataFrame:
    """Return one row with the first and last purchase timestamps and their months."""
    return orders.selectExpr(
        f"min({PURCHASED_AT}) AS first_purchase",
        f"max({PURCHASED_AT}) AS last_purchase",
    ).withColumns(
        {
            "first_month": month_start("first_purchase"),
            "last_month": month_start("last_purchase"),
        }
    )
