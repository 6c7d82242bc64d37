"""Monetary totals, safe division and exact rounding. Arguments are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_money(amount: str) -> Column:
    """Cast an amount to the decimal type used for all monetary results, treating null as 0."""
    return expr(f"CAST(coalesce({amount}, 0) AS DECIMAL(38, 2))")


def total(amount: str) -> Column:
    """Aggregate an amount to its exact sum, or 0 if there are no non-null values."""
    return to_money(f"sum({amount})")


def safe_divide(
    numerator: str, denominator: str, default: float | None = None
) -> Column:
    """Divide without rounding, returning `default` if the denominator is 0 or either operand is null."""
    quotient = f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    return expr(quotient if default is None else f"coalesce({quotient}, {default}D)")


def rounded_ratio(numerator: str, count: str, scale: int) -> Column:
    """Return `numerator / count` as a decimal rounded half-even, or null if the count is 0.

    Spark rounds a decimal quotient before `bround` is applied, which turns near-ties into ties.
    To avoid this double rounding, floor the quotient to an even number of units in the last place,
    then add zero, one or two units based on the exact remainder.
    """
    scaled_numerator = f"CAST({numerator} AS DECIMAL(30, 6)) * {10**scale}"
    divisor = f"CAST(nullif({count}, 0) AS DECIMAL(24, 0))"
    remainder = f"pmod({scaled_numerator}, 2 * {divisor})"
    even_floor = f"({scaled_numerator} - {remainder}) DIV {divisor}"
    increment = (
        f"int(2 * {remainder} > {divisor}) + int(2 * {remainder} >= 3 * {divisor})"
    )
    return expr(
        f"CAST(({even_floor} + {increment}) * 1E-{scale}BD AS DECIMAL(38, {scale}))"
    )
