"""Date arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400


def month_start(column: str) -> Column:
    """Return the first day of the calendar month as a date."""
    return expr(f"trunc(CAST({column} AS DATE), 'month')")


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months from `start` to `end`; negative if `end` is earlier."""
    return expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return exact wall-clock seconds from `start` to `end`. Unlike `timestampdiff`, this ignores daylight saving."""
    return expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def elapsed_days(start: str, end: str) -> Column:
    """Return fractional days from `start` to `end`."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY
