"""Number and date formatting for briefs. Each function maps a SQL expression to a string-typed one."""

CURRENCY = "BRL"


def format_money(amount: str) -> str:
    """Format an amount as `BRL 1,234.50`."""
    return f"concat('{CURRENCY} ', format_number({amount}, 2))"


def format_count(number: str) -> str:
    """Format a count as `12,345`."""
    return f"format_number({number}, 0)"


def format_percent(ratio: str) -> str:
    """Format a ratio as `12.5%`, casting to four decimal places before rounding half-even."""
    return f"concat(format_number(CAST({ratio} AS DECIMAL(10, 4)) * 100, 1), '%')"


def format_decimal(number: str) -> str:
    """Format a number with one decimal place, or two if needed: `30.0` or `4.25`."""
    return f"format_number({number}, '0.0#')"


def format_date(date_expr: str) -> str:
    """Format a date as `2018-06-01`."""
    return f"CAST({date_expr} AS STRING)"


def format_month(date_expr: str) -> str:
    """Format a date as `2018-06`."""
    return f"date_format({date_expr}, 'yyyy-MM')"
