"""DuckDB SQL fragments shared by the `*_sql` modules. Tables are exposed as views under their storage names."""

PURCHASE_MONTH = "CAST(date_trunc('month', order_purchase_timestamp) AS DATE)"
DELIVERY_MICROS = (
    "(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))"
)

# All orders with derived columns, left-joined to customers.
ORDERS = f"""(
    SELECT *,
        {PURCHASE_MONTH} AS month,
        {DELIVERY_MICROS} AS delivery_micros,
        {DELIVERY_MICROS} / 1e6 / 86400 AS delivery_days,
        CASE WHEN {DELIVERY_MICROS} IS NOT NULL
            THEN coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) END AS is_late,
        (SELECT coalesce(sum(payment_value), 0) FROM order_payments p WHERE p.order_id = o.order_id) AS paid
    FROM market_orders o LEFT JOIN customers USING (customer_id)
)"""

ITEMS = """(
    SELECT i.*,
        coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category,
        CAST(coalesce(price, 0) AS DECIMAL(38, 2)) + coalesce(freight_value, 0) AS amount
    FROM order_items i
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
)"""

POINTS = """(
    SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
)"""
LOCATIONS = f"(SELECT prefix, count(*) AS points, avg(lat) AS lat, avg(lng) AS lng FROM {POINTS} GROUP BY prefix)"


def round_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers with half-even rounding, using only integer arithmetic."""
    n = f"abs(CAST({numerator} AS HUGEINT))"
    d = f"CAST(nullif({denominator}, 0) AS HUGEINT)"
    should_round_up = (
        f"2 * ({n} % {d}) > {d} OR 2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1"
    )
    return f"CAST(sign({numerator}) * ({n} // {d} + CAST({should_round_up} AS INTEGER)) AS BIGINT)"


def average_money(amount: str, count: str) -> str:
    return f"CAST({round_half_even(f'{amount} * 100', f'greatest({count}, 1)')} * 0.01 AS DECIMAL(38, 2))"
