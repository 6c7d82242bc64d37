"""DuckDB SQL equivalents of the jobs in `quality`."""

from feirascope.plans.shared_sql import PURCHASE_MONTH
from feirascope.sources.schemas import BUSINESS_TABLES, REAL, Table


def _profile_sql(table: Table) -> str:
    missing_count_sql = " + ".join(
        f"count(*) FILTER ({column} IS NULL{f' OR isnan({column})' if data_type == REAL else ''})"
        for column, data_type in table.columns.items()
    )
    return f"""
    SELECT '{table.stored_name}' AS table_name, count(*) AS row_count, {len(table.columns)} AS column_count,
        {missing_count_sql} AS missing_cells
    FROM {table.stored_name}"""


def _join_audit_sql(source: str, source_key: str, target: str, target_key: str) -> str:
    return f"""
    SELECT '{source}' AS from_table, '{target}' AS to_table, count(*) AS from_rows,
        count(*) FILTER (key IS NULL) AS null_keys, count(key) FILTER (matches = 0) AS orphan_rows,
        CAST(coalesce(sum(matches), 0) AS BIGINT) AS joined_rows, coalesce(max(matches), 0) AS max_matches
    FROM (
        SELECT s.{source_key} AS key, (SELECT count(*) FROM {target} t WHERE t.{target_key} = s.{source_key}) AS matches
        FROM {source} s
    )"""


TABLE_PROFILE = " UNION ALL ".join(map(_profile_sql, BUSINESS_TABLES))

TIME_COVERAGE = f"""
SELECT min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
    min({PURCHASE_MONTH}) AS first_month, max({PURCHASE_MONTH}) AS last_month
FROM market_orders
"""

VALIDATE_ORDERS = """
SELECT order_id, 'unknown_status' AS rule FROM market_orders
WHERE coalesce(order_status, '') NOT IN
    ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
UNION ALL
SELECT order_id, 'no_purchase_time' FROM market_orders WHERE order_purchase_timestamp IS NULL
UNION ALL
SELECT order_id, 'no_delivery_time' FROM market_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT order_id, 'out_of_sequence'
FROM (
    SELECT order_id, [t FOR t IN [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date] IF t IS NOT NULL] AS times
    FROM market_orders
)
WHERE times != list_sort(times)
"""

JOIN_PATH_AUDIT = " UNION ALL ".join(
    [
        _join_audit_sql("order_items", "order_id", "market_orders", "order_id"),
        _join_audit_sql("order_payments", "order_id", "market_orders", "order_id"),
        _join_audit_sql("order_reviews", "order_id", "market_orders", "order_id"),
        _join_audit_sql("market_orders", "customer_id", "customers", "customer_id"),
        _join_audit_sql("order_items", "product_id", "products", "product_id"),
        _join_audit_sql("order_items", "seller_id", "sellers", "seller_id"),
        _join_audit_sql(
            "products",
            "product_category_name",
            "category_translation",
            "product_category_name",
        ),
        _join_audit_sql(
            "customers",
            "customer_zip_code_prefix",
            "geolocation",
            "geolocation_zip_code_prefix",
        ),
        _join_audit_sql(
            "sellers",
            "seller_zip_code_prefix",
            "geolocation",
            "geolocation_zip_code_prefix",
        ),
    ]
)

MONTH_COMPLETENESS = f"""
WITH dated AS (
    SELECT {PURCHASE_MONTH} AS month, order_purchase_timestamp::DATE AS day FROM market_orders
), counted AS (
    SELECT month, count(day) AS order_count,
        count(day) >= 0.05 * (sum(count(day) ** 2) OVER () / sum(count(day)) OVER ()) AS is_real
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM dated)
    LEFT JOIN dated USING (month) GROUP BY month
), compared AS (
    SELECT *, (
        SELECT median(order_count)
        FROM (FROM counted e WHERE e.is_real AND e.month < c.month ORDER BY e.month DESC LIMIT 12)
    ) AS usual_orders
    FROM counted c
)
SELECT month, order_count, usual_orders, CASE
    WHEN order_count = 0 THEN 'empty'
    WHEN month < (SELECT min(day) FROM dated) THEN 'starts_late'
    WHEN last_day(month) > (SELECT max(day) FROM dated) THEN 'ends_early'
    WHEN NOT is_real OR 2 * order_count < usual_orders THEN 'low_volume'
    ELSE 'complete'
END AS finding
FROM compared
"""
