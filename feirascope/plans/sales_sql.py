"""DuckDB reference queries for the `sales` jobs."""

from feirascope.plans.shared_sql import ITEMS, ORDERS, average_money

ORDER_VALUES = f"SELECT order_id, customer_id, order_status, month, paid AS order_payment_value FROM {ORDERS}"

BUSINESS_OVERVIEW = f"""
SELECT *, {average_money("total_revenue", "total_orders")} AS avg_order_value
FROM (SELECT coalesce(sum(paid), 0) AS total_revenue, count(DISTINCT order_id) AS total_orders FROM {ORDERS})
"""

REVENUE_BY_MONTH = f"SELECT month, sum(paid) AS revenue FROM {ORDERS} WHERE month IS NOT NULL GROUP BY month"

RECENT_COMPLETE_REVENUE_BY_STATE = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY customer_state ORDER BY month) AS INTEGER) AS position
FROM (
    SELECT customer_state, month, sum(paid) AS revenue FROM {ORDERS}
    WHERE customer_state IS NOT NULL AND month <= DATE '2018-08-01'
    GROUP BY customer_state, month
    QUALIFY row_number() OVER (PARTITION BY customer_state ORDER BY month DESC) <= 3
)
"""

REVENUE_RECONCILIATION = f"""
WITH amounts AS (
    SELECT order_id, known, payments, items, coalesce(payments, 0) AS paid, coalesce(items, 0) AS billed
    FROM (SELECT order_id, true AS known FROM market_orders)
    FULL JOIN (SELECT order_id, coalesce(sum(payment_value), 0) AS payments FROM order_payments GROUP BY order_id)
        USING (order_id)
    FULL JOIN (SELECT order_id, sum(amount) AS items FROM {ITEMS} GROUP BY order_id) USING (order_id)
)
SELECT order_id, paid, billed, paid - billed AS difference,
    CASE
        WHEN known IS NULL THEN 'unknown_order'
        WHEN payments IS NULL AND items IS NULL THEN 'empty_order'
        WHEN payments IS NULL THEN 'no_payment'
        WHEN items IS NULL THEN 'no_items'
        WHEN paid > billed THEN 'overpaid'
        WHEN paid < billed THEN 'underpaid'
    END AS finding
FROM amounts WHERE finding IS NOT NULL
"""

ITEM_CATEGORIES = f"""
SELECT order_id, order_item_id, product_id, seller_id, category, amount AS item_revenue FROM {ITEMS}
"""

CATEGORY_RANKING = f"""
SELECT category, CAST(row_number() OVER (ORDER BY sum(amount) DESC, category) AS INTEGER) AS rank,
    sum(amount) AS item_revenue, count(DISTINCT order_id) AS orders
FROM {ITEMS} GROUP BY category
"""

TOP_CATEGORIES = f"SELECT * FROM ({CATEGORY_RANKING}) WHERE rank <= 5"

TOP_CATEGORIES_BY_STATE = f"""
SELECT customer_state, category,
    CAST(row_number() OVER (PARTITION BY customer_state ORDER BY sum(amount) DESC, category) AS INTEGER) AS rank,
    sum(amount) AS item_revenue, count(DISTINCT order_id) AS orders
FROM {ITEMS} JOIN {ORDERS} USING (order_id)
WHERE customer_state IS NOT NULL GROUP BY customer_state, category QUALIFY rank <= 5
"""

ITEM_REVENUE_CUBE = f"""
SELECT CAST(grouping(place, kind, span) AS INTEGER) AS level,
    coalesce(place, 'all') AS customer_state, coalesce(kind, 'all') AS category, coalesce(span, 'all') AS period,
    sum(amount) AS item_revenue, count(DISTINCT order_id) AS orders
FROM (
    SELECT order_id, amount, coalesce(customer_state, 'unknown') AS place, category AS kind,
        coalesce(strftime(month, '%Y-%m'), 'unknown') AS span
    FROM {ITEMS} LEFT JOIN {ORDERS} USING (order_id)
)
GROUP BY CUBE (place, kind, span) HAVING count(*) > 0
"""

CATEGORY_REVENUE_GROWTH = f"""
WITH monthly AS (
    SELECT category, month, sum(amount) AS revenue FROM {ITEMS} JOIN {ORDERS} USING (order_id)
    WHERE month <= DATE '2018-08-01' GROUP BY category, month
)
SELECT now.category, now.month, now.revenue AS item_revenue,
    sum(now.revenue) OVER (PARTITION BY now.category ORDER BY now.month) AS cumulative_revenue,
    m.revenue AS previous_month_revenue, y.revenue AS previous_year_revenue,
    (now.revenue - m.revenue) / nullif(m.revenue, 0) AS month_growth,
    (now.revenue - y.revenue) / nullif(y.revenue, 0) AS year_growth
FROM monthly now
LEFT JOIN monthly m ON m.category = now.category AND m.month + INTERVAL 1 MONTH = now.month
LEFT JOIN monthly y ON y.category = now.category AND y.month + INTERVAL 1 YEAR = now.month
"""

PRODUCT_REVENUE_CONCENTRATION = f"""
SELECT product_id, row_number() OVER ranked AS rank, item_revenue,
    sum(item_revenue) OVER ranked AS cumulative_revenue,
    coalesce(sum(item_revenue) OVER ranked / nullif(sum(item_revenue) OVER (), 0), 0) AS cumulative_share
FROM (SELECT product_id, sum(amount) AS item_revenue FROM {ITEMS} GROUP BY product_id)
WINDOW ranked AS (ORDER BY item_revenue DESC, product_id)
"""

PAYMENT_MIX = """
SELECT payment_type, CAST(row_number() OVER (ORDER BY amount DESC, payment_type) AS INTEGER) AS rank,
    amount AS payment_value, orders
FROM (
    SELECT payment_type, coalesce(sum(payment_value), 0) AS amount, count(DISTINCT order_id) AS orders
    FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
)
QUALIFY rank <= 5
"""

PAYMENT_MIX_BY_STATE_MONTH = f"""
WITH typed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM order_payments other WHERE other.order_id = p.order_id AND other.payment_type != p.payment_type
    ) AS is_split
    FROM order_payments p WHERE payment_type IS NOT NULL
), mix AS (
    SELECT customer_state, month, payment_type, coalesce(sum(payment_value), 0) AS payment_value,
        count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (is_split) AS split_orders,
        avg(payment_installments) AS avg_installments
    FROM typed JOIN {ORDERS} USING (order_id)
    WHERE customer_state IS NOT NULL AND month IS NOT NULL GROUP BY customer_state, month, payment_type
)
SELECT *,
    coalesce(payment_value / nullif(sum(payment_value) OVER (PARTITION BY customer_state, month), 0), 0) AS value_share
FROM mix
"""

STATE_RANKING = f"""
SELECT customer_state, CAST(row_number() OVER (ORDER BY count(*) DESC, customer_state) AS INTEGER) AS rank,
    count(DISTINCT order_id) AS orders
FROM {ORDERS} WHERE customer_state IS NOT NULL GROUP BY customer_state
"""

TOP_CUSTOMER_STATES = f"SELECT * FROM ({STATE_RANKING}) WHERE rank <= 5"

CUSTOMER_VALUE = f"""
SELECT customer_unique_id, orders, revenue, {average_money("revenue", "orders")} AS avg_order_value,
    first_purchase, last_purchase,
    CAST(date_diff('day', last_purchase, (SELECT max(order_purchase_timestamp) FROM market_orders)) AS INTEGER)
        AS recency_days
FROM (
    SELECT customer_unique_id, count(*) AS orders, sum(paid) AS revenue,
        min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
    FROM {ORDERS} WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT customer_unique_id AS person, month, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM {ORDERS} WHERE customer_unique_id IS NOT NULL AND month IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size,
        CAST(unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM visits)))) AS INTEGER)
            AS months_since
    FROM visits GROUP BY cohort_month
)
SELECT c.cohort_month, months_since, cohort_size, count(DISTINCT person) AS active_persons,
    count(DISTINCT person) / cohort_size AS retention
FROM cohorts c
LEFT JOIN visits v ON v.cohort_month = c.cohort_month AND date_diff('month', v.cohort_month, v.month) = months_since
GROUP BY c.cohort_month, months_since, cohort_size
"""

SELLER_SCORECARD = f"""
WITH parcels AS (
    SELECT seller_id, order_id, is_late, sum(amount) AS amount,
        bool_or(order_delivered_carrier_date > shipping_limit_date) AS missed
    FROM {ITEMS} JOIN {ORDERS} USING (order_id) GROUP BY seller_id, order_id, is_late
), scores AS (
    SELECT seller_id, avg(review_score) AS score FROM parcels JOIN order_reviews USING (order_id) GROUP BY seller_id
)
SELECT seller_id, seller_state, coalesce(sum(amount), 0) AS item_revenue, count(order_id) AS orders,
    count(*) FILTER (missed) AS missed_deadline_orders, count(is_late) AS delivered_orders,
    avg(CAST(is_late AS INTEGER)) AS late_delivery_share, max(score) AS avg_review_score
FROM sellers LEFT JOIN parcels USING (seller_id) LEFT JOIN scores USING (seller_id) GROUP BY seller_id, seller_state
"""

ORDER_FACT_TABLE = f"""
SELECT order_id, month, customer_unique_id, customer_state,
    (SELECT count(*) FROM order_items x WHERE x.order_id = f.order_id) AS item_count,
    (SELECT count(DISTINCT seller_id) FROM order_items x WHERE x.order_id = f.order_id) AS seller_count,
    (SELECT coalesce(sum(amount), 0) FROM {ITEMS} x WHERE x.order_id = f.order_id) AS item_revenue,
    (SELECT count(*) FROM order_payments x WHERE x.order_id = f.order_id) AS payment_count,
    paid AS payment_value,
    (SELECT count(DISTINCT review_id) FROM order_reviews x WHERE x.order_id = f.order_id) AS review_count,
    (SELECT avg(review_score) FROM order_reviews x WHERE x.order_id = f.order_id) AS avg_review_score,
    delivery_days, is_late
FROM {ORDERS} f
"""
