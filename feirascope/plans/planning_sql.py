"""DuckDB SQL equivalents of the jobs in `planning`."""

from feirascope.plans.shared_sql import ITEMS, LOCATIONS, ORDERS

DEMAND_PEAKS_BY_STATE = f"""
WITH daily AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS day, count(*) AS order_count
    FROM {ORDERS} WHERE customer_state IS NOT NULL AND month IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.*,
        greatest(coalesce(sum(e.order_count) FILTER (d.day - e.day IN (7, 14, 21, 28)), 0) / 4, 1) AS expected_orders
    FROM daily d JOIN daily e USING (customer_state)
    GROUP BY d.customer_state, d.day, d.order_count HAVING d.day - min(e.day) >= 28
)
SELECT *, order_count / expected_orders AS lift, (order_count - expected_orders) / sqrt(expected_orders) AS surprise
FROM compared WHERE lift >= 1.5 AND surprise >= 4
"""

CATEGORY_SUPPLY_RISK = f"""
WITH sold AS (
    SELECT category, month, seller_id, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY category, month) AS part
    FROM {ITEMS} JOIN {ORDERS} USING (order_id) WHERE month IS NOT NULL GROUP BY category, month, seller_id
)
SELECT category, month, count(*) AS sellers, sum(n)::BIGINT AS units,
    first(seller_id ORDER BY n DESC, seller_id) AS top_seller_id, max(part) AS top_seller_share,
    1 / sum(part * part) AS effective_sellers
FROM sold GROUP BY ALL
"""

DELIVERY_PROMISES_BY_LANE = f"""
WITH parcels AS (
    SELECT DISTINCT order_id, seller_state, customer_state, is_late,
        order_delivered_customer_date::DATE - order_purchase_timestamp::DATE + 1 AS needed,
        order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE AS promised,
        month < DATE '2018-06-01' AND order_delivered_customer_date < DATE '2018-06-01' AS is_past,
        month BETWEEN DATE '2018-06-01' AND DATE '2018-08-01' AS is_held_out
    FROM {ORDERS} JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
    WHERE delivery_days IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
), market AS (
    SELECT days, avg((needed <= days)::INTEGER) AS share
    FROM (SELECT DISTINCT needed AS days FROM parcels), parcels WHERE is_past GROUP BY days
), states AS (
    SELECT customer_state, days,
        (count(*) FILTER (is_past AND needed <= days) + 50 * max(share)) / (count(*) FILTER (is_past) + 50) AS share
    FROM market, parcels GROUP BY customer_state, days
), tried AS (
    SELECT seller_state, customer_state, days,
        (count(*) FILTER (is_past AND needed <= days) + 50 * max(share)) / (count(*) FILTER (is_past) + 50) AS share
    FROM states JOIN parcels USING (customer_state) GROUP BY seller_state, customer_state, days
), lanes AS (
    SELECT seller_state, customer_state, min(days)::INTEGER AS proposed_days
    FROM tried WHERE round(share * 100, 9) >= 95 GROUP BY ALL
)
SELECT seller_state, customer_state, proposed_days,
    count(*) FILTER (is_past) AS past_orders, count(*) FILTER (is_held_out) AS holdout_orders,
    avg((needed > proposed_days)::INTEGER) FILTER (is_held_out) AS proposed_late_share,
    avg(promised) FILTER (is_held_out) AS current_days,
    avg(is_late::INTEGER) FILTER (is_held_out) AS current_late_share
FROM parcels LEFT JOIN lanes USING (seller_state, customer_state) GROUP BY ALL
"""

PAYMENT_FRICTION = f"""
WITH paid_by AS (
    SELECT order_id, payment_type, sum(payment_value) AS amount FROM order_payments
    WHERE payment_type IS NOT NULL GROUP BY ALL
), timed AS (
    SELECT *, (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 1e6 / 3600 AS waited,
        order_status IN ('canceled', 'unavailable') AS is_abandoned
    FROM paid_by JOIN {ORDERS} USING (order_id) WHERE month IS NOT NULL
)
SELECT month, payment_type, count(*) AS orders, count(*) FILTER (waited IS NULL) AS unapproved_orders,
    avg(waited) AS avg_approval_hours, avg((waited > 24)::INTEGER) AS slow_approval_share,
    count(*) FILTER (is_abandoned) AS abandoned_orders,
    coalesce(sum(amount) FILTER (is_abandoned), 0) AS abandoned_value
FROM timed GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM order_items)
)
SELECT a.product_id, b.product_id AS companion_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER AS rank,
    count(*) AS shared_orders, count(*) / a.baskets AS confidence,
    count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets QUALIFY rank <= 5
"""

SELLER_REACH_BY_ZIP = f"""
WITH demand AS (
    SELECT customer_zip_code_prefix AS prefix, count(*) AS orders
    FROM market_orders JOIN customers USING (customer_id) WHERE customer_zip_code_prefix IS NOT NULL GROUP BY ALL
), distances AS (
    SELECT c.prefix, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(s.lat - c.lat) / 2) ** 2
        + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - c.lng) / 2) ** 2
    ))) AS km
    FROM {LOCATIONS} c, sellers JOIN {LOCATIONS} s ON s.prefix = seller_zip_code_prefix
)
SELECT prefix AS zip_code_prefix, orders, min(km) AS nearest_seller_km,
    IF(lat IS NULL, NULL, count(*) FILTER (km <= 50)) AS nearby_sellers
FROM demand LEFT JOIN {LOCATIONS} USING (prefix) LEFT JOIN distances USING (prefix) GROUP BY prefix, orders, lat
"""

SELLER_RECORD_AT_CHECKOUT = """
WITH sales AS (
    SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS bought,
        order_delivered_customer_date AS arrived, order_estimated_delivery_date AS promised
    FROM order_items JOIN market_orders USING (order_id) WHERE order_purchase_timestamp IS NOT NULL
)
SELECT s.order_id, s.seller_id, count(DISTINCT p.order_id) AS past_orders,
    count(DISTINCT p.order_id) FILTER (p.arrived < s.bought) AS delivered_orders,
    count(DISTINCT p.order_id) FILTER (p.arrived < s.bought AND p.arrived > p.promised) AS late_orders,
    count(review_score) AS review_rows, avg(review_score) AS avg_review_score
FROM sales s
LEFT JOIN sales p ON p.seller_id = s.seller_id AND p.bought < s.bought
LEFT JOIN order_reviews r ON r.order_id = p.order_id AND r.review_answer_timestamp < s.bought
GROUP BY s.order_id, s.seller_id
"""
