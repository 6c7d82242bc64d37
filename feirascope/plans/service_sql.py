"""DuckDB reference queries for the `service` jobs."""

from feirascope.plans.shared_sql import LOCATIONS, ORDERS, round_half_even

REVIEW_SUMMARY = f"""
SELECT count(DISTINCT review_id) AS review_count,
    {round_half_even("sum(review_score) * 100", "count(review_score)")} / 100 AS avg_review_score,
    {round_half_even("count(*) FILTER (review_score <= 2) * 10000", "count(*)")} / 10000 AS low_score_share
FROM order_reviews HAVING count(*) > 0
"""

LATE_DELIVERY_REVIEW_IMPACT = f"""
SELECT month, CASE is_late WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'undelivered' END AS delivery_outcome,
    count(DISTINCT order_id) AS orders, count(DISTINCT review_id) AS review_count,
    avg(review_score) AS avg_review_score, count(*) FILTER (review_score <= 2) / count(*) AS low_score_share
FROM order_reviews JOIN {ORDERS} USING (order_id) WHERE month IS NOT NULL GROUP BY ALL
"""

DELIVERY_FACTS = f"SELECT order_id, delivery_days, is_late FROM {ORDERS} WHERE delivery_days IS NOT NULL"

DELIVERY_SUMMARY = f"""
SELECT count(*) AS delivered_orders,
    {round_half_even("sum(delivery_micros)", "count(*) * 864000000")} / 100 AS avg_delivery_days,
    {round_half_even("count(*) FILTER (is_late) * 10000", "count(*)")} / 10000 AS late_delivery_share
FROM {ORDERS} WHERE delivery_days IS NOT NULL HAVING count(*) > 0
"""

DELIVERY_STAGE_TIMES = f"""
WITH spans AS (
    SELECT customer_state, unnest(['approval', 'handling', 'transit', 'total']) AS stage,
        unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_purchase_timestamp])
            AS since,
        unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
            order_delivered_customer_date]) AS until
    FROM {ORDERS} WHERE customer_state IS NOT NULL
), durations AS (
    SELECT customer_state, stage, (epoch_us(until) - epoch_us(since)) / 1e6 / 86400 AS taken FROM spans
)
SELECT customer_state, stage, count(*) AS orders, avg(taken) AS avg_days,
    list_sort(list(taken))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(taken))[(9 * count(*) + 9) // 10] AS p90_days
FROM durations WHERE taken IS NOT NULL GROUP BY customer_state, stage
"""

OPEN_ORDER_BACKLOG = f"""
WITH calendar AS (
    SELECT generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY)
    FROM market_orders
), waiting AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS opened, order_delivered_customer_date::DATE AS closed,
        order_estimated_delivery_date::DATE AS promised
    FROM {ORDERS}
    WHERE customer_state IS NOT NULL AND month IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), days AS (
    SELECT customer_state, unnest((SELECT * FROM calendar))::DATE AS day FROM waiting GROUP BY customer_state
)
SELECT d.customer_state, day, count(opened) AS open_orders, count(*) FILTER (promised <= day) AS overdue_orders
FROM days d
LEFT JOIN waiting w
    ON w.customer_state = d.customer_state AND opened <= day AND coalesce(closed, DATE 'infinity') > day
GROUP BY d.customer_state, day
"""

ZIP_CENTROIDS = f"""
WITH whole_rows AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat, geolocation_lng,
        geolocation_city AS city, geolocation_state AS state
    FROM geolocation
)
SELECT p.prefix AS zip_code_prefix, raw_rows, coalesce(points, 0) AS points, lat, lng,
    (SELECT city FROM whole_rows w WHERE w.prefix = p.prefix AND city IS NOT NULL
        GROUP BY city ORDER BY count(*) DESC, city LIMIT 1) AS city,
    (SELECT state FROM whole_rows w WHERE w.prefix = p.prefix AND state IS NOT NULL
        GROUP BY state ORDER BY count(*) DESC, state LIMIT 1) AS state
FROM (SELECT geolocation_zip_code_prefix AS prefix, count(*) AS raw_rows FROM geolocation GROUP BY ALL) p
LEFT JOIN {LOCATIONS} l ON l.prefix = p.prefix
"""

SHIPPING_LANES = f"""
WITH shipped AS (
    SELECT seller_state, customer_state, order_id, is_late, freight_value,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2) AS haversine
    FROM order_items JOIN {ORDERS} USING (order_id) JOIN sellers USING (seller_id)
    LEFT JOIN {LOCATIONS} a ON a.prefix = seller_zip_code_prefix
    LEFT JOIN {LOCATIONS} b ON b.prefix = customer_zip_code_prefix
    WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS item_rows, coalesce(sum(freight_value), 0) AS freight_value,
    count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (is_late) AS late_orders,
    count(haversine) AS located_items,
    avg(2 * 6371 * atan2(sqrt(haversine), sqrt(greatest(1 - haversine, 0)))) AS avg_distance_km
FROM shipped GROUP BY seller_state, customer_state
"""
