"""DuckDB reference queries for each streaming job's result after all input has been processed."""

from feirascope.plans.advice_sql import JUDGED_ATTEMPTS
from feirascope.plans.forecasts_sql import MONTHLY_DEMAND_BY_STATE
from feirascope.plans.ingestion_sql import LATEST_EXPORTED_ORDERS
from feirascope.plans.sales_sql import CATEGORY_RANKING
from feirascope.plans.shared_sql import ORDERS

STREAM_ORDER_FILES = f"""
SELECT order_id, versions, order_status, order_purchase_timestamp, order_delivered_customer_date, file_id, exported_at
FROM {LATEST_EXPORTED_ORDERS}
"""

STREAM_MONTHLY_DEMAND = MONTHLY_DEMAND_BY_STATE

STREAM_REVENUE_BY_MONTH = f"""
SELECT month, count(DISTINCT order_id) AS orders, count(payment_sequential) AS payments,
    coalesce(sum(payment_value), 0) AS revenue
FROM {ORDERS} LEFT JOIN order_payments USING (order_id) WHERE month IS NOT NULL GROUP BY month
"""

STREAM_CATEGORY_REVENUE = CATEGORY_RANKING

STREAM_WEEKLY_REVIEWS = """
SELECT posted - days_back::INTEGER AS window_start, count(*) AS review_rows, avg(review_score) AS avg_review_score,
    count(*) FILTER (review_score <= 2) / count(*) AS low_score_share
FROM (
    SELECT review_score, review_answer_timestamp::DATE AS posted, unnest(range(7)) AS days_back
    FROM (SELECT DISTINCT * FROM order_reviews WHERE review_answer_timestamp IS NOT NULL)
)
GROUP BY window_start
"""

STREAM_DELIVERY_PERFORMANCE = f"""
SELECT order_delivered_customer_date::DATE AS delivery_date, count(*) AS delivered_orders,
    count(*) FILTER (is_late) AS late_orders, avg(delivery_days) AS avg_delivery_days,
    avg(is_late::INTEGER) AS late_delivery_share
FROM {ORDERS} WHERE delivery_days IS NOT NULL GROUP BY delivery_date
"""

STREAM_ACCEPTED_RESPONSES = f"""
SELECT brief_id, count(*)::INTEGER AS attempts,
    CASE WHEN max(kept) >= 3 THEN 'accepted' WHEN count(*) = 2 THEN 'fallback' ELSE 'pending' END AS decision,
    min(attempt) FILTER (kept >= 3) AS accepted_attempt,
    (arg_min(kept, attempt) FILTER (kept >= 3))::INTEGER AS recommendations
FROM {JUDGED_ATTEMPTS} WHERE attempt IN (1, 2) GROUP BY brief_id
"""
