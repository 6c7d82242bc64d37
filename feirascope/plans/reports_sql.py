"""DuckDB reference queries for the `reports` jobs, excluding free-text results."""

from feirascope.plans.forecasts_sql import DEMAND_FORECAST
from feirascope.plans.ingestion_sql import (
    LATEST_EXPORTED_ORDERS,
    exported_rows_sql,
    monthly_series,
)
from feirascope.plans.quality_sql import TIME_COVERAGE
from feirascope.plans.sales_sql import (
    BUSINESS_OVERVIEW,
    CATEGORY_RANKING,
    STATE_RANKING,
)
from feirascope.plans.shared_sql import ORDERS, average_money
from feirascope.sources.schemas import PAYMENTS

_OVERVIEW_CARDS = f"""
    unnest(['total_revenue', 'total_orders', 'avg_order_value']) AS metric,
    unnest([
        coalesce(sum(paid), 0), count(*), {average_money("coalesce(sum(paid), 0)", "count(*)")}
    ])::DOUBLE AS value"""
_REVIEW_CARDS = """
    unnest(['review_count', 'avg_review_score', 'low_score_share']),
    unnest([
        count(DISTINCT review_id), avg(review_score), count(*) FILTER (review_score <= 2) / nullif(count(review_id), 0)
    ])"""
_DELIVERY_CARDS = """
    unnest(['delivered_orders', 'avg_delivery_days', 'late_delivery_share']),
    unnest([count(is_late), avg(delivery_days), avg(is_late::INTEGER)])"""

KPI_CARDS_BY_STATE = f"""
WITH placed AS (FROM {ORDERS} WHERE customer_state IS NOT NULL)
SELECT customer_state, {_OVERVIEW_CARDS} FROM placed GROUP BY customer_state
UNION ALL
SELECT customer_state, {_REVIEW_CARDS} FROM placed LEFT JOIN order_reviews USING (order_id) GROUP BY customer_state
UNION ALL
SELECT customer_state, {_DELIVERY_CARDS} FROM placed GROUP BY customer_state
"""

EXPLORATION_REPORT = f"""
SELECT panel, metric AS label, position, value FROM (
    SELECT 'overview' AS panel, unnest([1, 2, 3]) AS position, {_OVERVIEW_CARDS} FROM {ORDERS}
    UNION ALL SELECT 'reviews', unnest([1, 2, 3]), {_REVIEW_CARDS} FROM order_reviews
    UNION ALL SELECT 'delivery', unnest([1, 2, 3]), {_DELIVERY_CARDS} FROM {ORDERS}
    UNION ALL SELECT 'categories', rank, category, item_revenue FROM ({CATEGORY_RANKING}) WHERE rank <= 10
    UNION ALL SELECT 'states', rank, customer_state, orders FROM ({STATE_RANKING}) WHERE rank <= 10
)
"""

ANALYSIS_SUMMARY = f"""
WITH predictions AS (
    SELECT *, 'forecast.predictions.' || row_number() OVER (ORDER BY month) - 1 AS place FROM ({DEMAND_FORECAST})
), numbers AS (
    SELECT unnest(['total_revenue', 'total_orders', 'avg_order_value']) AS path,
        unnest([total_revenue, total_orders, avg_order_value]) AS number_value
    FROM ({BUSINESS_OVERVIEW})
    UNION ALL SELECT place || '.predicted_order_count', predicted_order_count FROM predictions
    UNION ALL SELECT 'forecast.rmse', max(rmse)::DECIMAL(38, 2) FROM predictions
    UNION ALL SELECT 'forecast.mae', max(mae)::DECIMAL(38, 2) FROM predictions
), texts AS (
    SELECT unnest(['date_range.start_month', 'date_range.end_month']) AS path,
        unnest([first_month, last_month])::VARCHAR AS text_value
    FROM ({TIME_COVERAGE})
    UNION ALL SELECT place || '.month', month::VARCHAR FROM predictions
    UNION ALL SELECT 'forecast.model_name', max(model_name) FROM predictions
    UNION ALL SELECT 'llm.model_used', 'local_fallback_no_response'
    UNION ALL SELECT 'llm.recommendations.' || n || '.priority', IF(n < 3, 'high', 'medium') FROM range(5) ranks(n)
)
FROM numbers UNION ALL BY NAME FROM texts
"""


def _demand_and_revenue_sql(orders: str, payments: str) -> str:
    return f"""
    WITH monthly AS {monthly_series(orders, payments)}
    SELECT month, coalesce(order_count, 0) AS order_count, revenue
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM monthly)
    LEFT JOIN monthly USING (month)"""


PUBLISHED_OUTPUTS = _demand_and_revenue_sql("market_orders", "order_payments")

CSV_TO_PUBLISHED_OUTPUTS = _demand_and_revenue_sql(
    LATEST_EXPORTED_ORDERS, exported_rows_sql(PAYMENTS)
)
