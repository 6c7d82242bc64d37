"""DuckDB SQL equivalents of the jobs in `forecasts`, using one row per series and month."""

from feirascope.plans.shared_sql import ITEMS, ORDERS, round_half_even

_SALES = f"{ITEMS} JOIN {ORDERS} USING (order_id)"
_CUTOFF = "DATE '2018-05-01'"
_HOLDOUT_END = "DATE '2018-08-01'"


def _series_sql(segment: str, source: str, last_month: str = "max(month)") -> str:
    """Build the `series(segment, month, y)` CTE of monthly order counts, zero-filled through `last_month`."""
    return f"""
    counted AS (
        SELECT {segment} AS segment, month, count(DISTINCT order_id) AS y FROM {source}
        WHERE month IS NOT NULL AND {segment} IS NOT NULL GROUP BY ALL
    ), series AS (
        SELECT segment, month, coalesce(y, 0) AS y
        FROM (
            SELECT segment, unnest(generate_series(min(month), {last_month}, INTERVAL 1 MONTH))::DATE AS month
            FROM counted GROUP BY segment
        ) LEFT JOIN counted USING (segment, month)
    )"""


def _round_non_negative(numerator: str, denominator: str) -> str:
    return f"greatest({round_half_even(f'({numerator})', denominator)}, 0)"


def _forecast_sql(
    horizon: int = 3,
    cutoffs: str = f"[{_CUTOFF}]",
    segments: str = "SELECT segment FROM series",
) -> str:
    """Build the `forecast` CTE from `series`. The trend is represented as the fraction `trend / trend_divisor`."""
    seasonal_blend = (
        "5 * seasonal * trend_divisor * k + 3 * trend * k + 2 * recent * trend_divisor"
    )
    nonseasonal_blend = "6 * recent * trend_divisor + 4 * trend * k"
    return f"""
    runs AS (
        SELECT segment, unnest({cutoffs})::DATE AS cutoff FROM (SELECT DISTINCT * FROM ({segments}))
    ), training AS (
        SELECT *, 1 - row_number() OVER (PARTITION BY segment, cutoff ORDER BY month DESC) AS x
        FROM runs JOIN series USING (segment) WHERE month <= cutoff
    ), sums AS (
        SELECT segment, cutoff, count(y) AS history, coalesce(max(month), cutoff) AS origin,
            count(y) FILTER (x > -3) AS k, sum(y) FILTER (x > -3) AS recent,
            count(y) FILTER (x > -12) AS n, list(y ORDER BY x) FILTER (x > -12) AS last_year,
            sum(x) FILTER (x > -12) AS sx, sum(y) FILTER (x > -12) AS sy,
            sum(x * x) FILTER (x > -12) AS sxx, sum(x * y) FILTER (x > -12) AS sxy,
            unnest(range(1, {horizon} + 1)) AS step
        FROM runs LEFT JOIN training USING (segment, cutoff) GROUP BY segment, cutoff
    ), signals AS (
        SELECT *, (origin + to_months(step))::DATE AS month,
            CASE WHEN history >= 12 THEN last_year[(step - 1) % 12 + 1] END AS seasonal,
            n * sxy - sx * sy AS rise, nullif(n * sxx - sx * sx, 0) AS trend_divisor,
            sy * sxx - sx * sxy + step * (n * sxy - sx * sy) AS trend
        FROM sums
    ), forecast AS (
        SELECT signals.*, y AS actual,
            CASE
                WHEN history >= 12 THEN {_round_non_negative(seasonal_blend, "10 * trend_divisor * k")}
                WHEN history >= 2 THEN {_round_non_negative(nonseasonal_blend, "10 * trend_divisor * k")}
                ELSE coalesce(recent, 0)::BIGINT
            END AS predicted,
            predicted - y AS miss
        FROM signals LEFT JOIN series USING (segment, month)
    )"""


_MARKET = _series_sql("'market'", ORDERS)
_MARKET_FORECAST = _forecast_sql(segments="SELECT 'market' AS segment")
_SCORES = (
    "round(sqrt(avg(miss * miss) {0}), 2) AS rmse, round(avg(abs(miss)) {0}, 2) AS mae"
)

MONTHLY_DEMAND = f"WITH {_MARKET} SELECT month, y AS order_count FROM series"

MONTHLY_DEMAND_BY_STATE = f"""
WITH {_series_sql("customer_state", ORDERS)} SELECT segment AS customer_state, month, y AS order_count FROM series
"""

DEMAND_FORECAST = f"""
WITH {_MARKET}, {_MARKET_FORECAST}
SELECT month, predicted AS predicted_order_count, 'seasonal_naive_trend_ensemble' AS model_name,
    {_SCORES.format("OVER ()")}
FROM forecast
"""

FORECAST_TIMELINE = f"""
WITH {_MARKET}, {_MARKET_FORECAST}
SELECT 'forecast' AS series, month, predicted AS order_count, miss AS error FROM forecast
UNION ALL SELECT 'train', month, y, NULL FROM series WHERE month <= {_CUTOFF}
UNION ALL (SELECT 'holdout', month, y, NULL FROM series WHERE month > {_CUTOFF} ORDER BY month LIMIT 3)
"""

DEMAND_FORECAST_BY_STATE = f"""
WITH {_series_sql("customer_state", ORDERS)}, {_forecast_sql()}
SELECT segment AS customer_state, month, predicted AS predicted_order_count,
    {_SCORES.format("OVER (PARTITION BY segment)")}
FROM forecast
"""

DEMAND_FORECAST_BY_SELLER = f"""
WITH {_series_sql("seller_id", _SALES, _CUTOFF)}, {_forecast_sql(segments="SELECT seller_id AS segment FROM sellers")}
SELECT segment AS seller_id, month, history::INTEGER AS history_months, predicted AS predicted_order_count FROM forecast
"""

DEMAND_FORECAST_BY_CATEGORY = f"""
WITH {_series_sql("category", _SALES, _CUTOFF)}, {_forecast_sql(horizon=15)}
SELECT segment AS category, month, predicted AS predicted_order_count FROM forecast
"""

TRAIN_HOLDOUT_SPLIT_BY_PRODUCT = f"""
WITH {_series_sql("product_id", _SALES)}
SELECT segment AS product_id, month, y AS order_count, IF(month <= {_CUTOFF}, 'train', 'holdout') AS split
FROM series QUALIFY split = 'train' OR row_number() OVER (PARTITION BY segment, split ORDER BY month) <= 3
"""

FORECAST_COMPONENTS_BY_PRODUCT = f"""
WITH {_series_sql("product_id", _SALES, _CUTOFF)}, {_forecast_sql()}
SELECT segment AS product_id, month, history::INTEGER AS history_months, round(recent / k, 6) AS trailing_mean,
    round(rise / trend_divisor, 6) AS slope, round(trend / trend_divisor, 6) AS trend, seasonal
FROM forecast
"""

FORECAST_ACCURACY_BY_PRODUCT = f"""
WITH {_series_sql("product_id", _SALES, _HOLDOUT_END)}, {_forecast_sql()}
SELECT segment AS product_id, sum(predicted)::BIGINT AS predicted_orders, sum(actual)::BIGINT AS actual_orders,
    {_SCORES.format("")}
FROM forecast WHERE history > 0 GROUP BY segment
"""

FORECAST_BACKTEST = f"""
WITH {_series_sql("seller_id", _SALES, _HOLDOUT_END)},
    {_forecast_sql(cutoffs=f"generate_series(DATE '2017-06-01', {_CUTOFF}, INTERVAL 1 MONTH)")}
SELECT cutoff AS cutoff_month, step::INTEGER AS lead, count(*) AS sellers,
    avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM forecast WHERE history > 0 GROUP BY cutoff, step
"""

FORECAST_MODEL_COMPARISON = f"""
WITH {_series_sql("seller_id", _SALES, _HOLDOUT_END)}, {_forecast_sql()}, misses AS (
    SELECT segment, unnest(['blend', 'mean', 'seasonal', 'trend']) AS model,
        unnest([predicted, {_round_non_negative("recent", "k")}, seasonal, {_round_non_negative("trend", "trend_divisor")}]) - actual AS miss
    FROM forecast WHERE history >= 12
)
SELECT segment AS seller_id, model, {_SCORES.format("")},
    CAST(row_number() OVER (PARTITION BY segment ORDER BY sum(miss * miss), model) AS INTEGER) AS rank
FROM misses GROUP BY segment, model
"""

FORECAST_RECONCILIATION = f"""
SELECT s.segment AS customer_state, month, s.predicted AS state_prediction, m.predicted AS market_prediction,
    coalesce(s.predicted * m.predicted / nullif(sum(s.predicted) OVER (PARTITION BY month), 0), 0) AS reconciled
FROM (WITH {_series_sql("coalesce(customer_state, 'unknown')", ORDERS, _CUTOFF)}, {_forecast_sql()} FROM forecast) s
JOIN (WITH {_series_sql("'market'", ORDERS, _CUTOFF)}, {_forecast_sql()} FROM forecast) m USING (month)
"""
