"""Demand forecasting with a weighted blend of seasonal naive, linear trend and trailing mean signals.

Each step maps one row per series to rows per series and month, so the query plan is the same
regardless of the number of series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, get, greatest, least, lit, size

from feirascope.functions.dates import calendar_months_between
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators.reshaping import union_by_name
from feirascope.operators.series import split_at_cutoff

MODEL_NAME = "seasonal_naive_trend_ensemble"

SEASON_MONTHS = 12
TREND_MONTHS = 12
MEAN_MONTHS = 3

# Blend weights in tenths, for series with and without a full season of history.
SEASONAL_WEIGHTS = {"seasonal": 5, "trend": 3, "mean": 2}
SHORT_HISTORY_WEIGHTS = {"trend": 4, "mean": 6}


def with_training_cutoff(series: DataFrame, cutoff_month: Column) -> DataFrame:
    """Mark the training period of each packed series.

    Adds `history_months`, the number of observations through the cutoff, and `origin`, the
    forecast origin: the last training month, or the cutoff month if there is no history.
    """
    elapsed_months = calendar_months_between("first_month", "cutoff_month") + 1
    return (
        series.withColumn("cutoff_month", cutoff_month)
        .withColumn(
            "history_months", greatest(least(elapsed_months, size("counts")), lit(0))
        )
        .selectExpr(
            "*",
            "IF(history_months > 0, add_months(first_month, history_months - 1), cutoff_month) AS origin",
        )
    )


def with_leads(df: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into one per `lead` from 1 to `horizon`. A non-positive horizon yields no rows."""
    return df.selectExpr("*", f"explode(sequence(1, {horizon})) AS lead").filter(
        f"{horizon} > 0"
    )


def compute_signals(history: DataFrame, horizon: int) -> DataFrame:
    """Compute the target `month` and three signals per series and `lead`, from `with_training_cutoff` output.

    The signals `scaled_seasonal`, `scaled_trend` and `scaled_mean` are integer numerators over
    the common denominator `scale`. Blending them takes only one division, so a forecast exactly
    halfway between two counts rounds consistently.
    """
    lags = range(TREND_MONTHS)
    lagged_counts = [
        f"coalesce(get(counts, history_months - {lag + 1}), 0)" for lag in lags
    ]
    window_sums = history.selectExpr(
        "*",
        f"greatest(least(history_months, {TREND_MONTHS}), 1) AS n",
        f"greatest(least(history_months, {MEAN_MONTHS}), 1) AS k",
        f"{' + '.join(lagged_counts[:MEAN_MONTHS])} AS recent_sum",
        f"{' + '.join(lagged_counts)} AS window_sum",
        f"{' + '.join(f'{lag} * {lagged_counts[lag]}' for lag in lags)} AS aged_sum",
    )
    # The least-squares line has slope 6 * tilt / (n * spread) and passes through the mean.
    trend_fit = window_sums.selectExpr(
        "*",
        "greatest(n * n - 1, 1) AS spread",
        "(n - 1) * window_sum - 2 * aged_sum AS tilt",
    )
    seasonal_index = f"history_months - {SEASON_MONTHS} + (lead - 1) % {SEASON_MONTHS}"
    return with_leads(trend_fit, horizon).selectExpr(
        *history.columns,
        "lead",
        "add_months(origin, lead) AS month",
        "6 * tilt / (n * spread) AS slope",
        "k * n * spread AS scale",
        f"IF(history_months >= {SEASON_MONTHS}, get(counts, {seasonal_index}), NULL) * k * n * spread AS scaled_seasonal",
        "(window_sum * spread + 3 * tilt * (n - 1 + 2 * lead)) * k AS scaled_trend",
        "recent_sum * n * spread AS scaled_mean",
    )


def blend_signals() -> str:
    """Return SQL for the unrounded forecast on a row from `compute_signals`.

    With one month of history the forecast repeats that month's value; with no history it is 0.
    """
    seasonal_sql, short_history_sql = (
        " + ".join(f"{weight} * scaled_{signal}" for signal, weight in weights.items())
        for weights in (SEASONAL_WEIGHTS, SHORT_HISTORY_WEIGHTS)
    )
    return f"coalesce({seasonal_sql}, {short_history_sql}) / (10 * scale)"


def round_order_count(estimate: str) -> str:
    """Return SQL that rounds an estimate half-even to a non-negative order count."""
    return f"CAST(greatest(rint({estimate}), 0) AS BIGINT)"


def predict(history: DataFrame, horizon: int) -> DataFrame:
    """Return `compute_signals` output with `predicted_order_count`, plus `actual` and `error` where known."""
    return (
        compute_signals(history, horizon)
        .withColumns(
            {
                "predicted_order_count": expr(round_order_count(blend_signals())),
                "actual": get(
                    "counts", calendar_months_between("first_month", "month")
                ),
            }
        )
        .selectExpr("*", "predicted_order_count - actual AS error")
    )


def forecast(series: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT) -> DataFrame:
    """Run `predict` on packed series, training through the holdout cutoff."""
    return predict(
        with_training_cutoff(series, expr(f"DATE '{holdout.last_training_month}'")),
        holdout.horizon,
    )


def error_metrics(window: str = "") -> list[Column]:
    """Return `rmse` and `mae` of the non-null errors to 2 decimal places, as aggregates or over `window`."""
    return [
        expr(f"bround(sqrt(avg(pow(error, 2)) {window}), 2) AS rmse"),
        expr(f"bround(avg(abs(error)) {window}, 2) AS mae"),
    ]


def with_error_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return predictions with the model name and per-series `rmse` and `mae` on every row."""
    forecast_window = f"OVER (PARTITION BY {', '.join([*by, 'origin'])})"
    return predictions.select(
        *by,
        "lead",
        "month",
        "predicted_order_count",
        lit(MODEL_NAME).alias("model_name"),
        *error_metrics(forecast_window),
    )


def forecast_demand(
    train: DataFrame,
    holdout: Holdout = DEFAULT_HOLDOUT,
    actuals: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Forecast from a caller-supplied training series and score against `actuals` if provided.

    Both DataFrames need `month` and `order_count`. Training rows are sorted by month but
    otherwise used as is: gaps are not filled and no cutoff is applied. The holdout cutoff is
    used only as the forecast origin of an empty series.
    """
    missing_columns = sorted({*by, "month", "order_count"} - set(train.columns))
    if missing_columns:
        raise ValueError(
            f"the training series lacks the columns: {', '.join(missing_columns)}"
        )

    observations = train.selectExpr(
        *by,
        "CAST(month AS DATE) AS month",
        "CAST(order_count AS DOUBLE) AS order_count",
    )
    lookback = max(SEASON_MONTHS, TREND_MONTHS)
    if by:
        recency_rank = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY month DESC, order_count DESC)"
        latest = observations.selectExpr("*", f"{recency_rank} AS age").filter(
            f"age <= {lookback}"
        )
    else:
        latest = observations.orderBy(desc("month"), desc("order_count")).limit(
            lookback
        )
    history = latest.groupBy(*by).agg(
        expr(
            "sort_array(collect_list(struct(month, order_count))).order_count AS counts"
        ),
        expr("int(count(*)) AS history_months"),
        expr(
            f"coalesce(trunc(max(month), 'month'), DATE '{holdout.last_training_month}') AS origin"
        ),
    )
    predictions = compute_signals(history, holdout.horizon).selectExpr(
        "*", f"{round_order_count(blend_signals())} AS predicted_order_count"
    )
    if actuals is None:
        return with_error_metrics(
            predictions.selectExpr("*", "CAST(NULL AS BIGINT) AS error"), by
        )
    actual_counts = actuals.selectExpr(
        *by, "CAST(month AS DATE) AS month", "order_count AS actual"
    )
    joined = predictions.join(actual_counts, [*by, "month"], "left")
    return with_error_metrics(
        joined.selectExpr("*", "predicted_order_count - actual AS error"), by
    )


def get_forecast_components(
    series: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the component signals for each forecast month. Signals with insufficient history are null."""
    return forecast(series, holdout).selectExpr(
        *by,
        "month",
        "history_months",
        "bround(scaled_mean / scale, 6) AS trailing_mean",
        "IF(history_months > 1, bround(slope, 6), NULL) AS slope",
        "IF(history_months > 1, bround(scaled_trend / scale, 6), NULL) AS trend",
        "scaled_seasonal DIV scale AS seasonal",
    )


def build_forecast_timeline(
    series: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT, by: Sequence[str] = ()
) -> DataFrame:
    """Union the training months, holdout months and forecast with its errors, labelled by the `series` column."""
    observed = split_at_cutoff(series, holdout, by).selectExpr(
        *by, "split AS series", "month", "order_count"
    )
    predicted = forecast(series, holdout).selectExpr(
        *by,
        "'forecast' AS series",
        "month",
        "predicted_order_count AS order_count",
        "error",
    )
    return union_by_name([observed, predicted])
