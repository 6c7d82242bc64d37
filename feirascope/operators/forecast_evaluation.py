"""Demand forecast accuracy, backtesting, model comparison and hierarchical reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from feirascope.functions.numbers import safe_divide
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators.forecast import (
    SEASONAL_WEIGHTS,
    blend_signals,
    with_training_cutoff,
    error_metrics,
    forecast,
    predict,
    round_order_count,
)
from feirascope.operators.series import pack_series
from feirascope.sources.scratch import materialize


def evaluate_accuracy(
    series: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT, by: Sequence[str] = ()
) -> DataFrame:
    """Compute predicted and actual orders, RMSE and MAE over the holdout for each series with history."""
    series_with_history = series.filter(
        f"first_month <= DATE '{holdout.last_training_month}'"
    )
    return (
        forecast(series_with_history, holdout)
        .groupBy(*by)
        .agg(
            F.sum("predicted_order_count").alias("predicted_orders"),
            F.sum("actual").alias("actual_orders"),
            *error_metrics(),
        )
    )


def rolling_forecasts(
    series: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT, num_cutoffs: int = 12
) -> DataFrame:
    """Run `predict` from each `cutoff_month` up to the holdout cutoff, for the series with history by then."""
    cutoff_months = ", ".join(
        f"DATE '{holdout.month(-offset)}'" for offset in range(num_cutoffs)
    )
    history = with_training_cutoff(
        series, expr(f"explode(array({cutoff_months}))")
    ).filter("first_month <= cutoff_month")
    return predict(history, holdout.horizon)


def backtest(
    series: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT, num_cutoffs: int = 12
) -> DataFrame:
    """Aggregate the errors of `rolling_forecasts` across all series, per cutoff and lead."""
    return (
        rolling_forecasts(series, holdout, num_cutoffs)
        .groupBy("cutoff_month", "lead")
        .agg(
            count("*").alias("forecasts"),
            avg("error").alias("bias"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(pow(error, 2))) AS rmse"),
        )
    )


def model_predictions() -> dict[str, str]:
    """Map the blend and each individual signal to SQL for its prediction on a row from `compute_signals`.

    A signal with insufficient history falls back to the blend.
    """
    estimates = {
        signal: f"coalesce(scaled_{signal} / scale, {blend_signals()})"
        for signal in SEASONAL_WEIGHTS
    }
    return {
        model: round_order_count(estimate)
        for model, estimate in {"blend": blend_signals(), **estimates}.items()
    }


def compare_models(
    series: DataFrame, by: Sequence[str], holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Rank the blend and individual signals by squared error for each series with a full season of history."""
    models = model_predictions()
    errors_sql = ", ".join(
        f"'{model}', {prediction} - actual" for model, prediction in models.items()
    )
    return (
        forecast(series.filter(f"first_month <= DATE '{holdout.month(-11)}'"), holdout)
        .selectExpr(*by, f"stack({len(models)}, {errors_sql}) AS (model, error)")
        .groupBy(*by, "model")
        .agg(*error_metrics(), expr("sum(pow(error, 2)) AS squared_error"))
        .selectExpr(
            *by,
            "model",
            "rmse",
            "mae",
            f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY squared_error, model) AS rank",
        )
    )


def reconcile_forecasts(
    monthly_counts: DataFrame, segment_col: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Scale segment forecasts so that they sum to the market-level forecast in each month.

    `monthly_counts` holds order counts per non-null `segment_col` value and month.
    """
    cutoff_month = holdout.last_training_month
    counts_with_totals = (
        monthly_counts.filter(f"month <= DATE '{cutoff_month}'")
        .groupingSets([[segment_col, "month"], ["month"]], segment_col, "month")
        .agg(F.sum("order_count").alias("order_count"))
    )
    predictions = materialize(
        forecast(
            pack_series(counts_with_totals, [segment_col], cutoff_month), holdout
        ).select(segment_col, "month", "predicted_order_count")
    )
    totals = predictions.groupBy("month").agg(
        expr(
            f"sum(predicted_order_count) FILTER (WHERE {segment_col} IS NULL) AS market_prediction"
        ),
        expr(
            f"sum(predicted_order_count) FILTER (WHERE {segment_col} IS NOT NULL) AS segment_sum"
        ),
    )
    return (
        predictions.filter(f"{segment_col} IS NOT NULL")
        .join(totals, "month")
        .select(
            segment_col,
            "month",
            "predicted_order_count",
            "market_prediction",
            safe_divide(
                "double(predicted_order_count) * market_prediction",
                "segment_sum",
                default=0,
            ).alias("reconciled"),
        )
    )
