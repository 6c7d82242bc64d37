"""Per-series model selection and prediction intervals based on backtest errors.

Both rerun the forecast from earlier cutoffs and use only errors known by the holdout cutoff. This
avoids data leakage, so the holdout actuals returned with the result are a valid out-of-sample test.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    create_map,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators.forecast import forecast
from feirascope.operators.forecast_evaluation import (
    model_predictions,
    rolling_forecasts,
)
from feirascope.operators.quantiles import exact_quantiles
from feirascope.sources.scratch import materialize

# Normalized errors are quantized to integers for ranking, with this many steps per unit.
_STEPS = 1000


def best_model_forecast(
    series: DataFrame, by: Sequence[str], holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Forecast each packed series using the `model` with the lowest `past_rmse` on that series.

    Ties are broken alphabetically. The blend sorts first, so it is the default for series without backtest errors.
    """
    models = model_predictions()
    is_training_month = col("month") <= holdout.last_training_month
    is_latest_cutoff = col("cutoff_month") == holdout.last_training_month
    predictions = create_map(
        *(column for model in models for column in (lit(model), col(model)))
    )
    model_scores = (
        struct(
            sqrt(
                avg(when(is_training_month, F.pow(col(model) - col("actual"), 2)))
            ).alias("past_rmse"),
            lit(model).alias("model"),
        )
        for model in models
    )
    return (
        rolling_forecasts(series, holdout)
        .withColumns({model: expr(prediction) for model, prediction in models.items()})
        .withColumn(
            "outlook",
            when(
                is_latest_cutoff,
                struct("month", "actual", predictions.alias("predictions")),
            ),
        )
        .groupBy(*by)
        .agg(
            least(*model_scores).alias("best"),
            collect_list("outlook").alias("outlooks"),
        )
        .select(*by, "best.*", inline("outlooks"))
        .selectExpr(
            *by,
            "month",
            "model",
            "past_rmse",
            "predictions[model] AS predicted_orders",
            "actual AS actual_orders",
        )
    )


def forecast_ranges(
    series: DataFrame,
    by: Sequence[str],
    holdout: Holdout = DEFAULT_HOLDOUT,
    tail_percent: int = 10,
) -> DataFrame:
    """Return the blended forecast of packed series with a prediction interval, `low_orders` to `high_orders`.

    At most `tail_percent` percent of comparable backtest errors fall outside the interval on each
    side. A single series has too few errors, so they are normalized by the expected noise for the
    forecast's size and pooled per lead. Zero forecasts behave differently and are pooled
    separately. The interval is null if its pool is empty.
    """
    series = materialize(
        series.filter(col("first_month") <= holdout.last_training_month)
    )
    predicted = col("predicted_order_count")
    # Poisson noise dominates small forecasts; a relative error of about 25% dominates large ones.
    noise_scale = sqrt(1 + predicted + F.pow(predicted / 4, 2))
    pool_keys = ["lead", "is_idle"]
    residuals = materialize(
        rolling_forecasts(series, holdout)
        .filter(col("month") <= holdout.last_training_month)
        .groupBy("lead", predicted, "error")
        .agg(count("*").alias("weight"))
        .withColumns(
            {
                "is_idle": predicted == 0,
                "value": floor(-col("error") * _STEPS / noise_scale),
            }
        )
    )
    quantiles = exact_quantiles(
        residuals, pool_keys, {"low": tail_percent, "high": 100 - tail_percent}
    )
    # Each quantization step covers the half-open interval [value, value + 1).
    lower_bound = predicted + ceil(col("low") * noise_scale / _STEPS)
    upper_bound = predicted + ceil((col("high") + 1) * noise_scale / _STEPS) - 1
    return (
        forecast(series, holdout)
        .withColumn("is_idle", predicted == 0)
        # Safe to broadcast: at most two rows per lead, regardless of the number of series.
        .join(broadcast(quantiles), pool_keys, "left")
        .select(
            *by,
            "month",
            when(
                lower_bound.isNotNull(), greatest(least(lower_bound, predicted), lit(0))
            ).alias("low_orders"),
            predicted.alias("predicted_orders"),
            when(upper_bound.isNotNull(), greatest(upper_bound, predicted)).alias(
                "high_orders"
            ),
            col("actual").alias("actual_orders"),
        )
    )
