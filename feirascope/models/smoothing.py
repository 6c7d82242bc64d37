"""Exponential smoothing with a trend (Holt's method), tuned independently for each series."""

import sys
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators.forecast import with_leads

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grid search values for both smoothing parameters: alpha (level) and beta (slope).
SMOOTHING_RATES = (0.1, 0.3, 0.5, 0.7, 0.9)
# Errors within this relative tolerance of the minimum are treated as ties.
_TIE_TOLERANCE = 1e-9
_MIN_PREDICTION = 1e-6
_FIT_FIELDS = ("alpha", "beta", "squared_error", "level", "slope")


def smoothed_forecast(
    series: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT, by: Sequence[str] = ()
) -> DataFrame:
    """Forecast packed series that end at the cutoff, using the best-fitting parameters for each.

    Ties are broken by the smaller alpha, then the smaller beta. Spark evaluates array recurrences only
    in interpreted mode, so the grid search runs in NumPy, vectorised over each Arrow batch of series.
    """
    fit_udf = arrow_udf(
        _fit_smoothing_params, ", ".join(f"{name} DOUBLE" for name in _FIT_FIELDS)
    )
    prediction = "fit.level + lead * fit.slope"
    return with_leads(
        series.select(*by, fit_udf("counts").alias("fit")), holdout.horizon
    ).selectExpr(
        *by,
        f"add_months(DATE '{holdout.last_training_month}', lead) AS month",
        "fit.alpha",
        "fit.beta",
        "fit.squared_error",
        f"IF({prediction} < {_MIN_PREDICTION}, 0, {prediction}) AS predicted_orders",
    )


def _fit_smoothing_params(series: pa.Array) -> pa.Array:
    counts = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    alpha, beta = np.array(list(product(SMOOTHING_RATES, repeat=2))).T

    # One row per series and one column per (alpha, beta) pair.
    level, slope, squared_error = np.zeros((3, len(series), len(alpha)))
    level += counts[offsets, None]
    for month in range(1, lengths.max()):
        is_active = lengths > month
        error = (
            counts[offsets[is_active] + month, None]
            - level[is_active]
            - slope[is_active]
        )
        level[is_active] += slope[is_active] + alpha * error
        slope[is_active] += alpha * beta * error
        squared_error[is_active] += error**2

    best_idx = np.argmax(
        squared_error
        <= squared_error.min(axis=1, keepdims=True) * (1 + _TIE_TOLERANCE),
        axis=1,
    )
    best_states = (
        state[np.arange(len(series)), best_idx]
        for state in (squared_error, level, slope)
    )
    return pa.StructArray.from_arrays(
        [alpha[best_idx], beta[best_idx], *best_states], _FIT_FIELDS
    )
