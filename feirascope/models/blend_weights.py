"""Fit the forecast's blend weights on historical data."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feirascope.operators.forecast import (
    SEASON_MONTHS,
    SEASONAL_WEIGHTS,
    with_training_cutoff,
    compute_signals,
)


def fit_blend_weights(series: DataFrame) -> DataFrame:
    """Fit non-negative weights that sum to 1 and minimize the one-month-ahead RMSE on packed series.

    Each month preceded by a full season is a training example. The result is empty if there are none.

    With seasonal weight s and trend weight t, an example's residual is `e + s * u + t * v`,
    where e is the residual of the mean signal and u and v are the other two signals minus the mean.
    Six second moments therefore determine the mean squared error for any weights. The minimum
    lies either in the interior of the simplex of feasible weights or on one of its three edges.
    """
    eligible_series = series.filter(f"size(counts) > {SEASON_MONTHS}")
    cutoffs = f"transform(sequence({SEASON_MONTHS - 1}, size(counts) - 2), i -> add_months(first_month, i))"
    moments = (
        compute_signals(
            with_training_cutoff(eligible_series, expr(f"explode({cutoffs})")),
            horizon=1,
        )
        .selectExpr(
            "scaled_mean / scale - counts[history_months] AS e",
            "(scaled_seasonal - scaled_mean) / scale AS u",
            "(scaled_trend - scaled_mean) / scale AS v",
        )
        .selectExpr(
            "count(*) AS examples",
            *(
                f"avg({a} * {b}) AS {a}{b}"
                for a, b in combinations_with_replacement("euv", 2)
            ),
        )
        .filter("examples > 0")
    )

    def clipped_ratio(numerator: str, denominator: str) -> str:
        return f"least(greatest(try_divide({numerator}, {denominator}), 0), 1)"

    def rmse(s: str, t: str) -> str:
        return f"sqrt(greatest(ee + {s} * ({s} * uu + 2 * eu) + {t} * ({t} * vv + 2 * ev) + 2 * {s} * {t} * uv, 0))"

    s_without_mean = clipped_ratio("ev + vv - eu - uv", "uu - 2 * uv + vv")
    determinant = "uu * vv - uv * uv"
    interior = (
        f"try_divide(ev * uv - eu * vv, {determinant})",
        f"try_divide(eu * uv - ev * uu, {determinant})",
    )
    edges = [
        (clipped_ratio("-eu", "uu"), "0D"),
        ("0D", clipped_ratio("-ev", "vv")),
        (s_without_mean, f"1 - {s_without_mean}"),
    ]
    candidates = f"array({', '.join(f'struct({s} AS s, {t} AS t)' for s, t in [interior, *edges])})"
    feasible = (
        f"filter({candidates}, w -> w.s >= 0 AND w.t >= 0 AND 1 - w.s - w.t >= 0)"
    )
    best = f"array_min(transform({feasible}, w -> struct({rmse('w.s', 'w.t')} AS rmse, w.s, w.t)))"
    return moments.selectExpr("*", f"{best} AS best").selectExpr(
        "examples",
        "best.s AS weight_seasonal",
        "best.t AS weight_trend",
        "1 - best.s - best.t AS weight_mean",
        "best.rmse AS fitted_rmse",
        f"{rmse(*(f'{SEASONAL_WEIGHTS[signal] / 10}D' for signal in ('seasonal', 'trend')))} AS default_rmse",
    )
