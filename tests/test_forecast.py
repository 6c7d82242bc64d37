"""Tests for the blended forecast, using time series with known expected values."""

import random
from datetime import date

import pytest

from feirascope import Holdout
from feirascope.operators import forecast, series
from feirascope.plans import forecasts
from tests import plain
from tests.compare import assert_rows

SERIES_SCHEMA = "segment INT, month DATE, order_count BIGINT"


def make_series_ending_in_may(history, segment=0):
    first_month = plain.MAY_2018 + 1 - len(history)
    return [
        (segment, plain.month_date(first_month + n), count)
        for n, count in enumerate(history)
    ]


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        pytest.param([], [0, 0, 0], id="no history"),
        pytest.param([7], [7, 7, 7], id="one month"),
        pytest.param([10, 20], [21, 25, 29], id="short blend"),
        pytest.param([100, 50, 0], [10, 0, 0], id="floored at zero"),
        pytest.param(list(range(1, 12)), [11, 11, 12], id="longest short history"),
        pytest.param(
            list(range(1, 13)),
            [7, 7, 8, 9, 10, 11, 11, 12, 13, 14, 15, 15, 10, 11],
            id="season repeats",
        ),
        pytest.param([3, 0, 0, 0, 0, 13, 13, 0, 0, 0, 0, 3], [2], id="2.5 rounds down"),
        pytest.param([3, 0, 0, 0, 0, 33, 33, 0, 0, 0, 0, 3], [4], id="3.5 rounds up"),
        pytest.param([10, 20], [], id="no horizon"),
    ],
)
def test_blended_forecast(spark, history, expected):
    train = spark.createDataFrame(make_series_ending_in_may(history), SERIES_SCHEMA)
    holdout = Holdout(horizon=len(expected))
    expected_rows = [
        (holdout.month(lead), count, None, None)
        for lead, count in enumerate(expected, start=1)
    ]

    direct_forecast = forecast.forecast_demand(train, holdout)
    packed_forecast = forecast.with_error_metrics(
        forecast.forecast(series.pack_series(train), holdout)
    )

    for actual in (direct_forecast, packed_forecast):
        assert_rows(
            actual.select("month", "predicted_order_count", "rmse", "mae"),
            expected_rows,
        )


def test_forecast_from_one_year_of_real_demand(spark):
    # Monthly order counts from a real marketplace, June 2017 to August 2018.
    counts = [
        3245,
        4026,
        4331,
        4285,
        4631,
        7544,
        5673,
        7269,
        6728,
        7211,
        6939,
        6873,
        6167,
        6292,
        6512,
    ]
    demand = spark.createDataFrame(
        [(0, Holdout().month(n - 11), count) for n, count in enumerate(counts)],
        SERIES_SCHEMA,
    )

    actual = forecast.forecast_demand(
        demand.filter("month <= '2018-05-31'"), actuals=demand
    )

    assert_rows(
        actual.drop("lead"),
        [
            (date(2018, 6, 1), 5456, "seasonal_naive_trend_ensemble", 484.72, 447.0),
            (date(2018, 7, 1), 5956, "seasonal_naive_trend_ensemble", 484.72, 447.0),
            (date(2018, 8, 1), 6218, "seasonal_naive_trend_ensemble", 484.72, 447.0),
        ],
    )


def test_random_series_match_exact_arithmetic_reference(spark):
    rng = random.Random(5)
    histories = [
        [rng.randrange(limit) for _ in range(rng.randint(1, 26))]
        for limit in [3, 30, 10**10]
        for _ in range(400)
    ]
    rows = [
        row
        for n, history in enumerate(histories)
        for row in make_series_ending_in_may(history, n)
    ]
    train = spark.createDataFrame(rows, SERIES_SCHEMA)
    holdout = Holdout(horizon=14)
    expected = [
        (n, lead, plain.predict_blend(hist, lead))
        for n, hist in enumerate(histories)
        for lead in range(1, 15)
    ]

    direct_forecast = forecast.forecast_demand(
        train.repartition(5), holdout, by=["segment"]
    )
    packed_forecast = forecast.forecast(series.pack_series(train, ["segment"]), holdout)

    for actual in (direct_forecast, packed_forecast):
        assert_rows(actual.select("segment", "lead", "predicted_order_count"), expected)


def test_supplied_series_is_sorted_but_not_gap_filled_or_truncated(spark):
    train = spark.createDataFrame(
        [("2019-07-20", 20), ("2019-01-01", 10)], "month STRING, order_count INT"
    )

    actual = forecast.forecast_demand(train, Holdout(horizon=1))

    assert_rows(
        actual.select("month", "predicted_order_count"), [(date(2019, 8, 1), 21)]
    )


def test_supplied_series_is_evaluated_against_orders_when_available(
    spark, typical_dir, tmp_path
):
    train = forecasts.monthly_demand(spark, typical_dir).filter("month < '2018-06-01'")
    expected = forecasts.demand_forecast(spark, typical_dir).collect()

    assert_rows(forecasts.demand_forecast(spark, typical_dir, train=train), expected)
    assert_rows(
        forecasts.demand_forecast(spark, tmp_path, train=train),
        [(*row[:3], None, None) for row in expected],
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="month, order_count"):
        forecast.forecast_demand(spark.range(1))


@pytest.mark.parametrize("horizon", [0, -2])
def test_non_positive_horizon_returns_no_rows(spark, typical_dir, horizon):
    assert forecasts.demand_forecast(
        spark, typical_dir, Holdout(horizon=horizon)
    ).isEmpty()
