"""Test planning jobs against brute-force references, holdout months and known patterns in small synthetic tables."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest

from feirascope import Holdout, Marketplace
from feirascope.operators import baskets, calendar, forecast_tuning, track_record
from feirascope.operators.sellers import SELLER_KEY
from feirascope.operators.series import item_series
from feirascope.plans import planning, planning_sql
from feirascope.plans.shared_sql import ORDERS
from feirascope.sources import schemas
from tests import markets, plain
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)


def seller_backtest_cases(data_dir):
    """Yield each seller with its backtest and holdout cases, each a (lead, month number, history, actual) tuple."""
    with connect_duckdb(data_dir) as connection:
        rows = connection.execute(
            f"""SELECT seller_id, month, count(DISTINCT order_id) FROM order_items JOIN {ORDERS} USING (order_id)
            WHERE month IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    counts = defaultdict(lambda: defaultdict(int))
    for seller, month, count in rows:
        counts[seller][plain.month_number(month)] = count
    for seller, monthly in counts.items():
        first_month = min(monthly)
        cases = [
            (
                lead,
                cutoff + lead,
                [monthly[month] for month in range(first_month, cutoff + 1)],
                monthly[cutoff + lead],
            )
            for cutoff in range(
                max(first_month, plain.MAY_2018 - 11), plain.MAY_2018 + 1
            )
            for lead in (1, 2, 3)
        ]
        yield seller, [case for case in cases if case[1] <= plain.MAY_2018], cases[-3:]


def reference_predictions(history, lead):
    blend = plain.predict_blend(history, lead)
    return {
        "blend": blend,
        "mean": round(Fraction(sum(history[-3:]), len(history[-3:]))),
        "seasonal": history[lead - 13] if len(history) >= 12 else blend,
        "trend": (
            max(round(plain.predict_trend(history, lead)), 0)
            if len(history) > 1
            else blend
        ),
    }


def test_selects_model_with_lowest_backtest_error_per_seller(spark, data_dir):
    expected = []
    for seller, backtest_cases, holdout_cases in seller_backtest_cases(data_dir):
        sse = dict.fromkeys(("blend", "mean", "seasonal", "trend"), 0)
        for lead, _, history, actual in backtest_cases:
            for model, predicted in reference_predictions(history, lead).items():
                sse[model] += (predicted - actual) ** 2
        best = min(sse, key=sse.get)
        rmse = math.sqrt(sse[best] / len(backtest_cases)) if backtest_cases else None
        for lead, month, history, actual in holdout_cases:
            expected.append(
                (
                    seller,
                    plain.month_date(month),
                    best,
                    rmse,
                    reference_predictions(history, lead)[best],
                    actual,
                )
            )

    assert_rows(planning.best_model_forecast_by_seller(spark, data_dir), expected)


def test_forecasts_lie_within_prediction_intervals(spark, data_dir):
    rows = planning.forecast_ranges_by_seller(spark, data_dir).collect()

    assert sorted(
        (row.seller_id, row.month, row.predicted_orders, row.actual_orders)
        for row in rows
    ) == sorted(
        (seller, plain.month_date(month), plain.predict_blend(history, lead), actual)
        for seller, _, holdout_cases in seller_backtest_cases(data_dir)
        for lead, month, history, actual in holdout_cases
    )
    assert all(
        0 <= row.low_orders <= row.predicted_orders <= row.high_orders for row in rows
    )


def test_prediction_intervals_reach_80_percent_holdout_coverage(spark, large_dir):
    result_pdf = planning.forecast_ranges_by_seller(spark, large_dir).toPandas()

    is_covered = result_pdf.actual_orders.between(
        result_pdf.low_orders, result_pdf.high_orders
    )
    assert 0.8 <= is_covered.mean() <= 0.97
    assert 0.8 <= is_covered[result_pdf.predicted_orders > 0].mean() <= 0.97


@pytest.mark.parametrize(
    "operator", [forecast_tuning.best_model_forecast, forecast_tuning.forecast_ranges]
)
def test_orders_after_the_cutoff_change_only_the_actual_counts(
    spark, awkward_dir, operator
):
    market = Marketplace.at(spark, awkward_dir)

    def collect_forecast(orders_df):
        demand_df = item_series(
            market.items, orders_df, SELLER_KEY, Holdout().last_month
        )
        return collect_sorted_rows(
            operator(demand_df, SELLER_KEY).drop("actual_orders")
        )

    assert collect_forecast(market.orders) == collect_forecast(
        market.orders.where("order_purchase_timestamp < '2018-06-01'")
    )


def make_orders_df(spark, days):
    return markets.make_df(
        spark, schemas.ORDERS, [(f"o{n}", "c", None, day) for n, day in enumerate(days)]
    )


def test_partial_months_are_detected_and_excluded_from_holdout(spark):
    days = [datetime(2020, 1, 20) + timedelta(days=n) for n in range(163)]
    orders_df = make_orders_df(
        spark,
        [*(day for day in days if day.month != 3), "2020-07-09", "2020-08-02", None],
    )

    rows = calendar.month_completeness(orders_df).orderBy("month").collect()

    expected = [
        "starts_late",
        "complete",
        "empty",
        "complete",
        "complete",
        "complete",
        "low_volume",
        "ends_early",
    ]
    assert [row.finding for row in rows] == expected
    assert calendar.latest_holdout(orders_df, horizon=2) == Holdout(
        date(2020, 4, 30), 2
    )


def test_outlier_order_dates_do_not_change_cutoff(spark, typical_dir):
    outliers_df = make_orders_df(
        spark, ["2009-01-01", "2012-05-09", "2020-03-09", "2021-07-09", "2030-12-31"]
    )
    orders_df = Marketplace.at(spark, typical_dir).orders.union(outliers_df)

    assert calendar.latest_holdout(orders_df) == Holdout(date(2018, 5, 31))
    assert (
        calendar.month_completeness(orders_df)
        .where("finding = 'complete' AND order_count = 1")
        .isEmpty()
    )


def test_delivery_promises_cover_sparse_and_dense_lanes_without_raising_late_rate(
    spark, large_dir
):
    lanes_pdf = planning.delivery_promises_by_lane(spark, large_dir).toPandas()

    assert lanes_pdf.proposed_days.notna().all()
    for group in (
        lanes_pdf[lanes_pdf.past_orders < 20],
        lanes_pdf[lanes_pdf.past_orders >= 20],
    ):
        proposed, current = (
            group[["proposed_late_share", "current_late_share"]]
            .mul(group.holdout_orders, axis=0)
            .sum()
        )
        assert proposed <= current


@pytest.mark.parametrize("small_basket", [0, 2])
def test_copurchased_products_match_sql_regardless_of_basket_size_threshold(
    spark, awkward_dir, small_basket
):
    result_df = baskets.find_copurchased_products(
        Marketplace.at(spark, awkward_dir).items, small_basket=small_basket
    )

    assert_matches_sql(result_df, planning_sql.PRODUCTS_BOUGHT_TOGETHER, awkward_dir)


@pytest.mark.parametrize("many", [0, 2])
def test_seller_history_at_purchase_matches_sql_regardless_of_lookup_threshold(
    spark, awkward_dir, many
):
    market = Marketplace.at(spark, awkward_dir)

    result_df = track_record.seller_history_at_purchase(
        market.orders, market.items, market.reviews, many
    )

    assert_matches_sql(result_df, planning_sql.SELLER_RECORD_AT_CHECKOUT, awkward_dir)


def test_latest_holdout_raises_without_complete_month(spark):
    with pytest.raises(ValueError, match="no complete month"):
        calendar.latest_holdout(make_orders_df(spark, ["2020-07-09"]))


def test_peak_detection_flags_spike_but_ignores_weekly_seasonality_and_series_start(
    spark,
):
    days = [datetime(2020, 1, 1) + timedelta(days=n) for n in range(70)]
    saturdays = [day for day in days if day.weekday() == 5]
    orders_df = make_orders_df(
        spark, days * 4 + saturdays * 30 + ["2020-01-02", "2020-02-20"] * 16
    )

    result_df = calendar.detect_demand_peaks(orders_df, ["customer_id"])

    assert_rows(result_df, [("c", date(2020, 2, 20), 20, 4.0, 5.0, 8.0)])
