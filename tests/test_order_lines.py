"""Test that distinct order counts shuffle the items only once and are unchanged by skew handling.

All orders, items and customers in these tests are synthetic.
"""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, when

from feirascope import Marketplace
from feirascope.operators.categories import revenue_cube
from feirascope.operators.order_lines import is_skewed_order
from feirascope.operators.sellers import seller_sales
from feirascope.operators.series import item_series
from feirascope.plans.forecasts import forecast_accuracy_by_product
from feirascope.plans.sales import item_revenue_cube, labelled_items
from tests import markets
from tests.compare import assert_rows, collect_sorted_rows, settings

JANUARY = date(2018, 1, 1)
MARCH = date(2018, 3, 1)


@pytest.fixture(autouse=True)
def nothing_is_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def odd_market(spark, tmp_path_factory):
    """Return a marketplace with null and duplicate keys, duplicate items, and undated or missing orders."""
    tables = {
        "orders": [
            ("mixed", "c1", None, "2018-01-05"),
            ("twice", "c2", None, "2018-03-05"),
            ("twice", "c2", None, "2018-03-05"),
            ("undated", None),
            (None, "c1", None, "2018-01-05"),
        ],
        "order_items": [
            ("mixed", 1, "bed", "s1", None, 10, 1),
            ("mixed", 2, "lamp", "s2", None, 20, None),
            ("mixed", 3, "lamp", "s1", None, None, 3),
            ("mixed", 1, "bed", "s1", None, 10, 1),
            ("mixed", 4, None, None, None, 4, 0),
            ("mixed", 5, None, None, None, None, None),
            ("twice", 1, "bed", "s1", None, 100, 0),
            ("twice", 2, "bed", "s1", None, -30, 0),
            ("undated", 1, "rug", "s1", None, 7, 0),
            ("unknown", 1, "bed", "s1", None, 1000, 0),
            (None, 1, "bed", "s1", None, 2000, 0),
            (None, 2, "bed", "s1", None, 4000, 0),
        ],
        "products": [
            ("bed", "beds"),
            ("lamp", "lamps"),
            ("rug", "rugs"),
            ("rug", "rugs"),
        ],
        "customers": [("c1", "u1", None, None, "SP"), ("c2", "u2", None, None, "RJ")],
    }
    return Marketplace.at(spark, markets.write(tmp_path_factory.mktemp("odd"), tables))


@pytest.fixture(params=["false", "true", "order_id <=> 'mixed'"])
def crowded(request, spark):
    """Return a predicate that marks no orders, all orders or a single order as skewed."""
    return expr(request.param)


def get_order_shuffle_keys(df, capsys):
    """Return the partition keys of each shuffle on `order_id`, alone or followed by other columns."""
    df.explain("formatted")
    keys = re.findall(r"hashpartitioning\((order_id.*), \d+\)", capsys.readouterr().out)
    return [re.sub(r"#\w+", "", key) for key in keys]


def test_typical_orders_are_not_skewed(spark, typical_dir, empty_dir):
    items_df = Marketplace.at(spark, typical_dir).items

    assert items_df.filter(is_skewed_order(items_df)).isEmpty()
    assert (
        items_df.filter(
            ~is_skewed_order(Marketplace.at(spark, empty_dir).items)
        ).count()
        == items_df.count()
    )


@pytest.mark.parametrize("huge", ["huge", None])
def test_hot_key_marks_only_its_own_partition_as_skewed(spark, huge):
    order_id = when(col("id") % 5 == 0, huge).otherwise(col("id").cast("string"))
    items_df = spark.range(5000).select(order_id.alias("order_id"))

    is_skewed = dict(
        collect_sorted_rows(items_df.select("order_id", is_skewed_order(items_df)))
    )

    assert is_skewed[huge] and sum(is_skewed.values()) < len(is_skewed) / 4


def test_seller_sales_shuffle_items_and_orders_once_by_order(
    spark, typical_dir, capsys
):
    market = Marketplace.at(spark, typical_dir)

    assert (
        get_order_shuffle_keys(
            seller_sales(labelled_items(market), market.orders), capsys
        )
        == ["order_id"] * 2
    )


def test_seller_sales_edge_cases(odd_market, crowded):
    assert_rows(
        seller_sales(labelled_items(odd_market), odd_market.orders, crowded),
        [
            ("s1", JANUARY, "beds", 22, 1),
            ("s1", JANUARY, "lamps", 3, 1),
            ("s1", JANUARY, None, 25, 1),
            ("s1", MARCH, "beds", 140, 2),
            ("s1", MARCH, None, 140, 2),
            ("s1", None, "rugs", 14, 1),
            ("s1", None, None, 14, 1),
            ("s2", JANUARY, "lamps", 20, 1),
            ("s2", JANUARY, None, 20, 1),
            (None, JANUARY, "unknown", 4, 1),
            (None, JANUARY, None, 4, 1),
        ],
    )


def test_revenue_cube_shuffles_items_and_orders_once_by_order(
    spark, typical_dir, capsys
):
    assert (
        get_order_shuffle_keys(item_revenue_cube(spark, typical_dir), capsys)
        == ["order_id"] * 2
    )


def test_revenue_cube_edge_cases(odd_market, crowded):
    cube_df = revenue_cube(
        labelled_items(odd_market), odd_market.orders, odd_market.customers, crowded
    )

    # Items with a null order_id count as one order; a duplicated order row counts as two.
    assert_rows(
        cube_df.filter("level IN (0, 2, 7)"),
        [
            (0, "SP", "beds", "2018-01", 22, 1),
            (0, "SP", "lamps", "2018-01", 23, 1),
            (0, "SP", "unknown", "2018-01", 4, 1),
            (0, "RJ", "beds", "2018-03", 140, 2),
            (0, "unknown", "beds", "unknown", 7000, 2),
            (0, "unknown", "rugs", "unknown", 14, 1),
            (2, "SP", "all", "2018-01", 49, 1),
            (2, "RJ", "all", "2018-03", 140, 2),
            (2, "unknown", "all", "unknown", 7014, 3),
            (7, "all", "all", "all", 7203, 6),
        ],
    )


def test_product_series_shuffle_items_and_orders_once_by_order(
    spark, typical_dir, capsys
):
    assert (
        get_order_shuffle_keys(forecast_accuracy_by_product(spark, typical_dir), capsys)
        == ["order_id"] * 2
    )


def test_item_series_edge_cases(odd_market, crowded):
    def build_series(*group_cols):
        return item_series(
            odd_market.items, odd_market.orders, group_cols, MARCH, crowded
        )

    assert_rows(build_series(), [(JANUARY, [1, 0, 2])])
    assert_rows(
        build_series("product_id"),
        [
            ("bed", JANUARY, [1, 0, 2]),
            ("lamp", JANUARY, [1, 0, 0]),
            (None, JANUARY, [1, 0, 0]),
        ],
    )
