"""Approximate results stay within their documented error bounds."""

import math

import pytest

from feirascope import Outputs
from feirascope.operators import sketches
from feirascope.plans import estimates
from feirascope.plans.shared_sql import ITEMS, ORDERS
from feirascope.sources import schemas
from tests import markets
from tests.compare import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def run_duckdb_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def test_distinct_buyers(spark, folder, tmp_path):
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            estimates.approx_distinct_buyers(spark, folder, tmp_path)
        )
    }

    expected = run_duckdb_query(
        folder,
        f"""SELECT grouping(category, month), coalesce(category, 'all'), coalesce(strftime(month, '%Y-%m'), 'all'),
            count(*), count(DISTINCT customer_unique_id)
        FROM {ITEMS} JOIN {ORDERS} USING (order_id) WHERE month IS NOT NULL AND customer_unique_id IS NOT NULL
        GROUP BY CUBE (category, month) HAVING count(*) > 0""",
    )
    assert len(actual) == len(expected)
    for *group_key, item_rows, buyers in expected:
        assert actual[tuple(group_key)] == (
            item_rows,
            pytest.approx(buyers, rel=0.05, abs=2),
        )
    assert (
        Outputs(spark, tmp_path)
        .read("buyer_sketches")
        .filter("length(sketch) > 17000")
        .isEmpty()
    )


def test_delivery_percentiles(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_delivery_percentiles(spark, folder)
        )
    }

    expected = run_duckdb_query(
        folder,
        f"""SELECT customer_state, month, list(delivery_days ORDER BY delivery_days) FROM {ORDERS}
        WHERE customer_state IS NOT NULL AND delivery_days IS NOT NULL GROUP BY ALL""",
    )
    assert len(actual) == len(expected)
    for state, month, days in expected:
        n, *quantiles = actual[state, month]
        assert n == len(days) and quantiles == sorted(quantiles)
        for p, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((p - 0.005) * n), 1)
            max_rank = min(math.ceil((p + 0.005) * n), n)
            assert days[min_rank - 1] <= estimate <= days[max_rank - 1]


def assert_frequent_products(actual, units):
    total = sum(units.values())
    assert {product for product, sold in units.items() if sold >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for product, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            units[product] >= 0.001 * total
            and abs(estimate - units[product]) <= 0.001 * total
        )


def test_frequent_products(spark, folder):
    units = dict(
        run_duckdb_query(
            folder, "SELECT product_id, count(*) FROM order_items GROUP BY ALL"
        )
    )

    assert_frequent_products(
        collect_sorted_rows(estimates.approx_frequent_products(spark, folder)), units
    )


def test_frequent_products_are_not_evicted_by_later_long_tail(spark):
    items = spark.range(0, 500_000, numPartitions=3).selectExpr(
        "CASE WHEN id < 20000 THEN concat('a', id % 20) WHEN id < 29980 THEN concat('b', id % 20) ELSE string(id) END"
        " AS product_id"
    )

    actual = collect_sorted_rows(sketches.frequent_products(items))

    assert {row[0] for row in actual} == {f"a{n}" for n in range(20)}
    assert all(abs(row[1] - 1000) <= 500 for row in actual)


def test_column_profile(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_column_profile(spark, folder))
    }

    market = markets.read(folder)
    expected = {}
    for table in schemas.BUSINESS_TABLES:
        for column in table.columns:
            cells = [row[column] for row in market[table.name]]
            values = [
                cell
                for cell in cells
                if cell is not None
                and not (isinstance(cell, float) and math.isnan(cell))
            ]
            distinct_count = (
                pytest.approx(len(set(values)), rel=0.05, abs=2) if values else 0
            )
            expected[table.stored_name, column] = (
                len(cells),
                len(cells) - len(values),
                distinct_count,
            )
    assert actual == expected
