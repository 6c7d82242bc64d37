"""Tests for business metric definitions, using datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from feirascope import Analysis, Marketplace, MissingTableError
from feirascope.functions import formats, text
from feirascope.functions.numbers import rounded_ratio
from feirascope.operators import delivery
from feirascope.plans import sales
from feirascope.sources import schemas
from tests import markets
from tests.compare import assert_rows


def make_analysis(spark, **tables):
    dfs = {
        name: markets.make_df(spark, schemas.get_table_by_name(name), rows)
        for name, rows in tables.items()
    }
    return Analysis(Marketplace.of(spark, dfs))


def test_counts_unpaid_orders_and_includes_orphan_payments_only_in_payment_mix(spark):
    analysis = make_analysis(
        spark,
        orders=[("split", "c1", "delivered"), ("unpaid", "c2", "canceled")],
        payments=[
            ("split", 1, "card", 1, 60),
            ("split", 2, "voucher", 1, 40),
            ("orphan", 1, "card", 1, 5),
        ],
    )

    assert_rows(analysis.overview().drop("first_month", "last_month"), [(100, 2, 50)])
    assert_rows(analysis.payment_mix(), [("card", 1, 65, 2), ("voucher", 2, 40, 1)])


def test_missing_months_are_filled_for_demand_but_not_revenue(spark):
    orders = [
        ("o1", "c", None, "2018-01-31 23:59:59"),
        ("o2", "c", None, "2018-03-01"),
        ("undated", "c"),
    ]
    analysis = make_analysis(
        spark,
        orders=orders,
        payments=[("o1", 1, None, None, 9), ("undated", 1, None, None, 4)],
    )
    january, february, march = (date(2018, month, 1) for month in (1, 2, 3))

    assert_rows(analysis.monthly_demand(), [(january, 1), (february, 0), (march, 1)])
    assert_rows(analysis.revenue_by_month(), [(january, 9), (march, 0)])
    assert_rows(analysis.overview(), [(13, 3, january, march, Decimal("4.33"))])


def test_ties_are_broken_by_ascending_code_point(spark):
    payments = [
        ("o", n, payment_type, 1, 10)
        for n, payment_type in enumerate(["é", "b", "Z", None])
    ]

    assert_rows(
        make_analysis(spark, payments=payments).payment_mix(limit=2),
        [("Z", 1, 10, 1), ("b", 2, 10, 1)],
    )


def test_null_review_score_counts_in_share_denominator_but_not_mean(spark):
    analysis = make_analysis(
        spark, reviews=[("r1", "o1", 1), ("r1", "o2", 5), ("r2", "o3", None)]
    )

    assert_rows(analysis.review_summary(), [(2, 3.0, 0.3333)])


def test_late_flag_compares_timestamps_and_delivery_days_ignore_dst(spark):
    def make_order(order_id, delivered_at, estimated_delivery):
        return (
            order_id,
            "c",
            None,
            "2017-10-15 00:30",
            None,
            None,
            delivered_at,
            estimated_delivery,
        )

    orders = [
        make_order("same day", "2017-10-16 00:30", "2017-10-16"),
        make_order("same instant", "2017-10-16 00:30", "2017-10-16 00:30"),
        make_order("no promise", "2017-10-14 12:30", None),
        make_order("on its way", None, "2017-10-16"),
    ]

    actual = delivery.delivery_facts(markets.make_df(spark, schemas.ORDERS, orders))

    assert_rows(
        actual,
        [
            ("same day", 1.0, True),
            ("same instant", 1.0, False),
            ("no promise", -0.5, False),
        ],
    )


@pytest.mark.parametrize(
    ("tables", "expected"),
    [
        (
            {"products": [("p", "mesa")], "category_translation": [("mesa", "tables")]},
            ["tables"],
        ),
        (
            {"products": [("p", "mesa")], "category_translation": [("mesa", None)]},
            ["mesa"],
        ),
        ({"products": [("p", "mesa")]}, ["mesa"]),
        ({"products": []}, ["unknown"]),
        ({}, []),
    ],
)
def test_top_categories_distinguishes_missing_and_empty_tables(spark, tables, expected):
    analysis = make_analysis(
        spark, order_items=[("o", 1, "p", "s", None, None, 7)], **tables
    )

    assert_rows(
        analysis.top_categories(), [(category, 1, 7, 1) for category in expected]
    )


def test_overview_error_lists_missing_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match=": payments$"):
        sales.business_overview(
            spark, markets.write(tmp_path, {"orders": []}, only_given=True)
        )


def test_nonexistent_data_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        sales.top_categories(spark, tmp_path / "mistyped")


def test_tables_can_be_queried_as_views(spark, awkward_dir):
    Marketplace.at(spark, awkward_dir).create_views()

    assert_rows(spark.sql("SELECT count(*) FROM market_orders"), [(300,)])


@pytest.mark.parametrize("places", [2, 4])
def test_ratios_are_rounded_half_even_on_exact_values(spark, places):
    pairs = [
        (Decimal(n) / 100, d) for n in range(-40, 41) for d in (1, 2, 3, 8, 200, 400)
    ]
    pairs += [
        (Decimal(n) * 10**13 + Decimal(offset) / 100, 2 * 10**15)
        for n in (1, 3, -1)
        for offset in (-1, 0, 1)
    ]
    df = spark.createDataFrame(
        [*pairs, (Decimal(1), 0)], "amount DECIMAL(38, 2), count BIGINT"
    )

    for amount, count, actual in df.select(
        "*", rounded_ratio("amount", "count", places)
    ).collect():
        assert actual == (round(Fraction(amount) / count, places) if count else None)


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (formats.format_money("16008872.10"), "BRL 16,008,872.10"),
        (formats.format_money("-3"), "BRL -3.00"),
        (formats.format_count("99441"), "99,441"),
        (formats.format_percent("0.1225D"), "12.2%"),
        (formats.format_percent("0.1235D"), "12.4%"),
        (formats.format_percent("1D"), "100.0%"),
        (formats.format_decimal("447D"), "447.0"),
        (formats.format_decimal("12345678.25D"), "12345678.25"),
        (
            text.strip_whitespace(
                text.sql_string("\N{NO-BREAK SPACE}\t it's \\ so\N{EM SPACE}\n")
            ),
            "it's \\ so",
        ),
        (text.strip_code_fence("' ```json [`] ``` '"), "[`]"),
        (text.strip_code_fence("'a ``` b'"), "a ``` b"),
        (text.strip_code_fence("'````'"), "`"),
    ],
)
def test_text_expressions(spark, expression, expected):
    assert_rows(spark.sql(f"SELECT {expression}"), [(expected,)])
