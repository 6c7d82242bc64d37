"""Tests for CSV ingestion from landed exports and directories, and for CSV output."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from threading import Barrier

import pytest

from feirascope import (
    Analysis,
    BrokenCsvError,
    Holdout,
    Marketplace,
    MissingTableError,
    Outputs,
)
from feirascope.plans import ingestion, quality, reports, sales
from feirascope.sources import csv_exports, schemas
from feirascope.sources.csv_cells import cast_cell
from tests import markets, plain
from tests.compare import assert_rows, collect_sorted_rows


def parse_csv_records(text):
    lines = io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [record for record in csv.reader(lines) if record]


def test_split_records_matches_csv_module(spark, data_dir):
    expected = []
    for file in {
        file["file_id"]: file for file in markets.read(data_dir)["csv_files"]
    }.values():
        if file["table_name"] in schemas.BUSINESS_TABLE_NAMES:
            header, *records = parse_csv_records(file["content"]) or [[]]
            for record_no, fields in enumerate(records, start=1):
                row = dict(zip(header, fields, strict=False))
                cells = [
                    row.get(column)
                    for column in schemas.get_table_by_name(file["table_name"]).columns
                ]
                expected.append(
                    (
                        file["file_id"],
                        record_no,
                        cells if len(fields) <= len(header) else None,
                    )
                )

    result_df = csv_exports.split_records(
        Marketplace.at(spark, data_dir).csv_files, schemas.BUSINESS_TABLES
    )

    assert_rows(result_df.select("file_id", "record_no", "cells"), expected)


def test_parses_long_comments_and_unbalanced_quotes(spark):
    comment = 'a ""quoted"" word,\r\n' * 50_000
    content = f'review_id,review_comment_message\nr1,"{comment}"\nr2,a 5" disk\nr3,one\rline\nr4,"never closed\nr5,fine'
    files_df = markets.make_df(
        spark, schemas.CSV_FILES, [(1, "reviews", "2018-01-01", content)]
    )

    rows = (
        csv_exports.read_exported_rows(files_df, schemas.REVIEWS)
        .orderBy("record_no")
        .collect()
    )

    expected = [
        comment.replace('""', '"'),
        'a 5" disk',
        "one\rline",
        '"never closed',
        "fine",
    ]
    assert [row.review_comment_message for row in rows] == expected


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            schemas.TEXT,
            {"01001": "01001", " NA": " NA", "none": "none"},
            ["", "NA", "n/a", "None"],
        ),
        (
            schemas.INTEGER,
            {"40.0": 40, "-3": -3, "007": 7},
            ["4.5", "4,0", "2147483648", "4\n", "NaN"],
        ),
        (
            schemas.MONEY,
            {"9.5": Decimal("9.50"), "-.25": Decimal("-0.25")},
            ["9,5", "R$ 9", "1" * 17, "NaN"],
        ),
        (
            schemas.REAL,
            {"-23.5": -23.5, "5e-05": 0.00005},
            ["1d", "NaN", "Infinity", "0x1p3"],
        ),
        (
            schemas.TIME,
            {
                "2017-10-15": datetime(2017, 10, 15),
                "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
            },
            [
                "2018-02-30",
                "2018",
                "2018-1-5",
                "2018-01-05T10:00:00",
                "2018-01-05 24:00:00",
                "0000-01-01",
            ],
        ),
    ],
)
def test_cast_cell_parses_valid_values_and_nulls_invalid(spark, kind, valid, invalid):
    cells_df = spark.createDataFrame(
        [(text,) for text in [*valid, *invalid]], "cell STRING"
    )

    assert dict(
        collect_sorted_rows(cells_df.selectExpr("cell", cast_cell("cell", kind)))
    ) == valid | dict.fromkeys(invalid)


def test_load_writes_typed_tables_and_is_idempotent(spark, awkward_dir, tmp_path):
    ingestion.load_all_tables(spark, awkward_dir, tmp_path)
    report = ingestion.load_all_tables(
        spark, awkward_dir, tmp_path, strict=True
    ).collect()

    outputs = Outputs(spark, tmp_path)
    for row in report:
        table = schemas.get_table_by_name(row.table_name)
        loaded_df = outputs.read(table.name).drop(*csv_exports.EXPORT_ORDER)
        assert loaded_df.dtypes == [
            (column, data_type.lower()) for column, data_type in table.columns.items()
        ]
        assert loaded_df.count() == row.loaded_rows
    contents = {
        file["file_id"]: file["content"]
        for file in markets.read(awkward_dir)["csv_files"]
    }
    rejected_records = outputs.read("rejected_records").collect()
    assert len(rejected_records) == sum(row.rejected_rows for row in report) > 0
    assert all(row.record in contents[row.file_id] for row in rejected_records)
    unknown_files = outputs.read("unknown_files").collect()
    assert sorted(row.table_name for row in unknown_files) == ["Orders", "coupons"]
    assert all("geolocation" in row.valid_names for row in unknown_files)


def test_unknown_table_error_lists_valid_names(spark, awkward_dir):
    with pytest.raises(KeyError, match="coupons.*customers, geolocation"):
        ingestion.load_all_tables(spark, awkward_dir, names=["coupons"])
    with pytest.raises(KeyError, match="coupons.*customers, geolocation"):
        Marketplace.at(spark, awkward_dir).table("coupons")


def test_strict_load_error_lists_missing_tables(spark, tmp_path):
    input_dir = markets.write(
        tmp_path, {"csv_files": [(1, "orders", "2018-01-01", None)]}
    )

    with pytest.raises(MissingTableError, match=": payments, sellers$"):
        ingestion.load_all_tables(
            spark, input_dir, names=["sellers", "orders", "payments"], strict=True
        )


def test_reviews_round_trip_through_csv(spark, data_dir, tmp_path):
    reviews_df = ingestion.load_reviews_csv(spark, data_dir, tmp_path)

    outputs = Outputs(spark, tmp_path)
    contents = [
        path.read_bytes().decode()
        for path in Path(outputs.path("reviews_csv")).glob("*.csv")
    ]
    exports = [(n, "reviews", "2018-01-01", text) for n, text in enumerate(contents)]
    files_df = markets.make_df(spark, schemas.CSV_FILES, exports)
    reloaded_df = csv_exports.read_exported_rows(files_df, schemas.REVIEWS).drop(
        *csv_exports.EXPORT_ORDER
    )
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
        reviews_df.drop("file_id")
    )
    assert collect_sorted_rows(outputs.csv("again", reviews_df)) == collect_sorted_rows(
        reviews_df
    )


def test_rerun_completes_interrupted_publish(spark, tmp_path, monkeypatch):
    files = [
        file
        for file in markets.make_edge_case_market()["csv_files"]
        if file[1] in ("orders", "payments")
    ]
    input_dir = markets.write(tmp_path / "data", {"csv_files": files}, only_given=True)
    outputs = Outputs(spark, tmp_path / "out")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Outputs, "json", lambda *_: 1 / 0)
        reports.csv_to_published_outputs(spark, input_dir, outputs.folder)
    series_df = reports.csv_to_published_outputs(spark, input_dir, outputs.folder)

    assert series_df.count() == series_df.select("month").distinct().count() > 0
    parts = {
        name: [path.read_text() for path in Path(outputs.path(name)).glob("part-*")]
        for name in (
            "monthly_demand",
            "revenue_by_month",
            "brief",
            "recommendations",
            "analysis_summary",
        )
    }
    assert all(len(texts) == 1 for texts in parts.values())
    assert (
        "Payment mix by value:" in parts["brief"][0]
        and "Customer satisfaction:" not in parts["brief"][0]
    )


@pytest.fixture(scope="module")
def download_dir(tmp_path_factory):
    """Create a bulk CSV download of three orders, with reordered, missing and extra columns."""
    timestamp_cols = "order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date"
    files = {
        "shop_orders_dataset.csv": [
            f"customer_id,order_id,{timestamp_cols}",
            "c1,o1,2018-04-10 10:00:00,2018-04-15 10:00:00,2018-04-20",
            "c2,o2,2018-05-12T10:00:00.000,2018-05-20 10:00:00,2018-05-18",
            "c3,o3,2018-06-02 10:00:00,2018-06-07 10:00:00,2018-06-10",
            "c3,o3,2018-06-02 10:00:00,2018-06-07 10:00:00,2018-06-10",
        ],
        "shop_order_payments_dataset.csv": [
            "order_id,payment_type,payment_value",
            "o1,credit_card,100.0",
            "o2,boleto,50.0",
            "o3,credit_card,80.0",
        ],
        "shop_order_items_dataset.csv": [
            "order_id,product_id,price,freight_value",
            "o1,p1,80,20",
            "o2,p2,40,10",
            "o3,p1,65,15",
        ],
        "shop_order_reviews_dataset.csv": [
            "review_id,order_id,review_score,review_comment_message",
            'r1,o1,5.0,"muito ""bom"",\nmesmo"',
            "r2,o2,2,NA",
        ],
        "products.csv": [
            "product_id,product_category_name,weight.kg",
            "p1,mesa,1",
            "p2,cama,2",
        ],
        "product_category_name_translation.csv": [
            "product_category_name,product_category_name_english",
            "mesa,tables",
        ],
        "customers.csv": [
            "customer_id,customer_zip_code_prefix,customer_state",
            "c1,01001,SP",
            "c2,20001,RJ",
            "c3,01001,SP",
        ],
        "sellers.csv": ["seller_id,seller_city", 's1,"rio\nclaro"'],
        "geolocation.csv": ["geolocation_zip_code_prefix,geolocation_lat"],
    }
    input_dir = tmp_path_factory.mktemp("download")
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines), encoding="utf-8-sig")
    return str(input_dir)


def test_csv_folder_analysis_end_to_end(spark, download_dir):
    analysis = Analysis(Marketplace.at(spark, download_dir), Holdout(horizon=1))
    april, may, june = (date(2018, month, 1) for month in (4, 5, 6))

    assert_rows(analysis.overview(), [(230, 3, april, june, Decimal("76.67"))])
    assert_rows(analysis.revenue_by_month(), [(april, 100), (may, 50), (june, 80)])
    assert_rows(analysis.monthly_demand(), [(april, 1), (may, 1), (june, 1)])
    assert_rows(analysis.forecast().drop("lead", "model_name"), [(june, 1, 0.0, 0.0)])
    assert_rows(analysis.top_categories(), [("tables", 1, 180, 2), ("cama", 2, 50, 1)])
    assert_rows(
        analysis.payment_mix(), [("credit_card", 1, 180, 2), ("boleto", 2, 50, 1)]
    )
    assert_rows(analysis.review_summary(), [(2, 3.5, 0.5)])
    assert_rows(analysis.delivery_summary(), [(3, 6.0, 0.3333)])
    assert_rows(analysis.top_states(), [("SP", 1, 2), ("RJ", 2, 1)])
    assert "Business overview" in analysis.brief().first().brief_text
    advice = analysis.rule_advice().first()
    assert [item.priority for item in advice.recommendations] == [
        "high",
        "high",
        "high",
        "medium",
        "medium",
    ]


def test_csv_folder_preserves_strings_and_profiles_raw_data(spark, download_dir):
    market = Marketplace.at(spark, download_dir)

    assert {
        row.customer_zip_code_prefix for row in market.table("customers").collect()
    } == {"01001", "20001"}
    comments_df = market.reviews.select("review_score", "review_comment_message")
    assert_rows(comments_df, [(5, 'muito "bom",\nmesmo'), (2, None)])
    profile = {
        row[0]: row[1:]
        for row in collect_sorted_rows(quality.table_profile(spark, download_dir))
    }
    assert profile["market_orders"] == (4, 5, 0)
    assert profile["order_reviews"] == (2, 4, 1)
    assert profile["products"] == (2, 3, 0)
    assert profile["sellers"] == (1, 2, 0)


def test_tables_are_loaded_concurrently_and_only_once(spark):
    barrier = Barrier(len(schemas.BUSINESS_TABLES), timeout=30)
    loaded_names = []

    def load_table(table):
        loaded_names.append(table.name)
        barrier.wait()
        return spark.range(0)

    market = Marketplace(spark, load_table, "a test")

    assert market.business_tables() == market.business_tables()
    assert sorted(loaded_names) == sorted(schemas.BUSINESS_TABLE_NAMES)


def test_exports_are_split_once_across_concurrent_loads(spark, monkeypatch):
    files = [
        (1, "orders", "2018-01-01", "order_id\no1"),
        (2, "payments", "2018-01-01", "order_id\no1\no1"),
    ]
    calls = []
    original_split = csv_exports.split_records
    monkeypatch.setattr(
        csv_exports,
        "split_records",
        lambda *args: calls.append(args) or original_split(*args),
    )
    market = Marketplace.from_exports(markets.make_df(spark, schemas.CSV_FILES, files))

    market.preload(*schemas.BUSINESS_TABLES)

    assert (market.orders.count(), market.payments.count(), len(calls)) == (1, 2, 1)


def test_csv_folder_reads_na_markers_as_null(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text(
        "seller_id,seller_city\ns1,#N/A\ns2,nan\ns3,<NA>\ns4,nanuque"
    )

    cities_df = Marketplace.at(spark, str(tmp_path)).sellers.select(
        "seller_id", "seller_city"
    )

    assert_rows(
        cities_df, [("s1", None), ("s2", None), ("s3", None), ("s4", "nanuque")]
    )


def make_corrupt_payments(corrupt_record):
    """Build a 1,000-record payments CSV with `corrupt_record` as the third record."""
    records = [corrupt_record if n == 3 else f"o{n},1,card,10" for n in range(1, 1001)]
    return "\n".join(
        ["order_id,payment_sequential,payment_type,payment_value", *records]
    )


@pytest.mark.parametrize(
    ("name", "text", "complaint"),
    [
        (
            "payments",
            make_corrupt_payments('o3,1,"card,10'),
            "payments.csv is refused: unclosed_quote at record 3",
        ),
        (
            "payments",
            make_corrupt_payments('o3,1,card,1,234.50\no4,"'),
            "payments.csv is refused: too_many_fields at record 3",
        ),
        ("payments", 'order_id,"payment_value\no1,1', "unclosed_quote at record 0"),
        ("payments", "", "payments.csv is refused: empty"),
        (
            "orders",
            "order_id,order_status\no1,shipped\no1,delivered",
            "2 different rows for order_id 'o1'",
        ),
        (
            "orders",
            "order_id,order_status\no1,shipped\n,delivered",
            "rows without order_id",
        ),
    ],
    ids=["open quote", "wide record", "broken header", "empty", "conflict", "no key"],
)
def test_invalid_csv_folder_fails_before_publishing(
    spark, tmp_path, name, text, complaint
):
    other_table = "orders" if name == "payments" else "payments"
    input_dir = markets.write(tmp_path / "data", {other_table: []}, only_given=True)
    Path(input_dir, f"{name}.csv").write_text(text)

    with pytest.raises(BrokenCsvError, match=complaint):
        reports.published_outputs(spark, input_dir, tmp_path / "out")

    assert not (tmp_path / "out").exists()


def test_csv_table_is_staged_as_typed_parquet_with_column_pruning(
    spark, tmp_path, capsys
):
    (tmp_path / "orders.csv").write_text(
        "order_id,order_purchase_timestamp,,x,x\no1,2018\no2,2018-01-02T03:04"
    )

    timestamps_df = Marketplace.at(spark, str(tmp_path)).orders.select(
        "order_purchase_timestamp"
    )

    timestamps_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "order_id" not in plan and "Exchange" not in plan
    assert_rows(timestamps_df, [(None,), (datetime(2018, 1, 2, 3, 4),)])


def test_csv_file_verdicts_match_sequential_parser(spark, tmp_path):
    # Fuzz with random strings over a small alphabet to cover many CSV structures.
    rng = random.Random(5)
    contents = [
        None,
        *("".join(rng.choices([*'aa,,""\n\\', "\r\n"], k=n % 15)) for n in range(3000)),
    ]
    files = [(n, "orders", "2018-01-01", content) for n, content in enumerate(contents)]
    input_dir = markets.write(
        tmp_path,
        {"csv_files": [*files, *files[:40], (-1, "coupons", "2018-01-01", "a")]},
    )

    expected = [
        (n, "orders", *plain.csv_verdict(content)) for n, content in enumerate(contents)
    ]
    assert_rows(ingestion.csv_file_verdicts(spark, input_dir), expected)


def test_unreadable_table_is_not_treated_as_missing(spark, tmp_path):
    input_dir = markets.write(tmp_path, markets.make_edge_case_market())
    (tmp_path / "products.parquet").write_text("deliberately not Parquet")

    with pytest.raises(Exception, match="products.parquet"):
        sales.top_categories(spark, input_dir).collect()
