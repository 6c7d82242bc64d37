"""Tests for merging exports into a new data directory that downstream jobs can read."""

from datetime import date

import pytest

from feirascope import Marketplace, Outputs
from feirascope.operators import changes
from feirascope.plans import advice, ingestion, quality, sales
from feirascope.sources import schemas
from tests import markets
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def folder(tmp_path):
    """Write a dataset whose exports update one order's purchase date, insert one order and add the sellers table."""
    payments_csv = "order_id,payment_sequential,payment_value\no1,1,999\no2,1,20\no2,1,999\no2,,999\no2,2,999,extra"
    tables = {
        "orders": [("o1", "c1", None, "2018-01-05")],
        "payments": [("o1", 1, None, None, 10)],
        "csv_files": [
            (
                1,
                "orders",
                "2018-09-01",
                "order_id,order_purchase_timestamp\no1,2018-02-01\no2,2018-03-01",
            ),
            (2, "payments", "2018-09-01", payments_csv),
            (3, "sellers", "2018-09-01", "seller_id\ns1"),
        ],
    }
    return markets.write(tmp_path / "data", tables, only_given=True)


def test_merge_is_idempotent_and_output_is_readable_downstream(spark, folder, tmp_path):
    outputs = Outputs(spark, tmp_path / "out")

    first_run = ingestion.merge_exports(spark, folder, outputs.folder)
    merged_dir = outputs.path(ingestion.MERGED_MARKETPLACE)
    second_run = ingestion.merge_exports(
        spark, merged_dir, outputs.folder, exports_dir=folder
    )

    assert_rows(
        first_run, [("orders", 0, 1, 1), ("payments", 1, 0, 1), ("sellers", 0, 0, 1)]
    )
    assert_rows(
        second_run, [("orders", 2, 0, 0), ("payments", 2, 0, 0), ("sellers", 1, 0, 0)]
    )
    assert_rows(
        sales.revenue_by_month(spark, merged_dir),
        [(date(2018, 2, 1), 10), (date(2018, 3, 1), 20)],
    )
    assert Marketplace.at(spark, merged_dir).optional(schemas.PRODUCTS) is None
    quarantined = outputs.read(ingestion.QUARANTINE).select(
        "file_id", "record_no", "reason"
    )
    assert_rows(
        quarantined, [(2, 4, "no identity"), (2, 5, "more fields than the header")]
    )


def test_merged_output_has_all_tables_with_declared_columns(
    spark, awkward_dir, tmp_path
):
    ingestion.merge_exports(spark, awkward_dir, tmp_path)

    merged_dir = Outputs(spark, tmp_path).path(ingestion.MERGED_MARKETPLACE)
    market = Marketplace.at(spark, merged_dir, as_stored=True)
    assert all(
        market.optional(table).columns == list(table.columns)
        for table in markets.TABLES
    )
    before, after = (
        quality.table_profile(spark, folder) for folder in (awkward_dir, merged_dir)
    )
    assert collect_sorted_rows(
        after.select("table_name", "column_count")
    ) == collect_sorted_rows(before.select("table_name", "column_count"))
    assert collect_sorted_rows(
        advice.model_reliability(spark, merged_dir)
    ) == collect_sorted_rows(advice.model_reliability(spark, awkward_dir))


def test_failed_merge_publishes_no_partial_output(spark, folder, tmp_path, monkeypatch):
    outputs = Outputs(spark, tmp_path / "out")
    monkeypatch.setattr(changes, "new_events", lambda *_: 1 / 0)

    with pytest.raises(ZeroDivisionError):
        ingestion.merge_exports(spark, folder, outputs.folder)

    assert outputs.versions(ingestion.MERGED_MARKETPLACE) == []
