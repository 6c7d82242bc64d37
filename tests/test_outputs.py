"""Test output publishing, keyed tables and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from feirascope import Outputs
from feirascope.plans import forecasts, ingestion, ingestion_sql, quality, sales
from feirascope.sources import scratch
from feirascope.sources.keyed_table import KeyedTable
from tests import markets
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="numbers"):
        outputs.read("numbers")

    outputs.table("numbers", spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        outputs.table("numbers", spark.range(9).selectExpr("1 DIV (8 - id) AS id"))
    assert collect_sorted_rows(outputs.read("numbers")) == [(0,), (1,)]

    outputs.table("numbers", spark.range(5, 6))
    assert collect_sorted_rows(outputs.read("numbers")) == [(5,)]


@pytest.mark.parametrize(
    ("job", "header"),
    [(sales.revenue_by_month, "revenue"), (forecasts.monthly_demand, "order_count")],
)
def test_monthly_series_is_written_as_single_sorted_csv(
    spark, typical_dir, tmp_path, job, header
):
    series_df = job(spark, typical_dir, tmp_path)

    (path,) = Path(Outputs(spark, tmp_path).path(job.__name__)).glob("*.csv")
    assert path.read_text().splitlines() == [
        f"month,{header}",
        *(f"{month},{value}" for month, value in collect_sorted_rows(series_df)),
    ]


def test_keyed_table_across_compactions_and_replays(spark, tmp_path):
    table = KeyedTable(Outputs(spark, tmp_path), "stock", key=["item"], compact_every=3)
    batches = [{"a": 1, "b": 1}, {"a": None}, {}, {"c": 3, "b": 3}, {"a": 4}]

    expected = {}
    for batch_id, changes in enumerate(batches):
        for attempt in ({"abandoned": 0}, changes):
            table.upsert(
                spark.createDataFrame(list(attempt.items()), "item STRING, units INT"),
                batch_id,
            )
        expected |= changes
        assert_rows(table.read(), expected.items())

    assert_rows(table.read(through_batch=0), batches[0].items())


def test_validation_splits_orders_unchanged_into_valid_and_invalid(
    spark, awkward_dir, tmp_path
):
    violations_df = quality.validate_orders(spark, awkward_dir, tmp_path)

    outputs = Outputs(spark, tmp_path)
    valid_df = outputs.read("valid_orders")
    invalid_df = outputs.read("invalid_orders")
    assert_rows(
        valid_df.union(invalid_df.drop("broken_rules")),
        markets.make_edge_case_market()["orders"],
    )
    assert collect_sorted_rows(invalid_df.select("order_id")) == collect_sorted_rows(
        violations_df.select("order_id").distinct()
    )


def test_export_ingestion_is_idempotent(spark, awkward_dir, tmp_path):
    orders = collect_sorted_rows(
        ingestion.upsert_orders(spark, awkward_dir).drop("outcome")
    )
    payments = collect_sorted_rows(
        ingestion.append_new_payments(spark, awkward_dir, tmp_path / "out").drop(
            "file_id"
        )
    )
    input_dir = markets.write(
        tmp_path / "next",
        {**markets.make_edge_case_market(), "orders": orders, "payments": payments},
    )

    assert_rows(
        ingestion.upsert_orders(spark, input_dir),
        [(*order, "unchanged") for order in orders],
    )
    assert_rows(
        ingestion.append_new_payments(spark, input_dir),
        [(*payment, None) for payment in payments],
    )
    quarantined_rows = (
        Outputs(spark, tmp_path / "out").read("unidentified_payments").collect()
    )
    assert quarantined_rows and all(
        None in (row.order_id, row.payment_sequential) for row in quarantined_rows
    )


def test_refresh_writes_only_changed_months(spark, tmp_path):
    tables = {
        "orders": [
            (f"o{month}", "c", None, f"2018-0{month}-05") for month in (1, 2, 3)
        ],
        "payments": [(f"o{month}", 1, None, None, 10 * month) for month in (1, 2, 3)],
        "csv_files": [
            (
                1,
                "orders",
                "2018-09-01",
                "order_id,order_purchase_timestamp\no1,2018-04-01\no3,2018-03-06",
            ),
            (
                2,
                "payments",
                "2018-09-01",
                "order_id,payment_sequential,payment_value\no1,2,5\no2,1,999",
            ),
        ],
    }
    input_dir = markets.write(tmp_path / "data", tables)
    january, february, march, april = (date(2018, month, 1) for month in (1, 2, 3, 4))

    for _ in range(2):
        assert_rows(
            ingestion.refresh_monthly_series(spark, input_dir, tmp_path / "out"),
            [
                (january, 1, 10, 0, 0, True),
                (february, 1, 20, 1, 20, False),
                (march, 1, 30, 1, 30, False),
                (april, 0, 0, 1, 15, True),
            ],
        )

    rewritten_df = Outputs(spark, tmp_path / "out").read("monthly_series/batch-*1")
    assert_rows(rewritten_df.select("month"), [(january,), (april,)])


def test_incremental_refresh_matches_full_recompute_without_reparsing_exports(
    spark, awkward_dir, tmp_path
):
    tables = markets.make_edge_case_market()

    for step in range(3):
        # Deliberately clear the content of processed exports, so reparsing one would change the result.
        landed_files = [
            file if file[0] % 3 == step else file[:3]
            for file in tables["csv_files"]
            if file[0] % 3 <= step
        ]
        input_dir = markets.write(
            tmp_path / "data",
            ({} if step else tables) | {"csv_files": landed_files},
            only_given=True,
        )
        refreshed_df = ingestion.refresh_monthly_series(
            spark, input_dir, tmp_path / "out"
        )

    assert_matches_sql(refreshed_df, ingestion_sql.REFRESH_MONTHLY_SERIES, awkward_dir)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))

    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "scratch"
        )


def test_refresh_detects_changed_source_tables(spark, tmp_path):
    orders = [("o1", "c", None, "2018-01-05")]
    payments = [("o1", 1, "boleto", 1, 10)]
    input_dir = markets.write(
        tmp_path / "data", {"orders": orders, "payments": payments}
    )
    ingestion.refresh_monthly_series(spark, input_dir, str(tmp_path / "out"))
    markets.write(
        input_dir,
        {"orders": orders, "payments": [*payments, ("o1", 2, "voucher", 1, 5)]},
    )

    refreshed_df = ingestion.refresh_monthly_series(
        spark, input_dir, str(tmp_path / "out")
    )

    assert collect_sorted_rows(
        refreshed_df.select("revenue_before", "revenue", "changed")
    ) == [(15, 15, False)]
