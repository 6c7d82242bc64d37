"""Test that physical plans have the properties needed to scale on a large cluster."""

import re

import pytest

from feirascope import Analysis, Marketplace
from feirascope.operators import responses, revenue, series
from feirascope.plans import advice, forecasts, sales, service
from feirascope.sources import csv_exports, schemas
from tests.compare import collect_sorted_rows, settings


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        sales.business_overview,
        sales.customer_value,
        sales.item_revenue_cube,
        service.open_order_backlog,
        forecasts.demand_forecast,
        forecasts.forecast_backtest,
        advice.rule_recommendations,
        advice.model_reliability,
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, typical_dir, capsys, job):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_query_plan(job(spark, typical_dir), capsys),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, typical_dir, capsys):
    plan = get_query_plan(
        forecasts.forecast_components_by_product(spark, typical_dir), capsys
    )

    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:string,order_purchase_timestamp:timestamp_ntz",
        "order_id:string,product_id:string",
    ]
    assert "LessThan(order_purchase_timestamp,2018-06-01T00:00)" in plan


def test_forecasting_and_scoring_add_no_extra_shuffle(spark, typical_dir, capsys):
    series_plan = get_query_plan(
        forecasts.train_holdout_split_by_product(spark, typical_dir), capsys
    )
    scoring_plan = get_query_plan(
        forecasts.forecast_accuracy_by_product(spark, typical_dir), capsys
    )

    assert scoring_plan.count("+- Exchange") == series_plan.count("+- Exchange")


def test_tables_bucketed_by_order_are_never_shuffled_by_order(
    spark, typical_dir, capsys
):
    file_market = Marketplace.at(spark, typical_dir)
    spark.sql("CREATE DATABASE bucketed")
    for table in (schemas.ORDERS, schemas.ORDER_ITEMS, schemas.PAYMENTS):
        file_market.optional(table).write.bucketBy(4, "order_id").saveAsTable(
            f"bucketed.{table.stored_name}"
        )

    def build_queries(market):
        totals_df = revenue.monthly_totals(market.orders, market.payments)
        return totals_df, series.item_series(market.items, market.orders, ["seller_id"])

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for bucketed_df, unbucketed_df in zip(
            build_queries(Marketplace.in_catalog(spark, "bucketed")),
            build_queries(file_market),
            strict=True,
        ):
            assert "hashpartitioning(order_id" in get_query_plan(unbucketed_df, capsys)
            assert "hashpartitioning(order_id" not in get_query_plan(
                bucketed_df, capsys
            )
            assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(
                unbucketed_df
            )


def test_choose_recommendations_shuffles_responses_once(spark, typical_dir, capsys):
    market = Marketplace.at(spark, typical_dir)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            responses.choose_recommendations(
                market.stored_briefs, market.model_responses
            ),
            capsys,
        )

    assert re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == [
        "brief_id"
    ] * plan.count("+- Exchange")
    assert plan.count("+- Exchange") == 2


def test_only_potential_duplicate_exports_are_shuffled(spark, typical_dir, capsys):
    plan = get_query_plan(
        csv_exports.filter_files_by_table(
            Marketplace.at(spark, typical_dir).csv_files, [schemas.ORDERS]
        ),
        capsys,
    )

    unique_branch, dedup_branch = re.split("BroadcastHashJoin Left(?:Anti|Semi)", plan)[
        :2
    ]
    assert "Exchange" not in unique_branch and "SortAggregate" in dedup_branch


def test_segmented_metrics_reuse_customer_join(spark, typical_dir, capsys):
    analysis = Analysis(Marketplace.at(spark, typical_dir), by=["customer_state"])

    for metric_df in (
        analysis.top_categories(),
        analysis.payment_mix(),
        analysis.review_summary(),
    ):
        assert "customers.parquet" not in get_query_plan(metric_df, capsys)


def test_rankings_apply_top_k_limit_per_partition(spark, typical_dir, capsys):
    assert "TakeOrderedAndProject" in get_query_plan(
        sales.top_categories(spark, typical_dir), capsys
    )
    assert "WindowGroupLimit" in get_query_plan(
        sales.top_categories_by_state(spark, typical_dir), capsys
    )


@pytest.mark.parametrize(
    "job",
    [
        advice.cleaned_recommendations,
        advice.recommendation_figure_check,
        advice.model_reliability,
    ],
)
def test_response_and_answer_json_are_each_parsed_once(spark, typical_dir, capsys, job):
    assert get_query_plan(job(spark, typical_dir), capsys).count("parseJson") == 2
