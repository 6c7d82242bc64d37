"""Tests for briefs and the recommendations and summary derived from them."""

import csv
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pytest

from feirascope import Analysis, Holdout, Marketplace, MissingTableError, Outputs
from feirascope.operators import prompts, rules
from feirascope.operators.briefs import SECTION_TITLES
from feirascope.plans import reports
from tests import markets, plain
from tests.compare import assert_rows, collect_sorted_rows


def read_text_output(folder):
    return "".join(path.read_text() for path in Path(folder).glob("*.txt"))


def assert_bullet_format(bullets_df):
    for bullet in bullets_df.collect():
        assert bullet.line.startswith("- ")
        assert all(value in bullet.line for value in bullet.figures.split("|"))


def assert_brief_layout(text, bullets, titles=tuple(SECTION_TITLES.values())):
    """Assert that the text is a heading followed by the bullets, in order, under their section titles."""
    heading, *sections = text.rstrip("\n").split("\n\n")
    sorted_bullets = sorted(bullets, key=lambda bullet: bullet.line_no)
    assert heading and "\n" not in heading
    assert [section.split("\n") for section in sections] == [
        [
            titles[section_no - 1],
            *(
                bullet.line
                for bullet in sorted_bullets
                if bullet.section_no == section_no
            ),
        ]
        for section_no in sorted({bullet.section_no for bullet in bullets})
    ]


def test_marketplace_brief(spark, data_dir, tmp_path):
    bullets_df = reports.analysis_brief(spark, data_dir, tmp_path)

    assert_rows(
        bullets_df.drop("line"),
        plain.enumerate_bullets(plain.brief_figures(markets.read(data_dir))),
    )
    assert_bullet_format(bullets_df)
    assert_brief_layout(
        read_text_output(Outputs(spark, tmp_path).path("brief")), bullets_df.collect()
    )
    forecast_bullets = bullets_df.filter("section_no = 3").collect()
    assert all(
        bullet.line.endswith("orders") == (bullet.line_no <= 3)
        for bullet in forecast_bullets
    )


def test_state_briefs_match_independently_computed_briefs(spark, data_dir, tmp_path):
    bullets_df = reports.state_briefs(spark, data_dir, tmp_path)

    by_state = plain.split_market_by_state(markets.read(data_dir))
    expected = [
        (state, *line)
        for state in by_state
        for line in plain.enumerate_bullets(plain.brief_figures(by_state[state]))
    ]
    assert_rows(bullets_df.drop("line"), expected)
    assert_bullet_format(bullets_df)
    partition_dirs = Path(Outputs(spark, tmp_path).path("state_briefs")).glob(
        "customer_state=*"
    )
    texts = {
        unquote(path.name.partition("=")[2]): read_text_output(path)
        for path in partition_dirs
    }
    assert texts.keys() == by_state.keys()
    bullets = bullets_df.collect()
    for state, text in texts.items():
        assert_brief_layout(
            text, [bullet for bullet in bullets if bullet.customer_state == state]
        )


def test_seller_briefs(spark, data_dir, tmp_path):
    bullets_df = reports.seller_briefs(spark, data_dir, tmp_path)

    figures = plain.seller_figures(markets.read(data_dir))
    expected = [
        (seller, *line)
        for seller in figures
        for line in plain.enumerate_bullets(figures[seller])
    ]
    assert_rows(bullets_df.drop("line"), expected)
    assert_bullet_format(bullets_df)
    texts = dict(collect_sorted_rows(Outputs(spark, tmp_path).read("seller_briefs")))
    assert texts.keys() == figures.keys()
    titles = [
        SECTION_TITLES[section] for section in ("overview", "revenue", "categories")
    ]
    bullets = bullets_df.collect()
    for seller, text in texts.items():
        assert_brief_layout(
            text, [bullet for bullet in bullets if bullet.seller_id == seller], titles
        )


def expected_recommendations(market):
    _, _, forecast, categories, payments, reviews, delivery, states, _ = (
        plain.brief_figures(market)
    )
    return [
        (1, "forecast", "high", "; ".join(forecast[:3])),
        (2, "categories", "high", "; ".join(categories[:3])),
        (3, "delivery", "high", "; ".join(delivery + reviews)),
        (4, "payments", "medium", "; ".join(payments[:2])),
        (5, "states", "medium", "; ".join(states[:3])),
    ]


def test_state_recommendations(spark, data_dir):
    result_df = reports.state_recommendations(spark, data_dir)

    by_state = plain.split_market_by_state(markets.read(data_dir))
    expected = [
        (state, *row)
        for state, market in by_state.items()
        for row in expected_recommendations(market)
    ]
    assert_rows(result_df.drop("model_used", "action", "rationale"), expected)


def test_marketplace_recommendations(spark, data_dir, tmp_path):
    rows = (
        reports.marketplace_recommendations(spark, data_dir, tmp_path)
        .orderBy("rank")
        .collect()
    )

    assert [row[:4] for row in rows] == expected_recommendations(markets.read(data_dir))
    for row in rows:
        assert row.action and row.rationale
        assert all(
            value in row.rationale
            for value in row.evidence.replace("; ", "|").split("|")
        )
    (record,) = plain.read_json_lines(
        Path(Outputs(spark, tmp_path).path("recommendations"))
    )
    assert record["model_used"] == "local_fallback_no_response"
    assert record["prompt"].startswith(prompts.INSTRUCTIONS + "\n\nPerformance brief")
    assert [item["action"] for item in record["recommendations"]] == [
        row.action for row in rows
    ]


def test_rule_recommendations_match_for_structured_and_text_briefs(spark, typical_dir):
    analysis = Analysis(Marketplace.at(spark, typical_dir), by=["customer_state"])
    columns = ["customer_state", "recommendations.action", "recommendations.rationale"]

    from_text_df = rules.recommend_from_text(analysis.brief())

    assert collect_sorted_rows(from_text_df.select(columns)) == collect_sorted_rows(
        analysis.rule_advice().select(columns)
    )


def test_omits_sections_for_missing_optional_tables(spark, tmp_path):
    tables = markets.make_edge_case_market()
    input_tables = {
        name: tables[name] for name in ("orders", "payments", "order_items")
    }

    bullets_df = reports.analysis_brief(
        spark, markets.write(tmp_path, input_tables, only_given=True)
    )

    assert {bullet.section_no for bullet in bullets_df.collect()} == {1, 2, 3, 5, 7, 9}


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (reports.analysis_brief, "orders"),
        (reports.analysis_brief, "payments"),
        (reports.exploration_report, "sellers"),
    ],
)
def test_missing_required_table_raises_with_table_name(spark, tmp_path, job, absent):
    input_tables = {table.name: [] for table in markets.TABLES if table.name != absent}

    with pytest.raises(MissingTableError, match=f": {absent}$"):
        job(spark, markets.write(tmp_path, input_tables, only_given=True))


def test_drops_null_bullets_and_renumbers_remaining(spark, tmp_path):
    bullets_df = reports.analysis_brief(
        spark, markets.write(tmp_path, {"reviews": [("r1", "o1", None)]})
    )

    assert_rows(
        bullets_df.filter("section_no = 6").select("line_no", "figures"),
        [(1, "1"), (2, "0.0%")],
    )


def test_cutoff_and_horizon_apply_across_brief_sections(spark, typical_dir):
    bullets_df = reports.analysis_brief(
        spark, typical_dir, holdout=Holdout(date(2017, 12, 15), 2)
    )

    figures = {
        (bullet.section_no, bullet.line_no): bullet.figures
        for bullet in bullets_df.collect()
    }
    assert figures[1, 5] == "2018-01-01|2018-02-28"
    assert [figures[2, n][:7] for n in (1, 2, 3)] == ["2017-12", "2018-01", "2018-02"]
    assert [figures[3, n][:7] for n in (1, 2)] == ["2018-01", "2018-02"]
    assert (3, 3) in figures and (3, 4) not in figures


def test_summary_is_one_nested_record(spark, typical_dir, tmp_path):
    reports.analysis_summary(spark, typical_dir, tmp_path)

    (record,) = plain.read_json_lines(
        Path(Outputs(spark, tmp_path).path("analysis_summary"))
    )
    assert list(record) == [
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "date_range",
        "forecast",
        "llm",
    ]
    assert "2018-08" in record["date_range"]["analysis_context_note"]
    assert [row["month"] for row in record["forecast"]["predictions"]] == [
        "2018-06-01",
        "2018-07-01",
        "2018-08-01",
    ]
    assert [list(item) for item in record["llm"]["recommendations"]] == [
        ["action", "rationale", "priority"]
    ] * 5


def test_exploration_publishes_chart_data(spark, typical_dir, tmp_path):
    reports.exploration_report(spark, typical_dir, tmp_path)

    outputs = Outputs(spark, tmp_path)
    charts = {}
    for name in (
        "table_profile",
        "time_coverage",
        "revenue_by_month",
        "forecast_timeline",
    ):
        (path,) = Path(outputs.path(name)).glob("*.csv")
        charts[name] = list(csv.DictReader(path.read_text().splitlines()))
    assert len(charts["table_profile"]) == 9 and len(charts["time_coverage"]) == 1
    months = [row["month"] for row in charts["revenue_by_month"]]
    assert months == sorted(set(months))
    assert {row["series"] for row in charts["forecast_timeline"]} == {
        "train",
        "holdout",
        "forecast",
    }
    assert SECTION_TITLES["overview"] in read_text_output(outputs.path("brief"))
    assert len(plain.read_json_lines(Path(outputs.path("recommendations")))) == 1
