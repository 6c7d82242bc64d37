"""Jobs that build briefs, recommendations and published reports from marketplace metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from feirascope.analysis import CARD_PANELS, Analysis
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators import briefs, profile
from feirascope.operators.chat import ChatService
from feirascope.operators.customers import STATE_KEY
from feirascope.operators.order_lines import is_skewed_order
from feirascope.operators.rules import RULES
from feirascope.operators.sellers import SELLER_KEY, seller_sales
from feirascope.plans.sales import labelled_items
from feirascope.session import run_concurrently
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs
from feirascope.sources.scratch import materialize


def kpi_cards_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine revenue, review and delivery KPIs for each customer state.

    The result is in long format for dashboards, with one row per state and metric.
    """
    return (
        Analysis(Marketplace.at(spark, data_dir), by=STATE_KEY)
        .cards()
        .select(*STATE_KEY, "metric", "value")
    )


def analysis_brief(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Publish the marketplace brief as text and return its bullets.

    The brief serves as both a management report and LLM input. Its sections are defined in
    `operators.briefs.SECTION_TITLES`.
    """
    analysis = Analysis(Marketplace.at(spark, data_dir), holdout)
    Outputs(spark, output_dir).text("brief", analysis.brief())
    return analysis.bullets()


def state_briefs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Publish a full brief for each customer state, partitioned by state, and return the bullets.

    Each regional brief is identical to the marketplace brief computed from only that state's
    orders.
    """
    analysis = Analysis(Marketplace.at(spark, data_dir), holdout, by=STATE_KEY)
    Outputs(spark, output_dir).text("state_briefs", analysis.brief(), by=STATE_KEY)
    return analysis.bullets()


def seller_briefs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Publish a table with a short brief for each seller and return the bullets.

    Each brief covers the seller's totals, latest complete months and top categories. All are based on
    item revenue, since one payment can span several sellers.
    """
    market = Marketplace.at(spark, data_dir)
    sales = materialize(
        seller_sales(
            labelled_items(market), market.orders, is_skewed_order(market.items)
        )
    )
    bullets = materialize(briefs.build_seller_bullets(sales, holdout))
    Outputs(spark, output_dir).table(
        "seller_briefs",
        briefs.render_briefs(bullets, SELLER_KEY, briefs.SELLER_SECTIONS),
    )
    return bullets


def marketplace_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Publish the marketplace's five rule-based recommendations and the prompt as JSON.

    No LLM is required. `evidence` holds the metrics from the brief that support each recommendation.
    """
    analysis = Analysis(Marketplace.at(spark, data_dir), holdout)
    return _publish_rule_recommendations(
        analysis, Outputs(spark, output_dir), "recommendations"
    )


def state_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Publish five rule-based recommendations for each customer state, as one JSON record per state."""
    analysis = Analysis(Marketplace.at(spark, data_dir), holdout, by=STATE_KEY)
    return _publish_rule_recommendations(
        analysis, Outputs(spark, output_dir), "state_recommendations"
    )


def _publish_rule_recommendations(
    analysis: Analysis, outputs: Outputs, output_name: str
) -> DataFrame:
    published = outputs.json(output_name, analysis.rule_advice())
    return published.selectExpr("*", "inline(recommendations)").select(
        *analysis.by,
        "rank",
        "topic",
        "priority",
        "evidence",
        "model_used",
        "action",
        "rationale",
    )


def analysis_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Publish the nested JSON summary and return its numeric and text fields, one row per path.

    The summary is intended for downstream applications. The result is read back from the written file,
    with paths such as `forecast.predictions.0.month`.
    """
    analysis = Analysis(Marketplace.at(spark, data_dir), holdout)
    published = Outputs(spark, output_dir).json(
        "analysis_summary", analysis.summary(analysis.rule_advice())
    )

    prediction_paths = [f"forecast.predictions[{i}]" for i in range(holdout.horizon)]
    numeric_paths = [*CARD_PANELS["overview"], "forecast.rmse", "forecast.mae"]
    numeric_paths += [f"{path}.predicted_order_count" for path in prediction_paths]
    text_paths = [
        "date_range.start_month",
        "date_range.end_month",
        "forecast.model_name",
        "llm.model_used",
    ]
    text_paths += [f"{path}.month" for path in prediction_paths]
    text_paths += [f"llm.recommendations[{i}].priority" for i in range(len(RULES))]
    stack_rows = [
        f"'{path}', CAST({path} AS DECIMAL(38, 2)), NULL" for path in numeric_paths
    ]
    stack_rows += [f"'{path}', NULL, CAST({path} AS STRING)" for path in text_paths]
    return published.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (path, number_value, text_value)"
    ).selectExpr("translate(path, '[]', '.') AS path", "number_value", "text_value")


def publish_analysis(
    analysis: Analysis, advice: DataFrame, outputs: Outputs
) -> DataFrame:
    """Publish an unsegmented analysis: both monthly series, the brief, the recommendations and the summary.

    Return the published demand and revenue series, joined on month.
    """
    demand, revenue, *_ = run_concurrently(
        outputs.spark,
        lambda: outputs.monthly_csv("monthly_demand", analysis.monthly_demand()),
        lambda: outputs.monthly_csv("revenue_by_month", analysis.revenue_by_month()),
        lambda: outputs.text("brief", analysis.brief()),
        lambda: outputs.json("recommendations", advice),
        lambda: outputs.json("analysis_summary", analysis.summary(advice)),
    )
    return demand.join(revenue, "month", "left")


def published_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
    service: ChatService | None = None,
    model: str | None = None,
) -> DataFrame:
    """Publish the five analysis outputs, requesting recommendations from `model` if `service` is set.

    The outputs are the two monthly series, the brief, the recommendations and the summary. Return the
    two series joined on month.
    """
    if service and not model:
        raise ValueError("name the model that the service should ask")
    analysis = Analysis(Marketplace.at(spark, data_dir), holdout)
    outputs = Outputs(spark, output_dir)
    advice = (
        analysis.model_advice(model, service, outputs)
        if service
        else analysis.rule_advice()
    )
    return publish_analysis(analysis, advice, outputs)


def csv_to_published_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Publish the five analysis outputs using only the raw CSV exports.

    Fails if the orders or payments export is missing. A rerun writes missing outputs and overwrites existing ones.
    """
    analysis = Analysis(
        Marketplace.from_exports(Marketplace.at(spark, data_dir).csv_files), holdout
    )
    return publish_analysis(
        analysis, analysis.rule_advice(), Outputs(spark, output_dir)
    )


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
    limit: int = 10,
) -> DataFrame:
    """Publish the data profile, chart data, brief and recommendations, and return the dashboard panels.

    This is the initial exploratory analysis of a new marketplace, so all nine tables are required.
    """
    market = Marketplace.at(spark, data_dir)
    stats = profile.table_profile(
        Marketplace.at(spark, data_dir, as_stored=True).business_tables()
    )
    analysis = Analysis(market, holdout)
    outputs = Outputs(spark, output_dir)
    with analysis.cached():
        advice = analysis.rule_advice()
        panels = _build_dashboard_panels(analysis, limit)
        published, *_ = run_concurrently(
            spark,
            lambda: outputs.table("panels", panels),
            lambda: outputs.csv(
                "table_profile",
                stats.repartition(1).sortWithinPartitions(desc("row_count")),
            ),
            lambda: outputs.csv("time_coverage", profile.time_coverage(market.orders)),
            lambda: outputs.monthly_csv(
                "revenue_by_month", analysis.revenue_by_month()
            ),
            lambda: outputs.monthly_csv(
                "forecast_timeline", analysis.forecast_timeline()
            ),
            lambda: outputs.text("brief", analysis.brief()),
            lambda: outputs.json("recommendations", advice),
        )
    return published


def _build_dashboard_panels(analysis: Analysis, limit: int) -> DataFrame:
    """Union the KPI cards and both rankings into rows of `panel`, `label`, `position` and `value`."""
    return (
        analysis.cards()
        .selectExpr("panel", "metric AS label", "position", "value")
        .union(
            analysis.top_categories(limit).selectExpr(
                "'categories'", "category", "rank", "double(item_revenue)"
            )
        )
        .union(
            analysis.top_states(limit).selectExpr(
                "'states'", "customer_state", "rank", "double(orders)"
            )
        )
    )
