"""End-to-end marketplace analysis: metrics, brief and recommendations."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from feirascope.functions.measures import DELIVERED, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators import (
    briefs,
    categories,
    customers,
    delivery,
    forecast,
    payments,
    revenue,
    reviews,
    series,
)
from feirascope.operators.chat import ChatService, query_model_with_retries
from feirascope.operators.prompts import build_prompt
from feirascope.operators.reshaping import merge_on_keys
from feirascope.operators.responses import NO_RESPONSE_FALLBACK, choose_recommendations
from feirascope.operators.rules import recommend_from_bullets
from feirascope.sources import schemas
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs
from feirascope.sources.scratch import materialize

# KPI cards, grouped by panel and in display order.
CARD_PANELS = {
    "overview": ("total_revenue", "total_orders", "avg_order_value"),
    "reviews": ("review_count", "avg_review_score", "low_score_share"),
    "delivery": ("delivered_orders", "avg_delivery_days", "late_delivery_share"),
}
_BRIEF_TABLES = (
    schemas.ORDERS,
    schemas.PAYMENTS,
    schemas.ORDER_ITEMS,
    schemas.PRODUCTS,
    schemas.CATEGORY_TRANSLATION,
    schemas.REVIEWS,
    schemas.CUSTOMERS,
)


class Analysis:
    """Analysis of a whole marketplace, or of each of its segments independently.

    `by` lists the customer columns to segment on, such as `customer_state`; orders with a null key
    belong to no segment. Orders and payments are required. A result that depends on another table
    is empty when that table is missing, and the brief omits its section.

    Results are lazy, except for the segmented orders, monthly totals and brief bullets. Each of these
    feeds several results, so they are materialized in the checkpoint directory on first use.
    """

    def __init__(
        self,
        market: Marketplace,
        holdout: Holdout = DEFAULT_HOLDOUT,
        by: Sequence[str] = (),
    ):
        self.market = market
        self.holdout = holdout
        self.by = tuple(by)

    def overview(self) -> DataFrame:
        """Return total revenue, order count, average order value, and the first and last month."""
        return revenue.business_overview(self._monthly_totals, self.by)

    def revenue_by_month(self) -> DataFrame:
        """Return revenue for each month that has orders, in chronological order."""
        return revenue.revenue_by_month(self._monthly_totals, self.by).orderBy(
            *self.by, "month"
        )

    def monthly_demand(self) -> DataFrame:
        """Return the order count for every month from the first to the last, in chronological order."""
        return series.unpack_series(self._demand, self.by).orderBy(*self.by, "month")

    def forecast(self) -> DataFrame:
        """Forecast monthly orders, with RMSE and MAE over the months that have actuals."""
        return forecast.with_error_metrics(
            forecast.forecast(self._demand, self.holdout), self.by
        )

    def forecast_timeline(self) -> DataFrame:
        """Return training months, holdout months and predictions for charting."""
        return forecast.build_forecast_timeline(self._demand, self.holdout, self.by)

    def top_categories(self, limit: int = 5) -> DataFrame:
        """Return the top categories by item revenue."""
        return categories.top_categories(self._category_totals, limit, self.by)

    def payment_mix(self, limit: int = 5) -> DataFrame:
        """Return the top payment types by amount paid."""
        order_payments = payments.order_payment_types(
            self.market.or_empty(schemas.PAYMENTS)
        )
        return payments.payment_mix(self._in_segments(order_payments), limit, self.by)

    def review_summary(self) -> DataFrame:
        """Return the review count, mean score and share of low scores."""
        return reviews.review_summary(self._review_totals, self.by)

    def delivery_summary(self) -> DataFrame:
        """Return the delivered order count, mean delivery days and share of late deliveries."""
        return delivery.delivery_summary(self._monthly_totals, self.by)

    def top_states(self, limit: int = 5) -> DataFrame:
        """Return the top customer states by order count."""
        return customers.top_states(self._state_totals, limit, self.by)

    def cards(self) -> DataFrame:
        """Unpivot the nine `CARD_PANELS` metrics into rows of `panel`, `position`, `metric` and `value`.

        Review and delivery metrics are not rounded. For empty input, counts are 0 and means are null.
        """
        metric_dfs = [
            self.overview(),
            reviews.with_score_rates(self._review_totals),
            delivery.rollup_delivery_metrics(self._monthly_totals, self.by),
        ]
        cards = [
            f"'{panel}', {position}, '{metric}', double({metric})"
            for panel, metrics in CARD_PANELS.items()
            for position, metric in enumerate(metrics, start=1)
        ]
        return (
            merge_on_keys(metric_dfs, self.by)
            .fillna(0, ["review_count", "delivered_orders"])
            .selectExpr(
                *self.by,
                f"stack({len(cards)}, {', '.join(cards)}) AS (panel, position, metric, value)",
            )
        )

    def bullets(self) -> DataFrame:
        """Return the brief as one row per bullet."""
        return self._bullets

    def brief(self) -> DataFrame:
        """Render the brief as one `brief_text` per segment."""
        return briefs.render_briefs(self._bullets, self.by)

    def rule_advice(self) -> DataFrame:
        """Return `model_used`, `prompt` and rule-based `recommendations` per segment, without calling an LLM."""
        advice = merge_on_keys(
            [self.brief(), recommend_from_bullets(self._bullets, self.by)], self.by
        )
        return advice.select(
            *self.by,
            lit(NO_RESPONSE_FALLBACK).alias("model_used"),
            build_prompt(),
            "recommendations",
        )

    def model_advice(
        self, model: str, service: ChatService, outputs: Outputs
    ) -> DataFrame:
        """Like `rule_advice`, but query `model` first. Its responses are logged to `outputs`."""
        requests = self.brief().withColumn("requested_model", lit(model))
        requests = requests.selectExpr(
            "*", "xxhash64(requested_model, brief_text) AS brief_id"
        )
        recommendations = choose_recommendations(
            requests, query_model_with_retries(requests, service, outputs)
        )
        return recommendations.join(
            requests.select("brief_id", *self.by), "brief_id"
        ).select(*self.by, "model_used", "prompt", "recommendations")

    def summary(self, advice: DataFrame) -> DataFrame:
        """Build one nested record per segment with its totals, date range, forecast and `advice`."""
        forecasts = self.forecast().groupBy(*self.by).agg(expr(f"""struct(
                    '{forecast.MODEL_NAME}' AS model_name,
                    sort_array(collect_list(struct(month, predicted_order_count))) AS predictions,
                    max(rmse) AS rmse,
                    max(mae) AS mae
                ) AS forecast"""))
        note = f"Monthly revenue is complete through {self.holdout.last_month:%Y-%m}; the brief stops there."
        recommendations = (
            "transform(recommendations, r -> struct(r.action, r.rationale, r.priority))"
        )
        return merge_on_keys([self.overview(), forecasts, advice], self.by).selectExpr(
            *self.by,
            *CARD_PANELS["overview"],
            f"""struct(
                first_month AS start_month, last_month AS end_month, '{note}' AS analysis_context_note
            ) AS date_range""",
            "forecast",
            f"struct(model_used, {recommendations} AS recommendations) AS llm",
        )

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the category, review and state totals within the context, and unpersist them on exit."""
        cached_dfs = [
            df.cache()
            for df in (self._category_totals, self._review_totals, self._state_totals)
        ]
        try:
            yield
        finally:
            for df in cached_dfs:
                df.unpersist()

    @cached_property
    def _orders(self) -> DataFrame:
        """Orders with their segment columns. Every metric needs this join, so it is materialized once."""
        orders = self.market.orders.select(
            "order_id", "customer_id", PURCHASED_AT, DELIVERED, ESTIMATED_DELIVERY_AT
        )
        return (
            materialize(customers.with_customer(orders, self.market.customers, self.by))
            if self.by
            else orders
        )

    @cached_property
    def _category_totals(self) -> DataFrame:
        # An empty products table makes every product unknown; a missing one produces no category totals.
        has_products = self.market.optional(schemas.PRODUCTS) is not None
        items = self.market.or_empty(schemas.ORDER_ITEMS).filter(lit(has_products))
        enriched = categories.enrich_items(
            items, self.market.or_empty(schemas.PRODUCTS), self.market.translation
        )
        return categories.category_totals(
            self._in_segments(categories.order_category_revenue(enriched)), self.by
        )

    @cached_property
    def _review_totals(self) -> DataFrame:
        return reviews.review_totals(
            self._in_segments(self.market.or_empty(schemas.REVIEWS)), self.by
        )

    @cached_property
    def _state_totals(self) -> DataFrame:
        if "customer_state" in self.by:
            return customers.state_totals(self._monthly_totals, self.by)
        orders_with_state = customers.with_customer(
            self._orders, self.market.or_empty(schemas.CUSTOMERS)
        )
        return customers.state_totals(
            orders_with_state.withColumn("order_count", lit(1)), self.by
        )

    @cached_property
    def _monthly_totals(self) -> DataFrame:
        self.market.require(schemas.ORDERS, schemas.PAYMENTS)
        return materialize(
            revenue.monthly_totals(self._orders, self.market.payments, self.by)
        )

    @cached_property
    def _demand(self) -> DataFrame:
        return series.pack_series(self._monthly_totals, self.by)

    @cached_property
    def _bullets(self) -> DataFrame:
        self.market.preload(*_BRIEF_TABLES)
        metrics = {
            "overview": self.overview(),
            "revenue": revenue.recent_complete_revenue(
                self._monthly_totals, self.holdout, by=self.by
            ),
            "forecast": self.forecast(),
            "categories": self.top_categories(),
            "payments": self.payment_mix(),
            "satisfaction": self.review_summary(),
            "delivery": self.delivery_summary(),
            "states": self.top_states(),
        }
        return materialize(
            briefs.build_analysis_bullets(metrics, self.holdout, self.by)
        )

    def _in_segments(self, df: DataFrame) -> DataFrame:
        """Join the segment columns on `order_id`. Without segmentation, rows with no matching order are kept."""
        return (
            df.join(self._orders.select("order_id", *self.by), "order_id")
            if self.by
            else df
        )
