"""Render metric tables as text briefs.

A brief is first built as a table of bullets: `section_no`, `line_no`, the formatted `figures` joined by
`|`, and the rendered `line`. The number of bullets per section is bounded, so aggregating them
into one string per segment is safe at any scale.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from feirascope.functions.formats import (
    format_count,
    format_date,
    format_money,
    format_month,
    format_decimal,
    format_percent,
)
from feirascope.functions.text import sql_string
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators.ranking import top_k
from feirascope.operators.reshaping import union_by_name
from feirascope.operators.revenue import business_overview, recent_complete_revenue
from feirascope.operators.sellers import SELLER_KEY

# The sections of the analysis brief, in order. Archived briefs are parsed using these titles,
# so the titles from "forecast" through "states" must not change.
SECTION_TITLES = {
    "overview": "Business overview:",
    "revenue": "Revenue in the latest complete months:",
    "forecast": "Demand forecast for the next quarter:",
    "categories": "Top revenue categories:",
    "payments": "Payment mix by value:",
    "satisfaction": "Customer satisfaction:",
    "delivery": "Delivery performance:",
    "states": "Largest customer states by orders:",
    "requirements": "What is asked of the recommendations:",
}
SECTION_NUMBERS = {
    section: number for number, section in enumerate(SECTION_TITLES, start=1)
}
SELLER_SECTIONS = ("overview", "revenue", "categories")


def _format_bullet(template: str, *values: str) -> str:
    """Return SQL for one bullet struct. Its `figures` field is null if any value is null."""
    figures = "concat({})".format(", '|', ".join(values))
    return f"struct({figures} AS figures, format_string({', '.join([sql_string('- ' + template), *values])}) AS line)"


def _explode_bullets(
    df: DataFrame,
    by: Sequence[str],
    section_no: int,
    first_line: str,
    bullets: Sequence[str],
) -> DataFrame:
    """Explode each row into bullets numbered from `first_line`, skipping those with null values."""
    valid_bullets = (
        f"filter(array({', '.join(bullets)}), bullet -> bullet.figures IS NOT NULL)"
    )
    return df.selectExpr(
        *by,
        f"{first_line} AS first_line",
        f"posexplode({valid_bullets}) AS (offset, bullet)",
    ).selectExpr(
        *by, f"{section_no} AS section_no", "first_line + offset AS line_no", "bullet.*"
    )


_TOTALS_BULLETS = (
    _format_bullet("Orders placed: %s", format_count("total_orders")),
    _format_bullet("Revenue earned: %s", format_money("total_revenue")),
    _format_bullet("Revenue per order: %s", format_money("avg_order_value")),
)
_MONTHLY_REVENUE_BULLET = _format_bullet(
    "%s: %s", format_month("month"), format_money("revenue")
)


def _format_revenue_bullet(label: str, amount: str, order_count: str) -> str:
    return _format_bullet(
        "%s: %s from %s orders", label, format_money(amount), format_count(order_count)
    )


def _build_section_layout(holdout: Holdout) -> dict[str, tuple[str, Sequence[str]]]:
    """Map each section to the SQL for a metric row's starting line number and its bullets."""
    final_rmse = f"IF(lead = {holdout.horizon}, rmse, NULL)"
    return {
        "overview": (
            "1",
            [
                *_TOTALS_BULLETS,
                _format_bullet(
                    "Months covered: %s to %s",
                    format_date("first_month"),
                    format_date("last_month"),
                ),
                _format_bullet(
                    "Held out to test the forecast: %s to %s",
                    f"'{holdout.first_month}'",
                    f"'{holdout.last_day}'",
                ),
            ],
        ),
        "revenue": ("position", [_MONTHLY_REVENUE_BULLET]),
        "forecast": (
            "lead",
            [
                _format_bullet(
                    "%s: %s orders",
                    format_month("month"),
                    format_count("predicted_order_count"),
                ),
                _format_bullet(
                    "Error on the held-out months: RMSE %s, MAE %s",
                    format_decimal(final_rmse),
                    format_decimal("mae"),
                ),
            ],
        ),
        "categories": (
            "rank",
            [_format_revenue_bullet("category", "item_revenue", "orders")],
        ),
        "payments": (
            "rank",
            [_format_revenue_bullet("payment_type", "payment_value", "orders")],
        ),
        "satisfaction": (
            "1",
            [
                _format_bullet("Reviews written: %s", format_count("review_count")),
                _format_bullet("Mean score: %s", format_decimal("avg_review_score")),
                _format_bullet("Low scores: %s", format_percent("low_score_share")),
            ],
        ),
        "delivery": (
            "1",
            [
                _format_bullet(
                    "Orders that arrived: %s", format_count("delivered_orders")
                ),
                _format_bullet(
                    "Mean days to arrive: %s", format_decimal("avg_delivery_days")
                ),
                _format_bullet(
                    "Later than promised: %s", format_percent("late_delivery_share")
                ),
            ],
        ),
        "states": (
            "rank",
            [_format_bullet("%s: %s orders", "customer_state", format_count("orders"))],
        ),
        "requirements": (
            "1",
            [
                _format_bullet("Propose 3 to 5 actions."),
                _format_bullet("Tie each one to the figures in this brief."),
                _format_bullet("Give each a rationale and a priority."),
            ],
        ),
    }


def build_analysis_bullets(
    metrics: Mapping[str, DataFrame],
    holdout: Holdout = DEFAULT_HOLDOUT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the analysis brief's bullets from each section's metric table.

    A section whose table is empty or missing has no bullets. The requirements are static text
    and are added for every segment in the overview.
    """
    layout = _build_section_layout(holdout)
    sections = {**metrics, "requirements": metrics["overview"]}
    return union_by_name(
        _explode_bullets(df, by, SECTION_NUMBERS[name], *layout[name])
        for name, df in sections.items()
    )


def build_seller_bullets(
    sales: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT, limit: int = 5
) -> DataFrame:
    """Build the bullets for each seller's brief from the output of `seller_sales`, which is read three times."""
    monthly_sales = sales.filter("category IS NULL")
    category_sales = (
        sales.filter("category IS NOT NULL")
        .groupBy(*SELLER_KEY, "category")
        .agg(F.sum("revenue").alias("revenue"), F.sum("order_count").alias("orders"))
    )
    top_categories = top_k(category_sales, "revenue", "category", limit, SELLER_KEY)
    return union_by_name(
        [
            _explode_bullets(
                business_overview(monthly_sales, SELLER_KEY),
                SELLER_KEY,
                1,
                "1",
                _TOTALS_BULLETS,
            ),
            _explode_bullets(
                recent_complete_revenue(monthly_sales, holdout, by=SELLER_KEY),
                SELLER_KEY,
                2,
                "position",
                [_MONTHLY_REVENUE_BULLET],
            ),
            _explode_bullets(
                top_categories,
                SELLER_KEY,
                3,
                "rank",
                [_format_revenue_bullet("category", "revenue", "orders")],
            ),
        ]
    )


def render_briefs(
    bullets: DataFrame,
    by: Sequence[str] = (),
    sections: Sequence[str] = tuple(SECTION_TITLES),
) -> DataFrame:
    """Render one `brief_text` per segment: a heading and titled sections, separated by blank lines."""
    subject = f"concat_ws(', ', {', '.join(by)})" if by else "'the marketplace'"
    title = f"elt(section_no, {', '.join(sql_string(SECTION_TITLES[section]) for section in sections)})"
    text = rf"IF(line_no = 1, concat('\n', {title}, '\n', line), line)"
    lines = (
        f"sort_array(collect_list(struct(section_no, line_no, {text} AS text))).text"
    )
    return bullets.groupBy(*by).agg(
        expr(
            rf"concat_ws('\n', concat('Performance brief for ', {subject}), {lines}) AS brief_text"
        )
    )
