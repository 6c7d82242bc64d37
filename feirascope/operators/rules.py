"""Five rule-based recommendations, used as a fallback when there is no acceptable LLM response."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feirascope.functions.text import sql_string
from feirascope.operators.brief_sections import (
    EVIDENCE_SECTIONS,
    PREDICTION_SUFFIX,
    extract_section_bullets,
)
from feirascope.operators.briefs import SECTION_NUMBERS


@dataclass(frozen=True)
class Rule:
    """A recommendation template. `cites` maps sections, in citation order, to a bullet limit (None for all)."""

    topic: str
    priority: str
    cites: Mapping[str, int | None]
    action: str
    reason: str
    without_evidence: str = ""


RULES = (
    Rule(
        "forecast",
        "high",
        {"forecast": None},
        "Size stock, staff and seller capacity for the months ahead.",
        "Capacity has to be booked before the orders come in.",
        without_evidence="the next-quarter forecast",
    ),
    Rule(
        "categories",
        "high",
        {"categories": 3},
        "Keep the best-earning categories in stock and in view.",
        "A stock-out costs most where most is sold.",
    ),
    Rule(
        "delivery",
        "high",
        {"delivery": None, "satisfaction": None},
        "Get parcels to customers sooner, and by the promised day.",
        "Slow and late parcels drag review scores down.",
    ),
    Rule(
        "payments",
        "medium",
        {"payments": 2},
        "Make checkout smoothest for the leading payment methods.",
        "Friction in these methods puts the most money at risk.",
    ),
    Rule(
        "states",
        "medium",
        {"states": 3},
        "Size regional logistics and campaigns to each state's orders.",
        "An improvement pays in proportion to the customers that it reaches.",
    ),
)


def _with_recommendations(
    evidence: DataFrame, passthrough_cols: Sequence[str], figures: str, wording: str
) -> DataFrame:
    """Apply `RULES` to rows that have one array of bullets per section.

    `figures` and `wording` are the field paths within each array used for the evidence and rationale, respectively.
    """

    def concat_bullets(rule: Rule, path: str) -> str:
        section_exprs = (
            f"slice({name}{path}, 1, {limit})" if limit else name + path
            for name, limit in rule.cites.items()
        )
        return f"coalesce(nullif(concat_ws('; ', {', '.join(section_exprs)}), ''), {sql_string(rule.without_evidence)})"

    recommendation_exprs = (f"""struct(
            {rank} AS rank,
            '{rule.topic}' AS topic,
            '{rule.priority}' AS priority,
            {concat_bullets(rule, figures)} AS evidence,
            {sql_string(rule.action)} AS action,
            concat_ws(' This rests on: ', {sql_string(rule.reason)}, nullif({concat_bullets(rule, wording)}, '')) AS rationale
        )""" for rank, rule in enumerate(RULES, start=1))
    return evidence.selectExpr(
        *passthrough_cols,
        f"array({', '.join(recommendation_exprs)}) AS recommendations",
    )


def recommend_from_text(briefs: DataFrame, text: str = "brief_text") -> DataFrame:
    """Add a `recommendations` array to each brief, parsing evidence from the SQL expression `text`."""
    sections = briefs.selectExpr(
        "*",
        *(
            f"{extract_section_bullets(text, name)} AS {name}"
            for name in EVIDENCE_SECTIONS
        ),
    )
    return _with_recommendations(sections, briefs.columns, figures="", wording="")


def recommend_from_bullets(bullets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a `recommendations` array per group from `build_analysis_bullets` output, with figures as evidence."""
    citable_bullets = bullets.filter(
        f"section_no != {SECTION_NUMBERS['forecast']} OR endswith(line, '{PREDICTION_SUFFIX}')"
    )
    bullet_struct = "struct(line_no, figures, substring(line, 3) AS text)"
    sections = citable_bullets.groupBy(*by).agg(
        *(
            expr(
                f"sort_array(collect_list({bullet_struct}) FILTER (WHERE section_no = {SECTION_NUMBERS[name]})) AS {name}"
            )
            for name in EVIDENCE_SECTIONS
        )
    )
    return _with_recommendations(sections, by, figures=".figures", wording=".text")
