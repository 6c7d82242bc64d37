"""Parse, clean, validate and select logged LLM responses.

Responses are parsed with Spark's built-in JSON functions. Filters on parsed columns are avoided because
predicate pushdown would duplicate the parsing expression and parse every response again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from feirascope.functions.dates import month_start
from feirascope.functions.json_values import (
    extract_raw_json,
    extract_json_string,
    extract_valid_json,
    parse_with_end_marker,
)
from feirascope.functions.numbers import safe_divide
from feirascope.functions.text import sql_string, strip_whitespace, strip_code_fence
from feirascope.operators.brief_sections import BRIEF_KEY
from feirascope.operators.prompts import build_prompt
from feirascope.operators.rules import recommend_from_text

ATTEMPTS = (1, 2)
MIN_RECOMMENDATIONS = 3
MAX_RECOMMENDATIONS = 5
DEFAULT_PRIORITY = "medium"

# `model_used` labels for the rule-based fallback: after failed attempts, and when no attempt was logged.
FALLBACK_SUFFIX = "_local_fallback"
NO_RESPONSE_FALLBACK = "local_fallback_no_response"

IS_ACCEPTABLE = (
    f"attempt IN {ATTEMPTS} AND array_size(recommendations) >= {MIN_RECOMMENDATIONS}"
)

# Matches digits, optionally separated by single commas or dots.
_FIGURE_PATTERN = r"[0-9]++(?:[.,][0-9]++)*+"


def deduplicate_attempts(
    responses: DataFrame, key: Sequence[str] = BRIEF_KEY
) -> DataFrame:
    """Deduplicate logged responses by `key` and attempt.

    Parsing costs far more than shuffling, so this runs first. The shuffle also balances the parsing load.
    """
    return responses.dropDuplicates([*key, "attempt"])


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Classify each response's `outcome` and extract `content` and `model` when it is 'ok'.

    For duplicate JSON keys, the last value is used. Spark only offers this as a session config, set here.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    passthrough_cols = [column for column in responses.columns if column != "body"]
    outcome_expr = """CASE
        WHEN status IS NULL THEN 'no_reply'
        WHEN refused THEN 'http_error'
        WHEN content IS NULL THEN 'bad_body'
        ELSE 'ok'
    END"""
    return (
        responses.selectExpr("*", "status BETWEEN 400 AND 599 AS refused")
        .selectExpr(
            "*", f"IF(NOT refused, {parse_with_end_marker('body')}, NULL) AS marked"
        )
        .selectExpr("*", f"{extract_valid_json('marked', 'body')} AS reply")
        .selectExpr(
            "*",
            f"{extract_json_string('reply', '$.choices[0].message.content')} AS content",
        )
        .selectExpr(
            *passthrough_cols,
            f"{outcome_expr} AS outcome",
            f"IF(content IS NULL, NULL, {extract_json_string('reply', '$.model')}) AS model",
            "content",
        )
    )


def with_model_used(
    unwrapped: DataFrame, briefs: DataFrame, key: Sequence[str] = BRIEF_KEY
) -> DataFrame:
    """Add `model_used` for successful responses: the reported model, defaulting to the requested one."""
    return unwrapped.join(
        briefs.select(*key, "requested_model"), list(key), "left"
    ).selectExpr(
        *unwrapped.columns,
        "IF(outcome = 'ok', coalesce(model, requested_model), NULL) AS model_used",
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Apply `unwrap_responses` and add a cleaned `recommendations` array, null if the content has no list.

    Only the first five elements are considered, and only objects with an action and a
    rationale are kept. JSON nulls are treated as missing, and other non-string values
    keep their raw JSON text.
    """

    def extract_field(name: str, default: str = "") -> str:
        raw_json = extract_raw_json("answer", f"concat(list_path, '[', i, '].{name}')")
        return strip_whitespace(
            f"coalesce({extract_json_string('element', f'$.{name}')}, {raw_json}, '{default}')"
        )

    elements_expr = "try_variant_get(document, list_path, 'ARRAY<VARIANT>')"
    parsed_expr = f"""transform(slice({elements_expr}, 1, {MAX_RECOMMENDATIONS}), (element, i) -> struct(
        {extract_field("action")} AS action,
        {extract_field("rationale")} AS rationale,
        lower({extract_field("priority", DEFAULT_PRIORITY)}) AS priority
    ))"""
    valid_expr = f"filter({parsed_expr}, r -> r.action != '' AND r.rationale != '')"
    ranked_expr = f"transform({valid_expr}, (r, i) -> struct(i + 1 AS rank, r.action, r.rationale, r.priority))"
    unwrapped = unwrap_responses(responses)
    return (
        unwrapped.selectExpr("*", f"{strip_code_fence('content')} AS answer")
        .selectExpr("*", f"{parse_with_end_marker('answer')} AS marked")
        .selectExpr(
            "*",
            f"{extract_valid_json('marked', 'answer')} AS document",
            "IF(startswith(answer, '['), '$', '$.recommendations') AS list_path",
        )
        .selectExpr(*unwrapped.columns, f"{ranked_expr} AS recommendations")
    )


def explode_recommendations(
    responses: DataFrame, key: Sequence[str] = BRIEF_KEY
) -> DataFrame:
    """Return one row per attempt and cleaned recommendation."""
    return parse_responses(deduplicate_attempts(responses, key)).selectExpr(
        *key, "attempt", "inline(coalesce(recommendations, array()))"
    )


def check_figures(
    responses: DataFrame, briefs: DataFrame, key: Sequence[str] = BRIEF_KEY
) -> DataFrame:
    """Count the distinct figures each recommendation cites and how many are missing from its brief."""

    def extract_figures(text_expr: str) -> str:
        return f"array_distinct(regexp_extract_all({text_expr}, {sql_string(_FIGURE_PATTERN)}, 0))"

    cited_figures = explode_recommendations(responses, key).selectExpr(
        *key,
        "attempt",
        "rank",
        extract_figures("concat_ws(' ', action, rationale)") + " AS cited",
    )
    brief_figures = briefs.selectExpr(
        *key, extract_figures("coalesce(brief_text, '')") + " AS known"
    )
    return (
        cited_figures.join(brief_figures, list(key))
        .selectExpr(
            *key,
            "attempt",
            "rank",
            "size(cited) AS cited_figures",
            "size(array_except(cited, known)) AS unsupported_figures",
        )
        .selectExpr("*", "unsupported_figures = 0 AS is_grounded")
    )


def choose_recommendations(
    briefs: DataFrame, responses: DataFrame, key: Sequence[str] = BRIEF_KEY
) -> DataFrame:
    """Return one row per brief with `model_used`, `attempt`, `prompt` and `recommendations`.

    Uses the first acceptable attempt, falling back to rule-based recommendations. Only the
    fallback populates topic and evidence.
    """
    response_struct = "struct(attempt, model, recommendations)"
    brief_results = (
        parse_responses(_normalize_attempts(responses, key))
        .groupBy(*key)
        .agg(
            expr(
                f"min_by({response_struct}, attempt) FILTER (WHERE {IS_ACCEPTABLE}) AS accepted"
            ),
            expr("true AS asked"),
        )
    )
    model_used_expr = f"""CASE
        WHEN accepted IS NOT NULL THEN coalesce(accepted.model, requested_model)
        WHEN asked THEN concat(requested_model, '{FALLBACK_SUFFIX}')
        ELSE '{NO_RESPONSE_FALLBACK}'
    END"""
    model_recommendations_expr = """transform(accepted.recommendations, r -> struct(
        r.rank, string(NULL) AS topic, r.priority, string(NULL) AS evidence, r.action, r.rationale
    ))"""
    joined = briefs.join(brief_results, list(key), "left")
    return recommend_from_text(
        joined, text="IF(accepted IS NULL, brief_text, NULL)"
    ).select(
        *key,
        expr(f"{model_used_expr} AS model_used"),
        "accepted.attempt",
        build_prompt(),
        expr(
            f"coalesce({model_recommendations_expr}, recommendations) AS recommendations"
        ),
    )


def _normalize_attempts(responses: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per logged brief and attempt in `ATTEMPTS`, with nulls for missing attempts.

    Duplicates and extra attempts are dropped before the shuffle, and later per-brief steps reuse its partitioning.
    """
    pivot_exprs = (
        f"any_value(struct(status, body)) FILTER (WHERE attempt = {n}) AS reply_{n}"
        for n in ATTEMPTS
    )
    stack_args = ", ".join(f"{n}, reply_{n}.status, reply_{n}.body" for n in ATTEMPTS)
    pivoted = responses.groupBy(*key).agg(*map(expr, pivot_exprs))
    return pivoted.selectExpr(
        *key, f"stack({len(ATTEMPTS)}, {stack_args}) AS (attempt, status, body)"
    )


def resolve_brief_status(
    responses: DataFrame, key: Sequence[str] = BRIEF_KEY
) -> DataFrame:
    """Classify each brief as 'accepted', 'fallback' (all attempts failed) or 'pending'.

    The aggregation takes one maximum per attempt, so it is idempotent and order-independent. In a
    streaming query it needs no deduplication and keeps only two numbers of state per brief.
    """
    count_exprs = (
        f"max(coalesce(array_size(recommendations), 0)) FILTER (WHERE attempt = {n})"
        for n in ATTEMPTS
    )
    first_acceptable_expr = (
        f"array_position(transform(counts, n -> n >= {MIN_RECOMMENDATIONS}), true)"
    )
    decision_expr = f"""CASE
        WHEN accepted_attempt IS NOT NULL THEN 'accepted'
        WHEN attempts = {len(ATTEMPTS)} THEN 'fallback'
        ELSE 'pending'
    END"""
    return (
        parse_responses(responses.filter(f"attempt IN {ATTEMPTS}"))
        .groupBy(*key)
        .agg(expr(f"array({', '.join(count_exprs)}) AS counts"))
        .selectExpr(
            "*",
            "size(array_compact(counts)) AS attempts",
            f"int(nullif({first_acceptable_expr}, 0)) AS accepted_attempt",
        )
        .selectExpr(
            *key,
            "attempts",
            f"{decision_expr} AS decision",
            "accepted_attempt",
            "counts[accepted_attempt - 1] AS recommendations",
        )
    )


def model_reliability(briefs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count brief outcomes and rate-limited attempts per requested model and month."""
    brief_stats = (
        parse_responses(deduplicate_attempts(responses))
        .groupBy("brief_id")
        .agg(
            expr(f"min(attempt) FILTER (WHERE {IS_ACCEPTABLE}) AS accepted"),
            expr("count_if(status = 429) AS rate_limited"),
            expr("true AS asked"),
        )
    )
    return (
        briefs.join(brief_stats, "brief_id", "left")
        .groupBy("requested_model", month_start("created_at").alias("month"))
        .agg(
            count("*").alias("briefs"),
            expr("count_if(accepted = 1) AS first_try"),
            expr("count_if(accepted = 2) AS second_try"),
            expr("count_if(asked AND accepted IS NULL) AS fallback"),
            expr("count_if(asked IS NULL) AS not_asked"),
            expr("coalesce(sum(rate_limited), 0) AS rate_limited"),
        )
        .withColumn(
            "fallback_share", safe_divide("fallback", "briefs - not_asked", default=0)
        )
    )
