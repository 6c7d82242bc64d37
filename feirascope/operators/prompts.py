"""Build LLM requests from briefs in the chat completions format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from feirascope.operators.brief_sections import BRIEF_KEY

MAX_TOKENS = 1800
TEMPERATURE = 0.2

SYSTEM_MESSAGE = "You advise the managers of an online marketplace. You answer in JSON only and make up no figures."
INSTRUCTIONS = (
    "Read the brief that follows and give exactly three recommendations that managers can act on. "
    "Cite only figures that the brief contains, written as they are there, and calculate none of your own. "
    'Answer with JSON only: an object whose "recommendations" member lists three objects, each with '
    'an "action", a "rationale" and a "priority" of high, medium or low.'
)
_PREAMBLE = INSTRUCTIONS + "\n\n"


def build_prompt() -> Column:
    """Prefix `brief_text` with the instructions and a blank line. Null text gives a null prompt."""
    return concat(lit(_PREAMBLE), "brief_text").alias("prompt")


def chat_requests(briefs: DataFrame, key: Sequence[str] = BRIEF_KEY) -> DataFrame:
    """Build a `request` struct for each brief with non-null text, using its `requested_model`."""
    request_expr = f"""struct(
        requested_model AS model,
        array(struct('system' AS role, system AS content), struct('user' AS role, prompt AS content)) AS messages,
        {MAX_TOKENS} AS max_tokens,
        {TEMPERATURE}D AS temperature,
        false AS include_reasoning
    )"""
    return (
        briefs.filter("brief_text IS NOT NULL")
        .select(
            *key, "requested_model", lit(SYSTEM_MESSAGE).alias("system"), build_prompt()
        )
        .selectExpr(*key, f"{request_expr} AS request")
    )


def describe_requests(requests: DataFrame, key: Sequence[str] = BRIEF_KEY) -> DataFrame:
    """Serialize each request to `request_json` and extract its settings, roles and brief text."""
    return requests.selectExpr(
        *key,
        *(
            f"request.{field}"
            for field in ("model", "max_tokens", "temperature", "include_reasoning")
        ),
        "array_join(request.messages.role, ',') AS roles",
        f"substring(request.messages[1].content, {len(_PREAMBLE) + 1}) AS context",
        "to_json(request) AS request_json",
    )
