"""Jobs that process archived briefs and the LLM responses to them."""

from pyspark.sql import DataFrame, SparkSession

from feirascope.operators import brief_sections as sections
from feirascope.operators import prompts, responses, rules
from feirascope.operators.chat import ChatService, query_model_with_retries
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs


def brief_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the evidence bullets of every archived brief, by section.

    Converts the text archive back into rows that can be queried and aggregated.
    """
    return sections.parse_brief_sections(Marketplace.at(spark, data_dir).stored_briefs)


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the five rule-based recommendations for every archived brief.

    Every brief gets all five, with empty evidence where a section is missing.
    """
    recommendations = rules.recommend_from_text(
        Marketplace.at(spark, data_dir).stored_briefs
    )
    return recommendations.selectExpr("brief_id", "inline_outer(recommendations)")


def recommendation_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ready-to-send JSON chat request for every archived brief.

    Returns a summary of the written requests. Briefs without text are skipped.
    """
    requests = prompts.chat_requests(Marketplace.at(spark, data_dir).stored_briefs)
    return prompts.describe_requests(
        Outputs(spark, output_dir).json("requests", requests)
    )


def unwrapped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each logged attempt, with the response content and model where available.

    The `outcome` is 'no_reply', 'http_error', 'bad_body' or 'ok', which distinguishes outages from
    malformed responses.
    """
    market = Marketplace.at(spark, data_dir)
    parsed_responses = responses.unwrap_responses(
        responses.deduplicate_attempts(market.model_responses)
    )
    return responses.with_model_used(parsed_responses, market.stored_briefs).select(
        "brief_id", "attempt", "outcome", "model_used", "content"
    )


def cleaned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the valid recommendations from every logged response.

    Code fences and surrounding whitespace are stripped. A response that is not a single complete JSON
    list of recommendations yields no rows.
    """
    return responses.explode_recommendations(
        Marketplace.at(spark, data_dir).model_responses
    )


def recommendation_figure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model recommendation cites only figures found in its brief.

    This detects hallucinated numbers. Figures are compared as strings, so `1200.50` does not match `1,200.50`.
    """
    market = Marketplace.at(spark, data_dir)
    return responses.check_figures(market.model_responses, market.stored_briefs)


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, retries, rate-limited requests and fallbacks per model and month.

    Intended for model selection. The denominator of `fallback_share` is the number of briefs sent.
    """
    market = Marketplace.at(spark, data_dir)
    return responses.model_reliability(market.stored_briefs, market.model_responses)


def final_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every brief's recommendations as JSON, falling back to the rules if no model response is valid.

    Every brief gets three to five recommendations from a single source, identified by `model_used`.
    """
    market = Marketplace.at(spark, data_dir)
    return _publish_chosen_recommendations(
        market.stored_briefs, market.model_responses, Outputs(spark, output_dir)
    )


def hosted_model_recommendations(
    spark: SparkSession,
    data_dir: str,
    service: ChatService,
    output_dir: str | None = None,
) -> DataFrame:
    """Query a hosted model for every archived brief and write the final recommendations.

    Rerun with the same `output_dir` to resume: requests that already have a response are not resent.
    Without an API key, no requests are sent and the rule-based recommendations are used.
    """
    briefs = Marketplace.at(spark, data_dir).stored_briefs
    outputs = Outputs(spark, output_dir)
    return _publish_chosen_recommendations(
        briefs, query_model_with_retries(briefs, service, outputs), outputs
    )


def _publish_chosen_recommendations(
    briefs: DataFrame, model_responses: DataFrame, outputs: Outputs
) -> DataFrame:
    published = outputs.json(
        "final_recommendations",
        responses.choose_recommendations(briefs, model_responses),
    )
    return published.selectExpr(
        "brief_id", "model_used", "attempt", "inline(recommendations)"
    ).select(
        "brief_id",
        "rank",
        "model_used",
        "attempt",
        "priority",
        "evidence",
        "action",
        "rationale",
    )
