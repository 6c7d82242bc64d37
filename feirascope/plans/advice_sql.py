"""DuckDB reference queries for the `advice` jobs that do not generate free-form text."""


def _trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def _json_string_sql(path: str) -> str:
    return f"IF(json_type(reply, '{path}') = 'VARCHAR', reply ->> '{path}', NULL)"


BRIEF_SECTIONS = r"""
WITH titles(section, title) AS (
    VALUES ('forecast', 'Demand forecast for the next quarter:'), ('categories', 'Top revenue categories:'),
        ('payments', 'Payment mix by value:'), ('satisfaction', 'Customer satisfaction:'),
        ('delivery', 'Delivery performance:'), ('states', 'Largest customer states by orders:')
), lines AS (
    SELECT brief_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
    FROM (SELECT brief_id, regexp_split_to_array(brief_text, '\r\n|\r|\n') AS parts FROM stored_briefs)
), starts AS (
    SELECT brief_id, section, title, min(n) AS start FROM lines JOIN titles ON line = title GROUP BY ALL
), passed AS (
    FROM starts JOIN lines USING (brief_id) WHERE n > start AND line != title
    QUALIFY bool_and(starts_with(line, '- ')) OVER (PARTITION BY brief_id, section ORDER BY n)
)
SELECT brief_id, section, CAST(row_number() OVER (PARTITION BY brief_id, section ORDER BY n) AS INTEGER) AS position,
    line[3:] AS bullet
FROM passed WHERE section != 'forecast' OR ends_with(line, 'orders')
"""

UNWRAPPED_RESPONSES = f"""
WITH replies AS (
    SELECT DISTINCT brief_id, attempt, status,
        IF(status NOT BETWEEN 400 AND 599, try_cast(body AS JSON), NULL) AS reply
    FROM model_responses
), answers AS (
    SELECT *, {_json_string_sql("$.choices[0].message.content")} AS content FROM replies
)
SELECT brief_id, attempt,
    CASE
        WHEN status IS NULL THEN 'no_reply'
        WHEN status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN content IS NULL THEN 'bad_body'
        ELSE 'ok'
    END AS outcome,
    IF(content IS NULL, NULL, coalesce({_json_string_sql("$.model")}, requested_model)) AS model_used, content
FROM answers LEFT JOIN stored_briefs USING (brief_id)
"""

CLEANED_RECOMMENDATIONS = f"""
WITH unfenced AS (
    SELECT brief_id, attempt,
        regexp_replace(regexp_replace({_trim_sql("content")}, '^```(json)?', ''), '```$', '') AS answer
    FROM ({UNWRAPPED_RESPONSES})
), lists AS (
    SELECT brief_id, attempt, try_cast({_trim_sql("answer")} AS JSON) AS document,
        IF(json_type(document) = 'ARRAY', document, document -> '$.recommendations') AS listed
    FROM unfenced
), elements AS (
    SELECT brief_id, attempt, listed, unnest(range(5)) AS n FROM lists WHERE json_type(listed) = 'ARRAY'
), members AS (
    SELECT brief_id, attempt, n,
        {_trim_sql("((listed -> n) ->> '$.action')")} AS action,
        {_trim_sql("((listed -> n) ->> '$.rationale')")} AS rationale,
        lower({_trim_sql("coalesce((listed -> n) ->> '$.priority', 'medium')")}) AS priority
    FROM elements
)
SELECT brief_id, attempt, CAST(row_number() OVER (PARTITION BY brief_id, attempt ORDER BY n) AS INTEGER) AS rank,
    action, rationale, priority
FROM members WHERE action != '' AND rationale != ''
"""

# Deduplicated attempts, each with its count of valid recommendations.
JUDGED_ATTEMPTS = f"""(
    SELECT brief_id, attempt, status, count(rank) AS kept
    FROM (SELECT DISTINCT brief_id, attempt, status FROM model_responses)
    LEFT JOIN ({CLEANED_RECOMMENDATIONS}) USING (brief_id, attempt) GROUP BY ALL
)"""

RECOMMENDATION_FIGURE_CHECK = f"""
WITH figures AS (
    SELECT brief_id, attempt, rank,
        list_distinct(regexp_extract_all(action || ' ' || rationale, '[0-9]+([.,][0-9]+)*')) AS cited,
        regexp_extract_all(coalesce(brief_text, ''), '[0-9]+([.,][0-9]+)*') AS known
    FROM ({CLEANED_RECOMMENDATIONS}) JOIN stored_briefs USING (brief_id)
)
SELECT brief_id, attempt, rank, len(cited)::INTEGER AS cited_figures,
    len([figure FOR figure IN cited IF NOT list_contains(known, figure)])::INTEGER AS unsupported_figures,
    unsupported_figures = 0 AS is_grounded
FROM figures
"""

MODEL_RELIABILITY = f"""
WITH ended AS (
    SELECT brief_id, requested_model, date_trunc('month', created_at)::DATE AS month,
        count(*) FILTER (status = 429) AS limited,
        CASE
            WHEN bool_or(attempt = 1 AND kept >= 3) THEN 'first'
            WHEN bool_or(attempt = 2 AND kept >= 3) THEN 'second'
            WHEN count(attempt) > 0 THEN 'fallback'
        END AS ending
    FROM stored_briefs LEFT JOIN {JUDGED_ATTEMPTS} USING (brief_id) GROUP BY brief_id, requested_model, created_at
)
SELECT requested_model, month, count(*) AS briefs, count(*) FILTER (ending = 'first') AS first_try,
    count(*) FILTER (ending = 'second') AS second_try, count(*) FILTER (ending = 'fallback') AS fallback,
    count(*) - count(ending) AS not_asked, sum(limited)::BIGINT AS rate_limited,
    count(*) FILTER (ending = 'fallback') / greatest(count(ending), 1) AS fallback_share
FROM ended GROUP BY requested_model, month
"""
