"""Tests for archived-brief recommendations from rules, logged responses and a hosted model."""

import io
import json
import time
import urllib.error
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from feirascope import Outputs
from feirascope.operators import chat, prompts, responses
from feirascope.operators.chat import ChatService, HttpTransport
from feirascope.plans import advice, advice_sql, reports
from feirascope.sources.schemas import MODEL_RESPONSES
from tests import markets, plain
from tests.compare import assert_rows, connect_duckdb, collect_sorted_rows

RULE_PRIORITIES = ["high", "high", "high", "medium", "medium"]
RULE_TOPICS = ["forecast", "categories", "delivery", "payments", "states"]


def test_rule_recommendations(spark, data_dir):
    result_df = advice.rule_recommendations(spark, data_dir)

    expected = [
        (brief["brief_id"], rank, *rule)
        for brief in markets.read(data_dir)["stored_briefs"]
        for rank, rule in enumerate(
            zip(
                RULE_TOPICS,
                RULE_PRIORITIES,
                plain.rule_evidence(brief["brief_text"]),
                strict=True,
            ),
            start=1,
        )
    ]
    assert_rows(result_df.drop("action", "rationale"), expected)
    assert all(
        row.action and row.rationale and row.evidence in row.rationale
        for row in result_df.collect()
    )


def test_long_section_is_parsed_without_truncation(spark, tmp_path):
    text = "Delivery performance:" + "".join(
        f"\r\n- parcel {n}" for n in range(1, 50_001)
    )
    input_dir = markets.write(
        tmp_path, {"stored_briefs": [(1, None, "2018-01-01", "model", text)]}
    )

    result_df = advice.brief_sections(spark, input_dir)

    assert_rows(
        result_df.selectExpr("count(*)", "max_by(bullet, position)"),
        [(50_000, "parcel 50000")],
    )


def test_final_recommendations(spark, data_dir, tmp_path):
    result_df = advice.final_recommendations(spark, data_dir, tmp_path)

    cleaned = defaultdict(list)
    with connect_duckdb(data_dir) as connection:
        for brief_id, attempt, *item in connection.execute(
            advice_sql.CLEANED_RECOMMENDATIONS
        ).fetchall():
            cleaned[brief_id, attempt].append(item)
        models = {
            row[:2]: row[3]
            for row in connection.execute(advice_sql.UNWRAPPED_RESPONSES).fetchall()
        }
    attempted_ids = {brief_id for brief_id, _ in models}
    briefs = {
        brief["brief_id"]: brief for brief in markets.read(data_dir)["stored_briefs"]
    }
    expected = []
    for key, brief in briefs.items():
        if attempt := next((n for n in (1, 2) if len(cleaned[key, n]) >= 3), None):
            for rank, action, rationale, priority in cleaned[key, attempt]:
                expected.append(
                    (
                        key,
                        rank,
                        models[key, attempt],
                        attempt,
                        priority,
                        None,
                        action,
                        rationale,
                    )
                )
        else:
            label = (
                f"{brief['requested_model']}_local_fallback"
                if key in attempted_ids
                else "local_fallback_no_response"
            )
            for n, evidence in enumerate(plain.rule_evidence(brief["brief_text"])):
                expected.append(
                    (key, n + 1, label, None, RULE_PRIORITIES[n], evidence, None, None)
                )
    model_text_exprs = (
        f"IF(attempt IS NULL, NULL, {column})" for column in ("action", "rationale")
    )
    assert_rows(
        result_df.selectExpr("* EXCEPT (action, rationale)", *model_text_exprs),
        expected,
    )

    records = plain.read_json_lines(
        Path(Outputs(spark, tmp_path).path("final_recommendations"))
    )
    assert sorted(record["brief_id"] for record in records) == sorted(briefs)
    for record in records:
        text = briefs[record["brief_id"]]["brief_text"]
        assert record["prompt"] == (
            None if text is None else f"{prompts.INSTRUCTIONS}\n\n{text}"
        )


def test_requests_include_unmodified_brief_text(spark, data_dir, tmp_path):
    result_df = advice.recommendation_requests(spark, data_dir, tmp_path)

    briefs = [
        brief
        for brief in markets.read(data_dir)["stored_briefs"]
        if brief["brief_text"] is not None
    ]
    assert_rows(
        result_df.drop("request_json"),
        [
            (
                b["brief_id"],
                b["requested_model"],
                1800,
                0.2,
                False,
                "system,user",
                b["brief_text"],
            )
            for b in briefs
        ],
    )
    saved_requests = {
        r["brief_id"]: r["request"]
        for r in plain.read_json_lines(Path(Outputs(spark, tmp_path).path("requests")))
    }
    for row in result_df.collect():
        messages = [
            {"role": "system", "content": prompts.SYSTEM_MESSAGE},
            {"role": "user", "content": f"{prompts.INSTRUCTIONS}\n\n{row.context}"},
        ]
        settings = {
            "model": row.model,
            "max_tokens": 1800,
            "temperature": 0.2,
            "include_reasoning": False,
        }
        assert (
            json.loads(row.request_json)
            == saved_requests[row.brief_id]
            == {"messages": messages, **settings}
        )


def test_response_cleaning_edge_cases(spark):
    # Synthetic model responses, mapped to the expected actions.
    three_items_json = json.dumps(markets.make_recommendations(3))
    six_items = markets.make_recommendations(6)
    cases = {
        f'```json\n{{"recommendations": {three_items_json}}}\n```': [
            "act 1",
            "act 2",
            "act 3",
        ],
        f" ```{three_items_json}": ["act 1", "act 2", "act 3"],
        json.dumps([six_items[0], 2, *six_items[2:]]): [
            "act 1",
            "act 3",
            "act 4",
            "act 5",
        ],
        '[{"action": 2.0, "rationale": {"b": 1, "a": null}}, {"action": null, "rationale": "r"}]': [
            "2.0"
        ],
        '[{"action": 16008872.12, "rationale": true}, {"action": 0.0001, "rationale": 1}]': [
            "16008872.12",
            "0.0001",
        ],
        '[{"action": 12345678.0, "rationale": 1}, {"action": [16008872.12], "rationale": 1}]': [
            "12345678.0",
            "[16008872.12]",
        ],
        '[{"action": {"z": -1e+21, "a\\"1": "2.50"}, "rationale": false}]': [
            '{"z":-1e+21,"a\\"1":"2.50"}'
        ],
        '[{"id": 1, "id": 2, "action": "first", "action": "last", "rationale": "r"}]': [
            "last"
        ],
        f"```JSON\n{three_items_json}\n```": [],
        f"{three_items_json} I hope this helps!": [],
        f"{three_items_json}]": [],
        f"{three_items_json}, 1": [],
        f"{three_items_json}, 1]": [],
        three_items_json.replace('"', "'"): [],
        json.dumps(three_items_json): [],
        "": [],
    }
    response_rows = [
        (n, 1, None, 200, markets.make_reply_body(content))
        for n, content in enumerate(cases)
    ]

    cleaned_df = responses.explode_recommendations(
        markets.make_df(spark, MODEL_RESPONSES, response_rows)
    )

    expected = [
        (n, rank, action)
        for n, actions in enumerate(cases.values())
        for rank, action in enumerate(actions, 1)
    ]
    assert_rows(cleaned_df.select("brief_id", "rank", "action"), expected)


def test_response_allows_duplicate_json_keys(spark):
    body = '{"id": 1, "id": 2, ' + markets.make_reply_body("fine")[1:]

    unwrapped_df = responses.unwrap_responses(
        markets.make_df(spark, MODEL_RESPONSES, [(1, 1, None, 200, body)])
    )

    assert_rows(unwrapped_df.select("outcome", "content"), [("ok", "fine")])


def make_fake_service(log_dir):
    """Build a fake chat service that logs requests to `log_dir`. The brief's last word selects its behaviour."""
    log_dir.mkdir()
    valid_body = markets.make_reply_body(
        markets.make_recommendations(3), model="served"
    )
    short_body = markets.make_reply_body(markets.make_recommendations(2))

    def transport(request_json, attempt_key):
        prompt = json.loads(request_json)["messages"][1]["content"]
        *_, brief_name, behaviour = prompt.split()
        if behaviour == "crash" and not (log_dir / "repaired").exists():
            # Let the other requests complete so that this is the only one in flight.
            time.sleep(3)
            raise RuntimeError("executor lost")
        log_path = log_dir / f"{brief_name}.sent"
        is_first_attempt = not log_path.exists()
        with log_path.open("a") as log_file:
            print(attempt_key, file=log_file)
        failures = (
            {"slow": (None, None), "busy": (429, valid_body)}
            if is_first_attempt
            else {}
        )
        return (
            (200, short_body)
            if behaviour == "terse"
            else failures.get(behaviour, (200, valid_body))
        )

    return ChatService(transport, retry_pause_seconds=0)


def count_sent_requests(log_dir):
    return Counter(
        {path.stem: len(path.read_text().split()) for path in log_dir.glob("*.sent")}
    )


def test_hosted_model_retries_failed_or_incomplete_responses(spark, tmp_path):
    texts = ["b0 fine", "b1 slow", "b2 busy", "b3 terse", None]
    briefs = [(n, None, "2018-01-01", "asked", text) for n, text in enumerate(texts)]
    input_dir = markets.write(tmp_path / "data", {"stored_briefs": briefs})
    service = make_fake_service(tmp_path / "sent")

    for _ in range(2):
        result_df = advice.hosted_model_recommendations(
            spark, input_dir, service, tmp_path / "out"
        )

        assert collect_sorted_rows(
            result_df.groupBy("brief_id", "model_used", "attempt").count()
        ) == [
            (0, "served", 1, 3),
            (1, "served", 2, 3),
            (2, "served", 2, 3),
            (3, "asked_local_fallback", None, 5),
            (4, "local_fallback_no_response", None, 5),
        ]
        assert count_sent_requests(tmp_path / "sent") == {
            "b0": 1,
            "b1": 2,
            "b2": 2,
            "b3": 2,
        }


def test_resumed_run_skips_completed_requests(spark, tmp_path):
    briefs = [
        (n, None, "2018-01-01", "asked", f"b{n} {'crash' if n == 183 else 'fine'}")
        for n in range(200)
    ]
    input_dir = markets.write(tmp_path / "data", {"stored_briefs": briefs})
    service = make_fake_service(tmp_path / "sent")
    outputs = Outputs(spark, tmp_path / "out")

    with pytest.raises(Exception, match="executor lost"):
        advice.hosted_model_recommendations(spark, input_dir, service, outputs.folder)
    sent_before_resume = count_sent_requests(tmp_path / "sent")
    (tmp_path / "sent" / "repaired").touch()
    advice.hosted_model_recommendations(spark, input_dir, service, outputs.folder)

    assert 100 < len(sent_before_resume) < 200
    assert count_sent_requests(tmp_path / "sent") == {f"b{n}": 1 for n in range(200)}
    assert_rows(
        chat.read_reply_log(outputs).select("brief_id", "attempt"),
        [(n, 1) for n in range(200)],
    )


def test_missing_api_key_falls_back_to_rules(spark, tmp_path):
    input_dir = markets.write(
        tmp_path / "data", {"stored_briefs": [(1, None, "2018-01-01", "asked", "text")]}
    )
    service = ChatService(
        HttpTransport("https://chat.invalid/v1", "FEIRASCOPE_UNSET_KEY"),
        retry_pause_seconds=0,
    )

    result_df = advice.hosted_model_recommendations(spark, input_dir, service)

    assert_rows(
        result_df.groupBy("model_used").count(), [(responses.NO_RESPONSE_FALLBACK, 5)]
    )


def test_blank_api_key_raises_before_sending_request(monkeypatch):
    monkeypatch.setattr(
        "urllib.request.urlopen", lambda *_, **__: pytest.fail("a request was sent")
    )
    monkeypatch.setenv("FEIRASCOPE_API_KEY", " ")

    with pytest.raises(chat.NoCredentialsError):
        HttpTransport("https://chat.invalid/v1")("{}", "attempt-1")


def test_published_outputs_include_model_recommendations(spark, typical_dir, tmp_path):
    service = make_fake_service(tmp_path / "sent")

    reports.published_outputs(
        spark, typical_dir, tmp_path / "out", service=service, model="asked"
    )

    (summary,) = plain.read_json_lines(
        Path(Outputs(spark, tmp_path / "out").path("analysis_summary"))
    )
    assert summary["llm"] == {
        "model_used": "served",
        "recommendations": markets.make_recommendations(3),
    }


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("event", "expected"),
    [
        (FakeResponse("olá".encode()), (200, "olá")),
        (urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"wait")), (429, "wait")),
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("no route"), (None, None)),
    ],
)
def test_http_transport(monkeypatch, event, expected):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(
            (
                request.data,
                request.get_header("Authorization"),
                request.get_header("Idempotency-key"),
                timeout,
            )
        )
        if isinstance(event, Exception):
            raise event
        return event

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    # Dummy API key.
    monkeypatch.setenv("FEIRASCOPE_API_KEY", "not-a-key")

    assert HttpTransport("https://chat.invalid/v1")("{}", "attempt-1") == expected
    assert calls == [(b"{}", "Bearer not-a-key", "attempt-1", 45)]
