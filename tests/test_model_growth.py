"""Tests for the models' shuffle and broadcast volume, measured from the Spark event log."""

import json
import random

import pytest
from pyspark.sql import SparkSession

from feirascope import build_session
from feirascope.models import categories, topics
from feirascope.sources import schemas
from tests import markets
from tests.compare import assert_rows


@pytest.fixture
def spark(session_settings, tmp_path):
    if active_session := SparkSession.getActiveSession():
        active_session.stop()
    event_log_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    session = build_session("local[*]", session_settings | event_log_conf)
    yield session
    session.stop()


def stop_and_read_event_log(spark, log_dir):
    """Stop the session to finalize its event log, then return the parsed events."""
    log_path = log_dir / spark.sparkContext.applicationId
    spark.stop()
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_products_are_not_shuffled_once_per_category(spark, tmp_path):
    num_products = 2000
    products = [
        (f"p{n}", f"c{n % 100}", None, None, None, 500, 20, 10, 15)
        for n in range(num_products)
    ]
    items = [(f"o{n}", 1, f"p{n}", f"s{n % 3}") for n in range(num_products)]

    predictions = categories.predict_categories(
        markets.make_df(spark, schemas.PRODUCTS, products),
        markets.make_df(spark, schemas.ORDER_ITEMS, items),
    ).collect()

    assert len(predictions) == num_products and all(
        row.predicted_category for row in predictions
    )
    tasks = [
        event["Task Metrics"]
        for event in stop_and_read_event_log(spark, tmp_path)
        if "Task Metrics" in event
    ]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 25 * num_products
    )


def broadcast_row_counts(events):
    """Return the row count of each broadcast table."""

    def find_ids(node):
        if node["nodeName"] == "BroadcastExchange":
            yield from (
                m["accumulatorId"]
                for m in node["metrics"]
                if m["name"] == "number of output rows"
            )
        for child in node["children"]:
            yield from find_ids(child)

    acc_ids = {
        acc_id
        for event in events
        if "sparkPlanInfo" in event
        for acc_id in find_ids(event["sparkPlanInfo"])
    }
    return [
        value
        for event in events
        for acc_id, value in event.get("accumUpdates", [])
        if acc_id in acc_ids
    ]


def make_complaints_df(spark):
    # Synthetic comments with a 12-word vocabulary: 400 about delays and 200 about damage.
    rng = random.Random(2)
    stems = ["atraso"] * 400 + ["dano"] * 200
    texts = (" ".join(f"{stem}{n}" for n in rng.sample(range(6), 4)) for stem in stems)
    return markets.make_df(
        spark,
        schemas.REVIEWS,
        [(f"r{n}", "o", 1, None, text) for n, text in enumerate(texts)],
    )


def test_topic_model_broadcasts_vocabulary_but_not_comments(spark, tmp_path):
    actual = topics.complaint_topics(make_complaints_df(spark), topics=2)

    assert_rows(
        actual.selectExpr("left(top_words, 4)", "reviews"),
        [("atra", 400), ("dano", 200)],
    )
    assert max(broadcast_row_counts(stop_and_read_event_log(spark, tmp_path))) == 12


def test_topic_model_does_not_broadcast_large_vocabulary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "_MAX_BROADCAST_WORDS", 11)

    actual = topics.complaint_topics(make_complaints_df(spark), topics=2)

    assert_rows(
        actual.selectExpr("left(top_words, 4)", "reviews"),
        [("atra", 400), ("dano", 200)],
    )
    assert (
        max(broadcast_row_counts(stop_and_read_event_log(spark, tmp_path)), default=0)
        <= 2
    )
