"""Tests for operators that avoid sorting a whole group in one task, using groups that span many partitions."""

import math
import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import pytest

from feirascope.operators.quantiles import exact_quantiles
from feirascope.operators.ranking import rank_globally
from feirascope.operators.status_history import build_status_history
from tests.compare import assert_rows, settings


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield


def test_ranks_and_running_totals_continue_across_partitions(spark):
    rng = random.Random(4)
    amounts = [
        (f"p{n:03}", rng.choice([5, 5, 5, -2, rng.randrange(99)])) for n in range(400)
    ]

    actual = rank_globally(
        spark.createDataFrame(amounts, "name STRING, amount LONG"), "amount", "name"
    )

    sorted_rows = sorted(amounts, key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(amount for _, amount in sorted_rows))
    assert_rows(
        actual,
        [
            (*row, n + 1, running_totals[n], running_totals[-1])
            for n, row in enumerate(sorted_rows)
        ],
    )


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = random.Random(6)
    groups = {
        "one": [7],
        "equal": [-3] * 50,
        "close": [rng.randrange(-40, 40) for _ in range(1000)],
        "one bucket": [rng.randrange(2**32) for _ in range(999)],
        "wide": [rng.randrange(-(2**42), 2**42) for _ in range(10)],
        "at the edges": [
            boundary + offset
            for boundary in (-(2**32), 0, 2**16, 2**32)
            for offset in (-1, 0, 1)
        ],
    }
    percentiles = {"lowest": 0, "median": 50, "p70": 70, "p90": 90, "highest": 100}
    df = spark.createDataFrame(
        [(name, v) for name in groups for v in groups[name]], "name STRING, value LONG"
    )

    actual = exact_quantiles(df, ["name"], percentiles)

    def compute_quantiles(values):
        return [
            sorted(values)[max(math.ceil(p * len(values) / 100), 1) - 1]
            for p in percentiles.values()
        ]

    assert_rows(
        actual,
        [
            (name, len(v), sum(v) / len(v), *compute_quantiles(v))
            for name, v in groups.items()
        ],
    )


def test_status_periods_are_merged_across_partitions(spark):
    rng = random.Random(8)
    statuses = {
        "flapping": rng.choices("ab", k=300),
        "long runs": ["a"] * 150 + ["b"] + ["a"] * 200 + ["c"] * 120,
        "never changes": ["a"] * 200,
        **{f"short {n}": rng.choices("abc", k=3) for n in range(30)},
    }
    days = [datetime(2018, 1, 1) + timedelta(days=n // 7) for n in range(500)]
    versions = [
        (order, s, days[n], n // 2, n)
        for order, sequence in statuses.items()
        for n, s in enumerate(sequence)
    ]
    rng.shuffle(versions)
    schema = "order_id STRING, order_status STRING, exported_at TIMESTAMP_NTZ, file_id LONG, record_no INT"

    actual = build_status_history(spark.createDataFrame(versions, schema))

    expected = []
    for order, sequence in statuses.items():
        periods = [
            next(run)
            for _, run in groupby(
                zip(sequence, days, strict=False), key=lambda version: version[0]
            )
        ]
        end_times = [start for _, start in periods[1:]] + [None]
        expected += [
            (order, n + 1, *period, end_times[n], end_times[n] is None)
            for n, period in enumerate(periods)
        ]
    assert_rows(actual, expected)
