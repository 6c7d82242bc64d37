"""Tests for importance resampling: weights, sampling distribution, and accuracy on held-out labels."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col
from xxhash import xxh64_intdigest

from feirascope.llm import jobs
from feirascope.llm.importance_resampling import (
    PASSAGE_NGRAMS,
    fit_importance_model,
    gumbel_top_k,
    hash_ngrams,
    filter_resampled,
    resample,
)
from feirascope.llm.pretokenizer import Pretokenizer
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents, make_prose

CLEAN_DOCS = [
    (doc_id, make_prose(doc_id, 60 + 40 * (doc_id % 30))) for doc_id in range(100, 300)
]
# Deliberately low-quality text: all caps, symbol-heavy, or one repeated word.
JUNK_DOCS = [
    (
        doc_id,
        (
            make_prose(doc_id).upper(),
            make_prose(doc_id).replace(" ", "$$$ "),
            f"buy{doc_id} " * 90,
        )[doc_id % 3],
    )
    for doc_id in range(300, 360)
]


def make_labels_df(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id long, good boolean")


def test_edge_case_weights_match_reference_count_ratios(spark):
    labels = make_labels_df(
        spark,
        [
            (1, True),
            (1, True),
            (8, True),
            (9, True),
            (9, False),
            (None, True),
            (7, None),
        ],
    )
    pretokenizer = Pretokenizer()
    bags = [
        (doc_id, hash_ngrams(pretokenizer, pa.array([text or ""]), 50)[0].tolist())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    raw_counts = Counter(bucket for _, bag in bags for bucket in bag)
    train_ids = [
        doc_id
        for doc_id in (1, 8)
        if xxh64_intdigest(doc_id.to_bytes(8, "little"), 42) % 4
    ]
    target_counts = Counter(
        bucket for doc_id, bag in bags if doc_id in train_ids for bucket in bag
    )
    assert target_counts
    raw_probs = {
        bucket: count / raw_counts.total() for bucket, count in raw_counts.items()
    }
    ratios = {
        bucket: (target_counts[bucket] + 200 * p) / (target_counts.total() + 200) / p
        for bucket, p in raw_probs.items()
    }

    docs = documents(spark, EDGE_CASE_ROWS)
    result_df = resample(docs, fit_importance_model(docs, labels, buckets=50), k=5)

    def log_weight(bag):
        return sum(math.log(ratios[bucket]) for bucket in bag) / max(
            1, len(bag) / PASSAGE_NGRAMS
        )

    expected = [(doc_id, len(bag), log_weight(bag)) for doc_id, bag in bags]
    assert_rows(result_df.select("doc_id", "n_ngrams", "log_weight"), expected)
    ranked = sorted(result_df.collect(), key=lambda row: row.rank)
    assert [row.kept for row in ranked] == [True] * 5 + [False] * (
        len(EDGE_CASE_ROWS) - 5
    )
    assert [row.sampling_key for row in ranked] == sorted(
        (row.sampling_key for row in ranked), reverse=True
    )


def test_sampling_is_proportional_to_weights_and_deterministic_per_seed(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "0L AS text_hash", "ln(1 + 2 * (id % 2)) AS log_weight"
    )

    def sample_ids(df, seed):
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                gumbel_top_k(df, 2000, seed).filter("kept").select("doc_id")
            )
        ]

    baseline_ids = sample_ids(weighted_df, seed=0)
    assert len(baseline_ids) == 2000 and sum(
        doc_id % 2 for doc_id in baseline_ids
    ) == pytest.approx(1500, abs=70)
    assert (
        sample_ids(weighted_df.repartition(5), seed=0)
        == baseline_ids
        != sample_ids(weighted_df, seed=1)
    )


def test_filter_drops_unlabelled_junk_and_keeps_all_columns(spark):
    labels = make_labels_df(
        spark, [(doc_id, doc_id < 300) for doc_id in range(100, 360, 2)]
    )
    clean_rows = [*CLEAN_DOCS, CLEAN_DOCS[0], (None, make_prose(1))]
    docs = documents(spark, clean_rows + JUNK_DOCS)

    assert_rows(
        filter_resampled(docs, fit_importance_model(docs, labels)),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )


@pytest.mark.parametrize(
    "pairs", [[], [(100, False)], [(doc_id, True) for doc_id in range(100, 200)]]
)
def test_filter_keeps_all_documents_when_a_label_class_is_missing(spark, pairs):
    docs = documents(spark, CLEAN_DOCS)

    assert filter_resampled(
        docs, fit_importance_model(docs, make_labels_df(spark, pairs))
    ).count() == len(CLEAN_DOCS)


def test_empty_table(spark):
    docs = documents(spark, [])

    assert (
        resample(
            docs, fit_importance_model(docs, make_labels_df(spark, [(1, True)]))
        ).collect()
        == []
    )


def test_accuracy_on_held_out_labels(spark, large_dir):
    docs = jobs.read_table(spark, large_dir)
    labels = jobs.read_quality_labels(spark, large_dir)

    resampled_df = resample(
        docs,
        fit_importance_model(docs, labels.filter("doc_id % 2 = 0"), max_labels=1500),
    )

    held_out_df = resampled_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rate = dict(
        held_out_df.groupBy("good").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate[True] > 0.99 and keep_rate[False] < 0.05
