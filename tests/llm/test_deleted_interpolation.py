"""Test the interpolated language model against a `Counter`-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from feirascope.llm import jobs
from feirascope.llm.deleted_interpolation import (
    fit_interpolated_model,
    fit_mixture_weights,
)
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_stored_rows, split_words

START, END = " start ", " end "


def tokens_with_context(text, order):
    """Return (history, token) pairs, where history is the preceding `order - 1` tokens."""
    padded = [START] * (order - 1) + split_words(text, lower=True) + [END]
    return [
        (tuple(padded[i - order + 1 : i]), padded[i])
        for i in range(order - 1, len(padded))
    ]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.ngrams = Counter()
        self.contexts = Counter()
        for history, token in (
            ngram for text in texts for ngram in tokens_with_context(text, order)
        ):
            for context in (history[start:] for start in range(order)):
                self.ngrams[context, token] += 1
                self.contexts[context] += 1
        self.vocabulary = [token for context, token in self.ngrams if not context]

    def estimates(self, history, token):
        """Return the token's weight bucket and its probability estimate for each order with a seen context."""
        contexts = [
            history[start:]
            for start in reversed(range(self.order))
            if self.contexts[history[start:]]
        ]
        estimates = [
            self.ngrams[context, token] / self.contexts[context] for context in contexts
        ]
        bucket = (len(contexts), self.contexts[contexts[-1]].bit_length() - 1)
        return bucket, [1 / (len(self.vocabulary) + 1), *estimates]

    def probability(self, weights, history, token):
        bucket, estimates = self.estimates(history, token)
        return weights[bucket][: len(estimates)] @ estimates

    def base_columns(self, text):
        counts = [self.ngrams[(), token] for _, token in tokens_with_context(text, 1)]
        total = self.contexts[()]
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(self.vocabulary) + 1)))
            for count in counts
        )
        return len(counts), sum(count > 0 for count in counts), total, base_score


def make_markov_text(seed):
    """Generate synthetic text in which most words are determined by the previous two."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(30), rng.randrange(30)]
    for _ in range(150):
        word_ids.append(
            (word_ids[-1] * 7 + word_ids[-2]) % 30
            if rng.random() < 0.7
            else int(rng.paretovariate(0.6))
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def chained(spark):
    rows = [(doc_id, make_markov_text(doc_id)) for doc_id in range(400)]
    return rows, fit_interpolated_model(
        documents(spark, rows), col("doc_id") >= 320, deleted_one_in=4
    )


def test_edge_case_scores_match_reference_model(spark):
    model = fit_interpolated_model(
        documents(spark, EDGE_CASE_ROWS), col("doc_id").isin(6, 7, 10), deleted_one_in=2
    )

    reference = ReferenceModel(
        [text for doc_id, text in EDGE_CASE_ROWS if doc_id not in (6, 7, 10)], order=3
    )
    expected = [
        (
            doc_id,
            doc_id in (6, 7, 10),
            *reference.base_columns(text),
            sum(
                math.log10(reference.probability(model.weights, *ngram))
                for ngram in tokens_with_context(text, 3)
            ),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(model.scores().drop("perplexity"), expected)


def test_weights_maximise_likelihood_on_deleted_fold(chained):
    rows, model = chained
    deleted_fold_ids = {
        doc_id
        for doc_id in range(320)
        if xxh64_intdigest(doc_id.to_bytes(8, "little"), 42) % 4 == 0
    }
    reference = ReferenceModel(
        [text for doc_id, text in rows[:320] if doc_id not in deleted_fold_ids], order=3
    )
    reference.vocabulary = range(model.totals.vocabulary)
    buckets = defaultdict(list)
    for ngram in (
        ngram
        for doc_id in deleted_fold_ids
        for ngram in tokens_with_context(rows[doc_id][1], 3)
    ):
        bucket, estimates = reference.estimates(*ngram)
        buckets[bucket].append(estimates)

    assert len(buckets) > 10
    for bucket, estimates in buckets.items():
        estimates = np.array(estimates).T
        max_log_likelihood = np.log(
            fit_mixture_weights(estimates, np.ones(estimates.shape[1])) @ estimates
        ).mean()
        assert np.log(
            model.weights[bucket][: len(estimates)] @ estimates
        ).mean() == pytest.approx(max_log_likelihood, abs=0.02)
    assert model.weights[3, 4, 3] > model.weights[3, 0, 3]


def test_probabilities_sum_to_one_in_any_context(chained):
    rows, model = chained
    reference = ReferenceModel([text for _, text in rows[:320]], order=3)

    for history in [(START, START), ("w1", "w2"), ("unheard", "w1"), ("w1", "unheard")]:
        total = sum(
            reference.probability(model.weights, history, token)
            for token in [*reference.vocabulary, "unheard"]
        )
        assert total == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_text(chained):
    score, base_score = (
        chained[1]
        .scores()
        .filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )

    assert base_score * 0.7 < score < 0


def test_fit_mixture_weights_recovers_known_weights():
    components = np.array(
        [[0.7, 0.1, 0.1, 0.1], [0.1, 0.7, 0.1, 0.1], [0.0, 0.0, 0.5, 0.5]]
    )
    true_weights = np.array([0.2, 0.5, 0.3])

    assert fit_mixture_weights(
        components, 1e6 * true_weights @ components
    ) == pytest.approx(true_weights, abs=1e-3)


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_scores_are_zero_without_training_data(spark, rows):
    scores = fit_interpolated_model(documents(spark, rows), lit(True), order=2).scores()

    assert_rows(
        scores,
        [
            (doc_id, True, len(split_words(text)) + 1, 0, 0, 0.0, 0.0, 1.0)
            for doc_id, text in rows
        ],
    )


def test_job_trains_on_80_percent_of_documents(spark, typical_dir):
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1, text)
        for doc_id, text in read_stored_rows(typical_dir)
    ]
    reference = ReferenceModel(
        [text for _, held_out, text in rows if not held_out], order=1
    )

    scores = jobs.language_model_scores(spark, typical_dir)

    expected = [
        (doc_id, held_out, *reference.base_columns(text))
        for doc_id, held_out, text in rows
    ]
    assert_rows(scores.drop("score", "perplexity"), expected)
    assert (
        scores.filter("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )
