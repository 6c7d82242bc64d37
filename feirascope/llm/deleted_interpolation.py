"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of
every order. The reliability of each estimate depends on the context frequency, so tokens are bucketed
by their longest context seen in training and by the octave (floor of log2) of its count. Each bucket
has its own mixture weights, fitted by expectation-maximisation on the deleted fold: training documents
excluded from the counts for that purpose. Scoring then uses the counts of all training documents.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when, xxhash64

from feirascope.llm.arrays import lag_within_rows, row_sums
from feirascope.llm.ngram_counts import (
    TokenBlock,
    Fold,
    count_corpus_ngrams,
    build_token_blocks,
)

MAX_ORDER = 5
_OCTAVES = 64
# Held-out tokens are binned by the ratios between their estimates, on a log2 grid with a step of 0.5.
_GRID_STEPS_PER_OCTAVE = 2
_GRID_SIZE = 128
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CorpusTotals:
    """Size statistics of the counted corpus. End-of-text markers count as tokens."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class InterpolatedModel:
    """A model that is fitted on a table's training documents and scores all of its documents.

    `weights[n, octave]` is the mixture for tokens whose longest estimable n-gram has n words and a
    context count in that octave: the uniform distribution's weight first, then one per order.
    """

    blocks: DataFrame
    answers: DataFrame
    totals: CorpusTotals
    weights: np.ndarray

    def scores(self) -> DataFrame:
        """Return one row per document with log10 probabilities of its text, including the end-of-text marker.

        `score` and the per-token `perplexity` come from the interpolated model. `base_score` comes
        from a baseline unigram model with add-0.5 smoothing. `n_known` is how many of the `n_tokens`
        were seen in training. All out-of-vocabulary words share one extra vocabulary entry.
        """
        totals, weights = self.totals, self.weights

        def score_block(rows: pa.Table, block_counts: pa.Table) -> pa.Table:
            block = TokenBlock(rows)
            estimates, longest_order, octave = _estimate_token_probabilities(
                block, block_counts, totals, order=len(weights) - 1
            )
            interpolated_probs = sum(
                weights[longest_order, octave, n] * estimate
                for n, estimate in enumerate(estimates)
            )
            unigram_counts = np.rint(estimates[1] * totals.tokens)
            baseline_probs = (unigram_counts + 0.5) / (
                totals.tokens + 0.5 * (totals.vocabulary + 1)
            )
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "held_out": np.full(
                        len(block.doc_ids), rows["fold"][0].as_py() == Fold.UNSEEN
                    ),
                    "n_tokens": np.diff(block.offsets),
                    "n_known": row_sums(unigram_counts > 0, block.offsets),
                    "train_tokens": np.full(len(block.doc_ids), totals.tokens),
                    "base_score": row_sums(np.log10(baseline_probs), block.offsets),
                    "score": row_sums(np.log10(interpolated_probs), block.offsets),
                }
            )

        schema = (
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double"
        )
        scored = _apply_per_block(self.blocks, self.answers, score_block, schema)
        return scored.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


def fit_interpolated_model(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    deleted_one_in: int = 10,
) -> InterpolatedModel:
    """Count n-grams and fit the mixture weights, excluding documents where `held_out` is true.

    One in `deleted_one_in` training documents is assigned to the deleted fold by the hash of its id.
    Null or empty text yields only the end-of-text marker. Duplicate rows and rows with null ids are
    counted and scored individually, and other columns are ignored. With no training text, every token
    is out of vocabulary and all scores are 0. An empty table yields a model with no rows to score.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    fold = (
        when(lit(False) if held_out is None else held_out, Fold.UNSEEN.value)
        .when(xxhash64("doc_id") % deleted_one_in == 0, Fold.DELETED.value)
        .otherwise(Fold.RETAINED.value)
    )
    blocks = build_token_blocks(docs, fold)
    fold_sizes = (
        blocks.groupBy("fold")
        .agg(F.sum(size("doc_ids")), F.sum("tokens"))
        .toDF("fold", "docs", "tokens")
    )
    fold_sizes = fold_sizes.collect()
    ngram_counts = count_corpus_ngrams(
        blocks, order, tokens=sum(row.tokens for row in fold_sizes)
    )
    vocab_size = ngram_counts.filter("order = 1").agg(F.sum("distinct")).first()[0] or 0

    def get_totals(*folds: Fold) -> CorpusTotals:
        selected = [row for row in fold_sizes if row.fold in folds]
        return CorpusTotals(
            sum(row.docs for row in selected),
            sum(row.tokens for row in selected),
            vocab_size,
        )

    weights = _fit_bucket_weights(
        _held_out_counts(blocks, ngram_counts, get_totals(Fold.RETAINED), order), order
    )
    return InterpolatedModel(
        blocks, ngram_counts, get_totals(Fold.RETAINED, Fold.DELETED), weights
    )


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per row of `estimates` by expectation-maximisation.

    Column j is an observation seen `counts[j]` times. A pseudocount of 1 per row keeps every weight positive.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    while True:
        expected_counts = weights * (estimates @ (counts / (weights @ estimates))) + 1
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _CONVERGENCE_TOLERANCE:
            return weights


def _apply_per_block(
    blocks: DataFrame, ngram_counts: DataFrame, func: Callable, schema: str
) -> DataFrame:
    counts = ngram_counts.select(
        col("block").alias("asker"), "order", "shard", "counts"
    )
    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("asker"))
        .applyInArrow(func, schema)
    )


def _estimate_token_probabilities(
    block: TokenBlock, block_counts: pa.Table, totals: CorpusTotals, order: int
) -> tuple[np.ndarray, ...]:
    """Return each token's probability estimates (one row per order from 0) and bucket (longest order, octave)."""
    num_tokens = len(block.tokens)
    estimates = np.full((order + 1, num_tokens), 1 / (totals.vocabulary + 1))
    longest_order = np.zeros(num_tokens, np.int8)
    octave = np.zeros(num_tokens, np.int8)
    context_counts = np.full(num_tokens, totals.tokens)
    for n in range(1, order + 1):
        counts = block.counts(n, block_counts)
        context_seen = context_counts > 0
        estimates[n] = counts / np.maximum(context_counts, 1)
        longest_order[context_seen], octave[context_seen] = n, np.log2(
            context_counts[context_seen]
        )
        # Every n-gram except the last in a text is followed by one token, so its count equals its context count.
        context_counts = lag_within_rows(counts, block.offsets, first=totals.documents)
    return estimates, longest_order, octave


def _held_out_counts(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    retained_totals: CorpusTotals,
    order: int,
) -> DataFrame:
    """Count the deleted fold's tokens by bucket and grid cell.

    The weights depend only on the ratios between a token's estimates. Quantizing those ratios
    reduces any amount of held-out text to a histogram of bounded size in one pass.
    """
    grid_shape = (_GRID_SIZE,) * (order + 1)

    def build_histogram(rows: pa.Table, block_counts: pa.Table) -> pa.Table:
        estimates, longest_order, octave = _estimate_token_probabilities(
            TokenBlock(rows), block_counts, retained_totals, order
        )
        ratios = np.maximum(
            estimates / estimates.max(axis=0),
            2 ** (-(_GRID_SIZE - 1) / _GRID_STEPS_PER_OCTAVE),
        )
        grid_indices = np.rint(-np.log2(ratios) * _GRID_STEPS_PER_OCTAVE).astype(
            np.int64
        )
        keys = np.ravel_multi_index(
            (longest_order, octave, *grid_indices), (order + 1, _OCTAVES, *grid_shape)
        )
        keys, token_counts = np.unique(keys, return_counts=True)
        bucket, cell = np.divmod(keys, np.prod(grid_shape))
        return pa.table({"bucket": bucket, "cell": cell, "tokens": token_counts})

    deleted_blocks = blocks.filter(col("fold") == Fold.DELETED.value)
    retained_counts = ngram_counts.filter(size("retained") > 0).withColumn(
        "counts", col("retained")
    )
    histograms = _apply_per_block(
        deleted_blocks,
        retained_counts,
        build_histogram,
        "bucket long, cell long, tokens long",
    )
    return histograms.groupBy("bucket", "cell").agg(F.sum("tokens").alias("tokens"))


def _fit_bucket_weights(histogram: DataFrame, order: int) -> np.ndarray:
    """Fit per-bucket weights on the executors. Buckets with no held-out tokens use the nearest fitted octave."""

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        longest_order, octave = divmod(cells["bucket"][0].as_py(), _OCTAVES)
        grid_indices = np.array(
            np.unravel_index(cells["cell"].to_numpy(), (_GRID_SIZE,) * (order + 1))
        )
        estimates = 2 ** (-grid_indices[: longest_order + 1] / _GRID_STEPS_PER_OCTAVE)
        mixture = fit_mixture_weights(estimates, cells["tokens"].to_numpy())
        return pa.table(
            {"longest": [longest_order], "octave": [octave], "mixture": [mixture]}
        )

    fitted = (
        histogram.groupBy("bucket")
        .applyInArrow(fit_bucket, "longest long, octave long, mixture array<double>")
        .collect()
    )
    weights = np.zeros((order + 1, _OCTAVES, order + 1))
    for n in range(order + 1):
        mixtures = {
            row.octave: row.mixture for row in sorted(fitted) if row.longest == n
        } or {0: 1 / (n + 1)}
        nearest_idx = np.abs(np.arange(_OCTAVES)[:, None] - list(mixtures)).argmin(
            axis=1
        )
        weights[n, :, : n + 1] = np.array(list(mixtures.values())).reshape(
            len(mixtures), -1
        )[nearest_idx]
    return weights
