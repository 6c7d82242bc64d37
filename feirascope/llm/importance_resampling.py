"""Document quality classification by importance resampling (Xie et al., 2023).

Fits two bag-of-n-grams models over hashed unigrams and bigrams: a target model on documents labelled
good, and a raw model on all documents. A document's importance weight is the ratio of its target
probability to its raw probability. Adding Gumbel noise to the log weights and taking the top k samples
k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    every,
    floor,
    lit,
    log,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from feirascope.llm.arrays import (
    extend_ngrams,
    hash_vocabulary,
    lag_within_rows,
    row_sums,
    slice_text_batches,
)
from feirascope.llm.frames import (
    select_id_and_text,
    cache_per_worker,
    settle,
    text_hash,
    with_row_key,
)
from feirascope.llm.pretokenizer import Pretokenizer
from feirascope.operators.ranking import rank_globally

# Log weights of longer texts are normalized to this many n-grams. Unnormalized ratios grow
# exponentially with length, so length would dominate the ranking of otherwise similar texts.
PASSAGE_NGRAMS = 512
# Pseudocounts per bucket for smoothing the target model towards the raw model. This avoids penalizing
# documents for buckets that are empty only because the target sample is small.
_PRIOR_PER_BUCKET = 4
# One in this many good labels is held out from the target model. Training documents get inflated
# weights, so only held-out ones are representative of unlabelled good documents.
_HELD_OUT_ONE_IN = 4
# Cost of rejecting a good document, relative to keeping a low-quality one.
_FALSE_REJECT_COST = 5
_REPEAT_MARKER = 1
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log(target / raw) probability ratios, and the log weight below which a text is low quality."""

    log_ratios: np.ndarray
    separating_weight: float


def fit_importance_model(
    docs: DataFrame, labels: DataFrame, buckets: int = 10_000, max_labels: int = 200_000
) -> ImportanceModel:
    """Fit an importance model on `docs`. `labels` provides `doc_id` and a boolean `good` for a subset of them.

    The raw model uses all documents. The target model and the weight threshold use at most
    `max_labels` labels, sampled by hash, which also bounds the broadcast size. Null labels are
    ignored, and an id is good only if all its labels are. With no good labels, every log weight
    is 0. No text is classified as low quality unless negative examples score below positive ones.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "good"])
        .groupBy("doc_id")
        .agg(every("good").alias("good"))
    )
    id_hash = xxhash64(col("doc_id").cast("long"))
    sampled_labels = settle(doc_labels.orderBy(id_hash, "doc_id").limit(max_labels))
    in_target = col("good") & (id_hash % _HELD_OUT_ONE_IN != 0)
    texts = select_id_and_text(docs)
    log_ratios = _fit_log_ratios(
        texts.join(broadcast(sampled_labels.filter(in_target)), "doc_id", "left"),
        buckets,
    )
    held_out_labels = broadcast(sampled_labels.filter(~in_target))
    doc_weights = compute_log_weights(
        texts.join(held_out_labels, "doc_id", "left_semi"), log_ratios
    )
    return ImportanceModel(
        log_ratios, _fit_weight_threshold(doc_weights.join(held_out_labels, "doc_id"))
    )


def resample(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Score all documents and sample `k`, which defaults to the number that meet the model's weight threshold.

    Returns `doc_id`, `text_hash`, `n_ngrams`, `log_weight`, the noisy `sampling_key`, its `rank`
    and `kept`. Null or empty text has no n-grams and a log weight of 0. Ties are broken by id.
    Duplicate rows and rows with null ids are scored and ranked individually. Other columns are
    ignored, and empty input yields an empty result. The sample depends on `seed`, not on partitioning.
    """
    doc_weights = settle(compute_log_weights(docs, model.log_ratios))
    if k is None:
        k = doc_weights.filter(col("log_weight") >= model.separating_weight).count()
    return gumbel_top_k(doc_weights, k, seed)


def gumbel_top_k(doc_weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Rank all rows by `log_weight` plus Gumbel noise and flag the top `k` as `kept`. Scales to any `k`."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 12) + 0.5
    ) / 2.0**52
    perturbed = doc_weights.withColumn(
        "sampling_key", col("log_weight") - log(-log(uniform))
    )
    ranked = rank_globally(perturbed, "sampling_key", "doc_id")
    return ranked.select(*perturbed.columns, "rank", (col("rank") <= k).alias("kept"))


def filter_resampled(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the full rows selected by `resample`. Duplicate rows are kept only if every copy was selected."""
    rejected_keys = (
        resample(docs, model, k, seed)
        .filter("NOT kept")
        .select(struct("doc_id", "text_hash").alias("key"))
    )
    return (
        with_row_key(docs)
        .join(settle(rejected_keys.distinct()), "key", "left_anti")
        .select("row.*")
    )


def _fit_log_ratios(docs: DataFrame, buckets: int) -> np.ndarray:
    """Return the log ratio of each bucket's probability in `good` texts to its probability in all texts."""
    get_pretokenizer = cache_per_worker(docs.sparkSession, Pretokenizer)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts = np.zeros(buckets, np.int64)
        target_counts = np.zeros(buckets, np.int64)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ngrams, offsets = hash_ngrams(get_pretokenizer(), batch["text"], buckets)
            in_target = np.repeat(
                batch["good"].fill_null(False).to_numpy(zero_copy_only=False),
                np.diff(offsets),
            )
            raw_counts += np.bincount(ngrams, minlength=buckets)
            target_counts += np.bincount(ngrams[in_target], minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.arange(buckets), "raw": raw_counts, "target": target_counts}
        ).filter(raw_counts > 0)

    partial_counts = docs.select("text", "good").mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    log_ratios = np.zeros(buckets)
    if totals := partial_counts.groupBy("bucket").sum("raw", "target").collect():
        bucket_ids, raw_counts, target_counts = np.array(totals).T
        raw_probs = raw_counts / raw_counts.sum()
        prior = _PRIOR_PER_BUCKET * buckets
        log_ratios[bucket_ids] = np.log(
            (target_counts / raw_probs + prior) / (target_counts.sum() + prior)
        )
    return log_ratios


def compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Compute the natural log of each document's importance weight from all of its n-grams."""
    get_model = cache_per_worker(
        docs.sparkSession, lambda: (Pretokenizer(), log_ratios)
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            pretokenizer, ratios = get_model()
            ngrams, offsets = hash_ngrams(pretokenizer, batch["text"], len(ratios))
            n_ngrams = np.diff(offsets)
            log_weight = (
                row_sums(ratios[ngrams], offsets)
                * PASSAGE_NGRAMS
                / np.maximum(n_ngrams, PASSAGE_NGRAMS)
            )
            key_cols = {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]}
            yield pa.record_batch(
                key_cols | {"n_ngrams": n_ngrams, "log_weight": log_weight}
            )

    schema = "doc_id long, text_hash long, n_ngrams long, log_weight double"
    return select_id_and_text(docs, text_hash()).mapInArrow(score_batches, schema)


def hash_ngrams(
    pretokenizer: Pretokenizer, texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and each text's offsets into them.

    Tokens are case-sensitive words, numbers and punctuation. A token equal to either of the previous
    two is replaced with `_REPEAT_MARKER`, so repetition maps to the same feature whichever word repeats.
    """
    pieces, offsets = pretokenizer.split(texts)
    vocab_hashes, vocab_indices = hash_vocabulary(pieces)
    tokens = vocab_hashes[vocab_indices]
    prev_tokens = lag_within_rows(tokens, offsets, first=0)
    tokens[
        (tokens == prev_tokens)
        | (tokens == lag_within_rows(prev_tokens, offsets, first=0))
    ] = _REPEAT_MARKER
    ngrams = np.stack([tokens, extend_ngrams(tokens, tokens, offsets)], axis=1).ravel()
    return (ngrams % buckets).astype(np.int64), 2 * offsets


def _fit_weight_threshold(labelled_weights: DataFrame) -> float:
    """Return the lowest-cost log weight threshold, midway between the last rejected bin and the first kept bin."""
    gain = F.sum(when(col("good"), -_FALSE_REJECT_COST * _HELD_OUT_ONE_IN).otherwise(1))
    # Safe to collect: log weights are bounded and there is at most one row per integer bin.
    bins = sorted(
        labelled_weights.groupBy(floor("log_weight").alias("level"))
        .agg(gain.alias("gain"))
        .collect()
    )
    cumulative_gains = list(accumulate((row.gain for row in bins), initial=0))
    cutoff_idx = cumulative_gains.index(max(cumulative_gains))
    if cutoff_idx in (0, len(bins)):
        return float("-inf")
    return (bins[cutoff_idx - 1].level + 1 + bins[cutoff_idx].level) / 2
