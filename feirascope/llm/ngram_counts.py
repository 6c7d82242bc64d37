"""Compute corpus-wide n-gram counts and look them up for each document.

No count table is collected or broadcast, and no n-gram is pruned. Documents are stored in blocks
of about a million tokens. Each block sends its distinct n-grams and their local counts to shards
partitioned by n-gram hash. Each shard sums the counts and responds in request order, so responses
need no keys. Pre-aggregating within each block limits skew: the most frequent word puts no more
load on a shard than a word that occurs once in every block.

Words are identified by 64-bit hashes, and longer n-grams by their shard plus 48 additional bits.
"""

from collections.abc import Iterable, Iterator
from enum import IntEnum
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from feirascope.llm.arrays import (
    extend_ngrams,
    from_binary_array,
    from_list_array,
    hash_vocabulary,
    split_words,
    slice_text_batches,
    to_binary_array,
    to_list_array,
)
from feirascope.llm.frames import select_id_and_text, settle, get_shuffle_partitions
from feirascope.llm.planes import PlaneCodec

_BLOCK_TEXT_BYTES = 8 << 20
_SHARD_TOKENS = 1_000_000
_END_OF_TEXT = 0
_TOKEN_CODEC = PlaneCodec(id_bits=32)


class Fold(IntEnum):
    """The data split a document belongs to. Both RETAINED and DELETED count as training data."""

    RETAINED = 0
    DELETED = 1
    UNSEEN = 2


class TokenBlock:
    """A decoded block of document ids, token hashes and per-document offsets into the tokens."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.doc_ids = row["doc_ids"][0].values
        self.offsets = row["offsets"][0].values.to_numpy()
        codes = _TOKEN_CODEC.decompress(row["codes"][0].as_py(), self.offsets[-1])
        self.tokens = np.frombuffer(row["vocabulary"][0].as_buffer(), np.uint64)[codes]

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        hashes = self.tokens
        for _ in range(order - 1):
            hashes = extend_ngrams(hashes, self.tokens, self.offsets)
        return hashes

    def counts(self, order: int, responses: pa.Table) -> np.ndarray:
        """Return the corpus count of the n-gram ending at each token, given the shard responses for this block."""
        order_responses = responses.filter(pc.field("order") == order).sort_by("shard")
        return from_list_array(order_responses["counts"])[0][
            np.unique(self.ngrams(order), return_inverse=True)[1]
        ]


def build_token_blocks(docs: DataFrame, fold: Column) -> DataFrame:
    """Tokenise the documents once and store them as numbered blocks, each containing a single `Fold`.

    Text is split on ASCII whitespace with A-Z lowercased, and each document gets one end-of-text token.
    """
    schema = "fold int, tokens long, doc_ids array<long>, offsets array<long>, vocabulary binary, codes array<binary>"
    blocks = select_id_and_text(docs, fold.alias("fold")).mapInArrow(
        _encode_blocks, schema
    )
    return settle(blocks.withColumn("block", monotonically_increasing_id()))


def count_corpus_ngrams(blocks: DataFrame, max_order: int, tokens: int) -> DataFrame:
    """Return corpus counts for each block's n-grams up to `max_order`. `tokens` is the total token count.

    Each row is one shard's response to one block: `counts` over all training data and, for a block in the
    deleted fold, the `retained` fold's counts. `distinct` sums to the number of distinct training n-grams.
    N-gram orders are processed sequentially so that only one is being shuffled at a time.
    """
    num_shards = max(
        2 * get_shuffle_partitions(blocks.sparkSession), tokens // _SHARD_TOKENS
    )
    orders = range(1, max_order + 1)
    return reduce(
        DataFrame.unionByName,
        [settle(_count_ngrams_by_shard(blocks, order, num_shards)) for order in orders],
    )


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fold_batches = (
        batch.filter(pc.equal(batch["fold"], fold))
        for batch in batches
        for fold in pc.unique(batch["fold"])
    )
    for docs in slice_text_batches(fold_batches, _BLOCK_TEXT_BYTES):
        words, offsets = split_words(pc.ascii_lower(docs["text"]))
        vocabulary, codes = hash_vocabulary(words)
        codes = np.insert(codes + 1, offsets[1:], 0)
        yield pa.record_batch(
            {
                "fold": docs["fold"][:1],
                "tokens": [len(codes)],
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "offsets": [offsets + np.arange(len(offsets))],
                "vocabulary": [np.insert(vocabulary, 0, _END_OF_TEXT).tobytes()],
                "codes": [_TOKEN_CODEC.compress(codes)],
            }
        )


def _count_ngrams_by_shard(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    key_bytes = 8 if order == 1 else 6

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            keys, counts = np.unique(TokenBlock(row).ngrams(order), return_counts=True)
            shard_ids, starts = np.unique(
                (keys >> 32) * num_shards >> 32, return_index=True
            )
            offsets = np.append(starts, len(keys))
            low_bytes = (
                keys.astype("<u8", copy=False)
                .view(np.uint8)
                .reshape(-1, 8)[:, :key_bytes]
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids.astype(np.int32),
                    "block": pa.repeat(row["block"][0], len(shard_ids)),
                    "fold": pa.repeat(row["fold"][0], len(shard_ids)),
                    "keys": to_binary_array(
                        np.ascontiguousarray(low_bytes), offsets * key_bytes
                    ),
                    "counts": to_list_array(counts, offsets),
                }
            )

    def aggregate_shard_counts(requests: pa.Table) -> pa.Table:
        counts, offsets = from_list_array(requests["counts"])
        keys = np.zeros((len(counts), 8), np.uint8)
        keys[:, :key_bytes] = from_binary_array(requests["keys"].combine_chunks())[
            0
        ].reshape(-1, key_bytes)
        key_indices = np.unique(keys.view("<u8").ravel(), return_inverse=True)[1]
        folds = np.repeat(requests["fold"].to_numpy(), np.diff(offsets))
        training_counts = np.bincount(
            key_indices, counts * (folds != Fold.UNSEEN)
        ).astype(np.int64)
        retained_counts = np.bincount(
            key_indices, counts * (folds == Fold.RETAINED)
        ).astype(np.int64)
        deleted_indices = np.flatnonzero(folds == Fold.DELETED)
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "counts": to_list_array(training_counts[key_indices], offsets),
                "retained": to_list_array(
                    retained_counts[key_indices[deleted_indices]],
                    np.searchsorted(deleted_indices, offsets),
                ),
                "distinct": np.where(
                    np.arange(len(requests)) == 0, np.count_nonzero(training_counts), 0
                ),
            }
        )

    requests = blocks.mapInArrow(
        build_requests,
        "shard int, block long, fold int, keys binary, counts array<long>",
    )
    schema = (
        "block long, shard int, counts array<long>, retained array<long>, distinct long"
    )
    return (
        requests.groupBy("shard")
        .applyInArrow(aggregate_shard_counts, schema)
        .withColumn("order", lit(order))
    )
