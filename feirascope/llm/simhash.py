"""Near-duplicate detection with SimHash (Charikar, 2002): fingerprints within a small Hamming distance are linked.

Texts are scanned once. All later steps operate on distinct fingerprints, so any number of
exact duplicates collapses to a single search key.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from feirascope.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    row_sums,
    split_words,
    slice_text_batches,
)
from feirascope.llm.components import connected_components
from feirascope.llm.frames import select_id_and_text, settle, text_hash, with_row_key
from feirascope.llm.hamming_trie import build_hamming_edges

# Matches the seed of Spark's `xxhash64`, so shingle hashes can be reproduced in SQL.
_SEED = 42
_SLICE_BYTES = 1 << 19


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the smallest id in its cluster.

    Clusters are connected components of fingerprints that differ in at most `max_distance` bits. Null, empty and
    blank texts have fingerprint 0 and are clustered normally. Duplicate rows and null ids each produce one row, and a
    cluster with only null ids has a null `component_id`. Other columns are ignored, and empty input returns an empty result.
    """
    members_df = _assign_clusters(docs, shingle_words, max_distance)
    component_ids_df = settle(
        members_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return members_df.join(component_ids_df, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id (nulls last), preserving all columns.

    Duplicates are identified using only row keys, so the texts go through one anti join and no aggregation.
    """
    members_df = _assign_clusters(docs, shingle_words, max_distance)
    key = struct("doc_id", "text_hash").alias("key")
    canonical_df = members_df.groupBy("root").agg(
        F.min(struct(isnull("doc_id"), key))["key"].alias("key")
    )
    key_counts_df = (
        members_df.groupBy(key)
        .count()
        .join(canonical_df.selectExpr("key", "true AS leads"), "key", "left")
    )
    duplicate_keys_df = settle(key_counts_df.filter("leads IS NULL OR count > 1"))
    keyed_df = with_row_key(docs)
    deduped_df = keyed_df.join(duplicate_keys_df, "key", "left_anti")
    # Exact duplicates of a canonical row share its key, so the anti join drops them all. Add one back.
    if not (restore_keys_df := duplicate_keys_df.filter("leads")).isEmpty():
        deduped_df = deduped_df.unionByName(
            keyed_df.join(restore_keys_df, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduped_df.select("row.*")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash as a bitwise majority vote over its XXH64 shingle hashes. Ties resolve to 0.

    A shingle is `shingle_words` consecutive words, or all words of a shorter text, ASCII-lowercased
    and joined by single spaces. Every occurrence of a shingle is counted.
    """
    words, text_offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = from_binary_array(words)
    joined = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_offsets = word_offsets + np.arange(len(word_offsets))

    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    shingle_starts = np.arange(shingle_offsets[-1]) + np.repeat(
        text_offsets[:-1] - shingle_offsets[:-1], n_shingles
    )
    shingle_stops = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    spans = zip(
        word_offsets[shingle_starts].tolist(),
        (word_offsets[shingle_stops] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [xxh64_intdigest(joined[start:stop], _SEED) for start, stop in spans], np.uint64
    ).view(np.int64)

    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * row_sums(hashes >> bit & 1, shingle_offsets) > n_shingles
        ).astype(np.int64) << bit
    return fingerprints


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, text hash and fingerprint, plus the `root` fingerprint that identifies its cluster."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance at least 0"
        )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            fingerprints = pa.array(compute_fingerprints(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    hashed_df = settle(
        select_id_and_text(docs, text_hash()).mapInArrow(
            fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
        )
    )
    keys_df = settle(hashed_df.select(col("fingerprint").alias("key")).distinct())
    roots_df = connected_components(
        build_hamming_edges(keys_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return hashed_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
