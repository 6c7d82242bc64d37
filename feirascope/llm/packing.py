"""Packs training examples into sequences using vector bin packing with three capacity constraints.

Each example consumes tokens, one attention segment, and loss tokens. Sequences are filled using the
dot-product heuristic (Panigrahy et al., 2011): among the examples that still fit, pick the one
whose demand vector has the largest dot product with the remaining capacity.

The pipeline from text to model input is `tokenize_and_chunk`, `assign_chunks_to_sequences`, then `assemble_sequences`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from feirascope.llm.arrays import lengths_to_offsets, slice_text_batches
from feirascope.llm.frames import (
    select_id_and_text,
    settle,
    get_shuffle_partitions,
    sanitize_text,
)
from feirascope.llm.token_ids import (
    ID_BYTES,
    serialize_token_ids,
    broadcast_tokenizer,
    append_eos_token,
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize_and_chunk(
    examples: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    limits: SequenceLimits,
    prompt: Column | str | None = None,
) -> DataFrame:
    """Tokenize each example and split oversized ones into chunks that fit in a sequence.

    An example consists of an optional `prompt`, its `text`, and `eos_id`. Prompt tokens are excluded
    from the loss. Each chunk has `doc_id`, its `start` and `length` within the example's `doc_tokens`,
    its `ids`, and `loss_tokens`, the number of trailing ids included in the loss. No tokens are dropped.

    Null or empty text yields only the EOS id, and a null prompt is treated as empty. Duplicate rows and
    null ids are processed normally, other columns are ignored, and empty input returns an empty result.
    """
    get_tokenizer = broadcast_tokenizer(examples.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            interleaved = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()
            ids, part_offsets = get_tokenizer().encode(
                pa.concat_arrays([batch["prompt"], batch["text"]]).take(interleaved)
            )
            ids, offsets = append_eos_token(ids, part_offsets[::2], eos_id)
            total_lengths = np.diff(offsets)
            prompt_lengths = np.diff(part_offsets)[::2]
            row, start, length, loss_tokens = np.array(
                list(
                    _chunk_boundaries(
                        total_lengths.tolist(), prompt_lengths.tolist(), limits
                    )
                )
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": start,
                    "length": length,
                    "loss_tokens": loss_tokens,
                    "doc_tokens": total_lengths[row],
                    "ids": serialize_token_ids(ids, lengths_to_offsets(length)),
                }
            )

    input_df = select_id_and_text(
        examples, (lit("") if prompt is None else sanitize_text(prompt)).alias("prompt")
    )
    return input_df.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, limits: SequenceLimits, pool_size: int = 4096
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, based on `length` and `loss_tokens`.

    Chunks are randomly distributed into pools of about `pool_size`, which are packed in parallel.
    Pool assignment ignores ids and content, so a large source or duplicate group cannot cause skew, and
    all pools get the same size distribution. Sequence ids are unique but not consecutive. Chunks with
    equal demands are placed in input order. All other columns are preserved.
    """
    chunks = chunks.drop("sequence_id", "offset")
    indexed_df = settle(
        chunks.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("number")
        )
    )
    n_pools = max(1, round(indexed_df.count() / pool_size))

    def pack_group(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        records = pool["piece"].combine_chunks()
        sequence_ids, offsets = pack_pool(
            records.field("length").to_numpy(),
            records.field("loss_tokens").to_numpy(),
            limits,
        )
        return pa.table(
            {
                "piece": records,
                "sequence_id": sequence_ids * n_pools + pool["pool"][0].as_py(),
                "offset": offsets,
            }
        )

    schema = (
        StructType([indexed_df.schema["piece"]])
        .toNullable()
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pooled_df = indexed_df.withColumn("pool", pmod(xxhash64("number"), lit(n_pools)))
    # Rows are small but expensive to process, so set the partition count to prevent size-based coalescing.
    partitioned_df = pooled_df.repartition(
        get_shuffle_partitions(chunks.sparkSession), "pool"
    )
    return (
        partitioned_df.groupBy("pool")
        .applyInArrow(pack_group, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    assigned_chunks: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `ids` padded to the token limit, `n_tokens` and ordered `segments`."""
    segment_fields = ("offset", "length", "loss_tokens", "doc_id", "start")
    sorted_chunks = sort_array(collect_list(struct(*segment_fields, "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(
                ids, limits.tokens * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
            ).alias("ids"),
            "n_tokens",
            transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def pack_pool(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool and return each chunk's zero-based sequence id and offset.

    The plain dot product favors large chunks, which works best when tokens are the binding constraint.
    Normalizing demands to unit length favors chunks proportional to the remaining capacity, which works
    best when the segment limit also binds. Both are tried, and the packing with fewer sequences is returned.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens], axis=1)
    if (demands > capacity).any():
        raise ValueError(
            "a piece exceeds the limits; cut the examples under the same limits first"
        )
    unique_demands, group_ids = np.unique(demands, axis=0, return_inverse=True)
    relative_demands = unique_demands / capacity
    # Weight each dimension by its mean demand across the pool.
    weighted = relative_demands * (demands / capacity).mean(axis=0)
    normalized = relative_demands / np.linalg.norm(
        relative_demands, axis=1, keepdims=True
    )
    packings = [
        _fill_sequences(unique_demands, group_ids, vectors / capacity, capacity)
        for vectors in (weighted, normalized)
    ]
    return min(packings, key=lambda packing: packing[0].max())


def _fill_sequences(
    unique_demands: np.ndarray,
    group_ids: np.ndarray,
    score_vectors: np.ndarray,
    capacity: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily fill sequences one at a time. Chunks with identical demands are grouped and scored once."""
    pending = [[] for _ in unique_demands]
    for chunk_idx in reversed(range(len(group_ids))):
        pending[group_ids[chunk_idx]].append(chunk_idx)
    tokens = unique_demands[:, 0].copy()
    loss_tokens = unique_demands[:, 2].copy()
    available = np.ones(len(unique_demands), bool)
    sequence_ids = np.zeros_like(group_ids)
    offsets = np.zeros_like(group_ids)
    sequence_id, remaining = 0, capacity
    for _ in group_ids:
        fits = available & (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
        if not remaining[1] or not fits.any():
            sequence_id = sequence_id + 1
            remaining = capacity
            fits = available
        best_group = np.where(fits, score_vectors @ remaining, -1).argmax()
        chunk_idx = pending[best_group].pop()
        available[best_group] = bool(pending[best_group])
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            sequence_id,
            capacity[0] - remaining[0],
        )
        remaining = remaining - unique_demands[best_group]
    return sequence_ids, offsets


def _chunk_boundaries(
    total_lengths: list[int], prompt_lengths: list[int], limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, start, length, loss tokens) per chunk, using the fewest chunks that satisfy the limits."""
    for row, (total_length, prompt_length) in enumerate(
        zip(total_lengths, prompt_lengths, strict=True)
    ):
        start = 0
        while start < total_length:
            loss_start = max(start, prompt_length)
            stop = min(
                total_length, start + limits.tokens, loss_start + limits.loss_tokens
            )
            yield row, start, stop - start, max(0, stop - loss_start)
            start = stop
