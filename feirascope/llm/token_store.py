"""Store a corpus as compressed token ids, sorted by `doc_id`, with random access.

    <store_path>/shards/*.planes    consecutive chunks, each with one Zstandard frame per plane
    <store_path>/index/             Parquet, one row per shard

Documents never span shards. A shard's token ids are split into chunks of `chunk_ids` (only the last
may be shorter), and each chunk is transposed into planes (see `planes.py`). An index row contains the
shard's `file`, its global token offset `start`, its `n_ids`, the `doc_ids` and `doc_offsets` of its
documents, its codec settings, and the chunk index `frame_offsets` (the byte offset of each frame).

Each task attempt writes uniquely named files, and Spark commits the index rows of only one attempt.
A failed or speculative task can therefore leave an orphaned file, but cannot corrupt the store.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from feirascope.llm.arrays import lengths_to_offsets, slice_text_batches
from feirascope.llm.frames import (
    select_id_and_text,
    settle,
    get_shuffle_partitions,
    text_hash,
)
from feirascope.llm.planes import PlaneCodec
from feirascope.llm.token_ids import (
    serialize_token_ids,
    broadcast_tokenizer,
    append_eos_token,
)
from feirascope.sources import filesystem

_SHARD_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "chunk_ids": pa.int64(),
        "id_bits": pa.int64(),
        "plane_bits": pa.int64(),
        "frame_offsets": pa.list_(pa.int64()),
    }
)
# Keeps an index row small even if the documents are tiny.
_MAX_SHARD_DOCUMENTS = 1 << 18
_READ_BATCH_TOKENS = 1 << 21


def write_token_store(
    docs: DataFrame,
    store_path: str,
    tokenizer_file: str | Path,
    eos_id: int,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    shard_ids: int = 1 << 26,
) -> None:
    """Tokenize each document in full, append `eos_id`, and write a store to `store_path`, which must not exist.

    A shard is closed once it reaches `shard_ids` tokens. `store_path` may be on any filesystem that both
    Spark and PyArrow can access. Null or empty text is encoded as the EOS token alone. Null document ids
    sort first, ties on `doc_id` are broken by text hash, and duplicate rows are preserved. Other columns
    are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, store_path):
        raise FileExistsError(f"{store_path} exists already")
    get_tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    shards_uri = filesystem.arrow_uri(spark, f"{store_path}/shards")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (
                batch["doc_id"],
                *append_eos_token(*get_tokenizer().encode(batch["text"]), eos_id),
            )
            for batch in slice_text_batches(batches)
        )
        start = 0
        for first_batch in encoded:
            codec = PlaneCodec(
                max(get_tokenizer().max_id, eos_id).bit_length(), plane_bits
            )
            shard = _write_shard(
                chain([first_batch], encoded), shards_uri, codec, chunk_ids, shard_ids
            )
            yield pa.RecordBatch.from_pylist(
                [shard | {"start": start}], _SHARD_INDEX_SCHEMA
            )
            start += shard["n_ids"]

    sort_keys = ("doc_id", "text_hash")
    sorted_docs = (
        select_id_and_text(docs, text_hash())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = settle(
        sorted_docs.mapInArrow(
            write_partition, from_arrow_schema(_SHARD_INDEX_SCHEMA)
        ).withColumn("task", spark_partition_id())
    )
    # One row per shuffle partition, regardless of corpus size.
    task_totals = shards.groupBy("task").agg(F.sum("n_ids").alias("ids"))
    task_offsets = task_totals.selectExpr(
        "task", "sum(ids) OVER (ORDER BY task) - ids AS ids_before"
    )
    index = shards.join(broadcast(task_offsets), "task").withColumn(
        "start", col("start") + col("ids_before")
    )
    index.select(*_SHARD_INDEX_SCHEMA.names).write.parquet(f"{store_path}/index")


def read_token_store(
    spark: SparkSession, store_path: str, doc_ids: range | None = None
) -> DataFrame:
    """Read one row per document, with its `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    If a contiguous range of `doc_ids` is given, only the chunks containing those documents are read.
    """
    shards_uri = filesystem.arrow_uri(spark, f"{store_path}/shards")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            yield from _read_documents(shard, shards_uri, doc_ids)

    index = spark.read.parquet(f"{store_path}/index")
    if doc_ids is not None:
        index = index.where(
            exists(
                "doc_ids",
                lambda doc_id: doc_id.between(doc_ids.start, doc_ids.stop - 1),
            )
        )
    partitioned_index = index.repartitionByRange(get_shuffle_partitions(spark), "start")
    return partitioned_index.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_ids(file: pa.NativeFile, shard: dict, start: int, stop: int) -> np.ndarray:
    """Read a shard's token ids in `[start, stop)`, given its open file and index row. Does not require Spark."""
    codec = PlaneCodec(shard["id_bits"], shard["plane_bits"])
    chunk_size = shard["chunk_ids"]
    chunks = []
    for chunk_index in range(start // chunk_size, -(-stop // chunk_size)):
        bounds = shard["frame_offsets"][
            chunk_index * codec.planes : (chunk_index + 1) * codec.planes + 1
        ]
        data = file.read_at(bounds[-1] - bounds[0], bounds[0])
        frames = [
            data[begin - bounds[0] : end - bounds[0]] for begin, end in pairwise(bounds)
        ]
        chunks.append(
            codec.decompress(
                frames, min(chunk_size, shard["n_ids"] - chunk_index * chunk_size)
            )
        )
    return np.concatenate(chunks)[start % chunk_size :][: stop - start]


def _write_shard(
    encoded: Iterable[tuple],
    uri: str,
    codec: PlaneCodec,
    chunk_ids: int,
    shard_ids: int,
) -> dict:
    """Stream batches of (doc ids, token ids, offsets) into a new shard until it is full, and return its index row."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)
    filename = f"{uuid.uuid4().hex}.planes"
    doc_ids, doc_lengths, frame_sizes = [], [], []
    buffer, n_ids = np.empty(0, np.uint32), 0
    with fs.open_output_stream(f"{path}/{filename}") as file:
        for batch_doc_ids, token_ids, offsets in encoded:
            doc_ids += batch_doc_ids.to_pylist()
            doc_lengths.append(np.diff(offsets))
            buffer, n_ids = np.concatenate([buffer, token_ids]), n_ids + len(token_ids)
            while len(buffer) > chunk_ids:
                frame_sizes += map(file.write, codec.compress(buffer[:chunk_ids]))
                buffer = buffer[chunk_ids:]
            if n_ids >= shard_ids or len(doc_ids) >= _MAX_SHARD_DOCUMENTS:
                break
        frame_sizes += map(file.write, codec.compress(buffer))
    return {
        "file": filename,
        "n_ids": n_ids,
        "doc_ids": doc_ids,
        "doc_offsets": lengths_to_offsets(np.concatenate(doc_lengths)),
        "chunk_ids": chunk_ids,
        "id_bits": codec.id_bits,
        "plane_bits": codec.plane_bits,
        "frame_offsets": lengths_to_offsets(np.array(frame_sizes)),
    }


def _read_documents(
    shard: dict, uri: str, doc_id_range: range | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.array(shard["doc_ids"], pa.int64())
    offsets = np.array(shard["doc_offsets"])
    indices = np.arange(len(doc_ids))
    if doc_id_range is not None:
        in_range = pc.and_(
            pc.greater_equal(doc_ids, doc_id_range.start),
            pc.less(doc_ids, doc_id_range.stop),
        )
        indices = indices[pc.indices_nonzero(in_range).to_numpy()]
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{path}/{shard['file']}") as file:
        for batch_indices in np.split(
            indices, np.flatnonzero(np.diff(offsets[indices] // _READ_BATCH_TOKENS)) + 1
        ):
            bounds = offsets[batch_indices[0] : batch_indices[-1] + 2]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(batch_indices),
                    "start": shard["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": serialize_token_ids(
                        read_ids(file, shard, bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }
            )
