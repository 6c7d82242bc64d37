"""Byte-level BPE encoding and decoding from a rank file, producing the same token ids as tiktoken.

Texts are split by `Pretokenizer`. BPE merges run once per distinct piece per Python worker, and
later occurrences are cache lookups. Neither encoding nor decoding requires a shuffle.
"""

import base64
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, make_valid_utf8

from feirascope.llm.arrays import (
    VectorizedCache,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    slice_text_batches,
    to_binary_array,
    to_list_array,
)
from feirascope.llm.frames import select_id_and_text, cache_per_worker
from feirascope.llm.pair_merging import merge_pairs
from feirascope.llm.pretokenizer import Pretokenizer

_SLICE_BYTES = 2 << 20
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


class ByteBpe:
    """Byte-level BPE tokenizer built from a rank file of "<base64 token> <rank>" lines. A token's rank is its id."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        # Two tokens can merge if their concatenation is also a token, whose rank is the merge rank.
        self._ranks = {
            (token[:split_idx], token[split_idx:]): rank
            for token, rank in self._ids.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in self._ids and token[split_idx:] in self._ids
        }
        tokens = {rank: token for token, rank in self._ids.items()}
        self._unknown = max(tokens) + 1
        self._spellings = pa.array(
            [tokens.get(rank, _REPLACEMENT) for rank in range(self._unknown + 1)]
        )
        self._lengths = pc.binary_length(self._spellings).to_numpy()
        self._pretokenizer = Pretokenizer()
        self._merged = VectorizedCache(self._merge, capacity=48 << 20)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, text_offsets = self._pretokenizer.split(texts)
        ids, piece_offsets = from_list_array(self._merged(pieces))
        return to_list_array(ids, piece_offsets[text_offsets])

    def offsets(self, encoded: pa.ListArray) -> pa.ListArray:
        """Return each token's starting byte offset within its text."""
        ids, row_offsets = from_list_array(encoded)
        byte_offsets = lengths_to_offsets(self._lengths[ids])
        return to_list_array(
            (
                byte_offsets[:-1]
                - np.repeat(byte_offsets[row_offsets[:-1]], np.diff(row_offsets))
            ).astype(np.int32),
            row_offsets,
        )

    def decode(self, encoded: pa.ListArray) -> pa.BinaryArray:
        ids, row_offsets = from_list_array(encoded)
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, byte_offsets = from_binary_array(self._spellings.take(lookup_ids))
        return to_binary_array(data, byte_offsets[row_offsets])

    def _merge(self, pieces: pa.Array) -> pa.Array:
        merged = (
            [piece] if piece in self._ids else merge_pairs(piece, self._ranks)[0]
            for piece in pieces.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [[self._ids[token] for token in tokens if token] for tokens in merged],
            pa.list_(pa.int32()),
        )


def encode_documents(
    docs: DataFrame, rank_file: str | Path, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document in full, returning `doc_id`, token `ids` and their starting byte `offsets`.

    The offsets map any token span to the bytes it decodes to. With `round_trip`, the ids are also
    decoded into the binary column `decoded`. Special tokens are treated as ordinary text.
    Null or empty text produces no ids. Rows are encoded independently, so duplicate rows and null
    ids pass through, extra columns are ignored and empty input produces an empty result. Among
    pairs of equal rank, the leftmost merges first.
    """
    get_tokenizer = _broadcast_vocabulary(docs.sparkSession, rank_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids = get_tokenizer().encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "offsets": get_tokenizer().offsets(ids),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": get_tokenizer().decode(ids)} if round_trip else {})
            )

    schema = "doc_id long, ids array<int>, offsets array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return select_id_and_text(docs).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `decoded` bytes and their `text`.

    A null list is treated as empty. Null or unknown ids decode to the replacement character. Invalid
    UTF-8 is also replaced in `text`, for example when a token span ends in the middle of a character.
    """
    get_tokenizer = _broadcast_vocabulary(encoded.sparkSession, rank_file)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": get_tokenizer().decode(batch["ids"]),
                }
            )

    ids = expr(
        "transform(coalesce(ids, array()), id -> coalesce(try_cast(id AS int), -1))"
    )
    normalized = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    decoded = normalized.mapInArrow(decode, "doc_id long, decoded binary")
    return decoded.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


def _broadcast_vocabulary(
    spark: SparkSession, rank_file: str | Path
) -> Callable[[], ByteBpe]:
    content = Path(rank_file).read_bytes()
    return cache_per_worker(spark, lambda: ByteBpe(content))
