"""Counts byte-level BPE tokens without materializing token ids.

Each merge combines two symbols into one, so a pre-token's token count is its byte length minus its merge count.
This requires only the merge ranks, and the cache stores one count per distinct pre-token.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feirascope.llm.arrays import (
    VectorizedCache,
    lengths_to_offsets,
    row_sums,
    slice_text_batches,
)
from feirascope.llm.frames import select_id_and_text, cache_per_worker
from feirascope.llm.pair_merging import merge_pairs
from feirascope.llm.pretokenizer import Pretokenizer

_SLICE_BYTES = 2 << 20


class TokenCounter:
    """Counts tokens using `merges`, given in priority order. Each occurrence of a special token counts as one."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[str] = ()
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._pretokenizer = Pretokenizer()
        self._counted = VectorizedCache(self._count_pieces, capacity=48 << 20)

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._special:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self._special)
        n_parts = pc.list_value_length(parts).to_numpy()
        return (
            row_sums(self._count_ordinary(parts.flatten()), lengths_to_offsets(n_parts))
            + n_parts
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens, offsets = self._pretokenizer.split(texts)
        return row_sums(self._counted(pretokens).to_numpy(), offsets)

    def _count_pieces(self, pretokens: pa.Array) -> pa.Array:
        counts = [
            len(pretoken) - merge_pairs(pretoken, self._ranks)[1]
            for pretoken in pretokens.to_numpy(zero_copy_only=False)
        ]
        return pa.array(counts, pa.int32())


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each full text, in one pass without a shuffle.

    Counts match the tokenizers library for a byte-level BPE `tokenizer_file`, with no BOS or EOS
    tokens added. Both counts are 0 for null or empty text. Rows are counted independently, so duplicate
    rows and null ids pass through. Other columns are ignored, and empty input returns an empty result.
    Among pairs of equal rank, the leftmost is merged first.
    """
    merges, special_tokens = read_merges(tokenizer_file)
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: TokenCounter(merges, special_tokens)
    )

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = get_counter().count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_id_and_text(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def read_merges(
    tokenizer_file: str | Path,
) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Read a tokenizer file and return its merges, as byte pairs in priority order, and its special tokens."""
    config = json.loads(Path(tokenizer_file).read_bytes())
    if not _is_plain_byte_level(config):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    # Byte-level BPE maps printable bytes to themselves and the rest to consecutive code points from U+0100.
    printable = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(printable)), start=256)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [
        tuple(symbol.translate(byte_decoder).encode("latin-1") for symbol in pair)
        for pair in pairs
    ]
    return merges, [token["content"] for token in config["added_tokens"]]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
