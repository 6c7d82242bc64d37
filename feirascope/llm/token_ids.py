"""Encodes batches of texts as token ids using the tokenizers library.

Token ids are passed between operators in binary columns as little-endian unsigned 32-bit integers.
Deserialize them with `numpy.frombuffer(ids, "<u4")`.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feirascope.llm.arrays import (
    VectorizedCache,
    from_binary_array,
    from_list_array,
    split_words,
    to_binary_array,
    to_list_array,
)
from feirascope.llm.frames import cache_per_worker

ID_BYTES = 4
_WORDS_PER_CALL = 128
_DELIMITER = "~"
_TRAILING_PUNCTUATION = ".,"
_SEPARATOR_PROBE_TEXT = " One, two\tthree\n4\x0bfive's\x0csix\r\n  (seven) . "
_ID_LIST_TYPE = pa.list_(pa.uint32())


class BatchTokenizer:
    """Encodes full texts without adding special tokens, truncating or padding.

    If the tokenizer drops whitespace and splits off punctuation, a word's ids do not depend on its
    context. In that case each distinct word is encoded once per Python worker and cached, which is
    many times faster. Otherwise, texts are passed to the tokenizer directly.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.max_id = max(self._tokenizer.get_vocab().values())
        self._divider = self._ids(_DELIMITER)
        self._word_ids = (
            VectorizedCache(self._encode_words) if self._words_stand_alone() else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and each text's offsets into them."""
        if self._word_ids is None:
            return from_list_array(
                pa.array(map(self._ids, texts.to_pylist()), _ID_LIST_TYPE)
            )
        words, text_offsets = split_words(texts)
        dict_encoded = pc.dictionary_encode(words)
        ids, part_offsets = from_list_array(
            self._word_ids(_split_trailing_punctuation(dict_encoded.dictionary))
        )
        ids, word_offsets = from_list_array(
            to_list_array(ids, part_offsets[::2]).take(dict_encoded.indices)
        )
        return ids, word_offsets[text_offsets]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _words_stand_alone(self) -> bool:
        pretokenizer = self._tokenizer.pre_tokenizer
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return (
            pretokenizer is not None
            and all(
                len(pretokenizer.pre_tokenize_str(f"word{punct}")) == 2
                for punct in _TRAILING_PUNCTUATION
            )
            and self._ids(_SEPARATOR_PROBE_TEXT)
            == [i for word in _SEPARATOR_PROBE_TEXT.split() for i in self._ids(word)]
            and not any(
                char.isspace() or char in _TRAILING_PUNCTUATION
                for char in added_token_chars
            )
            and len(self._divider) == 1
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        return pa.concat_arrays(
            map(
                self._encode_together,
                np.array_split(words, 1 + len(words) // _WORDS_PER_CALL),
            )
        )

    def _encode_together(self, words: np.ndarray) -> pa.Array:
        """Encode delimiter-separated words in one call. Fall back to per-word calls if any word yields the delimiter id."""
        ids = np.array(
            self._ids("".join(f"{word} {_DELIMITER} " for word in words)), np.uint32
        )
        word_ends = np.flatnonzero(ids == self._divider[0])
        if len(word_ends) != len(words):
            return pa.array(map(self._ids, words), _ID_LIST_TYPE)
        return to_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | Path
) -> Callable[[], BatchTokenizer]:
    """Return a getter for a tokenizer cached per worker. The file only needs to exist on the submitting machine."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return cache_per_worker(spark, lambda: BatchTokenizer(tokenizer_json))


def append_eos_token(
    ids: np.ndarray, offsets: np.ndarray, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(np.ascontiguousarray(ids, "<u4"), offsets * ID_BYTES)


def _split_trailing_punctuation(words: pa.Array) -> pa.BinaryArray:
    """Split each word in two. The second part is its trailing punctuation mark if it follows an ASCII letter, else empty."""
    data, offsets = from_binary_array(words)
    has_punct = pc.match_substring_regex(
        words, f"[A-Za-z][{_TRAILING_PUNCTUATION}]$"
    ).to_numpy(zero_copy_only=False)
    return to_binary_array(
        data, np.insert(offsets, np.arange(1, len(offsets)), offsets[1:] - has_punct)
    )
