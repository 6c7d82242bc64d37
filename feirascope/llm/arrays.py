"""Arrow and NumPy helpers for work inside tasks.

Ragged data is a flat array with `offsets`: row i owns the values from offsets[i] to offsets[i + 1].
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into even slices of about `size` bytes of text, which bounds working memory."""
    release_memory()
    for batch in batches:
        if batch.num_rows:
            texts = [
                column
                for column in batch.columns
                if column.type in (pa.string(), pa.large_string())
            ]
            ends = np.cumsum(
                sum(pc.binary_length(column).to_numpy() + 1 for column in texts)
            )
            shares = np.linspace(0, ends[-1], -(-ends[-1] // size) + 1)
            for start, stop in pairwise(
                np.unique(np.searchsorted(ends, shares, side="right"))
            ):
                yield batch.slice(start, stop - start)
        release_memory()


def release_memory() -> None:
    """Return freed memory to the system. In a reused worker, every allocator would otherwise keep its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's values; 0 for a row without any."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), np.float64 if values.dtype.kind == "f" else np.int64)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of a contiguous array, cut at byte `offsets`, without copying them."""
    bounds = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and their offsets from 0."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters other than ASCII white space, and each text's offsets into them."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(split).to_numpy())
    empty = pc.binary_length(words).to_numpy() == 0
    return words.filter(~empty), offsets - np.searchsorted(
        np.flatnonzero(empty), offsets
    )


def hash_vocabulary(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of the distinct words, and for every word the position of its hash."""
    coded = pc.dictionary_encode(words)
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)),
        coded.indices.to_numpy(),
    )


def lag_within_rows(values: np.ndarray, offsets: np.ndarray, first: int) -> np.ndarray:
    """Each value's predecessor, or `first` where a row begins."""
    previous = np.roll(values, 1)
    previous[offsets[:-1][np.diff(offsets) > 0]] = first
    return previous


def extend_ngrams(
    ngrams: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """From the hashes of the n-grams that end at each token, those of the (n + 1)-grams. Rows start with padding."""
    context = lag_within_rows(ngrams, offsets, first=1) * np.uint64(0x9E3779B97F4A7C15)
    return (context ^ (context >> 32)) + tokens


class VectorizedCache:
    """Applies a function of strings to whole arrays, computing each distinct string once.

    The cache is two Arrow arrays, a fraction of the size of a dictionary. Beyond `capacity` bytes
    its newer half is dropped, since frequent strings are among the first to be seen.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 64 << 20
    ):
        self._compute = compute
        self._capacity = capacity
        self._keys = pa.array([], pa.binary())
        self._values = compute(self._keys)

    def __call__(self, keys: pa.Array) -> pa.Array:
        coded = pc.dictionary_encode(keys.cast(pa.binary()))
        # Hashing the few new keys and probing with the many old ones is the cheaper way round.
        hits = pc.index_in(self._keys, coded.dictionary).fill_null(-1).to_numpy()
        slots = np.full(len(coded.dictionary), -1)
        slots[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        missing = coded.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self._keys) + np.arange(len(missing))
        self._values = pa.concat_arrays([self._values, self._compute(missing)])
        self._keys = pa.concat_arrays([self._keys, missing])
        found = self._values.take(slots).take(coded.indices)
        while self._keys.nbytes + self._values.nbytes > self._capacity:
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        return found
