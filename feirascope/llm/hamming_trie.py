"""Hamming-distance self-join of 64-bit keys, using a dual-tree traversal of a binary trie.

Each node is a key prefix. The traversal starts with the root paired with itself and expands each node
pair into its child pairs, accumulating the Hamming distance between the two prefixes. A pair and its
descendants are pruned as soon as that distance exceeds the maximum.

The trie is dense near the root, so the pair count there multiplies with each extra bit of distance.
But if two matching keys differ by more than half the maximum in their first half, they differ by less
than half in the second. The join therefore runs two traversals, one with the key halves swapped, each
with a lower limit on the first half. At distance 2 with subtries at depth 24, a key is replicated to
26 node pairs rather than 301.

Spark traverses the top of the trie, a few levels per join, until both nodes of a pair are small enough
for one task to finish locally. Skewed branches are split further, so no task holds more than two
bounded subtries regardless of the key distribution, and no match is missed.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    explode,
    lit,
    shiftrightunsigned,
)

from feirascope.llm.components import find_local_roots
from feirascope.llm.frames import settle, get_shuffle_partitions

_KEY_BITS = 64
_PREFIX_BITS = _KEY_BITS // 2
_LEVELS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 1 << 16
_NODE_KEY = ["swapped", "node"]
_PAIR_KEY = ["swapped", "left", "right"]


def build_hamming_edges(
    keys: DataFrame, max_distance: int, subtrie_size: int = 1 << 15
) -> DataFrame:
    """Return edges (node, other) connecting exactly the `key`s reachable in steps of at most `max_distance` bits.

    `keys` must be distinct, and materialized because it is read several times. Each task emits a
    spanning forest of its matching pairs instead of the pairs themselves.
    """

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                batch["swapped"].to_pylist(),
                batch["left_keys"],
                batch["right_keys"],
                strict=True,
            )
            for swapped, *sides in pairs:
                left, right = (side.values.to_numpy().view(np.uint64) for side in sides)
                matches = np.stack(
                    find_hamming_pairs(
                        left,
                        right,
                        max_distance,
                        _max_prefix_distance(max_distance, swapped),
                    )
                )
                if swapped:
                    matches = matches << _PREFIX_BITS | matches >> _PREFIX_BITS
                nodes, endpoints = np.unique(
                    matches.view(np.int64), return_inverse=True
                )
                yield pa.record_batch(
                    {
                        "node": nodes,
                        "other": nodes[find_local_roots(len(nodes), *endpoints)],
                    }
                )

    pairs = reduce(
        DataFrame.unionByName, _subtrie_pairs(keys, max_distance, subtrie_size)
    )
    repartitioned = pairs.repartition(
        get_shuffle_partitions(keys.sparkSession), *_PAIR_KEY
    )
    return repartitioned.mapInArrow(find_edges, "node long, other long")


def find_hamming_pairs(
    left_keys: np.ndarray,
    right_keys: np.ndarray,
    max_distance: int,
    max_prefix_distance: int = _PREFIX_BITS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs of unsigned keys with left < right and a Hamming distance of at most `max_distance`.

    At most `max_prefix_distance` of the differing bits may be in the first half of the keys.
    The traversal is depth-first and processes node pairs in bounded batches. When both nodes
    contain a single key, the keys are compared directly.
    """
    left, right = _Trie(left_keys), _Trie(right_keys)
    matches = [np.empty((2, 0), np.uint64)]
    root = np.zeros(1, np.int32)
    stack = [(0, root, root, np.zeros(1, np.int8))]
    while stack:
        depth, a, b, distances = stack.pop()
        (a_low, a_high, a_children), (b_low, b_high, b_children) = left.level(
            depth
        ), right.level(depth)
        low, high = a_low[a], b_high[b]
        is_ordered = low < high
        is_leaf_pair = (low == a_high[a]) & (b_low[b] == high)
        is_match = (
            is_ordered & is_leaf_pair & (np.bitwise_count(low ^ high) <= max_distance)
        )
        is_match &= (
            np.bitwise_count((low ^ high) >> _PREFIX_BITS) <= max_prefix_distance
        )
        matches.append(np.stack([low[is_match], high[is_match]]))
        internal_idx = np.flatnonzero(is_ordered & ~is_leaf_pair)
        # Expand into the four child pairs, ordered by next bits: 00, 01, 10 and 11.
        a = np.repeat(a_children[:, a[internal_idx]], 2, axis=0).ravel()
        b = np.tile(b_children[:, b[internal_idx]], (2, 1)).ravel()
        distances = (
            distances[internal_idx] + np.array([[0], [1], [1], [0]], np.int8)
        ).ravel()
        distance_limit = (
            min(max_prefix_distance, max_distance)
            if depth < _PREFIX_BITS
            else max_distance
        )
        candidate_idx = np.flatnonzero(
            (a >= 0) & (b >= 0) & (distances <= distance_limit)
        )
        for start in range(0, len(candidate_idx), _PAIR_BATCH_SIZE):
            batch_idx = candidate_idx[start : start + _PAIR_BATCH_SIZE]
            stack.append((depth + 1, a[batch_idx], b[batch_idx], distances[batch_idx]))
    return tuple(np.concatenate(matches, axis=1))


def _max_prefix_distance(max_distance: int, swapped: bool) -> int:
    """Return a traversal's first-half distance limit. Exceeding it in both traversals takes `max_distance` + 1 bits."""
    return (max_distance - swapped) // 2


class _Trie:
    """An array-backed binary trie over sorted keys. Levels are built lazily on first access."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.sort(keys)
        self._levels = {}

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the min key, max key and child indices by bit (-1 if absent) of each node at `depth`."""
        if depth not in self._levels:
            starts = self._node_starts(depth)
            child_starts = self._node_starts(min(depth + 1, _KEY_BITS))
            bits = self._keys[child_starts] >> max(_KEY_BITS - 1 - depth, 0) & 1
            children = np.full((2, len(starts)), -1, np.int32)
            children[bits, np.searchsorted(starts, child_starts, side="right") - 1] = (
                np.arange(len(child_starts))
            )
            self._levels[depth] = (
                self._keys[starts],
                self._keys[np.append(starts[1:], len(self._keys)) - 1],
                children,
            )
        return self._levels[depth]

    def _node_starts(self, depth: int) -> np.ndarray:
        prefix_mask = np.uint64((1 << _KEY_BITS) - (1 << _KEY_BITS - depth))
        return np.append(
            0, np.flatnonzero((self._keys[1:] ^ self._keys[:-1]) & prefix_mask) + 1
        )


def _subtrie_pairs(
    keys: DataFrame, max_distance: int, subtrie_size: int
) -> Iterator[DataFrame]:
    """Yield candidate node pairs and their keys at the first depth where both nodes fit within `subtrie_size`."""
    fan_out = 1 << _LEVELS_PER_JOIN
    flip_masks = [mask for mask in range(fan_out) if mask.bit_count() <= max_distance]
    prefix_limit_sql = f"if(swapped, {_max_prefix_distance(max_distance, True)}, {_max_prefix_distance(max_distance, False)})"
    swapped_key_sql = (
        f"shiftleft(key, {_PREFIX_BITS}) | shiftrightunsigned(key, {_PREFIX_BITS})"
    )
    keys = keys.selectExpr(
        f"stack(2, false, key, true, {swapped_key_sql}) AS (swapped, key)"
    )
    frontier_pairs = keys.sparkSession.sql(
        "SELECT explode(array(false, true)) AS swapped, 0L AS left, 0L AS right"
    )
    for depth in range(_LEVELS_PER_JOIN, _KEY_BITS + 1, _LEVELS_PER_JOIN):
        node_keys = keys.withColumn(
            "node", shiftrightunsigned("key", _KEY_BITS - depth)
        )
        nodes = settle(
            node_keys.groupBy(*_NODE_KEY).agg(
                (count("*") <= subtrie_size).alias("small")
            )
        )
        child_pairs = (
            frontier_pairs.select("*", explode(lit(list(range(fan_out)))).alias("bits"))
            .select("*", explode(lit(flip_masks)).alias("flip"))
            .selectExpr(
                "swapped",
                f"shiftleft(left, {_LEVELS_PER_JOIN}) | bits AS left",
                f"shiftleft(right, {_LEVELS_PER_JOIN}) | (bits ^ flip) AS right",
                "left != right OR bits <= (bits ^ flip) AS in_order",
            )
            .filter(
                f"in_order AND bit_count(left ^ right) <= {prefix_limit_sql if depth <= _PREFIX_BITS else max_distance}"
            )
        )
        pairs = _join_both_nodes(child_pairs, nodes, "small")
        subtries = (
            node_keys.join(nodes.filter("small"), _NODE_KEY, "left_semi")
            .groupBy(*_NODE_KEY)
            .agg(collect_list("key"))
        )
        yield _join_both_nodes(
            pairs.filter("left_small AND right_small"), subtries, "keys"
        )
        if nodes.filter("NOT small").isEmpty():
            return
        frontier_pairs = settle(
            pairs.filter("NOT (left_small AND right_small)").select(*_PAIR_KEY)
        )
        frontier_nodes = frontier_pairs.select(
            "swapped", explode(array("left", "right")).alias("node")
        ).distinct()
        keys = settle(
            node_keys.join(frontier_nodes, _NODE_KEY, "left_semi").drop("node")
        )


def _join_both_nodes(
    pairs: DataFrame, node_values: DataFrame, suffix: str
) -> DataFrame:
    """Inner join (swapped, node, value) rows to both nodes of each pair, dropping pairs with an unmatched node."""
    pairs = pairs.select(*_PAIR_KEY)
    for side in ("left", "right"):
        pairs = pairs.join(
            node_values.toDF("swapped", side, f"{side}_{suffix}"), ["swapped", side]
        )
    return pairs
