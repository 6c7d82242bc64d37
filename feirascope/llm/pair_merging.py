"""Applies BPE merges to a single pre-token of any length in O(n log n) time."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

_SINGLE_BYTES = [bytes([value]) for value in range(256)]


def merge_pairs(
    pretoken: bytes, ranks: Mapping[tuple[bytes, bytes], int]
) -> tuple[list[bytes | None], int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until no ranked pair remains.

    Returns the symbols at their byte positions, with None in between, and the number of merges.
    Symbols are stored in a doubly linked list and candidate pairs in a min-heap. Stale heap entries
    are deleted lazily: an entry is skipped if its rank no longer matches when it is popped.
    """
    get_rank = ranks.get
    # The trailing None is a sentinel: it follows the last symbol and, at index -1, precedes the first.
    symbols = [*map(_SINGLE_BYTES.__getitem__, pretoken), None]
    prev_links = list(range(-1, len(pretoken)))
    next_links = list(range(1, len(pretoken) + 1))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return symbols, n_merges
