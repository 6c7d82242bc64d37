"""Similarity search over unit vectors using query-aware LSH with collision counting (Huang et al., 2015).

For two vectors at distance d, the difference between their Gaussian random projections is N(0, d^2).
They collide in a projection if one falls within a window centred on the other. Similar pairs collide
in most projections and unrelated pairs in few, so cosine similarity is only checked for candidate
pairs with enough collisions.

Sorting an entire large group would leave a fixed fraction of it in every window. Each group is therefore
first partitioned into cells (LSH buckets) by random hyperplanes, over several independent rounds, and
collisions are counted within each cell. In both steps, the probability of missing a pair depends only
on its angle, which is used to calibrate the collision threshold and the number of rounds.
"""

import math
from dataclasses import dataclass

import numpy as np

# Half-width of the collision window, as a multiple of the distance between two vectors at the threshold.
_WINDOW = 1.5


@dataclass(frozen=True)
class LshSearchConfig:
    """LSH search settings. A pair with cosine similarity `threshold` is found with probability at least `recall`.

    Recall is higher for more similar pairs. Groups are partitioned into cells of about `cell_size` vectors.
    """

    threshold: float
    recall: float = 0.999
    projections: int = 32
    cell_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
            and self.cell_size > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, with 1 to 255 projections"
            )

    @property
    def _allowed_miss(self) -> float:
        """The false negative rate allowed in each of the two steps, partitioning and collision counting."""
        return (1 - self.recall) / 2

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that meets the recall target for a pair at the threshold. Counts are binomial."""
        p = math.erf(_WINDOW / math.sqrt(2))
        n = self.projections
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return int(np.searchsorted(np.cumsum(pmf), self._allowed_miss, side="right"))

    def cuts(self, group_size: int) -> int:
        """Return the number of hyperplanes needed to split a group into cells of about `cell_size` vectors."""
        return (max(group_size - 1, 0) // self.cell_size).bit_length()

    def rounds(self, cuts: int) -> int:
        """Return the number of rounds needed for a pair at the threshold to share a cell with the target probability."""
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** cuts
        return (
            math.ceil(math.log(self._allowed_miss) / math.log(miss_prob)) if cuts else 1
        )

    def cells(self, unit_vectors: np.ndarray, cuts: int) -> np.ndarray:
        """Return the cell id of each vector (row) in each round (column)."""
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (self.rounds(cuts), unit_vectors.shape[1], cuts)
        )
        return np.stack(
            [
                (unit_vectors @ planes > 0) @ (1 << np.arange(cuts))
                for planes in directions
            ],
            axis=1,
        )

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the projections in which each query (row) collides with each candidate (column)."""
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (self.projections, queries.shape[1])
        )
        radius = _WINDOW * math.sqrt(2 - 2 * self.threshold)
        rank_dtype = np.min_scalar_type(len(candidates))
        counts = np.zeros((len(queries), len(candidates)), np.uint8)
        for centres, values in zip(
            directions @ queries.T, directions @ candidates.T, strict=True
        ):
            order = np.argsort(values)
            ranks = np.argsort(order).astype(rank_dtype)
            start = np.searchsorted(
                values[order], centres - radius, side="left"
            ).astype(rank_dtype)[:, None]
            stop = np.searchsorted(
                values[order], centres + radius, side="right"
            ).astype(rank_dtype)[:, None]
            # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
            counts += (ranks - start < stop - start).view(np.uint8)
        return counts

    def links(
        self, queries: np.ndarray, candidates: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the `eligible` pairs that meet both `min_collisions` and the cosine threshold."""
        matches = eligible & (
            self.collisions(queries, candidates) >= self.min_collisions
        )
        row_mask = matches.any(axis=1)
        col_mask = matches.any(axis=0)
        matches[np.ix_(row_mask, col_mask)] &= (
            queries[row_mask] @ candidates[col_mask].T >= self.threshold
        )
        return matches


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
