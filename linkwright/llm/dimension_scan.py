"""Vector search that scans one block of dimensions at a time and prunes candidates early.

See Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations" (2023). After a random rotation, the fraction of a squared distance in the first
d of D dimensions follows Beta(d/2, (D-d)/2). A candidate is pruned as soon as its partial distance makes it
unlikely to beat a query's k-th best. An inner product of at least `t` with a unit query means a squared distance
between unit vectors of at most 2 - 2t/|x|, so vectors of any norm can be tested this way.
"""

from dataclasses import dataclass

import numpy as np

_MAX_STEP_SIZE = 512
# Allows for rounding error in single-precision distances, so that it never causes a tie to be pruned.
_ROUNDING_TOLERANCE = 1e-5


def normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and the original L2 norms."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    norms = max_abs * np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return vectors / norms, norms[:, 0]


@dataclass(frozen=True, eq=False)
class BlockedVectors:
    """Original row vectors, with their rotated unit vectors stored as one matrix per block of dimensions."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]


@dataclass(frozen=True, eq=False)
class DimensionScan:
    """Block-wise top-k search with early pruning.

    `shares[i]` is the largest fraction of a squared distance expected within the first `ends[i]` dimensions.
    """

    rotation: np.ndarray
    ends: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, dimension: int, block_width: int, significance: float, seed: int
    ) -> "DimensionScan":
        """Build a scan where each test prunes a candidate tied with the k-th best with probability `significance`."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimension, dimension))
        )
        ends = np.append(np.arange(block_width, dimension, block_width), dimension)
        quantiles = [
            _beta_quantile(end / 2, (dimension - end) / 2, 1 - significance)
            for end in ends[:-1]
        ]
        return cls(rotation, ends, np.array([*quantiles, 1], np.float32))

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and flatten the vectors: the first block of every row, then the second, and so on."""
        rotated = (normalise_vectors(vectors)[0] @ self.rotation).astype(np.float32)
        return np.concatenate(
            [block.ravel() for block in np.hsplit(rotated, self.ends[:-1])]
        )

    def vectors(
        self, ids: np.ndarray, originals: np.ndarray, rotated: np.ndarray
    ) -> BlockedVectors:
        blocks = np.split(rotated, self.ends[:-1] * len(ids))
        return BlockedVectors(
            ids, originals, [block.reshape(len(ids), -1) for block in blocks]
        )

    def search(
        self,
        queries: BlockedVectors,
        min_scores: np.ndarray,
        candidates: BlockedVectors,
        k: int,
    ) -> list[np.ndarray]:
        """Return each query's top `k` matches as arrays of query rows, ids and exact scores, best first.

        Matches must score at least the query's entry in `min_scores`. Candidates are scanned in batches of
        increasing size, and each batch's results tighten the score thresholds for the next.
        """
        query_norms = normalise_vectors(queries.originals)[1]
        candidate_norms = normalise_vectors(candidates.originals)[1]
        top_k, thresholds = [
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
        ], min_scores.copy()
        start, batch_size = 0, k + 1
        while start < len(candidates.ids):
            batch = slice(start, start + batch_size)
            min_cosines = np.clip(
                np.outer(thresholds / query_norms, 1 / candidate_norms[batch]),
                -np.inf,
                2,
            )
            rows, columns = self.survivors(
                queries.blocks,
                [block[batch] for block in candidates.blocks],
                2 - 2 * min_cosines,
            )
            ids = candidates.ids[batch][columns]
            scores = _inner_products(
                queries.originals, rows, candidates.originals[batch], columns
            )
            is_match = (scores >= thresholds[rows]) & (ids != queries.ids[rows])

            rows, ids, scores = (
                np.concatenate([old, new[is_match]])
                for old, new in zip(top_k, (rows, ids, scores))
            )
            order = np.lexsort((ids, -scores, rows))
            ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            top_k = [values[order[ranks < k]] for values in (rows, ids, scores)]
            thresholds[rows[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
            start = start + batch_size
            batch_size = min(2 * batch_size, _MAX_STEP_SIZE)
        return top_k

    def survivors(
        self,
        queries: list[np.ndarray],
        candidates: list[np.ndarray],
        max_distances: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the row and column indices of pairs not pruned by the squared-distance bounds `max_distances`."""
        max_distances = max_distances.astype(np.float32)
        distances = np.add.outer(
            *(np.square(blocks[0]).sum(axis=1) for blocks in (queries, candidates))
        )
        distances -= 2 * queries[0] @ candidates[0].T
        rows, columns = np.nonzero(
            distances <= self.shares[0] * max_distances + _ROUNDING_TOLERANCE
        )
        distances = distances[rows, columns]
        max_distances = max_distances[rows, columns]
        for query_block, candidate_block, fraction in zip(
            queries[1:], candidates[1:], self.shares[1:]
        ):
            diffs = query_block.take(rows, axis=0)
            diffs -= candidate_block.take(columns, axis=0)
            distances += np.einsum("ij,ij->i", diffs, diffs)
            unpruned = np.flatnonzero(
                distances <= fraction * max_distances + _ROUNDING_TOLERANCE
            )
            rows = rows[unpruned]
            columns = columns[unpruned]
            distances = distances[unpruned]
            max_distances = max_distances[unpruned]
        return [rows, columns]


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products pair by pair, not as a matrix product, so equal vectors get exactly equal scores."""
    scores = np.empty(len(rows))
    batch_size = max(1, (1 << 16) // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (left[rows[batch]] * right[columns[batch]]).sum(axis=1)
    return scores


def _beta_quantile(a: float, b: float, probability: float) -> float:
    edges = np.linspace(0, 1, 10_001)
    midpoints = (edges[1:] + edges[:-1]) / 2
    log_density = (a - 1) * np.log(midpoints) + (b - 1) * np.log1p(-midpoints)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return edges[
        1 + np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])
    ]
