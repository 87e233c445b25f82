"""SetSketch (Ertl, VLDB 2021): a compact, mergeable and locality-sensitive set sketch.

Each element generates an exponentially distributed value per register. A register keeps the
minimum, quantized to a power of ``BASE`` and stored as a 16-bit exponent. The probability that two
sets match in a register approximates their Jaccard similarity.
"""

import math

import numpy as np

from reviewmill.llm.arrays import splitmix64

BASE = 1.001
RATE = 20.0

_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_POINTS_PER_PASS = 1 << 19


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set of 64-bit elements. An empty set maps to all zeros.

    Each element generates ascending, exponentially spaced points, each assigned to a random
    register. Generation stops once a point exceeds the set's largest register minimum, which for
    a large set happens after a single point.
    """
    n_sets = len(offsets) - 1
    minima = np.full((n_sets, n_registers), np.inf)
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))
    seeds = splitmix64(elements)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(seeds):
        step = max(1, min(n_drawn // 2, _POINTS_PER_PASS // len(seeds)))
        draws = splitmix64(
            seeds + np.arange(n_drawn, n_drawn + step, dtype=np.uint64)[:, None]
        )
        uniform = ((draws >> np.uint64(20)).view(np.int64) + 0.5) / 2**44
        targets = ((draws & np.uint64(2**20 - 1)).view(np.int64) * n_registers) >> 20
        points = np.log(uniform) / (-RATE * n_registers)
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * n_registers + targets).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        seeds = seeds[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_drawn += step
    return (
        np.floor(1 - np.log(minima) / math.log(BASE))
        .clip(0, _MAX_REGISTER_VALUE)
        .astype("<u2")
    )


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches of non-empty sets of known cardinality.

    Uses both the number of matching registers and which side is higher in the remaining ones.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._registers = left.shape[1]
        self._higher = (left > right).sum(axis=1)
        self._lower = (left < right).sum(axis=1)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._right_share = 1 - self._left_share

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity (closed form for a base near 1)."""
        share_product = self._left_share * self._right_share
        left = self._left_share**2 * (self._registers - self._higher)
        right = self._right_share**2 * (self._registers - self._lower)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._higher * self._lower * share_product**2
        )
        return (left + right - root) / (2 * self._registers * share_product)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed registers given ``similarity``."""

        def compute_prob_higher(
            share: np.ndarray, other_share: np.ndarray
        ) -> np.ndarray:
            exclusive = np.maximum(share - other_share * similarity, 1e-12)
            return -np.log1p(-exclusive * (BASE - 1) / BASE) / math.log(BASE)

        p_higher = compute_prob_higher(self._left_share, self._right_share)
        p_lower = compute_prob_higher(self._right_share, self._left_share)
        n_equal = self._registers - self._higher - self._lower
        return (
            self._higher * np.log(p_higher)
            + self._lower * np.log(p_lower)
            + n_equal * np.log1p(-p_higher - p_lower)
        )

    def may_reach(
        self, threshold: float, max_likelihood_ratio: float = 1e7
    ) -> np.ndarray:
        """Return a mask of the pairs whose similarity could be at least ``threshold``.

        A pair is rejected only if a lower similarity is ``max_likelihood_ratio`` times as likely
        or more.
        """
        estimate = self.similarity()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (log_ratio < math.log(max_likelihood_ratio))
