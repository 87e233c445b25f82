"""Task-local bin packing: best-fit decreasing, and a lower bound that can prove optimality."""

from bisect import bisect_left, insort

import numpy as np

_ROUNDING_ORDERS = np.arange(1, 21)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin it fits. Return zero-based bin ids."""
    order = np.argsort(-lengths, kind="stable")
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = {}
    assignments, num_bins = [], 0
    for length in lengths[order].tolist():
        index = bisect_left(residuals, length)
        if index == len(residuals):
            bin_id = num_bins
            residual = capacity
            num_bins = num_bins + 1
        else:
            residual = residuals[index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del bins_by_residual[residual], residuals[index]
        assignments.append(bin_id)
        if (new_residual := residual - length) not in bins_by_residual:
            insort(residuals, new_residual)
        bins_by_residual.setdefault(new_residual, []).append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function rescales items so that any set that fits in one bin still fits, so the
    rescaled volume is also a lower bound. Uses two families from Fekete and Schepers (2001).
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)

    # Items below the threshold count as zero; those above capacity - threshold count as a full bin.
    cumulative_volume = np.append(0, np.cumsum(sizes * counts))
    cumulative_count = np.append(0, np.cumsum(counts))
    thresholds = np.append(sizes[2 * sizes <= capacity], [0, (capacity + 1) // 2])
    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, side="right")
    mid_volume = cumulative_volume[high] - cumulative_volume[low]
    threshold_bounds = (
        len(lengths) - cumulative_count[high] + (mid_volume + capacity - 1) // capacity
    )

    # Items are rounded to multiples of 1/k of a bin, unless they are multiples of 1/(k + 1).
    orders = _ROUNDING_ORDERS[:, None]
    quotients, remainders = np.divmod((orders + 1) * sizes, capacity)
    rounded_volumes = (
        np.where(remainders == 0, sizes * orders, quotients * capacity) @ counts
    )
    rounding_bounds = -(-rounded_volumes // (_ROUNDING_ORDERS * capacity))
    return int(max(threshold_bounds.max(), rounding_bounds.max()))
