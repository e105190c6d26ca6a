"""Vector bin packing using the dot-product heuristic.

See Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing" (2011).
"""

import numpy as np

# Skip the second packing attempt if the bin count is within this factor of the lower bound from the tightest limit.
TOLERANCE_FACTOR = 1.01


def pack_bins(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack one item per row of ``demands``. Return the item indices in placement order and their zero-based bins.

    Bins are filled sequentially. Among the items that still fit, each step selects the one whose demand has the
    largest dot product with the remaining capacity. Each dimension is normalized by its limit and weighted by
    its total demand, so the most constrained dimension has the most weight. Ties go to the first item.

    This favours large items and can leave too many small ones for the last bins. In that case, packing is retried
    with demands normalized to unit length, so that only their direction matters, and the better result is used.
    """
    if (demands > limits).any():
        raise ValueError(
            f"An example needs {demands.max(axis=0).tolist()}, but the limits are {limits.tolist()}."
        )
    normalized = demands / limits
    total_demand = normalized.sum(axis=0)
    weighted = normalized * total_demand / limits
    packings = [_fill_bins(demands, weighted, limits)]
    if packings[0][1][-1] + 1 > np.ceil(TOLERANCE_FACTOR * total_demand.max()):
        packings.append(
            _fill_bins(
                demands,
                weighted / np.sqrt(normalized**2 @ total_demand)[:, None],
                limits,
            )
        )
    return min(packings, key=lambda packing: packing[1][-1])


def _fill_bins(
    demands: np.ndarray, weighted: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    demands_by_dim = demands.T.copy()
    weighted = weighted.T.copy()
    order = np.empty(len(demands), np.int64)
    bins = np.empty(len(demands), np.int64)
    pending = np.ones(len(demands), bool)
    capacity = limits.copy()
    current_bin = 0
    for step in range(len(demands)):
        candidates = pending & (demands_by_dim <= capacity[:, None]).all(axis=0)
        if not candidates.any():
            candidates = pending
            capacity = limits.copy()
            current_bin = current_bin + 1
        best_item = np.where(candidates, capacity @ weighted, -1).argmax()
        order[step], bins[step], pending[best_item] = best_item, current_bin, False
        capacity -= demands[best_item]
    return order, bins
