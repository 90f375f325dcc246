"""Brute-force nearest-neighbour search in NumPy, run by each task on its local points."""

import numpy as np

DISTANCES_PER_BLOCK = 2**16


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's ``k`` nearest points. Ties go to the lower index."""
    k = min(k, len(points))
    block_size = max(1, DISTANCES_PER_BLOCK // len(points))
    indices, distances = [], []
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        sq_distances = sum(
            (block[:, [axis]] - points[:, axis]) ** 2 for axis in range(points.shape[1])
        )
        kth_distance = np.partition(sq_distances, k - 1, axis=1)[:, [k - 1]]
        is_closer = sq_distances < kth_distance
        is_tied = sq_distances == kth_distance
        mask = is_closer | (
            is_tied
            & (is_tied.cumsum(axis=1) <= k - is_closer.sum(axis=1, keepdims=True))
        )
        indices.append(np.nonzero(mask)[1].reshape(-1, k))
        distances.append(sq_distances[mask].reshape(-1, k))
    return np.vstack(indices), np.vstack(distances)
