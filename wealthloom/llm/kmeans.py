"""K-means clustering for the size-bounded samples used to fit vector indexes."""

import numpy as np

_LLOYD_ITERATIONS = 12


def k_means(vectors: np.ndarray, num_clusters: int, seed: int = 0) -> np.ndarray:
    """Fit up to ``num_clusters`` centres using k-means++ seeding and a few Lloyd iterations."""
    rng = np.random.default_rng(seed)
    initial_centres = [vectors[rng.integers(len(vectors))]]
    min_sq_dist = np.full(len(vectors), np.inf)
    while len(initial_centres) < num_clusters:
        min_sq_dist = np.minimum(
            min_sq_dist, ((vectors - initial_centres[-1]) ** 2).sum(axis=1)
        )
        if not min_sq_dist.any():
            break
        initial_centres.append(
            vectors[rng.choice(len(vectors), p=min_sq_dist / min_sq_dist.sum())]
        )

    centres = np.array(initial_centres)
    for _ in range(_LLOYD_ITERATIONS):
        labels = nearest_centres(vectors, centres)
        order = np.argsort(labels, kind="stable")
        _, starts, cluster_sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centres = np.add.reduceat(vectors[order], starts) / cluster_sizes[:, None]
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest cluster centre for each vector."""
    return (2 * vectors @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
