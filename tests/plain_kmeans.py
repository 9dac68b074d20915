"""Reference k-means implementation for validating the distributed version."""

import numpy as np


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, max_passes: int = 500
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centroids and the last iteration's cluster assignments."""
    centroids = np.array(centroids, float)
    assignments = None
    for _ in range(max_passes):
        prev_assignments = assignments
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
        if np.array_equal(prev_assignments, assignments):
            break
    return centroids, assignments


def compute_best_cost(points: np.ndarray, n_clusters: int, runs: int = 10) -> float:
    """Return the lowest cost at convergence across ``runs`` k-means++ initializations."""
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(runs):
        centroids = [rng.choice(points)]
        while len(centroids) < n_clusters:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        costs.append(
            squared_distances(points, run_lloyd(points, centroids)[0]).min(axis=1).sum()
        )
    return min(costs)


def compute_assignment_agreement(
    points: np.ndarray, assignments: np.ndarray, train_mask: np.ndarray | bool = True
) -> float:
    """Return the fraction of all points assigned to their nearest centroid, computing centroids from ``train_mask`` points."""
    clusters = np.unique(assignments)
    centroids = [
        points[(assignments == cluster) & train_mask].mean(axis=0)
        for cluster in clusters
    ]
    return (
        clusters[squared_distances(points, centroids).argmin(axis=1)] == assignments
    ).mean()
