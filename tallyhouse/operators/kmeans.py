"""K-means on standardized points, implemented with DataFrame aggregations.

The ``pyspark.ml`` estimator doesn't accept initial centres, and tries only one k and initialization
per run, which on heavy-tailed demand can converge to several times the optimal cost. Here a single
pass over the points evaluates any number of candidate clusterings and returns one row per centre.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from tallyhouse.operators.centres import (
    Centres,
    collect_aggregates,
    with_nearest_centres,
)
from tallyhouse.operators.seeding import sample_initial_centres
from tallyhouse.session import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KMeansConfig:
    """Restart and convergence settings for k-means.

    restarts       independent initializations per k, all evaluated in the same pass
    max_passes     iteration limit, after which the best fit so far is returned as unconverged, with a warning
    settled_share  convergence tolerance: the fraction of points that may still be closer to another cluster's mean
    patience       prune a restart if this many iterations at its current improvement rate wouldn't make it the best
    """

    restarts: int = 16
    max_passes: int = 300
    settled_share: float = 0.002
    patience: int = 4


DEFAULT_KMEANS_CONFIG = KMeansConfig()


@dataclass(frozen=True)
class ClusterStats:
    """Statistics for the points assigned to one centre in one iteration."""

    centre: Sequence[float]
    mean: Sequence[float]
    size: int = 0
    cost: float = 0.0
    newcomers: int = 0

    @property
    def cost_at_mean(self) -> float:
        """Sum of squared distances to the cluster mean, computed with the parallel axis theorem."""
        squared_shift = sum(
            (a - b) ** 2 for a, b in zip(self.centre, self.mean, strict=True)
        )
        return max(self.cost - self.size * squared_shift, 0.0)


@dataclass(frozen=True)
class Clustering:
    """One assignment of all points to a set of centres."""

    clusters: Sequence[ClusterStats]
    settled: bool = False

    @property
    def centres(self) -> Centres:
        return [cluster.centre for cluster in self.clusters]

    @property
    def means(self) -> Centres:
        return [cluster.mean for cluster in self.clusters]

    @property
    def size(self) -> int:
        return sum(cluster.size for cluster in self.clusters)

    @property
    def cost(self) -> float:
        return sum(cluster.cost for cluster in self.clusters)

    @property
    def empty_clusters(self) -> list[int]:
        return [
            cluster_id
            for cluster_id, cluster in enumerate(self.clusters)
            if not cluster.size
        ]

    @property
    def moved(self) -> int:
        """Number of points reassigned since the previous iteration."""
        return sum(cluster.newcomers for cluster in self.clusters)


def nearest_centre(feature_cols: Sequence[str], centres: Centres) -> Column:
    """Return ``(distance_squared, cluster_id)`` for the nearest centre, breaking ties by lowest id."""
    distance_structs = ", ".join(
        f"struct({_squared_distance(feature_cols, centre)} AS distance_squared, {cluster_id} AS cluster_id)"
        for cluster_id, centre in enumerate(centres)
    )
    return expr(f"array_min(array({distance_structs}))")


class WeightedPoints:
    """K-means input, deduplicated once into distinct points weighted by row count."""

    def __init__(self, df: DataFrame, feature_cols: Sequence[str]) -> None:
        self._coordinates = feature_cols
        self._points = materialize(
            df.groupBy(*feature_cols).agg(count("*").alias("weight"))
        )

    def refine(self, centres: Centres, max_passes: int) -> Clustering:
        """Run Lloyd's algorithm from ``centres`` until no point is reassigned or ``max_passes`` is reached."""
        (current,) = self._assign([(centres, [])])
        for _ in range(max_passes - 1):
            if current.moved == 0:
                break
            (current,) = self._assign([(current.means, current.centres)])
        return current

    def fit(
        self,
        cluster_counts: Sequence[int],
        seed: int,
        effort: KMeansConfig = DEFAULT_KMEANS_CONFIG,
    ) -> dict[int, Clustering]:
        """Return the best fit across restarts for each k, capping k at the number of distinct points.

        No cluster is empty, and the cost never increases with k. Clusters are sorted by centre, so
        cluster ids don't depend on which of several equally good restarts is selected.
        """
        initial_centres = sample_initial_centres(
            self._points, self._coordinates, max(cluster_counts), effort.restarts, seed
        )
        if not initial_centres[0]:
            return {}
        k_values = sorted({min(k, len(initial_centres[0])) for k in cluster_counts})
        fits = self.settle(
            [centres[:k] for k in k_values for centres in initial_centres], effort
        )
        for previous_k, k in pairwise(k_values):
            if fits[k].cost > fits[previous_k].cost:
                # Duplicate centres produce empty clusters, which are reseeded where they lower the cost.
                duplicate_centres = [fits[previous_k].centres[0]] * (k - previous_k)
                fits |= self.settle(
                    [[*fits[previous_k].centres, *duplicate_centres]], effort
                )
        return {
            k: replace(fit, clusters=sorted(fit.clusters, key=_get_centre))
            for k, fit in fits.items()
        }

    def settle(
        self,
        initial_centres: Sequence[Centres],
        effort: KMeansConfig = DEFAULT_KMEANS_CONFIG,
    ) -> dict[int, Clustering]:
        """Run Lloyd's algorithm from all initializations at once and return the lowest-cost fit for each k.

        No initialization may have more centres than there are distinct points. A clustering has converged when
        it has no empty cluster and the fraction of points closer to another cluster's mean is within tolerance.
        """
        active, converged = (
            self._assign([(centres, []) for centres in initial_centres]),
            [],
        )
        for _ in range(effort.max_passes - 1):
            updated = self._assign(
                [(self._next_centres(fit), fit.centres) for fit in active]
            )
            unconverged = []
            for previous, current in zip(active, updated, strict=True):
                if (
                    previous.empty_clusters
                    or current.moved > effort.settled_share * current.size
                ):
                    unconverged.append(
                        (
                            current,
                            current.cost
                            - effort.patience * max(previous.cost - current.cost, 0),
                        )
                    )
                else:
                    # This confirms convergence of the previous fit, and of the current one only if no point was reassigned.
                    converged.append(
                        replace(previous if current.moved else current, settled=True)
                    )
            best_fits = _select_best_fits(
                [*converged, *(fit for fit, _ in unconverged)]
            )
            active = [
                fit
                for fit, projected_cost in unconverged
                if projected_cost <= best_fits[len(fit.clusters)].cost
            ]
            if not active:
                break
        fits = _select_best_fits([*converged, *active])
        if unconverged_k_values := [k for k, fit in fits.items() if not fit.settled]:
            log.warning(
                "K-means for k in %s had not settled after %d passes",
                unconverged_k_values,
                effort.max_passes,
            )
        return fits

    def _next_centres(self, clustering: Clustering) -> Centres:
        """Return the cluster means, reseeding the first empty cluster at the point farthest from its nearest centre."""
        centres = list(clustering.means)
        if clustering.empty_clusters:
            distance = nearest_centre(self._coordinates, centres)["distance_squared"]
            farthest_point = (
                self._points.orderBy(distance.desc(), *self._coordinates)
                .select(*self._coordinates)
                .first()
            )
            centres[clustering.empty_clusters[0]] = list(farthest_point)
        return centres

    def _assign(
        self, candidates: Sequence[tuple[Centres, Centres]]
    ) -> list[Clustering]:
        """Assign points to each candidate's current centres and count reassignments, in a single job."""
        current_centres, previous_centres = zip(*candidates, strict=True)
        mean_exprs = ", ".join(
            f"sum(weight * {name}) / sum(weight)" for name in self._coordinates
        )
        rows = collect_aggregates(
            with_nearest_centres(
                self._points,
                self._coordinates,
                present=current_centres,
                earlier=previous_centres,
            )
            .groupBy("candidate", "present_id")
            .agg(
                expr(f"array({mean_exprs}) AS mean"),
                expr("sum(weight) AS size"),
                expr("sum(weight * present_distance) AS cost"),
                expr("sum(IF(present_id = earlier_id, 0, weight)) AS newcomers"),
            )
        )
        clusters = [
            [ClusterStats(centre, mean=centre) for centre in centres]
            for centres in current_centres
        ]
        for index, cluster_id, *stats in rows:
            clusters[index][cluster_id] = ClusterStats(
                clusters[index][cluster_id].centre, *stats
            )
        return [Clustering(candidate_clusters) for candidate_clusters in clusters]


def _get_centre(cluster: ClusterStats) -> tuple[float, ...]:
    return tuple(cluster.centre)


def _select_best_fits(fits: Sequence[Clustering]) -> dict[int, Clustering]:
    k_values = sorted({len(fit.clusters) for fit in fits})
    by_cost = sorted(fits, key=lambda fit: fit.cost)
    return {k: next(fit for fit in by_cost if len(fit.clusters) == k) for k in k_values}


def _squared_distance(feature_cols: Sequence[str], centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow({name} - ({float(value)!r}D), 2)"
        for name, value in zip(feature_cols, centre, strict=True)
    )
