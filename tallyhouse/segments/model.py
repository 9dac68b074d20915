"""The demand model: standardization of four movement features, and k-means centres in the scaled space."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyhouse.operators.centres import Centres
from tallyhouse.operators.kmeans import (
    DEFAULT_KMEANS_CONFIG,
    KMeansConfig,
    WeightedPoints,
    nearest_centre,
)
from tallyhouse.session import create_small_df
from tallyhouse.silver.movement import FREQUENCY, MAX_QTY, MEAN_QTY, TOTAL_QTY
from tallyhouse.sources.warehouse import Layer

# Maps each standardized column to its source feature.
SCALED_FEATURES = {
    "z_frequency": FREQUENCY,
    "z_total": TOTAL_QTY,
    "z_mean": MEAN_QTY,
    "z_max": MAX_QTY,
}
COORDINATES = tuple(SCALED_FEATURES)

# Default k-means parameters for the segmentation.
SEGMENT_COUNT = 3
SEED = 42

# Sentinel cluster id assigned to all rows when there are too few to fit a model.
UNCLUSTERED = -1

# Centres for regular demand, frequent small sales and rare bulk sales. Values follow the order of COORDINATES.
DEFAULT_CENTRES = ((0.0, 0.0, 0.0, 0.0), (3.0, 1.0, -0.5, -0.5), (-0.5, 1.0, 3.0, 3.0))

MODEL_TABLE = "demand_model"
_MODEL_SCHEMA = "rows bigint, means array<double>, deviations array<double>, centres array<array<double>>"


@dataclass(frozen=True)
class Scaling:
    """Feature means and population standard deviations, fitted on ``rows`` rows with nulls treated as 0."""

    rows: int = 0
    means: Sequence[float] = (0.0,) * len(COORDINATES)
    deviations: Sequence[float] = (0.0,) * len(COORDINATES)

    @classmethod
    def fit(cls, features: DataFrame) -> "Scaling":
        values = [f"coalesce({name}, 0D)" for name in SCALED_FEATURES.values()]
        # Merging partial variances can give a constant feature a tiny non-zero stddev, which would amplify noise.
        stddevs = (
            f"IF(min({value}) < max({value}), stddev_pop({value}), 0D)"
            for value in values
        )
        means = (f"coalesce(avg({value}), 0D)" for value in values)
        statistics = features.selectExpr(
            "count(*)", f"array({', '.join(means)})", f"array({', '.join(stddevs)})"
        )
        return cls(*statistics.first())

    def apply(self, features: DataFrame) -> DataFrame:
        """Add the standardized features, using 0 for any whose standard deviation is zero or overflowed."""
        statistics = zip(
            SCALED_FEATURES.items(), self.means, self.deviations, strict=True
        )
        return features.withColumns(
            {
                scaled_name: (
                    (coalesce(name, lit(0.0)) - mean) / stddev
                    if 0 < stddev < math.inf
                    else lit(0.0)
                )
                for (scaled_name, name), mean, stddev in statistics
            }
        )

    def points(self, features: DataFrame) -> WeightedPoints:
        return WeightedPoints(self.apply(features), COORDINATES)


@dataclass(frozen=True)
class DemandModel:
    """Assigns feature rows to clusters. Without centres it leaves every row unclustered."""

    scaling: Scaling
    centres: Centres

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        num_segments: int = SEGMENT_COUNT,
        seed: int = SEED,
        effort: KMeansConfig = DEFAULT_KMEANS_CONFIG,
    ) -> "DemandModel":
        """Fit the model. ``features`` is scanned twice, so it should be stored or materialized."""
        scaling = Scaling.fit(features)
        if scaling.rows < num_segments:
            return cls(Scaling(scaling.rows), [])
        (clustering,) = (
            scaling.points(features).fit([num_segments], seed, effort).values()
        )
        return cls(scaling, clustering.centres)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the standardized features, ``cluster_id`` and ``distance_squared`` without a shuffle."""
        scaled = self.scaling.apply(features)
        if not self.centres:
            return scaled.selectExpr(
                "*", f"{UNCLUSTERED} AS cluster_id", "double(NULL) AS distance_squared"
            )
        assigned = scaled.withColumn(
            "nearest", nearest_centre(COORDINATES, self.centres)
        )
        return assigned.select(
            *scaled.columns, "nearest.cluster_id", "nearest.distance_squared"
        )

    def save(self, layer: Layer) -> None:
        row = (
            self.scaling.rows,
            self.scaling.means,
            self.scaling.deviations,
            self.centres,
        )
        layer.replace(MODEL_TABLE, create_small_df(layer.spark, [row], _MODEL_SCHEMA))

    @classmethod
    def load(cls, layer: Layer) -> "DemandModel":
        row = layer[MODEL_TABLE].first()
        return cls(Scaling(row.rows, row.means, row.deviations), row.centres)
