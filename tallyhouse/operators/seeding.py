"""K-means++ initialization over the full set of points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    ln,
    min_by,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.operators.centres import (
    Centres,
    collect_aggregates,
    with_nearest_centres,
)


def sample_initial_centres(
    points: DataFrame, feature_cols: Sequence[str], count: int, restarts: int, seed: int
) -> list[Centres]:
    """Sample ``count`` centres independently for each restart, or all points if there are fewer.

    Any prefix of a sample is also a valid sample. ``points`` must be distinct and have a ``weight``.
    A point's probability is proportional to its weight times its squared distance to the nearest
    chosen centre: each point gets an exponential variate at that rate, and the minimum is selected.
    One aggregation therefore samples the next centre for all restarts, and only those are collected.
    The variates come from a hash of the point, so they are independent of partitioning and retries.
    """
    initial_centres: list[list] = [[] for _ in range(restarts)]
    for centre_index in range(count):
        point_hash = xxhash64(lit([seed, centre_index]), "candidate", *feature_cols)
        uniform = (shiftrightunsigned(point_hash, 12) + 0.5) / 2**52
        rate = col("weight") * coalesce("drawn_distance", lit(1.0))
        next_centre = min_by(array(*feature_cols), ln(-ln(uniform)) - ln(rate))
        eligible_points = with_nearest_centres(
            points, feature_cols, drawn=initial_centres
        ).filter(rate > 0)
        sampled_centres = collect_aggregates(
            eligible_points.groupBy("candidate").agg(next_centre)
        )
        if len(sampled_centres) < restarts:
            break
        for restart, point in sampled_centres:
            initial_centres[restart].append(point)
    return initial_centres
