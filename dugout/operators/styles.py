"""Run k-means clustering for all positions at once.

Each row has a low-cardinality ``slot`` and a ``profile`` vector. Each iteration assigns rows to their nearest centroid
and averages them in one aggregation, so only the centroids are collected. MLlib would run a series of jobs per
position, and guarantees neither non-empty clusters nor the degree of convergence.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from dugout.operators.relational import aggregate
from dugout.operators.vectors import as_matrix, aggregate_by_axis_sql

_MAX_ITERATIONS = 200

Centroids = dict[int, list[list[float]]]


def _compute_distances(points: np.ndarray, centroids: Iterable) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per centroid and one column per point."""
    return np.array(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
    )


def _seed(profiles: DataFrame, num_clusters: int) -> Centroids:
    """Choose up to ``num_clusters`` initial centroids per position by k-means++ over all rows, one aggregation each.

    Each profile gets an exponentially distributed sampling key, derived from its hash, whose rate is its squared
    distance to the nearest centroid so far. Taking the minimum key samples in proportion to that squared distance.
    """
    centroids = {}
    candidates = profiles.selectExpr("*", "1D AS distance")
    for draw in range(num_clusters):
        sampling_key = f"-ln((shiftrightunsigned(xxhash64({draw}, profile), 12) + 0.5D) / {2**52}D) / distance / distance"
        for slot, centroid in aggregate(
            candidates.filter("distance > 0"),
            ["slot"],
            f"min_by(profile, {sampling_key})",
        ).collect():
            centroids = {**centroids, slot: [*centroids.get(slot, []), centroid]}
        candidates = _assign_clusters(profiles, centroids, centroids)
    return centroids


def _assign_clusters(
    profiles: DataFrame, centroids: Centroids, means: Centroids
) -> DataFrame:
    """Add the nearest of ``centroids`` as ``style``, the nearest of ``means`` as ``next_style``, and two distances.

    ``distance`` is measured to the mean of ``style``, and ``next_distance`` to the mean of ``next_style``.
    """

    @arrow_udf("style INT, distance DOUBLE, next_style INT, next_distance DOUBLE")
    def assign(slot: pa.Array, profile: pa.Array) -> pa.Array:
        points = as_matrix(profile)
        slots = slot.to_numpy()
        labels = np.zeros((2, len(slots)), np.int32)
        distances = np.zeros((2, len(slots)))
        for position in np.unique(slots):
            mask = slots == position
            distances_to_means = _compute_distances(points[mask], means[position])
            labels[:, mask] = _compute_distances(
                points[mask], centroids[position]
            ).argmin(axis=0), distances_to_means.argmin(axis=0)
            distances[:, mask] = np.take_along_axis(
                distances_to_means, labels[:, mask], axis=0
            )
        field_names = ["style", "distance", "next_style", "next_distance"]
        return pa.StructArray.from_arrays(
            [labels[0], distances[0], labels[1], distances[1]], field_names
        )

    return profiles.withColumn("assigned", assign("slot", "profile")).selectExpr(
        "* EXCEPT (assigned)", "assigned.*"
    )


def with_style_clusters(
    profiles: DataFrame, width: int, num_clusters: int, unsettled: float
) -> DataFrame:
    """Add each row's ``style`` cluster within its position and its ``distance`` to that cluster's mean profile.

    Each position gets ``num_clusters`` non-empty clusters, or one per distinct profile if it has fewer. Iterates until
    at most a fraction ``unsettled`` of each position's rows is strictly closer to another cluster's mean than its own.
    """
    centroids = means = _seed(profiles, num_clusters)
    means_are_exact = False
    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_clusters(profiles, centroids, means)
        cluster_stats = aggregate(
            assignments,
            ["slot", "next_style"],
            "count(*) AS members",
            "count_if(next_distance < distance) AS moved",
            f"{aggregate_by_axis_sql('avg', 'profile', width)} AS mean",
        ).collect()
        excess_reassignments = dict.fromkeys(centroids, 0.0)
        for cluster in cluster_stats:
            excess_reassignments[cluster.slot] += (
                cluster.moved - unsettled * cluster.members
            )
        if not cluster_stats or (
            means_are_exact and max(excess_reassignments.values()) <= 0
        ):
            return assignments.drop("next_style", "next_distance")

        updated_means = {
            (cluster.slot, cluster.next_style): cluster.mean
            for cluster in cluster_stats
        }
        means_are_exact = len(updated_means) == sum(map(len, means.values()))
        # Reseed an empty cluster with the profile in its position that is farthest from its nearest centroid.
        outliers = {} if means_are_exact else _find_farthest_profiles(assignments)
        centroids = means
        means = {
            slot: [
                updated_means.get((slot, style)) or outliers[slot]
                for style in range(len(slot_centroids))
            ]
            for slot, slot_centroids in centroids.items()
        }
    raise RuntimeError(f"styles did not settle in {_MAX_ITERATIONS} passes")


def _find_farthest_profiles(assignments: DataFrame) -> dict[int, list[float]]:
    return dict(
        aggregate(
            assignments, ["slot"], "max(struct(next_distance, profile)).profile"
        ).collect()
    )
