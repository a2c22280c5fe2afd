"""Cluster access points by their hourly usage profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from veilspan.functions.numbers import double, double_array_literal
from veilspan.models.training import SEED, training_set, with_feature_vector
from veilspan.operators.frames import aggregate, with_columns
from veilspan.operators.minutes import HOURS_PER_DAY
from veilspan.operators.sessions import STAY_COLUMNS
from veilspan.sources import scratch

# A fit has converged if at least this fraction of profiles are assigned to their nearest centroid.
MIN_CONVERGED_FRACTION = 0.95

# Distances to a centroid below this value are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-12


def build_hourly_profiles(sessions: DataFrame, directory: DataFrame) -> DataFrame:
    """Count distinct stays per access point in ``directory``, and the fraction starting each hour."""
    stays = sessions.selectExpr(*STAY_COLUMNS).distinct()
    start_hours = stays.selectExpr(
        "access_point", f"pmod(start_s div 3600, {HOURS_PER_DAY}) AS hour"
    )
    fractions = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in range(HOURS_PER_DAY)
    )
    profiles = aggregate(
        start_hours,
        ["access_point"],
        n_sessions="count(*)",
        rhythm=f"array({fractions})",
    )
    return profiles.join(directory, "access_point", "semi")


def cluster_access_points(
    sessions: DataFrame, directory: DataFrame, k: int = 5, max_iterations: int = 300
) -> DataFrame:
    """Return each access point's k-means ``cluster`` and its ``distance`` from the centroid.

    Raises ``RuntimeError`` if the fit does not converge within ``max_iterations``.
    """
    profiles, metrics = scratch.save_with_metrics(
        build_hourly_profiles(sessions, directory), n="count(*)"
    )
    clustered = profiles.selectExpr("*", "0 AS cluster")
    if metrics["n"] > k:
        vectors = with_feature_vector(profiles, "rhythm")
        kmeans = KMeans(
            k=k, seed=SEED, maxIter=max_iterations, tol=1e-6, predictionCol="cluster"
        )
        with training_set(vectors, "access_point", metrics["n"]) as train_df:
            clustered = kmeans.fit(train_df).transform(vectors).drop("features")

    with_distances, used_clusters = _with_centroid_distance(clustered, k)
    # Initialization can miss a rare profile, so reseed each empty cluster with the farthest one.
    for empty_cluster in sorted(set(range(k)) - used_clusters):
        candidates = with_distances.filter(f"distance > {double(_DISTANCE_TOLERANCE)}")
        farthest = candidates.selectExpr(
            "max(struct(distance, rhythm)).rhythm"
        ).first()[0]
        if farthest is None:
            break
        reassigned = with_columns(
            with_distances,
            cluster=f"IF(rhythm = {double_array_literal(farthest)}, {empty_cluster}, cluster)",
        )
        with_distances, _ = _with_centroid_distance(reassigned, k)
    converged_fraction = with_distances.selectExpr(
        "coalesce(avg(int(settled)), 1)"
    ).first()[0]
    if converged_fraction < MIN_CONVERGED_FRACTION:
        raise RuntimeError(
            f"k-means settled only {converged_fraction:.0%} in {max_iterations} iterations"
        )
    return with_distances.selectExpr(
        "access_point", "n_sessions", "cluster", "distance"
    )


def _with_centroid_distance(clustered: DataFrame, k: int) -> tuple[DataFrame, set[int]]:
    """Add each row's ``distance`` from its centroid and a ``settled`` flag that is true if no other
    centroid is closer. Also return the ids of the non-empty clusters."""
    mean_exprs = ", ".join(f"avg(rhythm[{hour}])" for hour in range(HOURS_PER_DAY))
    centroids = dict(
        aggregate(clustered, ["cluster"], mean=f"array({mean_exprs})").collect()
    )
    centroid_literals = ", ".join(
        double_array_literal(centroids.get(cluster, [0] * HOURS_PER_DAY))
        for cluster in range(k)
    )
    squared_diffs = "zip_with(rhythm, centre, (a, b) -> pow(a - b, 2))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    min_distance = f"array_min(array({', '.join(f'distances[{cluster}]' for cluster in centroids)}))"
    with_distances = with_columns(
        with_columns(
            clustered,
            distances=f"transform(array({centroid_literals}), centre -> {distance})",
        ),
        distance="distances[cluster]",
        settled=f"distances[cluster] <= {min_distance} + {double(_DISTANCE_TOLERANCE)}",
    )
    return with_distances, set(centroids)
