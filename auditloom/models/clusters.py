"""Cluster accounts by their activity profiles using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    log1p,
    posexplode,
    sqrt,
    stddev_pop,
    transform,
    when,
    zip_with,
)

from auditloom.functions.columns import array_literal
from auditloom.session import run_concurrently
from auditloom.sinks.versioned import publish
from auditloom.workspace import materialize

_COUNT_COLUMNS = ("n_starts", "n_failures", "n_commands", "n_hosts", "n_sources")
_FEATURE_COLUMNS = (*_COUNT_COLUMNS, "off_hours_share")

# Random initialization always yields k centroids, while k-means|| may yield fewer on small inputs.
_INIT_MODES = ("k-means||", "k-means||", "k-means||", "random")
_N_RUNS = 16
_MAX_ITERATIONS = 100
_CENTROID_TOLERANCE = 0.005


def cluster_accounts(
    profiles: DataFrame, output_dir: str, n_clusters: int = 5
) -> DataFrame:
    """Return each account's cluster and its ``distance`` from the cluster mean.

    The features are the log counts and the off-hours share, all standardized. The ``scaling`` and
    ``cluster_means`` tables are published under ``output_dir`` so that new accounts can be
    assigned to clusters later.
    """
    raw_features = array(*map(log1p, _COUNT_COLUMNS), "off_hours_share").alias("raw")
    accounts = materialize(profiles.select("local_user", raw_features))
    scaling_stats = (
        publish(_compute_scaling_stats(accounts), f"{output_dir}/scaling")
        .orderBy("position")
        .collect()
    )
    scaled_features = (
        (
            (col("raw")[stats.position] - stats.mean) / stats.deviation
            if stats.deviation
            else lit(0.0)
        )
        for stats in scaling_stats
    )
    point = array(*scaled_features).cast("array<double>")
    points = accounts.select("local_user", point.alias("point"))

    centroids = array_literal(_fit_centroids(points, n_clusters), "array<double>")
    distances = transform(centroids, _distance_to)
    nearest_cluster = (array_position(distances, array_min(distances)) - 1).cast("int")
    assignments = materialize(points.withColumn("cluster_id", nearest_cluster))
    mean = array(*(avg(get("point", i)) for i in range(len(_FEATURE_COLUMNS)))).alias(
        "mean"
    )
    cluster_means = publish(
        assignments.groupBy("cluster_id").agg(mean), f"{output_dir}/cluster_means"
    )
    distance = _distance_to(col("mean")).alias("distance")
    return assignments.join(cluster_means, "cluster_id").select(
        "local_user", "cluster_id", distance
    )


def _compute_scaling_stats(accounts: DataFrame) -> DataFrame:
    stddev = when(F.min("value") < F.max("value"), stddev_pop("value")).otherwise(0.0)
    return (
        accounts.select(posexplode("raw").alias("position", "value"))
        .groupBy("position")
        .agg(avg("value").alias("mean"), stddev.alias("deviation"))
        .withColumn("feature", lit(list(_FEATURE_COLUMNS))[col("position")])
    )


def _fit_centroids(points: DataFrame, n_clusters: int) -> list[list[float]]:
    """Return the centroids of the best of several k-means runs, as any may hit a local optimum."""
    weighted_points = materialize(
        points.groupBy("point").agg(count("*").alias("weight"))
    )
    n_points = weighted_points.count()
    if n_points <= n_clusters:
        return sorted(row.point for row in weighted_points.collect())
    training_data = weighted_points.select(
        array_to_vector("point").alias("features"), "weight"
    )

    def fit_kmeans(seed: int) -> tuple[int, float, list[list[float]]]:
        model = KMeans(
            k=n_clusters,
            seed=seed,
            initMode=_INIT_MODES[seed % len(_INIT_MODES)],
            weightCol="weight",
            maxIter=_MAX_ITERATIONS,
            tol=_CENTROID_TOLERANCE,
        ).fit(training_data)
        n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        return n_empty, model.summary.trainingCost, centroids

    runs = (partial(fit_kmeans, seed) for seed in range(_N_RUNS))
    return min(run_concurrently(points.sparkSession, *runs))[-1]


def _distance_to(centre: Column) -> Column:
    squared_diffs = zip_with("point", centre, lambda x, y: (x - y) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
