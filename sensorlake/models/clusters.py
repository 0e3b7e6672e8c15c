"""Clustering of channels by daily profile shape, such as rush-hour, midday or evening peaks."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from sensorlake.functions.statistics import exact_mean
from sensorlake.operators.selection import select_field_series, recent
from sensorlake.session import checkpointed, run_concurrently, get_rows_per_slice

HOURS_PER_DAY = 24
# Round profiles so that k-means treats those differing only by floating-point error as the same point.
_PROFILE_DECIMALS = 9


def build_daily_profiles(readings: DataFrame, field: int = 1) -> DataFrame:
    """Return each channel's 24 standardized hourly means as `profile`. Incomplete or constant profiles are dropped."""
    by_channel = Window.partitionBy("channel_id")
    hourly_mean = col("level")
    is_valid = (count("*").over(by_channel) == HOURS_PER_DAY) & (
        F.min(hourly_mean).over(by_channel) < F.max(hourly_mean).over(by_channel)
    )
    z_score = try_divide(
        hourly_mean - avg(hourly_mean).over(by_channel),
        stddev_pop(hourly_mean).over(by_channel),
    )
    return (
        select_field_series(readings, field)
        .groupBy("channel_id", F.hour("created_at").alias("hour"))
        .agg(exact_mean("value").alias("level"))
        .withColumn("score", when(is_valid, z_score))
        .filter(col("score").isNotNull())
        .groupBy("channel_id")
        .agg(
            sort_array(collect_list(struct("hour", "score")))["score"].alias("profile")
        )
    )


def daily_profile_clusters(
    readings: DataFrame,
    as_of: datetime,
    field: int = 1,
    days: int = 30,
    num_clusters: int = 4,
    num_restarts: int = 8,
) -> DataFrame:
    """Cluster the daily profiles with k-means. Each cluster is identified by its lowest channel ID."""
    profiles = checkpointed(build_daily_profiles(recent(readings, days, as_of), field))
    assignments = _assign_clusters(profiles, num_clusters, num_restarts)
    centroids = assignments.groupBy("cluster").agg(
        F.min("channel_id").alias("cluster_id"),
        array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY))).alias(
            "centre"
        ),
    )
    distance = _euclidean_distance(col("profile"), col("centre")).alias("distance")
    # The centroids are safe to broadcast: there is only one row per cluster.
    return assignments.join(broadcast(centroids), "cluster").select(
        "channel_id", "cluster_id", distance
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    """Assign each profile a `cluster` using the best of several concurrently fitted k-means models."""
    rounded_profile = transform(
        "profile", lambda score: F.round(score, _PROFILE_DECIMALS)
    )
    # K-means fails if k exceeds the number of distinct points.
    num_clusters = (
        profiles.select(rounded_profile).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    # Seeded sampling is only reproducible with deterministic partitioning and row order.
    points = checkpointed(
        profiles.repartition(
            1 + profiles.count() // get_rows_per_slice(profiles.sparkSession),
            "channel_id",
        )
        .sortWithinPartitions("channel_id")
        .withColumn("features", array_to_vector(rounded_profile))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster"
        ).fit(points)

    models = run_concurrently(
        points.sparkSession, *(partial(fit, seed) for seed in range(num_restarts))
    )
    # Round the costs to ignore floating-point error, so that ties always go to the first model.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.transform(points)


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
