"""Cluster users by their question, answer, comment and badge counts."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit, log1p

from threadlens.operators.joins import lookup
from threadlens.operators.ranking import number_rows
from threadlens.plans.people import count_contributions
from threadlens.sources.scratch import materialize, materialize_and_measure
from threadlens.sources.tables import read_tables

ACTIVITY_COLUMNS = ("questions", "answers", "comments", "badges")

_MAX_ITERATIONS = 300
_MAX_STARTS = 20


def segment_users(activity: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a k-means ``segment`` to each user's counts, numbered from least to most active.

    The features are log-transformed counts. Most users share a few feature vectors, so the
    clustering runs on the distinct vectors, each weighted by its number of users.
    """
    activity = materialize(activity, "user-counts")
    features = array_to_vector(array(*map(log1p, ACTIVITY_COLUMNS)))
    points, metrics = materialize_and_measure(
        activity.groupBy(*ACTIVITY_COLUMNS).count().withColumn("features", features),
        "points",
        n=count("*"),
    )
    if metrics["n"] <= num_segments:
        ranked = number_rows(
            points, [expr(" + ".join(ACTIVITY_COLUMNS)), *ACTIVITY_COLUMNS]
        )
        assignments = ranked.selectExpr(
            *ACTIVITY_COLUMNS, "int(position) - 1 AS segment"
        )
    else:
        assignments = _run_kmeans(points, num_segments)
    return lookup(activity, assignments, ACTIVITY_COLUMNS)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity counts and their assignment to one of five segments."""
    tables = read_tables(spark, data_dir, "users", "posts", "comments", "badges")
    return segment_users(
        count_contributions(*tables).select("user_id", *ACTIVITY_COLUMNS)
    )


def _run_kmeans(points: DataFrame, num_segments: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(
            k=num_segments, weightCol="count", maxIter=_MAX_ITERATIONS, seed=seed
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            ranks = np.sum(model.clusterCenters(), axis=1).argsort().argsort()
            segment = lit(ranks.tolist())[col("prediction")]
            return model.transform(points).select(
                *ACTIVITY_COLUMNS, segment.alias("segment")
            )
    raise RuntimeError(f"{_MAX_STARTS} starts of k-means each left a segment empty")
