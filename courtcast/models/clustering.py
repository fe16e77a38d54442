"""Deterministic k-means clustering."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.execution import run_concurrently, materialize
from courtcast.models.forest import feature_vector, get_num_training_partitions


def k_means(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    n_clusters: int,
    restarts: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Return each key's ``cluster_no`` and its Euclidean ``distance`` to the cluster centroid.

    K-means converges to a local optimum, so it runs ``restarts`` times and keeps the lowest-cost fit.
    """
    df = materialize(df.select(*key, *features))
    n_rows = df.count()
    if not n_rows:
        return df.select(
            *key, F.lit(0).alias("cluster_no"), F.lit(0.0).alias("distance")
        )
    points = materialize(
        df.repartition(
            get_num_training_partitions(n_rows, restarts), *key
        ).sortWithinPartitions(*key)
    ).select("*", feature_vector(features))

    def fit(restart: int):
        estimator = KMeans(
            k=n_clusters, seed=seed + restart, initSteps=3, maxIter=200, tol=2e-3
        )
        return estimator.setPredictionCol("cluster_no").fit(points)

    models = run_concurrently(
        df.sparkSession, (partial(fit, restart) for restart in range(restarts))
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    centroids = assignments.groupBy("cluster_no").agg(
        F.struct(*(F.avg(name).alias(name) for name in features)).alias("_mean")
    )
    deltas = [F.col(name) - F.col("_mean")[name] for name in features]
    # There is one centroid per cluster, so the broadcast has at most ``n_clusters`` rows.
    return assignments.join(F.broadcast(centroids), "cluster_no").select(
        *key,
        "cluster_no",
        F.sqrt(sum(delta * delta for delta in deltas)).alias("distance")
    )
