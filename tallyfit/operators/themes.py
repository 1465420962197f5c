"""Theme extraction from dense vectors using k-means clustering and truncated SVD."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.operators.moments import collect_moments, group_moments
from tallyfit.sources.storage import checkpoint, checkpoint_with_metrics
from tallyfit.sources.tables import create_small_df

# Squared singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-12

# K-means can converge to a poor local optimum, so keep the best of several initializations.
STARTS = 4
# K-means caches its vectors uncompressed, so limit each task to roughly this many values (32 MB).
TASK_CELLS = 4_000_000


def truncated_svd(
    df: DataFrame, vector_col: str, width: int, k: int
) -> list[tuple[float, np.ndarray]]:
    """Return the ``k`` largest singular values of the uncentred matrix, each with its right singular vector.

    Returns fewer if the rank is below ``k``. Signs are normalized so each vector's largest-magnitude entry is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        collect_moments(df, vector_col, width).products
    )
    components = []
    for eigenvalue, vector in list(zip(eigenvalues, eigenvectors.T))[::-1][:k]:
        if eigenvalue > RANK_TOLERANCE * eigenvalues[-1]:
            components.append(
                (
                    float(np.sqrt(eigenvalue)),
                    vector * np.sign(vector[np.abs(vector).argmax()]),
                )
            )
    return components


def cluster(
    df: DataFrame,
    key: str,
    vector_col: str,
    width: int,
    k: int,
    seed: int = 42,
    starts: int = STARTS,
) -> tuple[DataFrame, DataFrame]:
    """Cluster approximately unit-length vectors with k-means.

    Returns ``(key, cluster_id, distance)`` for every row and ``(cluster_id, members, centre)`` for every
    cluster. Each centroid is the exact mean of the cluster's members.
    """
    points, metrics = checkpoint_with_metrics(
        df.select(key, vector_col), rows=F.count("*")
    )
    points = _repartition_if_oversized(points, key, metrics["rows"] * width)
    assigned = points.withColumn("cluster_id", F.lit(0))
    if metrics["rows"]:
        features = points.withColumn("_features", array_to_vector(F.col(vector_col)))
        kmeans = KMeans(
            k=k,
            featuresCol="_features",
            predictionCol="cluster_id",
            maxIter=100,
            tol=0.01,
        )
        models = [
            kmeans.fit(features, {kmeans.seed: seed + run}) for run in range(starts)
        ]
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            features
        )

    cluster_moments = group_moments(assigned, vector_col, width, F.col("cluster_id"))
    rows = [
        (cluster_id, moments.count, moments.mean)
        for cluster_id, moments in sorted(cluster_moments.items())
    ]
    centroids = create_small_df(
        df.sparkSession, rows, "cluster_id int, members bigint, centre array<double>"
    )
    means = np.array([cluster_moments[cluster_id].mean for cluster_id in range(k)])

    @F.arrow_udf("double")
    def distance(vectors: pa.Array, cluster_ids: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), width)
        return pa.array(np.linalg.norm(matrix - means[cluster_ids.to_numpy()], axis=1))

    return (
        assigned.select(
            key, "cluster_id", distance(vector_col, "cluster_id").alias("distance")
        ),
        centroids,
    )


def _repartition_if_oversized(points: DataFrame, key: str, n_cells: int) -> DataFrame:
    """Repartition checkpointed vectors if their partitions, sized for a much smaller input, exceed ``TASK_CELLS``."""
    min_partitions = math.ceil(n_cells / TASK_CELLS)
    cores = points.sparkSession.sparkContext.defaultParallelism
    if min_partitions <= points.rdd.getNumPartitions():
        return points
    # K-means samples its initial centroids by position, so sort to make the row order deterministic after the shuffle.
    return checkpoint(
        points.repartition(
            cores * math.ceil(min_partitions / cores), key
        ).sortWithinPartitions(key)
    )
