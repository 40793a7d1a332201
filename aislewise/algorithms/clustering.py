"""K-means over a ``vector`` column of doubles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.sources.scratch import materialize

_SEED = 7


def assign_clusters(df: DataFrame, k: int, cluster_col: str) -> DataFrame:
    """Add ``cluster_col`` with each row's cluster ID in ``[0, k)``. Identical vectors share a cluster."""
    model = _fit_kmeans(df, k)
    if model is None:
        return df.withColumn(cluster_col, F.lit(0))
    assigned = model.setPredictionCol(cluster_col).transform(
        df.withColumn("features", array_to_vector("vector"))
    )
    return assigned.drop("features")


def compute_cluster_centroids(clustered: DataFrame, cluster_col: str) -> DataFrame:
    """Return the row count (``members``) and mean vector (``center``) of each cluster."""
    centroid = vector_to_array(Summarizer.mean(array_to_vector("vector")))
    return clustered.groupBy(cluster_col).agg(
        F.count("*").alias("members"), centroid.alias("center")
    )


def _fit_kmeans(df: DataFrame, k: int) -> KMeansModel | None:
    """Fit k-means on distinct vectors weighted by frequency. Return ``None`` for fewer than two clusters."""
    points = materialize(df.groupBy("vector").count())
    distinct_count = points.count()
    k = min(k, distinct_count)
    if k < 2:
        return None
    # Spark fails if initialization yields fewer than k centroids, which k-means|| can do on small inputs.
    init_mode = "k-means||" if distinct_count >= 8 * k else "random"
    kmeans = KMeans(
        k=k, initMode=init_mode, maxIter=25, tol=1e-3, weightCol="count", seed=_SEED
    )
    return kmeans.fit(points.withColumn("features", array_to_vector("vector")))
