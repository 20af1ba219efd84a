"""K-means clustering of trips over the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, ln

from driftline.models.vectors import assemble_vector
from driftline.sources.scratch import materialize_counting

# Extreme outliers consume the first centroid initialization steps, so each retry uses more steps.
_SEARCH_STEPS = (2, 8, 32)


def cluster_by_magnitude(
    df: DataFrame, feature_cols: Sequence[str], n_clusters: int
) -> DataFrame:
    """Cluster all rows on the logarithms of their positive `feature_cols` and add a one-based `cluster_no`."""
    materialized, n_rows = materialize_counting(df, lit(True))
    if not n_rows:
        return materialized.withColumn("cluster_no", lit(1))
    points = materialized.withColumn(
        "features", assemble_vector(array(*map(ln, feature_cols)))
    )
    return (
        _fit_kmeans(points, n_clusters)
        .transform(points)
        .select(materialized["*"], (col("prediction") + 1).alias("cluster_no"))
    )


def _fit_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new initialization if any cluster is empty."""
    for seed, init_steps in enumerate(_SEARCH_STEPS):
        model = KMeans(
            k=n_clusters, initSteps=init_steps, maxIter=15, tol=0.0, seed=seed
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model
