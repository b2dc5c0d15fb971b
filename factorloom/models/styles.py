"""Factor styles: peer groups learned by k-means, for use when sector data is missing."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from factorloom.functions.numeric import double_array_literal, total
from factorloom.operators.columns import with_sql
from factorloom.scratch import create_small_df
from factorloom.session import run_concurrently

_MEANS_SCHEMA = "label int, cluster bigint, n_symbols bigint, mean array<double>"


def style_clusters(
    points: DataFrame, centroids_path: str, k: int = 8, restarts: int = 3
) -> DataFrame:
    """Assign each symbol a ``cluster`` and compute the ``distance`` from its ``point`` to the cluster centroid.

    The k-means run with the lowest training cost is used. There are exactly ``k`` clusters unless there are fewer
    distinct points. Clusters are numbered by minimum symbol, and their centroids are written to ``centroids_path``.
    ``points`` is read several times, so it should be materialized or checkpointed.
    """
    spark = points.sparkSession
    sample = points.first()
    if sample is None:
        return points.selectExpr(
            "symbol", "bigint(NULL) AS cluster", "double(NULL) AS distance"
        )
    dims = range(len(sample.point))
    vectors = points.withColumn("features", array_to_vector("point"))
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, tol=0.01, predictionCol="label")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        spark,
        {seed: partial(kmeans.fit, vectors) for seed, kmeans in enumerate(estimators)},
    )
    labeled_df = min(
        models.values(), key=lambda model: model.summary.trainingCost
    ).transform(vectors)

    clusters = _describe_clusters(labeled_df, dims)
    while len(clusters) < k and (
        splittable := [row for row in clusters if row.lowest != row.highest]
    ):
        # k-means can leave a cluster empty. Seed a new one from an extreme point of the widest cluster.
        widest = max(
            splittable,
            key=lambda row: np.linalg.norm(np.subtract(row.highest, row.mean)),
        )
        new_label = max(row.label for row in clusters) + 1
        labeled_df = with_sql(
            labeled_df,
            {
                "label": f"if(point = {double_array_literal(widest.highest)}, {new_label}, label)"
            },
        )
        clusters = _describe_clusters(labeled_df, dims)

    centroid_rows = [
        (row.label, cluster_id, row.n_symbols, row.mean)
        for cluster_id, row in enumerate(clusters, 1)
    ]
    centroids = create_small_df(spark, centroid_rows, _MEANS_SCHEMA)
    centroids.drop("label").coalesce(1).write.parquet(centroids_path)
    distance = f"sqrt({total(f'pow(point[{dim}] - mean[{dim}], 2)' for dim in dims)})"
    return labeled_df.join(broadcast(centroids), "label").selectExpr(
        "symbol", "cluster", f"{distance} AS distance"
    )


def _describe_clusters(labeled_df: DataFrame, dims: range) -> list[Row]:
    """Collect summary statistics for each non-empty cluster, sorted by minimum symbol."""
    clusters = labeled_df.groupBy("label").agg(
        expr("min(symbol) AS least_symbol"),
        expr("count(*) AS n_symbols"),
        expr(f"array({', '.join(f'avg(point[{dim}])' for dim in dims)}) AS mean"),
        expr("min(point) AS lowest"),
        expr("max(point) AS highest"),
    )
    return sorted(clusters.collect(), key=lambda row: row.least_symbol)
