"""Segment listeners by genre distribution using k-means."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from earshot.operators.genres import genre_counts
from earshot.operators.prepare import drop_null_rows
from earshot.plans.ordered import with_running_total
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize, materialize_measured, run_concurrently


@dataclass(frozen=True)
class Segmentation:
    """``members``: user_id, cluster_id, distance. ``clusters``: cluster_id, listeners, genre, mean_share."""

    members: DataFrame
    clusters: DataFrame


def genre_shares(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each genre's ``share`` of a user's plays, excluding plays with a null user or genre."""
    counts = drop_null_rows(
        genre_counts(drop_null_rows(plays, "user_id"), songs), "genre"
    )
    return counts.selectExpr(
        "user_id", "genre", "plays / sum(plays) OVER (PARTITION BY user_id) AS share"
    )


def _build_sparse_vectors(
    shares: DataFrame, genre_index: DataFrame, size: int
) -> DataFrame:
    """Build MLlib ``features`` per user by writing shares as sparse vector structs and reading them as VectorUDT."""
    vector_expr = f"struct(0Y AS type, {size} AS size, mix.dimension AS indices, mix.share AS values)"
    materialized = materialize(
        lookup_join(shares, genre_index, "genre", "inner")
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(struct(dimension, share))) AS mix"))
        .selectExpr("user_id", f"{vector_expr} AS features")
        .sortWithinPartitions("user_id")
    )
    schema = StructType(
        [materialized.schema["user_id"], StructField("features", VectorUDT())]
    )
    return shares.sparkSession.read.schema(schema).parquet(
        *sorted(materialized.inputFiles())
    )


def _assign_clusters(shares: DataFrame, k: int, seeds: range) -> DataFrame:
    """Assign each user a ``cluster_id`` from the lowest-cost k-means run, using one dimension per genre."""
    genres = shares.select("genre").distinct()
    numbered = with_running_total(
        genres, [], F.expr("hash(genre) >> 20"), ["genre"], F.lit(1)
    )
    genre_index, metrics = materialize_measured(
        numbered.selectExpr("genre", "int(running_total - 1) AS dimension"),
        genres=F.count("*"),
    )
    if not metrics["genres"]:
        return shares.selectExpr("user_id", "0 AS cluster_id")
    vectors = _build_sparse_vectors(shares, genre_index, metrics["genres"])
    estimators = [
        KMeans(k=k, seed=seed, maxIter=30, tol=2e-3, predictionCol="cluster_id")
        for seed in seeds
    ]
    models = run_concurrently(
        shares.sparkSession,
        *[lambda kmeans=kmeans: kmeans.fit(vectors) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select("user_id", "cluster_id")


def cluster_listeners(
    plays: DataFrame, songs: DataFrame, k: int = 8, restarts: int = 3, seed: int = 0
) -> Segmentation:
    """Assign listeners to ``k`` clusters and compute their Euclidean distance to the centroid over all genres."""
    shares = materialize(genre_shares(plays, songs))
    assignments = materialize(_assign_clusters(shares, k, range(seed, seed + restarts)))
    labelled = shares.join(assignments, "user_id")
    clusters = materialize(
        labelled.groupBy("cluster_id", "genre")
        .agg(F.sum("share").alias("share"))
        .join(
            assignments.groupBy("cluster_id").agg(F.count("*").alias("listeners")),
            "cluster_id",
        )
        .selectExpr(
            "cluster_id", "listeners", "genre", "share / listeners AS mean_share"
        )
        .withColumn(
            "squared_norm",
            F.sum(F.col("mean_share") ** 2).over(Window.partitionBy("cluster_id")),
        )
    )
    # Unplayed genres contribute the remainder of the centroid's squared norm, so no dense vector is needed.
    distance = "sqrt(sum(pow(share - mean_share, 2)) + greatest(max(squared_norm) - sum(pow(mean_share, 2)), 0))"
    members = (
        lookup_join(labelled, clusters, ["cluster_id", "genre"], "inner")
        .groupBy("user_id", "cluster_id")
        .agg(F.expr(distance).alias("distance"))
    )
    return Segmentation(members, clusters.drop("squared_norm"))
