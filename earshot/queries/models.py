"""Segmentation, recommendation and prediction queries.

The predictive queries train on plays before a cutoff date and return predictions alongside the held-out actuals.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.models import embeddings
from earshot.models.automation import score_listeners
from earshot.models.clusters import cluster_listeners
from earshot.models.evaluation import (
    area_under_roc,
    root_mean_squared_errors,
    split_by_date,
)
from earshot.models.forecast import forecast_hourly_plays
from earshot.models.listen_time import backtest_listen_time
from earshot.models.night_share import smooth_night_shares
from earshot.models.recommendations import recommend_songs
from earshot.models.retention import predict_returns
from earshot.operators.night import night_profile
from earshot.operators.prepare import timed_plays
from earshot.operators.sessions import count_song_transitions
from earshot.plans.workspace import materialize, resolve_output_folder, save_parquet
from earshot.sources.csv_folders import write_csv
from earshot.sources.tables import read_plays, read_songs

log = logging.getLogger(__name__)

CUTOFF = date(2024, 4, 1)


def _report_metrics(
    spark: SparkSession, model_dir: str, **metrics: float | None
) -> None:
    """Log a model's metrics and save them alongside its predictions."""
    log.info("metrics of %s: %s", model_dir, metrics)
    metrics_df = spark.range(0, 1, 1, 1).select(
        *[F.lit(value).cast("double").alias(name) for name, value in metrics.items()]
    )
    write_csv(metrics_df, f"{model_dir}/metrics")


def listener_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group listeners into eight clusters by the genre distribution of their plays.

    Returns one row per user, with their cluster and distance to its centroid. Cluster sizes and centroids are saved
    to help label the clusters.
    """
    segmentation = cluster_listeners(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    write_csv(
        segmentation.clusters,
        resolve_output_folder(spark, output_dir, "listener_clusters"),
    )
    return segmentation.members


def song_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Generate and save 10 recommendations per listener, excluding songs they played before the cutoff.

    Returns one row per user and rank. Songs are scored by their popularity and by the user's affinity for their
    cluster of co-played songs.
    """
    train_plays, _ = split_by_date(timed_plays(read_plays(spark, data_dir)), cutoff)
    return save_parquet(
        recommend_songs(train_plays),
        resolve_output_folder(spark, output_dir, "song_recommendations"),
    )


def listen_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict listen times for plays on or after the cutoff.

    Returns one row per user and song, with the actual mean listen time and the prediction. The RMSEs of the model
    and of a mean baseline are logged and saved.
    """
    model_dir = resolve_output_folder(spark, output_dir, "listen_time_model")
    backtest = backtest_listen_time(
        read_plays(spark, data_dir), read_songs(spark, data_dir), cutoff
    )
    predictions = save_parquet(backtest, f"{model_dir}/predictions")
    rmse = root_mean_squared_errors(
        predictions, "actual_sec", "predicted_sec", "baseline_sec"
    )
    _report_metrics(
        spark,
        model_dir,
        model_rmse=rmse["predicted_sec"],
        baseline_rmse=rmse["baseline_sec"],
    )
    return predictions.drop("baseline_sec")


def listener_return_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each listener's probability of returning in the week starting at the cutoff, to target win-back offers.

    Returns one row per user seen before the cutoff, including the actual outcome. ROC AUC is logged and saved.
    """
    model_dir = resolve_output_folder(spark, output_dir, "listener_return_model")
    predictions = save_parquet(
        predict_returns(read_plays(spark, data_dir), cutoff), f"{model_dir}/predictions"
    )
    _report_metrics(
        spark,
        model_dir,
        area_under_roc=area_under_roc(predictions, "returned", "return_probability"),
    )
    return predictions


def night_share_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's night share with empirical Bayes shrinkage, which is stronger for users with fewer plays.

    Returns one row per user. ``alpha`` and ``beta`` are the prior's parameters, fitted across all users, and act as
    pseudocounts of night and day plays.
    """
    return smooth_night_shares(materialize(night_profile(read_plays(spark, data_dir))))


def hourly_plays_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast hourly play counts for the week starting at the cutoff.

    Always returns 168 rows, each with the forecast and the actual play count from the log.
    """
    return forecast_hourly_plays(read_plays(spark, data_dir), cutoff)


def song_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save song embeddings from song-to-song transitions.

    Returns one row per song in the transition graph, with a 32-dimensional unit vector. The dot product of two vectors
    is their cosine similarity, which ``models.embeddings.find_similar_songs`` uses to build a radio playlist.
    """
    vectors = embeddings.song_embeddings(
        count_song_transitions(read_plays(spark, data_dir))
    )
    return save_parquet(
        vectors, resolve_output_folder(spark, output_dir, "song_embeddings")
    )


def suspicious_listener_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per account from unusually high play volume, bursts, active hours or repetition.

    Returns one row per non-null user id, with the four features, the score, the top contributing feature and a flag.
    Exclude flagged accounts to keep them from dominating the night-owl and song rankings.
    """
    return score_listeners(read_plays(spark, data_dir))
