"""Detect accounts that appear automated or shared and would distort night-owl and song metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import date_of
from earshot.operators.prepare import timed_plays, drop_null_rows
from earshot.plans.workspace import materialize

# Maps each signal name to its feature column.
SIGNALS = {
    "volume": "plays_per_day",
    "bursts": "busiest_hour_plays",
    "hours": "hours_per_day",
    "repetition": "plays_per_song",
}

# Lower bound on the log-scale spread, so that small deviations are not flagged in a low-variance population.
_MIN_SPREAD = 0.5
_IQR_PER_STDDEV = 1.349


def compute_listener_features(plays: DataFrame) -> DataFrame:
    """Compute signal features per non-null user. Time-based features are null for users with no valid timestamp."""
    repetition_features = (
        drop_null_rows(plays, "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("play_count"),
            F.try_divide(F.count("song_id"), F.count_distinct("song_id")).alias(
                "plays_per_song"
            ),
        )
    )
    time_features = (
        timed_plays(plays, "user_id")
        .groupBy("user_id", date_of("ts").alias("day"), F.hour("ts"))
        .count()
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            (F.sum("count") / F.count_distinct("day")).alias("plays_per_day"),
            F.max("count").alias("busiest_hour_plays"),
            (F.count("*") / F.count_distinct("day")).alias("hours_per_day"),
        )
    )
    return repetition_features.join(time_features, "user_id", "left")


def score_listeners(plays: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Compute ``suspicion_score`` and ``main_signal`` per non-null user, and flag scores at or above ``threshold``.

    The score is the maximum robust z-score of the user's log-transformed features. Scaling uses the median and
    interquartile range, so outliers cannot mask themselves by inflating the spread.
    """
    features = materialize(compute_listener_features(plays))
    agg_exprs = [
        F.percentile_approx(F.log(name), [0.25, 0.5, 0.75], accuracy=1000)
        for name in SIGNALS.values()
    ]
    quartiles = features.agg(*agg_exprs).first()

    signal_scores = []
    for (signal, feature_col), feature_quartiles in zip(SIGNALS.items(), quartiles):
        q1, median, q3 = feature_quartiles or (0.0, 0.0, 0.0)
        spread = max((q3 - q1) / _IQR_PER_STDDEV, _MIN_SPREAD)
        score = F.greatest((F.log(feature_col) - median) / spread, F.lit(0.0))
        signal_scores.append(
            F.struct(
                score.alias("suspicion_score"),
                F.when(score > 0, signal).alias("main_signal"),
            )
        )
    scored = features.withColumn("worst", F.greatest(*signal_scores)).select(
        *features.columns, "worst.*"
    )
    return scored.withColumn("is_suspicious", F.col("suspicion_score") >= threshold)
