"""Listen time quantiles, which are more robust to outliers than the mean.

Durations are whole seconds, so each group's plays are pre-aggregated into a small histogram before the shuffle, and
exact quantiles are computed from that histogram.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.prepare import join_weighted_attributes, drop_null_rows
from earshot.plans.ordered import with_running_total


def _sorted_positions(plays: DataFrame, key: str, weight: Column) -> DataFrame:
    """Count ``plays`` per key and duration, with their zero-based rank range ``first`` to ``last`` out of ``n``."""
    histogram = plays.groupBy(key, "duration_sec").agg(F.sum(weight).alias("plays"))
    duration_bucket = F.shiftright("duration_sec", 16)
    return with_running_total(
        histogram, [key], duration_bucket, ["duration_sec"], F.col("plays")
    ).selectExpr(
        key,
        "duration_sec",
        "plays",
        "running_total - plays AS first",
        "running_total - 1 AS last",
        "group_total AS n",
    )


def _interpolated_quantile(quantile: float) -> Column:
    """Build an aggregate that computes a linearly interpolated quantile from ``_sorted_positions`` rows."""
    position = (F.col("n") - 1) * quantile
    lower, upper = (
        F.max(
            F.when(index.between(F.col("first"), F.col("last")), F.col("duration_sec"))
        ).cast("double")
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def song_listen_time_spread(plays: DataFrame, skip_below: int = 30) -> DataFrame:
    """Compute each song's exact listen time quartiles and its share of plays shorter than ``skip_below`` seconds."""
    positions = _sorted_positions(
        drop_null_rows(plays, "song_id", "duration_sec"), "song_id", F.lit(1)
    )
    skips = F.when(F.col("duration_sec") < skip_below, F.col("plays")).otherwise(0)
    return positions.groupBy("song_id").agg(
        F.sum("plays").alias("timed_plays"),
        _interpolated_quantile(0.25).alias("q1_sec"),
        _interpolated_quantile(0.5).alias("median_sec"),
        _interpolated_quantile(0.75).alias("q3_sec"),
        (F.sum(skips) / F.sum("plays")).alias("skip_share"),
    )


def genre_listen_time_percentiles(
    plays: DataFrame,
    songs: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute each genre's listen time ``percentiles`` using the nearest-rank method."""
    durations = drop_null_rows(plays, "duration_sec").select("song_id", "duration_sec")
    return (
        _sorted_positions(
            join_weighted_attributes(durations, songs, "genre"),
            "genre",
            F.col("weight"),
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter("greatest(n * percent - 1, 0) DIV 100 BETWEEN first AND last")
        .selectExpr(
            "genre",
            "percent",
            "n AS timed_plays",
            "duration_sec AS approx_duration_sec",
        )
    )
