"""Forecast hourly play counts for the next week."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import share
from earshot.functions.times import date_of
from earshot.operators.prepare import timed_plays
from earshot.plans.axes import zero_fill_counts
from earshot.plans.workspace import materialize_measured

_HOURS_PER_WEEK = 168

# Fraction of the mean daily volume at which a past day's weight is halved. Days with much lower volume are mostly
# outages or bad timestamps.
_SHRINKAGE_VOLUME = 0.1


def _pooled_sum(value_col: str, *partition_cols: str) -> Column:
    """Sum ``value_col`` over the hours of the week, in a window partitioned by ``partition_cols``."""
    return F.sum(value_col).over(Window.partitionBy(*partition_cols))


def forecast_hourly_plays(
    plays: DataFrame, cutoff: date, half_life_days: float = 28
) -> DataFrame:
    """Forecast the 168 hours starting at ``cutoff`` from all earlier plays, alongside the actual play counts.

    Each forecast is the weighted mean volume for that day of the week times the hour's share of a weekday or weekend
    day. A day's weight decays exponentially with age and shrinks as its volume falls below the mean. The log is
    aggregated once, then the history is grouped by hour of week.
    """
    day_offset = F.datediff(date_of("ts"), F.lit(cutoff)).alias("day")
    daily_counts, metrics = materialize_measured(
        timed_plays(plays)
        .groupBy(day_offset, F.hour("ts").alias("hour"))
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("volume"),
            F.expr("map_from_entries(collect_list(struct(hour, count))) AS by_hour"),
        ),
        usual=F.expr("avg(if(day < 0, volume, NULL))"),
    )
    volume_weight = 1 / (
        1 + F.pow(_SHRINKAGE_VOLUME * (metrics["usual"] or 0) / F.col("volume"), 4)
    )
    weighted_counts = (
        daily_counts.withColumn(
            "weight",
            F.when(
                F.col("day") < 0,
                volume_weight * F.pow(2, F.col("day") / half_life_days),
            ),
        )
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "24 * pmod(day, 7) + hour AS offset",
            "if(day BETWEEN 0 AND 6, by_hour[hour], 0) AS actual_plays",
            "weight * by_hour[hour] AS past_plays",
            "weight",
        )
    )
    hourly_totals = (
        zero_fill_counts(
            weighted_counts,
            plays.sparkSession.range(0, _HOURS_PER_WEEK, 1, 1).toDF("offset"),
        )
        .withColumn(
            "hour_start",
            F.timestamp_add("HOUR", "offset", F.lit(cutoff).cast("timestamp_ntz")),
        )
        .selectExpr("*", "hour(hour_start) AS hour", "weekday(hour_start) AS weekday")
        .withColumn("weekend", F.col("weekday") >= 5)
    )
    day_volume = 24 * F.coalesce(
        F.try_divide(
            _pooled_sum("past_plays", "weekday"), _pooled_sum("weight", "weekday")
        ),
        share(_pooled_sum("past_plays"), _pooled_sum("weight")),
    )
    hour_share = F.coalesce(
        F.try_divide(
            _pooled_sum("past_plays", "weekend", "hour"),
            _pooled_sum("past_plays", "weekend"),
        ),
        share(_pooled_sum("past_plays", "hour"), _pooled_sum("past_plays")),
    )
    return hourly_totals.select(
        "hour_start", "actual_plays", (day_volume * hour_share).alias("forecast_plays")
    )
