"""Statistics for tuning night-owl rules: threshold sweeps and comparisons against a uniform listening baseline."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.night import MIN_HISTOGRAM_UPPER_BOUND
from earshot.operators.prepare import play_time, drop_null_rows
from earshot.plans.axes import build_grid, zero_fill_counts
from earshot.settings import NIGHT, NightHours


def threshold_sweep(
    plays: DataFrame,
    last_hours: Sequence[int] = (3, 4, 5),
    min_plays: Sequence[int] = (1, 5, 10, 20),
    min_percents: Sequence[int] = (0, 10, 20, 30, 50),
) -> DataFrame:
    """Count night owls for every combination of thresholds in a single pass over the log.

    Night spans hours 0 through ``last_hour``. Shares are relative to all of a user's plays and use integer arithmetic.
    """
    last_hours, min_plays, min_percents = (
        sorted(set(values)) for values in (last_hours, min_plays, min_percents)
    )
    play_hours = drop_null_rows(plays, "user_id").select(
        "user_id", F.hour(play_time(plays)).alias("hour")
    )
    night_aggs = [
        F.expr(f"struct({last} AS last_hour, count_if(hour <= {last}) AS plays)")
        for last in last_hours
    ]
    users = play_hours.groupBy("user_id").agg(
        F.count("*").alias("all_plays"), F.array(*night_aggs).alias("nights")
    )
    histogram = (
        users.selectExpr("all_plays", "inline(nights)")
        .selectExpr(
            "last_hour",
            f"least(plays, {min_plays[-1]}) AS enough",
            "100 * plays DIV all_plays AS percent",
        )
        .groupBy("last_hour", "enough", "percent")
        .agg(F.count("*").alias("user_count"))
    )
    qualifying_counts = (
        histogram.withColumn("min_plays", F.explode(F.lit(min_plays)))
        .withColumn("min_percent", F.explode(F.lit(min_percents)))
        .filter("enough >= min_plays AND percent >= min_percent")
        .drop("enough", "percent")
    )
    param_grid = build_grid(
        plays.sparkSession,
        last_hour=last_hours,
        min_plays=min_plays,
        min_percent=min_percents,
    )
    return zero_fill_counts(qualifying_counts, param_grid)


def night_significance(profile: DataFrame, night: NightHours = NIGHT) -> DataFrame:
    """Compute the binomial z-score of each user's night play count against uniform listening over the day."""
    plays = F.col("total_play_count")
    night_plays = F.col("night_play_count")
    scaled_deviation = 24 * night_plays - night.length * plays
    return profile.select(
        "user_id",
        plays,
        night_plays,
        (night.length * plays / 24).alias("expected_night_plays"),
        F.try_divide(
            scaled_deviation, F.sqrt(night.length * (24 - night.length) * plays)
        ).alias("z_score"),
    )


def _binomial_probability(
    successes: Column, trials: Column, success_prob: float
) -> Column:
    """Evaluate the binomial PMF in log space to avoid overflow. Intended for few successes in any number of trials."""
    if success_prob == 1:
        return (successes == trials).cast("double")
    log_coefficient = F.aggregate(
        F.sequence(F.lit(1), successes),
        F.lit(0.0),
        lambda acc, i: acc + F.log((trials - i + 1) / i),
    )
    log_sequence_prob = successes * math.log(success_prob) + (
        trials - successes
    ) * math.log1p(-success_prob)
    return F.exp(
        F.when(successes > 0, log_coefficient).otherwise(0.0) + log_sequence_prob
    )


def compare_night_counts_to_expected(
    profile: DataFrame,
    night: NightHours = NIGHT,
    last_count: int = MIN_HISTOGRAM_UPPER_BOUND,
) -> DataFrame:
    """Return observed and expected users per night play count up to ``last_count``, assuming uniform listening."""
    bins = range(last_count + 1)
    histogram = profile.groupBy(
        "total_play_count", F.col("night_play_count").alias("observed")
    ).count()
    possible_counts = histogram.withColumn(
        "night_play_count", F.explode(F.lit(list(bins)))
    ).filter("night_play_count <= total_play_count")
    probability = _binomial_probability(
        F.col("night_play_count"), F.col("total_play_count"), night.length / 24
    )
    contributions = possible_counts.select(
        "night_play_count",
        F.expr("if(observed = night_play_count, count, 0) AS observed_users"),
        (F.col("count") * probability).alias("expected_users"),
    )
    return zero_fill_counts(
        contributions, build_grid(profile.sparkSession, night_play_count=bins)
    )
