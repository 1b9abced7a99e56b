"""Night listening metrics and the distribution of plays by hour of day.

Night share has two definitions. The night-owl segments divide by all of a user's plays, including those without a
valid timestamp. The night profile, which feeds charts and statistics, only counts plays with a valid timestamp.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.functions.times import date_of
from earshot.operators.prepare import at_night, play_time, timed_plays, drop_null_rows
from earshot.plans.axes import build_grid, generate_integer_range, zero_fill_counts
from earshot.settings import NIGHT, RULES, NightHours

# The night histogram extends to at least this count, so that charts of low-activity periods share an axis.
MIN_HISTOGRAM_UPPER_BOUND = 13


def night_counts(plays: DataFrame, night: NightHours = NIGHT) -> DataFrame:
    """Count night plays and total plays per user. Null user ids are grouped into one row."""
    play_hours = plays.select("user_id", F.hour(play_time(plays)).alias("hour"))
    return play_hours.groupBy("user_id").agg(
        F.count_if(night.contain(F.col("hour"))).alias("night_play_count"),
        F.count("*").alias("total_play_count"),
    )


def filter_night_owls_by_count(
    counts: DataFrame, min_plays: int = RULES.min_night_plays
) -> DataFrame:
    """Filter ``night_counts`` to users with at least ``min_plays`` night plays (minimum 1), highest count first."""
    night_owls = counts.filter(F.col("night_play_count") >= max(min_plays, 1))
    return night_owls.select("user_id", "night_play_count").orderBy(
        F.desc("night_play_count"), "user_id"
    )


def filter_night_owls_by_share(
    counts: DataFrame, min_share: float = RULES.min_night_share
) -> DataFrame:
    """Filter ``night_counts`` to non-null users with a nonzero night share of at least ``min_share``, highest first."""
    return (
        counts.filter("user_id IS NOT NULL AND night_play_count > 0")
        .selectExpr("*", "night_play_count / total_play_count AS night_play_proportion")
        .filter(F.col("night_play_proportion") >= min_share)
        .orderBy(F.desc("night_play_proportion"), "user_id")
    )


def night_owls_by_count(
    plays: DataFrame, night: NightHours = NIGHT, min_plays: int = RULES.min_night_plays
) -> DataFrame:
    """Compute night counts from the play log and apply ``filter_night_owls_by_count``."""
    return filter_night_owls_by_count(
        night_counts(timed_plays(plays).filter(at_night("ts", night)), night), min_plays
    )


def night_owls_by_share(
    plays: DataFrame,
    night: NightHours = NIGHT,
    min_share: float = RULES.min_night_share,
) -> DataFrame:
    """Compute night counts from the play log and apply ``filter_night_owls_by_share``."""
    return filter_night_owls_by_share(night_counts(plays, night), min_share)


def night_profile(plays: DataFrame, night: NightHours = NIGHT) -> DataFrame:
    """Compute total plays, night plays and night share per non-null user, over plays with a valid timestamp."""
    return _profile_from_counts(night_counts(timed_plays(plays, "user_id"), night))


def count_plays_by_user_hour(plays: DataFrame) -> DataFrame:
    """Compute ``play_count`` per user and ``hour_of_day``, which is null for plays without a valid timestamp."""
    return plays.groupBy("user_id", F.hour(play_time(plays)).alias("hour_of_day")).agg(
        F.count("*").alias("play_count")
    )


def profile_from_hours(
    hourly_counts: DataFrame, night: NightHours = NIGHT
) -> DataFrame:
    """Derive the ``night_profile`` from the output of ``count_plays_by_user_hour``."""
    night_plays = total(
        F.when(night.contain(F.col("hour_of_day")), F.col("play_count"))
    ).alias("night_play_count")
    by_user = drop_null_rows(hourly_counts, "user_id", "hour_of_day").groupBy("user_id")
    return _profile_from_counts(
        by_user.agg(night_plays, F.sum("play_count").alias("total_play_count"))
    )


def _profile_from_counts(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "user_id",
        "total_play_count",
        "night_play_count",
        "night_play_count / total_play_count AS night_play_proportion",
    )


def top_night_owls(profile: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` users by night play count, breaking ties by ascending user id."""
    return (
        profile.select("user_id", "night_play_count")
        .orderBy(F.desc("night_play_count"), "user_id")
        .limit(n)
    )


def night_count_histogram(profile: DataFrame) -> DataFrame:
    """Count users per night play count, with a bin for every value from 0 to the maximum (at least 13)."""
    counts = (
        profile.filter("night_play_count >= 0")
        .groupBy("night_play_count")
        .agg(F.count("*").alias("user_count"))
    )
    # Referencing both columns keeps the two branches' plans identical, so Spark reuses the shuffle exchange.
    max_bin = counts.selectExpr(
        f"greatest(max(if(user_count > 0, night_play_count, 0)), {MIN_HISTOGRAM_UPPER_BOUND})"
    )
    return zero_fill_counts(counts, generate_integer_range(max_bin, "night_play_count"))


def plays_by_hour(plays: DataFrame) -> DataFrame:
    """Count plays with a valid timestamp in each of the 24 hours of the day, sorted by hour."""
    return hour_totals(
        timed_plays(plays).selectExpr("hour(ts) AS hour_of_day", "1 AS play_count")
    )


def hour_totals(hourly_counts: DataFrame) -> DataFrame:
    """Sum ``play_count`` for each of the 24 values of ``hour_of_day``, sorted by hour."""
    valid_counts = drop_null_rows(hourly_counts, "hour_of_day").select(
        "hour_of_day", "play_count"
    )
    counts = zero_fill_counts(
        valid_counts, build_grid(hourly_counts.sparkSession, hour_of_day=range(24))
    )
    # The explicit limit lets Spark sort without the sampling and shuffle of range partitioning.
    return counts.orderBy("hour_of_day").limit(24)


def peak_listening_windows(plays: DataFrame, hours: int = 5) -> DataFrame:
    """Find each user's busiest window of clock hours, which may wrap past midnight. Ties go to the earliest start."""
    if not 1 <= hours <= 24:
        raise ValueError(f"a window has 1 to 24 hours, got {hours}")
    hourly_counts = (
        timed_plays(plays, "user_id")
        .groupBy("user_id", F.hour("ts").alias("hour"))
        .count()
    )
    # Repartition by user (at most 24 rows each) so that both aggregations below run without another shuffle.
    exploded = hourly_counts.repartition("user_id").selectExpr(
        "*", f"explode(sequence(0, {hours - 1})) AS hours_in"
    )
    return (
        exploded.groupBy("user_id", F.expr("pmod(hour - hours_in, 24) AS start_hour"))
        .agg(F.sum("count").alias("plays"))
        .groupBy("user_id")
        .agg(
            F.expr("max_by(start_hour, 24 * plays - start_hour) AS start_hour"),
            F.max("plays").alias("window_plays"),
            (F.max("plays") * hours / F.sum("plays")).alias("window_share"),
        )
    )


def night_streaks(plays: DataFrame, night: NightHours = NIGHT) -> DataFrame:
    """Count each night listener's active nights and find their longest consecutive streak. Ties go to the earliest."""
    night_plays = timed_plays(plays, "user_id").filter(at_night("ts", night))
    nights = night_plays.select("user_id", date_of("ts").alias("night")).distinct()
    night_number = F.row_number().over(Window.partitionBy("user_id").orderBy("night"))
    streaks = (
        nights.withColumn("streak", F.date_sub("night", night_number))
        .groupBy("user_id", "streak")
        .agg(F.count("*").alias("length"), F.min("night").alias("start"))
    )
    return streaks.groupBy("user_id").agg(
        F.sum("length").alias("night_dates"),
        F.max("length").alias("longest_streak"),
        F.expr("min_by(start, struct(-length, start)) AS streak_start"),
    )


def daily_activity(plays: DataFrame, night: NightHours = NIGHT) -> DataFrame:
    """Count plays and night plays per date and non-null user, over plays with a valid timestamp."""
    return (
        timed_plays(drop_null_rows(plays, "user_id"))
        .groupBy(date_of("ts").alias("play_date"), "user_id")
        .agg(
            F.count("*").alias("play_count"),
            F.count_if(at_night("ts", night)).alias("night_play_count"),
        )
    )
