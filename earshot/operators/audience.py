"""Audience metrics over time: active listeners, retention, reach and concurrent plays.

Window functions here run on rows pre-aggregated by date, week or second, so their size is bounded by the time range
rather than the number of plays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.functions.times import (
    DAY,
    HOUR,
    to_epoch_seconds,
    date_of,
    from_epoch_seconds,
    week_start,
)
from earshot.operators.prepare import at_night, join_weighted_attributes, timed_plays
from earshot.plans.ordered import with_running_total
from earshot.settings import NIGHT, NightHours

# 2**14 registers give a standard error of about 0.8% in a sketch of at most 16 KiB.
_SKETCH_BITS = 14


def rolling_active_listeners(
    plays: DataFrame,
    window_days: Sequence[int] = (1, 7, 28),
    night_hours: NightHours = NIGHT,
) -> DataFrame:
    """For each date with plays, count the exact distinct listeners in each trailing window and during night hours.

    Each active date is carried forward until the user's next one, so each user is counted once per date without a
    distinct count over a sliding window.
    """
    user_days = (
        timed_plays(plays, "user_id")
        .groupBy("user_id", date_of("ts").alias("visit"))
        .agg(F.bool_or(at_night("ts", night_hours)).alias("at_night"))
    )
    days_to_next = F.datediff(
        F.lead("visit").over(Window.partitionBy("user_id").orderBy("visit")), "visit"
    )
    interval_counts = (
        user_days.withColumn(
            "days_standing", F.least(days_to_next, F.lit(max(window_days)))
        )
        .groupBy("visit", "days_standing")
        .agg(F.count("*").alias("users"), F.count_if("at_night").alias("night_users"))
    )
    return (
        interval_counts.selectExpr(
            "*", "explode(sequence(0, days_standing - 1)) AS age"
        )
        .groupBy(F.date_add("visit", "age").alias("play_date"))
        .agg(
            F.min("age").alias("days_since_play"),
            *[
                F.expr(f"sum(if(age < {days}, users, 0)) AS listeners_{days}d")
                for days in window_days
            ],
            F.expr("sum(if(age = 0, night_users, 0)) AS night_listeners"),
        )
        .filter("days_since_play = 0")
        .drop("days_since_play")
    )


def _active_user_weeks(plays: DataFrame) -> DataFrame:
    return (
        timed_plays(plays, "user_id")
        .select("user_id", week_start("ts").alias("week"))
        .distinct()
    )


def weekly_cohort_retention(plays: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week, and compute each cohort's weekly active users and retention."""
    return (
        _active_user_weeks(plays)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )


def weekly_listener_lifecycle(plays: DataFrame) -> DataFrame:
    """Count each week's new, retained (active the week before), returning (active after a gap) and lapsed listeners.

    A week without plays is included if any user lapsed in it, except the unobserved week after the log ends.
    """
    user_window = Window.partitionBy("user_id").orderBy("week")
    activity_counts = (
        _active_user_weeks(plays)
        .select(
            "week",
            F.datediff("week", F.lag("week").over(user_window)).alias("days_away"),
            F.datediff(F.lead("week").over(user_window), "week")
            .eqNullSafe(7)
            .alias("stays"),
        )
        .groupBy("week", "days_away", "stays")
        .count()
    )
    return (
        activity_counts.selectExpr(
            "*",
            "stack(2, week, true, date_add(week, 7), false) AS (week_start, present)",
        )
        .groupBy("week_start")
        .agg(
            F.expr("sum(if(present, count, 0)) AS active_users"),
            F.expr("sum(if(present AND days_away IS NULL, count, 0)) AS new_users"),
            F.expr("sum(if(present AND days_away = 7, count, 0)) AS retained_users"),
            F.expr("sum(if(present AND days_away > 7, count, 0)) AS returning_users"),
            F.expr("sum(if(present OR stays, 0, count)) AS lapsed_users"),
        )
        .withColumn(
            "is_known",
            F.lead("week_start").over(Window.orderBy("week_start")).isNotNull(),
        )
        .filter("is_known")
        .drop("is_known")
    )


def _play_boundary_events(plays: DataFrame, *keys: str) -> DataFrame:
    """Emit a start and an end event per play, each with its epoch ``second`` and its ``change`` in concurrency.

    A play without a positive duration counts as a start but does not affect concurrency.
    """
    start = to_epoch_seconds("ts")
    duration = F.greatest("duration_sec", F.lit(0))
    return (
        timed_plays(plays, *keys)
        .select(
            *keys,
            "duration_sec",
            F.posexplode(F.array(start, start + duration)).alias("is_end", "second"),
        )
        .withColumn("change", F.expr("if(duration_sec > 0, 1 - 2 * is_end, 0)"))
    )


def _count_concurrent_plays(
    events: DataFrame, *keys: str, **conditions: Column
) -> DataFrame:
    """Count the ``starts`` and the ``running`` plays at each ``moment`` when a play starts.

    ``run_starts`` excludes plays without a positive duration. Each of the ``conditions`` adds a column that counts the
    running plays matching it.
    """
    deltas = events.groupBy(*keys, "second").agg(
        F.expr("sum(1 - is_end) AS starts"),
        F.expr("sum(greatest(change, 0)) AS run_starts"),
        F.sum("change").alias("change"),
        *[
            total(F.when(condition, F.col("change"))).alias(f"{name}_change")
            for name, condition in conditions.items()
        ],
    )
    # Reference every column so both branches of the running total match and Spark reuses one scan and aggregation.
    delta = F.expr("if(starts >= run_starts, change, 0)")
    conditional_deltas = {name: F.col(f"{name}_change") for name in conditions}
    cumulative = with_running_total(
        deltas,
        keys,
        F.floor(F.col("second") / DAY),
        ["second"],
        delta,
        **conditional_deltas,
    )
    start_times = cumulative.filter("starts > 0").withColumn(
        "moment", from_epoch_seconds(F.col("second"))
    )
    return start_times.withColumnRenamed("running_total", "running")


def _peak_aggregates() -> list[Column]:
    return [
        F.max("running").alias("peak_plays"),
        F.expr("min_by(moment, struct(-running, moment)) AS peak_at"),
    ]


def peak_concurrent_plays(plays: DataFrame) -> DataFrame:
    """Return each date's peak concurrency, measured at play starts, and the first time it was reached."""
    concurrency = _count_concurrent_plays(
        _play_boundary_events(plays.filter("duration_sec > 0"))
    )
    return concurrency.groupBy(date_of("moment").alias("play_date")).agg(
        *_peak_aggregates()
    )


def simultaneous_listening(plays: DataFrame, max_duration_sec: int = HOUR) -> DataFrame:
    """Return overlap counts, peak concurrency and peak time for users with concurrent plays, a sign of account sharing.

    All plays with valid timestamps count. A duration above ``max_duration_sec`` may mean the player never reported the
    end of the play, so ``overlong_overlaps`` counts the ``overlapping_plays`` that overlap only because of such plays.
    """
    return (
        _count_concurrent_plays(
            _play_boundary_events(plays, "user_id"),
            "user_id",
            plausible=F.col("duration_sec") <= max_duration_sec,
        )
        .groupBy("user_id")
        .agg(
            F.sum("starts").alias("play_count"),
            F.expr("sum(if(running > 1, run_starts, 0)) AS overlapping_plays"),
            F.expr(
                "sum(if(running > 1 AND plausible < 2, run_starts, 0)) AS overlong_overlaps"
            ),
            *_peak_aggregates(),
        )
        .filter("peak_plays > 1")
    )


def genre_mood_hour_cube(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and listen time by genre, mood and hour of day, including all subtotals.

    ``rolled_up`` is a grouping ID bitmask (4 for genre, 2 for mood, 1 for hour) that distinguishes subtotals from nulls.

    A plain cube would shuffle each listener eight times per combination of genre, mood and hour. Instead, a listener's
    hours are packed into one bitmask, and the additive measures are shuffled in separate rows without a user ID.
    """
    hourly = timed_plays(plays).select(
        "user_id", "song_id", "duration_sec", F.hour("ts").alias("hour")
    )
    dimensions = ["genre", "mood"]
    preaggregated = (
        join_weighted_attributes(hourly, songs, *dimensions, skewed_like=plays)
        .groupingSets(
            [[*dimensions, "user_id"], [*dimensions, "hour"]],
            *dimensions,
            "user_id",
            "hour",
        )
        .agg(
            F.expr("bit_or(shiftleft(1, hour)) AS hours"),
            F.expr("if(grouping(hour) = 0, sum(weight), 0) AS plays"),
            F.expr("if(grouping(hour) = 0, sum(weight * duration_sec), 0) AS seconds"),
        )
    )
    grouping_sets = [
        [*group_cols, "user_id", "hour"]
        for group_cols in (dimensions, ["genre"], ["mood"], [])
    ]
    subtotals = preaggregated.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.expr("4 * grouping(genre) + 2 * grouping(mood) AS summed_over"),
        F.bit_or("hours").alias("hours"),
        F.sum("plays").alias("plays"),
        F.sum("seconds").alias("seconds"),
    )
    return (
        subtotals.withColumn(
            "hour_of_day", F.expr("explode(array_append(sequence(0, 23), NULL))")
        )
        .filter("hour_of_day IS NULL OR bit_get(hours, hour_of_day) = 1")
        .groupBy(
            F.expr("summed_over + int(hour_of_day IS NULL) AS rolled_up"),
            "genre",
            "mood",
            "hour_of_day",
        )
        .agg(
            F.sum("plays").alias("play_count"),
            F.count("user_id").alias("listeners"),
            total("seconds").alias("listen_seconds"),
        )
    )


def genre_reach_sketches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the play count and a mergeable HyperLogLog sketch of the listeners for each genre and week."""
    weekly = timed_plays(plays, "user_id").select(
        "song_id",
        F.xxhash64("user_id").alias("listener"),
        week_start("ts").alias("week_start"),
    )
    return (
        join_weighted_attributes(weekly, songs, "genre", skewed_like=plays)
        .groupBy("genre", "week_start")
        .agg(
            F.sum("weight").alias("play_count"),
            F.hll_sketch_agg("listener", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_genre_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each genre's distinct listeners from ``genre_reach_sketches``, per week and overall (null week)."""
    overall = sketches.groupBy("genre").agg(
        F.sum("play_count").alias("play_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "genre",
        "week_start",
        "play_count",
        F.hll_sketch_estimate("sketch").alias("approx_listeners"),
    )
