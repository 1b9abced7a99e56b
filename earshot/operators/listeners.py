"""Listener metrics that combine genre preferences with listening times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import correlation, entropy_bits, share, total
from earshot.functions.times import date_of
from earshot.operators.genres import (
    genre_counts_with_metrics,
    loyalty_with_metrics,
    loyalty_from_counts,
)
from earshot.operators.night import night_counts
from earshot.operators.prepare import (
    at_night,
    join_weighted_attributes,
    play_time,
    drop_null_rows,
)
from earshot.plans.axes import build_grid, zero_fill_counts
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize_measured
from earshot.settings import NIGHT, RULES, NightHours, SegmentRules


def listener_profiles(
    plays: DataFrame, songs: DataFrame, night: NightHours = NIGHT
) -> DataFrame:
    """Build one wide row per non-null user with volume, activity, night listening and genre metrics."""
    plays = drop_null_rows(plays, "user_id")
    song_metrics = plays.groupBy("user_id", "song_id").agg(
        F.count("*").alias("play_count"),
        F.isnotnull("song_id").cast("long").alias("distinct_songs"),
        total("duration_sec").alias("listen_seconds"),
    )
    volume_aggs = {
        name: F.sum(name) for name in ("play_count", "distinct_songs", "listen_seconds")
    }
    counts = genre_counts_with_metrics(song_metrics, songs, skewed_like=plays)
    loyalty = loyalty_from_counts(
        counts, **volume_aggs, genre_entropy=entropy_bits("plays")
    )
    activity = (
        plays.select("user_id", play_time(plays).alias("ts"))
        .groupBy("user_id")
        .agg(
            F.count_distinct(date_of("ts")).alias("active_days"),
            F.count_if(at_night("ts", night)).alias("night_play_count"),
            F.max("ts").alias("last_played"),
        )
    )
    return loyalty.join(activity, "user_id").select(
        "user_id",
        *volume_aggs,
        *activity.columns[1:],
        "top_genre",
        "loyalty_score",
        "genre_entropy",
    )


def loyalty_with_nights(
    plays: DataFrame, songs: DataFrame, night: NightHours = NIGHT
) -> DataFrame:
    """Compute loyalty with per-user ``play_count``, ``timed_plays`` and ``night_play_count`` in one log scan.

    ``night_play_proportion`` is relative to plays with a valid timestamp. It is 0 if there are none or the user is null.
    """
    play_hours = plays.select(
        "user_id", "song_id", F.hour(play_time(plays)).alias("hour")
    )
    metrics = {
        "play_count": F.lit(1),
        "timed_plays": F.isnotnull("hour").cast("int"),
        "night_play_count": night.contain(F.col("hour")).cast("int"),
    }
    users = loyalty_with_metrics(play_hours.withColumns(metrics).drop("hour"), songs)
    known_user_night_plays = F.when(F.isnotnull("user_id"), F.col("night_play_count"))
    return users.withColumn(
        "night_play_proportion", share(known_user_night_plays, "timed_plays")
    )


def scatter_points(users: DataFrame) -> DataFrame:
    """Select each user's loyalty score and night share, filling nulls with 0."""
    metric_columns = ["loyalty_score", "night_play_proportion"]
    return users.select("user_id", *metric_columns).fillna(0.0, metric_columns)


def loyalty_vs_night(loyalty: DataFrame, profile: DataFrame) -> DataFrame:
    """Return ``scatter_points`` for every loyalty row, joining night shares from a separate profile table."""
    night_shares = profile.select("user_id", "night_play_proportion")
    return scatter_points(
        lookup_join(
            loyalty.select("user_id", "loyalty_score"),
            night_shares,
            "user_id",
            hot_keys={},
        )
    )


def loyalty_night_density(users: DataFrame, bins: int = 10) -> DataFrame:
    """Bin non-null users from ``loyalty_with_nights`` into a fixed-size 2D histogram of loyalty and night share.

    Bins use integer division of the counts, so floating-point error cannot move a boundary value into the lower bin.
    """
    binned = drop_null_rows(users, "user_id").selectExpr(
        f"int(least({bins} * top_genre_plays DIV total_plays, {bins - 1})) AS loyalty_bin",
        f"int(least({bins} * night_play_count DIV greatest(timed_plays, 1), {bins - 1})) AS night_bin",
    )
    counts = binned.groupBy("loyalty_bin", "night_bin").agg(
        F.count("*").alias("user_count")
    )
    return zero_fill_counts(
        counts,
        build_grid(users.sparkSession, loyalty_bin=range(bins), night_bin=range(bins)),
    )


def loyalty_night_correlation(users: DataFrame) -> DataFrame:
    """Compute mean loyalty, mean night share and their correlation per top genre from ``loyalty_with_nights``."""
    known_users = drop_null_rows(users, "user_id")
    return known_users.groupBy("top_genre").agg(
        F.count("*").alias("user_count"),
        F.avg("loyalty_score").alias("mean_loyalty"),
        F.avg("night_play_proportion").alias("mean_night_share"),
        correlation("loyalty_score", "night_play_proportion").alias("correlation"),
    )


def segment_overlap(
    plays: DataFrame, songs: DataFrame, rules: SegmentRules = RULES
) -> DataFrame:
    """Count non-null users in all eight combinations of loyal, night owl by count and night owl by share."""
    users = loyalty_with_nights(drop_null_rows(plays, "user_id"), songs, rules.night)
    night_plays = F.col("night_play_count")
    flags = {
        "is_loyal": F.col("loyalty_score") > rules.loyalty_threshold,
        "owl_by_count": night_plays >= rules.min_night_plays,
        "owl_by_share": (night_plays > 0)
        & (night_plays / F.col("play_count") >= rules.min_night_share),
    }
    counts = (
        users.withColumns(flags).groupBy(*flags).agg(F.count("*").alias("user_count"))
    )
    return zero_fill_counts(
        counts, build_grid(plays.sparkSession, **dict.fromkeys(flags, (False, True)))
    )


def night_owl_taste_lift(
    plays: DataFrame, songs: DataFrame, rules: SegmentRules = RULES
) -> DataFrame:
    """Compute lift per genre and mood: night-owl play share over overall play share. Null without night owls."""
    plays = drop_null_rows(plays, "user_id")
    night_owls = night_counts(plays, rules.night).filter(
        F.col("night_play_count") >= rules.min_night_plays
    )
    user_genre_mood_counts = (
        join_weighted_attributes(
            plays.select("user_id", "song_id"), songs, "genre", "mood"
        )
        .groupBy("user_id", "genre", "mood")
        .agg(F.sum("weight").alias("plays"))
    )
    genre_mood_counts, totals = materialize_measured(
        user_genre_mood_counts.join(
            night_owls.selectExpr("user_id", "true AS is_owl"), "user_id", "left"
        )
        .groupBy("genre", "mood")
        .agg(
            F.sum("plays").alias("all_plays"),
            F.expr("sum(if(is_owl, plays, 0)) AS owl_plays"),
        ),
        everyone=total("all_plays"),
        owls=total("owl_plays"),
    )
    night_owl_share = F.try_divide("owl_plays", F.lit(totals["owls"]))
    return genre_mood_counts.withColumn(
        "lift", night_owl_share * totals["everyone"] / F.col("all_plays")
    )
