"""Favorite genre and genre loyalty metrics per user.

A play counts once per matching catalogue row, or once under the null genre if its song is not in the catalogue.
The favorite is the most-played genre. Ties are broken by genre name descending, with nulls last.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import share, total
from earshot.functions.times import week_start
from earshot.operators.prepare import (
    join_weighted_attributes,
    listings,
    timed_plays,
    drop_null_rows,
)
from earshot.plans.ordered import with_running_total
from earshot.plans.skew import KeyShares, lookup_join
from earshot.settings import RULES


def genre_counts(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count ``plays`` per user and genre."""
    enriched = join_weighted_attributes(
        plays.select("user_id", "song_id"), songs, "genre"
    )
    return enriched.groupBy("user_id", "genre").agg(F.sum("weight").alias("plays"))


def genre_counts_with_metrics(
    song_metrics: DataFrame,
    songs: DataFrame,
    skewed_like: DataFrame | None = None,
    hits: KeyShares | None = None,
) -> DataFrame:
    """Compute ``genre_counts`` from ``user_id, song_id, play_count`` rows, also summing every metric column.

    Each metric is attributed to only one genre per song, so summing over a user's genres does not double count.
    This avoids a second log scan and a join. Pass ``hits`` (hot keys and their row shares) to skip skew sampling.
    """
    metric_columns = [
        name for name in song_metrics.columns if name not in ("user_id", "song_id")
    ]
    is_secondary_genre = (
        F.row_number().over(Window.partitionBy("song_id").orderBy("genre")) > 1
    )
    genre_lookup = listings(songs, "genre").withColumn("is_further", is_secondary_genre)
    metric_aggs = [
        total(F.expr(f"if(is_further, NULL, {name})")).alias(name)
        for name in metric_columns
    ]
    joined = lookup_join(
        song_metrics, genre_lookup, "song_id", skewed_like=skewed_like, hot_keys=hits
    )
    return joined.groupBy("user_id", "genre").agg(
        F.expr("sum(play_count * coalesce(listings, 1)) AS plays"), *metric_aggs
    )


def favorite() -> Column:
    """Return an aggregate over ``genre_counts``: a ``favorite`` struct of the top row's ``plays`` and ``genre``."""
    return F.max(F.struct("plays", "genre")).alias("favorite")


def favorite_genres(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each user's most-played genre and its play count. Null user ids are grouped into one row."""
    favorites = genre_counts(plays, songs).groupBy("user_id").agg(favorite())
    return favorites.select("user_id", "favorite.genre", "favorite.plays")


def loyalty_from_counts(counts: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate ``genre_counts`` to one loyalty row per user, including any ``extra_aggs`` over the user's genres."""
    extra_columns = [value.alias(name) for name, value in extra_aggs.items()]
    per_user = counts.groupBy("user_id").agg(
        favorite(), F.sum("plays").alias("all_plays"), *extra_columns
    )
    return per_user.withColumn(
        "total_plays", F.when(F.isnotnull("user_id"), F.col("all_plays"))
    ).selectExpr(
        "user_id",
        "favorite.genre AS top_genre",
        "favorite.plays AS top_genre_plays",
        "total_plays",
        "favorite.plays / total_plays AS loyalty_score",
        *extra_aggs,
    )


def genre_loyalty(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the share of each user's plays that are in their favorite genre.

    The null ``user_id`` row combines many listeners, so it has a favorite genre but a null total and score.
    """
    return loyalty_from_counts(genre_counts(plays, songs))


def loyalty_with_metrics(
    song_metrics: DataFrame,
    songs: DataFrame,
    skewed_like: DataFrame | None = None,
    hits: KeyShares | None = None,
) -> DataFrame:
    """Compute loyalty rows with per-user totals of the metrics from ``genre_counts_with_metrics``."""
    counts = genre_counts_with_metrics(song_metrics, songs, skewed_like, hits)
    return loyalty_from_counts(
        counts,
        **{
            name: F.sum(name)
            for name in song_metrics.drop("user_id", "song_id").columns
        },
    )


def favorites_from_loyalty(loyalty: DataFrame) -> DataFrame:
    """Project a loyalty table to the ``favorite_genres`` schema."""
    return loyalty.selectExpr(
        "user_id", "top_genre AS genre", "top_genre_plays AS plays"
    )


def loyal_users(
    loyalty: DataFrame, threshold: float = RULES.loyalty_threshold
) -> DataFrame:
    """Return users whose loyalty score is strictly above the threshold."""
    return loyalty.filter(F.col("loyalty_score") > threshold)


def most_loyal_users(loyalty: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` users by loyalty score, breaking ties by ascending user id."""
    return (
        drop_null_rows(loyalty, "user_id")
        .orderBy(F.desc("loyalty_score"), "user_id")
        .limit(n)
    )


def loyal_users_by_wilson_bound(
    loyalty: DataFrame, threshold: float = RULES.loyalty_threshold, z: float = 1.645
) -> DataFrame:
    """Return users whose loyalty exceeds the threshold after allowing for sample size; a single play always scores 1.

    ``loyalty_floor`` is the lower bound of the Wilson score interval, by default at 95% one-sided confidence.
    """
    score = F.col("loyalty_score")
    plays = F.col("total_plays").cast("double")
    margin = z * F.sqrt(score * (1 - score) / plays + z**2 / (4 * plays * plays))
    lower_bound = (score + z**2 / (2 * plays) - margin) / (1 + z**2 / plays)
    return loyalty.withColumn("loyalty_floor", lower_bound).filter(
        F.col("loyalty_floor") > threshold
    )


def loyalty_from_favorites(favorites: DataFrame, profile: DataFrame) -> DataFrame:
    """Rebuild loyalty from saved favorites and the log's ``night_profile`` when the catalogue is unavailable.

    The denominator only counts plays with a valid timestamp, so a score can exceed 1. Users with none score 0.
    """
    totals = profile.selectExpr("user_id", "total_play_count AS timed")
    return favorites.join(totals, "user_id", "left").select(
        "user_id",
        F.col("genre").alias("top_genre"),
        F.col("plays").alias("top_genre_plays"),
        F.zeroifnull("timed").alias("total_plays"),
        share("plays", "timed").alias("loyalty_score"),
    )


def weekly_favorite_shifts(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count users per favorite-genre transition between consecutive weeks, keyed by the later week."""
    weekly_plays = timed_plays(plays, "user_id").select(
        "user_id", "song_id", week_start("ts").alias("week_start")
    )
    weekly_favorites = (
        join_weighted_attributes(weekly_plays, songs, "genre", skewed_like=plays)
        .groupBy("user_id", "week_start", "genre")
        .agg(F.sum("weight").alias("plays"))
        .repartition("user_id")
        .groupBy("user_id", "week_start")
        .agg(favorite())
    )
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    return (
        weekly_favorites.select(
            "week_start",
            F.lag("week_start").over(user_window).alias("week_before"),
            F.lag("favorite.genre").over(user_window).alias("from_genre"),
            F.col("favorite.genre").alias("to_genre"),
        )
        .filter("datediff(week_start, week_before) = 7")
        .groupBy("week_start", "from_genre", "to_genre")
        .agg(F.count("*").alias("user_count"))
    )


def sample_by_favorite(
    loyalty: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in`` users, stratified by favorite genre and rounded up. Deterministic per seed.

    Users are ordered by a hash of their id. Its leading bits split each genre into 4096 equal-width buckets, which
    are ranked in parallel.
    """
    users = drop_null_rows(loyalty, "user_id").select(
        "user_id",
        "top_genre",
        "loyalty_score",
        F.xxhash64(F.lit(seed), "user_id").alias("ticket"),
    )
    ranked = with_running_total(
        users,
        ["top_genre"],
        F.shiftright("ticket", 52),
        ["ticket", "user_id"],
        F.lit(1),
    )
    sampled = ranked.filter(
        (F.col("running_total") - 1) * one_in < F.col("group_total")
    )
    return sampled.selectExpr(
        "user_id", "top_genre", "loyalty_score", "group_total AS group_users"
    )
