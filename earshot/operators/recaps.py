"""Monthly listening recaps per user."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.functions.times import date_of
from earshot.operators.prepare import timed_plays, drop_null_rows
from earshot.plans.ordered import top_n_per_group
from earshot.plans.skew import (
    ROWS_PER_TASK,
    copartition_for_join,
    fits_broadcast,
    lookup_join,
)
from earshot.plans.workspace import materialize

_KEY = ["user_id", "month_start"]


def _collect_top_items(
    counts: DataFrame, item: str, n: int, alias: str, *extra_aggs: Column
) -> DataFrame:
    top_n = top_n_per_group(counts, _KEY, [F.desc("plays"), item], n)
    return top_n.groupBy(*_KEY).agg(
        F.sort_array(F.collect_list(F.struct("place", item)))[item].alias(alias),
        *extra_aggs
    )


def _join_credits(by_song: DataFrame, credits: DataFrame) -> DataFrame:
    """Left join song credits and flag a user's first month with each song as ``is_new``. Both share one shuffle."""
    keys = ["song_id"]
    if not fits_broadcast(credits):
        # These tasks both sort and aggregate, so target half the usual rows per task.
        by_song, credits, keys = copartition_for_join(
            by_song, credits, "song_id", "user_id", ROWS_PER_TASK // 2
        )
    first_month = F.min("month_start").over(Window.partitionBy(*keys, "user_id"))
    return lookup_join(
        by_song.withColumn("is_new", F.col("month_start") == first_month),
        credits,
        keys,
        hot_keys={},
    )


def _artist_counts(by_song: DataFrame, credits: DataFrame) -> DataFrame:
    """Sum ``plays`` per user, month and artist. The artist is null for songs without credits.

    ``play_count`` and ``new_songs`` attribute each song to only one artist, so they sum to the monthly totals.
    """
    is_secondary_artist = (
        F.row_number().over(Window.partitionBy("song_id").orderBy("artist")) > 1
    )
    credited = _join_credits(
        by_song, credits.withColumn("is_further", is_secondary_artist)
    )
    return credited.groupBy(*_KEY, "artist").agg(
        F.sum("plays").alias("plays"),
        F.expr("sum(if(is_further, 0, plays)) AS play_count"),
        F.expr("count_if(is_new AND is_further IS NOT true) AS new_songs"),
    )


def _rank_fans(by_artist: DataFrame, n: int) -> DataFrame:
    """Return each user's ``n`` monthly ``top_artists``, plus ``artist_listeners`` and ``fan_rank`` for the first.

    Ranks come from a histogram of play counts, which avoids shuffling all of a popular artist's listeners to one task.
    """
    artist_window = Window.partitionBy("month_start", "artist")
    rank_lookup = (
        by_artist.groupBy("month_start", "artist", "plays")
        .count()
        .withColumn("artist_listeners", F.sum("count").over(artist_window))
        .withColumn(
            "fan_rank",
            F.sum("count").over(artist_window.orderBy(F.desc("plays")))
            - F.col("count")
            + 1,
        )
    )
    top_artist_aggs = F.min_by("artist", "place").alias("artist"), F.max("plays").alias(
        "plays"
    )
    favorites = materialize(
        _collect_top_items(by_artist, "artist", max(n, 1), "leaders", *top_artist_aggs)
    )
    ranked = lookup_join(favorites, rank_lookup, ["month_start", "artist", "plays"])
    return ranked.select(
        *_KEY,
        F.slice("leaders", 1, max(n, 0)).alias("top_artists"),
        "artist_listeners",
        "fan_rank"
    )


def monthly_recaps(
    plays: DataFrame, songs: DataFrame, top_songs: int = 5, top_artists: int = 3
) -> DataFrame:
    """Build a recap per user and calendar month: play count, new song count, top songs, top artists and fan rank.

    A play counts for every distinct artist that the catalogue lists for its song. Ties go to the smallest id or name.
    """
    month = F.trunc(date_of("ts"), "month").alias("month_start")
    by_song = materialize(
        timed_plays(plays, "user_id", "song_id")
        .groupBy("user_id", month, "song_id")
        .agg(F.count("*").alias("plays"))
    )
    credits = (
        drop_null_rows(songs, "song_id", "artist")
        .select("song_id", "artist")
        .distinct()
    )
    by_artist = materialize(_artist_counts(by_song, credits))
    monthly_totals = by_artist.groupBy(*_KEY).agg(
        *[total(name).alias(name) for name in ("play_count", "new_songs")]
    )
    return (
        monthly_totals.join(
            _collect_top_items(by_song, "song_id", top_songs, "top_songs"), _KEY
        )
        .join(
            _rank_fans(drop_null_rows(by_artist, "artist"), top_artists), _KEY, "left"
        )
        .withColumn("top_artists", F.coalesce("top_artists", F.array()))
    )


def export_recaps(recaps: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the recaps as JSON Lines partitioned by month, then read them back and return them."""
    by_month = recaps.withColumn(
        "month", F.substring(F.col("month_start").cast("string"), 1, 7)
    )
    writer = by_month.write.mode("overwrite").options(
        partitionOverwriteMode="static", ignoreNullFields=False
    )
    writer.partitionBy("month").json(path)
    return recaps.sparkSession.read.schema(recaps.schema).json(
        path, recursiveFileLookup=True
    )
