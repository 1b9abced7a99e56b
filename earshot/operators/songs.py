"""Listening statistics and charts for songs and artists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import share, total
from earshot.functions.times import week_start
from earshot.operators.prepare import listings, timed_plays, drop_null_rows
from earshot.plans.ordered import top_n_per_group
from earshot.plans.skew import fan_out_join, lookup_join
from earshot.plans.workspace import materialize, materialize_measured


def play_count_ordering() -> list[Column]:
    """Return the sort order for all song charts: play count descending, then song id ascending."""
    return [F.desc("play_count"), F.asc("song_id")]


def play_counts(plays: DataFrame) -> DataFrame:
    """Return the ``play_count`` for each non-null song id."""
    return (
        drop_null_rows(plays, "song_id")
        .groupBy("song_id")
        .agg(F.count("*").alias("play_count"))
    )


def song_listen_stats(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute mean listen time and play count per played song, with title and artist, most played first.

    Plays with a null duration are counted but excluded from the mean. Duplicate catalogue rows produce duplicate
    output rows.
    """
    stats = plays.groupBy("song_id").agg(
        F.avg("duration_sec").alias("avg_duration_sec"),
        F.count("*").alias("play_count"),
    )
    return with_titles(stats, songs)


def duration_aggregates() -> list[Column]:
    """Return additive aggregates for deriving mean listen time, which can be incrementally added or subtracted."""
    return [
        F.count("*").alias("play_count"),
        F.count("duration_sec").alias("measured_plays"),
        total("duration_sec").alias("listen_seconds"),
    ]


def with_titles(stats: DataFrame, songs: DataFrame) -> DataFrame:
    """Join title and artist onto ``song_id, avg_duration_sec, play_count`` to build the ``song_listen_stats`` output."""
    return (
        fan_out_join(
            stats,
            songs.select("song_id", "title", "artist"),
            "song_id",
            one_row_per_key=True,
        ).select("song_id", "title", "artist", "avg_duration_sec", "play_count")
        # Sorting by partition id last lets a song with many duplicate catalogue rows span multiple partitions.
        .orderBy(*play_count_ordering(), F.spark_partition_id())
    )


def artist_listen_stats(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each artist's play, song and listener counts, mean listen time and top listener's share of plays."""
    song_artists = listings(drop_null_rows(songs, "artist"), "artist")
    artist_plays = lookup_join(
        plays.select("song_id", "user_id", "duration_sec"),
        song_artists,
        "song_id",
        "inner",
    )
    grouping_sets = [["artist", "user_id"], ["artist", "song_id"]]
    subtotals = artist_plays.groupingSets(
        grouping_sets, "artist", "user_id", "song_id"
    ).agg(
        F.sum("listings").alias("plays"),
        F.expr("sum(listings) FILTER (WHERE duration_sec IS NOT NULL) AS timed_plays"),
        F.expr("sum(double(duration_sec) * listings) AS seconds"),
    )

    def sum_over_songs(col_name: str) -> Column:
        return F.sum(F.when(F.isnotnull("song_id"), F.col(col_name)))

    top_listener_plays = F.expr("max(plays) FILTER (WHERE user_id IS NOT NULL)")
    return subtotals.groupBy("artist").agg(
        sum_over_songs("plays").alias("play_count"),
        F.count("song_id").alias("songs_played"),
        F.count("user_id").alias("listeners"),
        F.try_divide(sum_over_songs("seconds"), sum_over_songs("timed_plays")).alias(
            "avg_duration_sec"
        ),
        share(top_listener_plays, sum_over_songs("plays")).alias("top_listener_share"),
    )


def top_songs_per_genre(plays: DataFrame, songs: DataFrame, n: int = 10) -> DataFrame:
    """Return each genre's ``n`` most-played songs and their share of its plays, counting a song once per genre."""
    genres = (
        drop_null_rows(songs, "song_id", "genre").select("song_id", "genre").distinct()
    )
    song_plays = play_counts(plays).join(genres, "song_id")
    genre_totals = song_plays.groupBy("genre").agg(
        F.sum("play_count").alias("genre_plays")
    )
    return (
        top_n_per_group(song_plays, ["genre"], play_count_ordering(), n)
        .join(genre_totals, "genre")
        .selectExpr(
            "genre",
            "place",
            "song_id",
            "play_count",
            "play_count / genre_plays AS genre_share",
        )
    )


def _previous_week_ranks(weekly_counts: DataFrame, chart: DataFrame) -> DataFrame:
    """Compute each charted song's rank in the previous week, even if it was outside the top ``n``.

    Ranking all of a week's songs would sort them in one task. Instead, every song is compared with the ``n`` that
    chart the following week, and a charted song's rank is the number of songs that sort at or before it.
    """
    previous = weekly_counts.selectExpr(
        "date_add(week_start, 7) AS week_start", "song_id", "play_count"
    )
    charted = previous.join(chart, ["week_start", "song_id"], "left_semi")
    return (
        lookup_join(
            previous,
            materialize(charted.toDF("week_start", "charted_id", "charted_plays")),
            "week_start",
            "inner",
        )
        .filter(
            "play_count > charted_plays OR (play_count = charted_plays AND song_id <= charted_id)"
        )
        .groupBy("week_start", F.col("charted_id").alias("song_id"))
        .agg(F.count("*").cast("int").alias("previous_place"))
    )


def _weekly_plays(plays: DataFrame) -> DataFrame:
    return timed_plays(plays, "song_id").select(
        week_start("ts").alias("week_start"), "song_id", "user_id"
    )


def weekly_song_chart(plays: DataFrame, n: int = 40) -> DataFrame:
    """Return each week's top ``n`` songs with listener count and previous week's rank (null if unplayed that week).

    Distinct listeners are counted in a second pass, for charted songs only. Counting them for all songs would
    shuffle most of the log.
    """
    keys = ["week_start", "song_id"]
    weekly_counts = materialize(
        _weekly_plays(plays).groupBy(*keys).agg(F.count("*").alias("play_count"))
    )
    chart = materialize(
        top_n_per_group(weekly_counts, ["week_start"], play_count_ordering(), n)
    )
    charted_plays = lookup_join(
        plays.drop("duration_sec"),
        chart.select("song_id").distinct(),
        "song_id",
        "left_semi",
    )
    listener_counts = (
        _weekly_plays(charted_plays)
        .groupBy(*keys)
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    return (
        chart.join(listener_counts, keys)
        .join(_previous_week_ranks(weekly_counts, chart), keys, "left")
        .select(
            "week_start",
            "place",
            "song_id",
            "play_count",
            "listeners",
            "previous_place",
        )
    )


def find_heavy_hitter_songs(plays: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find songs with at least ``min_share`` of all plays with a non-null song id, without shuffling the long tail.

    The first pass counts plays in a fixed number of hash buckets. A heavy hitter's bucket must also meet the threshold,
    and at most ``1 / min_share`` buckets can, so the second pass counts only the songs in those buckets.
    """
    hashed = drop_null_rows(plays, "song_id").selectExpr(
        "song_id", f"pmod(hash(song_id), {int(32 / min_share)}) AS bucket"
    )
    bucket_counts, metrics = materialize_measured(
        hashed.groupBy("bucket").count(), plays=total("count")
    )
    meets_threshold = F.col("count") / max(metrics["plays"], 1) >= min_share
    candidates = hashed.join(
        F.broadcast(bucket_counts.filter(meets_threshold)), "bucket", "left_semi"
    )
    heavy_hitters = candidates.groupBy("song_id").count().filter(meets_threshold)
    return heavy_hitters.selectExpr(
        "song_id", "count AS approx_play_count", f"{metrics['plays']}L AS total_plays"
    )
