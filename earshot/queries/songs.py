"""Song and artist queries: charts and listen time statistics."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import durations, payouts, songs
from earshot.queries.shared_sql import TIMED_PLAYS
from earshot.sources.tables import read_plays, read_songs


def artist_listen_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's play count, distinct songs played, distinct listeners and mean listen time.

    ``top_listener_share`` is the fraction of plays from the artist's top listener, which helps detect inflated counts.
    """
    return songs.artist_listen_stats(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


ARTIST_LISTEN_STATS_SQL = """
    SELECT artist, count(*) AS play_count, count(DISTINCT song_id) AS songs_played,
           count(DISTINCT user_id) AS listeners,
           avg(duration_sec) AS avg_duration_sec, max(own_plays) / count(*) AS top_listener_share
    FROM (SELECT *, count(user_id) OVER (PARTITION BY artist, user_id) AS own_plays
          FROM plays JOIN songs USING (song_id) WHERE artist IS NOT NULL)
    GROUP BY artist"""


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pro-rata and user-centric royalty shares, to show which artists benefit from a few heavy listeners."""
    return payouts.artist_payout_shares(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


ARTIST_PAYOUT_SHARES_SQL = """
    WITH credits AS (
        SELECT song_id, artist, 1 / count(*) OVER (PARTITION BY song_id) AS split
        FROM songs WHERE artist IS NOT NULL GROUP BY song_id, artist),
    earning AS (
        SELECT song_id, count(*) OVER () AS all_plays, count(DISTINCT user_id) OVER () AS all_users,
               count(*) OVER (PARTITION BY user_id) AS own_plays
        FROM plays SEMI JOIN credits USING (song_id) WHERE user_id IS NOT NULL AND duration_sec >= 30)
    SELECT artist, sum(split) AS earning_plays, sum(split / all_plays) AS pro_rata_share,
           sum(split / own_plays / all_users) AS user_centric_share
    FROM earning JOIN credits USING (song_id) GROUP BY artist"""


def song_listen_time_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact listen time quartiles and the skip rate for each song.

    Unlike the mean, these are robust to outliers such as a stuck player. A skip is a play under 30 seconds.
    """
    return durations.song_listen_time_spread(read_plays(spark, data_dir))


SONG_LISTEN_TIME_SPREAD_SQL = """
    SELECT song_id, count(*) AS timed_plays, quantile_cont(duration_sec::DOUBLE, 0.25) AS q1_sec,
           quantile_cont(duration_sec::DOUBLE, 0.5) AS median_sec, quantile_cont(duration_sec::DOUBLE, 0.75) AS q3_sec,
           count(*) FILTER (duration_sec < 30) / count(*) AS skip_share
    FROM plays WHERE song_id IS NOT NULL AND duration_sec IS NOT NULL GROUP BY song_id"""


def approx_listen_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six listen time percentiles for each genre, from the 5th to the 99th.

    Uses a histogram with one-second bins, which is as compact as a quantile sketch but exact.
    """
    return durations.genre_listen_time_percentiles(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


APPROX_LISTEN_TIME_QUANTILES_SQL = """
    SELECT genre, "percent", len(sorted) AS timed_plays,
           sorted[(len(sorted) * "percent" + 99) // 100] AS approx_duration_sec
    FROM (SELECT genre, list(duration_sec ORDER BY duration_sec) AS sorted, unnest([5, 25, 50, 75, 95, 99]) AS "percent"
          FROM plays LEFT JOIN songs USING (song_id) WHERE duration_sec IS NOT NULL GROUP BY genre)"""


def top_songs_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most played songs in each genre, with their share of the genre's plays.

    A song listed under two genres is ranked in both. Duplicate catalogue rows do not inflate play counts.
    """
    return songs.top_songs_per_genre(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


TOP_SONGS_PER_GENRE_SQL = """
    SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, song_id)::INTEGER AS place, song_id,
           count(*) AS play_count, count(*) / sum(count(*)) OVER (PARTITION BY genre) AS genre_share
    FROM plays JOIN (SELECT DISTINCT song_id, genre FROM songs WHERE genre IS NOT NULL) USING (song_id)
    GROUP BY genre, song_id QUALIFY place <= 10"""


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly top 40 chart, with each song's listener count and previous week's rank.

    Weeks start on Monday. The previous rank can be outside the top 40, and is null if the song had no plays that week.
    """
    return songs.weekly_song_chart(read_plays(spark, data_dir))


WEEKLY_SONG_CHART_SQL = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, song_id)::INTEGER AS place
        FROM (SELECT date_trunc('week', ts)::DATE AS week_start, song_id, count(*) AS play_count,
                     count(DISTINCT user_id) AS listeners
              FROM {TIMED_PLAYS} WHERE song_id IS NOT NULL GROUP BY ALL))
    SELECT chart.week_start, chart.place, chart.song_id, chart.play_count, chart.listeners,
           earlier.place AS previous_place
    FROM placed AS chart
    LEFT JOIN placed AS earlier ON earlier.song_id = chart.song_id AND earlier.week_start = chart.week_start - 7
    WHERE chart.place <= 40"""


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: songs with at least 0.2% of all plays.

    These are also the keys that cause join skew. A compact summary selects candidates, which are then counted exactly.
    """
    return songs.find_heavy_hitter_songs(read_plays(spark, data_dir))


APPROX_HEAVY_SONGS_SQL = """
    SELECT song_id, count(*) AS approx_play_count, (sum(count(*)) OVER ())::BIGINT AS total_plays
    FROM plays WHERE song_id IS NOT NULL GROUP BY song_id QUALIFY 500 * approx_play_count >= total_plays"""
