"""Queries on listener preferences and how they relate to time of day."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import genres, listeners
from earshot.queries.shared_sql import (
    LOYALTY,
    NIGHT_COUNTS,
    NIGHT_PROFILE,
    PARSED_PLAYS,
    TIMED_PLAYS,
)
from earshot.sources.tables import read_plays, read_songs


def listener_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per non-null user id, as input for segmentation and models.

    Includes play count, distinct songs, listen time, active days, night play count, last play time, favorite genre
    with its share of plays, and the entropy of the user's genre distribution.
    """
    return listeners.listener_profiles(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


LISTENER_PROFILE_SQL = f"""
    WITH activity AS (
        SELECT user_id, count(*) AS play_count, count(DISTINCT song_id) AS distinct_songs,
               coalesce(sum(duration_sec), 0)::BIGINT AS listen_seconds, count(DISTINCT ts::DATE) AS active_days,
               count(*) FILTER (hour(ts) <= 4) AS night_play_count, max(ts) AS last_played
        FROM {PARSED_PLAYS} GROUP BY user_id),
    shares AS (
        SELECT user_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS p
        FROM plays LEFT JOIN songs USING (song_id) GROUP BY user_id, genre)
    SELECT activity.*, top_genre, loyalty_score, genre_entropy
    FROM activity JOIN {LOYALTY} USING (user_id)
    JOIN (SELECT user_id, sum(p * log2(1 / p)) AS genre_entropy FROM shares GROUP BY user_id) USING (user_id)"""


def listener_segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between loyal users, night owls by count and night owls by share.

    Always returns eight rows, one per combination of the three flags, with each non-null user id counted in exactly
    one. Useful for checking whether campaigns targeting these segments would reach the same users.
    """
    return listeners.segment_overlap(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


LISTENER_SEGMENT_OVERLAP_SQL = f"""
    WITH users AS (
        SELECT user_id, 5 * top_genre_plays > 4 * total_plays AS is_loyal, night_play_count >= 10 AS owl_by_count,
               5 * night_play_count >= total_play_count AS owl_by_share
        FROM {LOYALTY} JOIN {NIGHT_COUNTS} USING (user_id))
    SELECT is_loyal, owl_by_count, owl_by_share, count(user_id) AS user_count
    FROM (SELECT i & 4 > 0 AS is_loyal, i & 2 > 0 AS owl_by_count, i & 1 > 0 AS owl_by_share FROM range(8) AS flags(i))
    LEFT JOIN users USING (is_loyal, owl_by_count, owl_by_share) GROUP BY ALL"""


def loyalty_night_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between users' loyalty and night share, grouped by favorite genre.

    Returns one row per favorite genre, with both means and the correlation, which is null if either metric is constant.
    """
    user_metrics = listeners.loyalty_with_nights(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    return listeners.loyalty_night_correlation(user_metrics)


LOYALTY_NIGHT_CORRELATION_SQL = f"""
    SELECT top_genre, count(*) AS user_count, avg(x) AS mean_loyalty, avg(y) AS mean_night_share,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
    FROM (SELECT top_genre, loyalty_score AS x, coalesce(night_play_proportion, 0) AS y
          FROM {LOYALTY} LEFT JOIN {NIGHT_PROFILE} USING (user_id) WHERE user_id IS NOT NULL)
    GROUP BY top_genre"""


def night_owl_taste_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre and mood lift for night owls relative to all users, to inform night-time playlists.

    Returns one row per genre and mood. A ``lift`` above 1 means the combination is overrepresented in night owls'
    plays, counted across all hours.
    """
    return listeners.night_owl_taste_lift(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


NIGHT_OWL_TASTE_LIFT_SQL = f"""
    SELECT *, (owl_plays / nullif(sum(owl_plays) OVER (), 0)) / (all_plays / sum(all_plays) OVER ()) AS lift
    FROM (SELECT genre, mood, count(*) AS all_plays, count(*) FILTER (night_play_count >= 10) AS owl_plays
          FROM plays JOIN {NIGHT_COUNTS} USING (user_id) LEFT JOIN songs USING (song_id) GROUP BY ALL)"""


def weekly_favorite_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week transitions between users' favorite genres.

    Returns a user count per week, ``from_genre`` and ``to_genre``. Rows where the two genres match count users whose
    favorite did not change. Only users with plays in both weeks are included.
    """
    return genres.weekly_favorite_shifts(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


WEEKLY_FAVORITE_SHIFTS_SQL = f"""
    WITH favorites AS (
        SELECT user_id, week_start, genre
        FROM (SELECT *, date_trunc('week', ts)::DATE AS week_start FROM {TIMED_PLAYS}) LEFT JOIN songs USING (song_id)
        GROUP BY user_id, week_start, genre
        QUALIFY row_number() OVER (PARTITION BY user_id, week_start ORDER BY count(*) DESC, genre DESC NULLS LAST) = 1)
    SELECT later.week_start, earlier.genre AS from_genre, later.genre AS to_genre, count(*) AS user_count
    FROM favorites AS earlier
    JOIN favorites AS later ON later.user_id = earlier.user_id AND later.week_start = earlier.week_start + 7
    GROUP BY ALL"""


def proven_loyal_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose Wilson lower bound on loyalty exceeds 80%, which excludes users with too few plays."""
    return genres.loyal_users_by_wilson_bound(
        genres.genre_loyalty(read_plays(spark, data_dir), read_songs(spark, data_dir))
    )


PROVEN_LOYAL_USERS_SQL = f"""
    SELECT * EXCLUDE (k, n, z), (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS loyalty_floor
    FROM (SELECT *, top_genre_plays AS k, total_plays AS n, 1.645::DOUBLE AS z FROM {LOYALTY})
    WHERE loyalty_floor > 0.8"""
