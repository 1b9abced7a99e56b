"""Audience metrics over time."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import audience
from earshot.plans.workspace import resolve_output_folder, save_parquet
from earshot.queries.shared_sql import TIMED_PLAYS
from earshot.sources.tables import read_plays, read_songs


def genre_mood_hour_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of plays, listeners and listen time by genre, mood and hour.

    Distinct listener counts are not additive, so a dashboard needs each subtotal as a row. ``rolled_up`` is the
    grouping ID, a bitmask of the rolled-up dimensions: 4 for genre, 2 for mood and 1 for hour.
    """
    return audience.genre_mood_hour_cube(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


GENRE_MOOD_HOUR_CUBE_SQL = f"""
    SELECT grouping(genre, mood, hour_of_day)::INTEGER AS rolled_up, genre, mood, hour_of_day, count(*) AS play_count,
           count(DISTINCT user_id) AS listeners, coalesce(sum(duration_sec), 0)::BIGINT AS listen_seconds
    FROM (SELECT *, hour(ts)::INTEGER AS hour_of_day FROM {TIMED_PLAYS}) LEFT JOIN songs USING (song_id)
    GROUP BY CUBE (genre, mood, hour_of_day) HAVING count(*) > 0"""


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active listeners per day and over rolling 7-day and 28-day windows.

    One row per date with plays, including that date's night listener count. All counts are exact.
    """
    return audience.rolling_active_listeners(read_plays(spark, data_dir))


ROLLING_ACTIVE_LISTENERS_SQL = f"""
    WITH visits AS (
        SELECT DISTINCT user_id, ts::DATE AS visit, hour(ts) <= 4 AS at_night
        FROM {TIMED_PLAYS} WHERE user_id IS NOT NULL)
    SELECT play_date, count(DISTINCT user_id) FILTER (visit = play_date) AS listeners_1d,
           count(DISTINCT user_id) FILTER (visit > play_date - 7) AS listeners_7d,
           count(DISTINCT user_id) AS listeners_28d,
           count(DISTINCT user_id) FILTER (visit = play_date AND at_night) AS night_listeners
    FROM (SELECT DISTINCT visit AS play_date FROM visits) JOIN visits ON visit BETWEEN play_date - 27 AND play_date
    GROUP BY play_date"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of first-time listeners.

    One row per cohort and week in which any of its members were active, with the share who were.
    """
    return audience.weekly_cohort_retention(read_plays(spark, data_dir))


WEEKLY_COHORT_RETENTION_SQL = f"""
    WITH weeks AS (
        SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS monday FROM {TIMED_PLAYS} WHERE user_id IS NOT NULL),
    members AS (
        SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_users
        FROM weeks GROUP BY user_id)
    SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS active_users, cohort_users,
           count(*) / cohort_users AS retention
    FROM weeks JOIN members USING (user_id) GROUP BY cohort_week, monday, cohort_users"""


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day, for capacity planning.

    One row per date, with the peak and the time it was first reached. Plays carry over past midnight.
    """
    return audience.peak_concurrent_plays(read_plays(spark, data_dir))


PEAK_CONCURRENT_PLAYS_SQL = f"""
    WITH spans AS (SELECT ts, ts + to_seconds(duration_sec) AS finish FROM {TIMED_PLAYS} WHERE duration_sec > 0)
    SELECT moment::DATE AS play_date, count(*) AS peak_plays, moment AS peak_at
    FROM (SELECT DISTINCT ts AS moment FROM spans) JOIN spans ON ts <= moment AND moment < finish
    GROUP BY moment QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY count(*) DESC, moment) = 1"""


def approx_genre_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each genre's distinct listener count, per week and overall.

    One sketch is stored per genre and week, and the overall rows (null week) are merged from the stored sketches.
    Any other range of weeks can be merged the same way without rescanning the log.
    """
    sketches = audience.genre_reach_sketches(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    return audience.estimate_genre_reach(
        save_parquet(
            sketches, resolve_output_folder(spark, output_dir, "genre_reach_sketches")
        )
    )


def weekly_listener_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed listeners per week."""
    return audience.weekly_listener_lifecycle(read_plays(spark, data_dir))


WEEKLY_LISTENER_LIFECYCLE_SQL = f"""
    WITH weeks AS (
        SELECT user_id, date_trunc('week', ts)::DATE AS monday, min(monday) OVER (PARTITION BY user_id) AS joined
        FROM {TIMED_PLAYS} WHERE user_id IS NOT NULL GROUP BY user_id, monday),
    counts AS (
        SELECT now.monday AS week_start, count(*) AS active_users,
               count(*) FILTER (now.monday = now.joined) AS new_users, count(was.user_id) AS retained_users
        FROM weeks AS now LEFT JOIN weeks AS was ON was.user_id = now.user_id AND was.monday = now.monday - 7
        GROUP BY ALL)
    SELECT now.*, now.active_users - now.new_users - now.retained_users AS returning_users,
           coalesce(was.active_users, 0) - now.retained_users AS lapsed_users
    FROM (FROM counts
          UNION ALL
          SELECT week_start + 7, 0, 0, 0 FROM counts
          QUALIFY lead(week_start) OVER (ORDER BY week_start) > week_start + 7) AS now
    LEFT JOIN counts AS was ON was.week_start = now.week_start - 7"""


def simultaneous_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent plays, whose taste and listening hours likely reflect several people."""
    return audience.simultaneous_listening(read_plays(spark, data_dir))


SIMULTANEOUS_LISTENING_SQL = f"""
    WITH spans AS (
        SELECT user_id, ts, duration_sec, ts + to_seconds(duration_sec) AS finish,
               count(*) OVER (PARTITION BY user_id) AS play_count
        FROM {TIMED_PLAYS} QUALIFY duration_sec > 0),
    moments AS (
        SELECT user_id, play_count, moment, starts, count(*) AS running, count_if(duration_sec <= 3600) AS plausible
        FROM (SELECT user_id, ts AS moment, count(*) AS starts FROM spans GROUP BY ALL) JOIN spans USING (user_id)
        WHERE ts <= moment AND moment < finish GROUP BY ALL)
    SELECT user_id, play_count, sum(if(running > 1, starts, 0))::BIGINT AS overlapping_plays,
           sum(if(running > 1 AND plausible < 2, starts, 0))::BIGINT AS overlong_overlaps,
           max(running) AS peak_plays, first(moment ORDER BY running DESC, moment) AS peak_at
    FROM moments GROUP BY user_id, play_count HAVING peak_plays > 1"""
