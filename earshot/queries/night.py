"""Night listening queries: user profiles, listening patterns, and statistics for evaluating the night-owl rules."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import night, night_statistics
from earshot.queries.shared_sql import NIGHT_PROFILE, PARSED_PLAYS, TIMED_PLAYS
from earshot.sources.tables import read_plays


def night_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute night listening metrics for every known user, not just the night owls.

    Returns one row per user with total plays, night plays and night share. Only plays with a valid timestamp count.
    """
    return night.night_profile(read_plays(spark, data_dir))


NIGHT_PROFILE_SQL = f"SELECT * FROM {NIGHT_PROFILE}"


def night_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the night-owl segment for 60 threshold combinations.

    Returns one row per last night hour, minimum play count and minimum percentage, so that thresholds can be chosen
    to match a campaign's target audience size.
    """
    return night_statistics.threshold_sweep(read_plays(spark, data_dir))


NIGHT_THRESHOLD_SWEEP_SQL = f"""
    WITH settings AS (
        SELECT *, unnest([0, 10, 20, 30, 50]) AS min_percent
        FROM (SELECT *, unnest([1, 5, 10, 20]) AS min_plays FROM (SELECT unnest([3, 4, 5]) AS last_hour))),
    users AS (
        SELECT last_hour, count(*) FILTER (hour(ts) <= last_hour) AS k, count(*) AS n
        FROM (SELECT *, unnest([3, 4, 5]) AS last_hour FROM {PARSED_PLAYS})
        WHERE user_id IS NOT NULL GROUP BY last_hour, user_id)
    SELECT last_hour, min_plays, min_percent,
           count(*) FILTER (k >= min_plays AND 100 * k >= min_percent * n) AS user_count
    FROM settings LEFT JOIN users USING (last_hour) GROUP BY ALL"""


def night_owl_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's night play count to the count expected if plays were uniformly distributed over the day.

    The night covers 5 of 24 hours, so a share near 20% is expected by chance. A ``z_score`` above 2 or 3 indicates
    a night listening habit.
    """
    return night_statistics.night_significance(night_profile(spark, data_dir))


NIGHT_OWL_SIGNIFICANCE_SQL = f"""
    SELECT user_id, total_play_count, night_play_count, 5 * total_play_count / 24 AS expected_night_plays,
           (24 * night_play_count - 5 * total_play_count) / sqrt(95 * total_play_count) AS z_score
    FROM {NIGHT_PROFILE}"""


def night_counts_versus_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed distribution of night play counts to the distribution expected by chance.

    Returns one row per count from 0 to 13. If the two agree, apparent night owls are explained by random variation.
    """
    return night_statistics.compare_night_counts_to_expected(
        night_profile(spark, data_dir)
    )


NIGHT_COUNTS_VERSUS_CHANCE_SQL = f"""
    WITH terms AS (
        SELECT night_play_count AS observed, total_play_count AS n, unnest(range(least(total_play_count, 13) + 1)) AS k
        FROM {NIGHT_PROFILE})
    SELECT k::INTEGER AS night_play_count, count(*) FILTER (observed = k) AS observed_users,
           coalesce(sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
                            + k * ln(5 / 24) + (n - k) * ln(19 / 24))), 0) AS expected_users
    FROM range(14) AS counts(k) LEFT JOIN terms USING (k) GROUP BY k"""


def peak_listening_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five-hour window of the day with the most plays for each user.

    Returns one row per user with the window's start hour and its share of their plays. Windows can wrap past
    midnight, so this also identifies evening and morning listeners that fixed night hours miss.
    """
    return night.peak_listening_windows(read_plays(spark, data_dir))


PEAK_LISTENING_WINDOW_SQL = f"""
    SELECT user_id, h::INTEGER AS start_hour, count(*) FILTER ((hour(ts) - h + 24) % 24 < 5) AS window_plays,
           window_plays / count(*) AS window_share
    FROM (SELECT *, unnest(range(24)) AS h FROM {TIMED_PLAYS}) WHERE user_id IS NOT NULL GROUP BY user_id, h
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY window_plays DESC, h) = 1"""


def night_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest streak of consecutive nights with a play.

    Distinguishes ten plays in one night from plays on ten nights. Returns one row per user with a night play.
    """
    return night.night_streaks(read_plays(spark, data_dir))


NIGHT_STREAKS_SQL = f"""
    WITH RECURSIVE nights AS (
        SELECT DISTINCT user_id, ts::DATE AS night FROM {TIMED_PLAYS} WHERE user_id IS NOT NULL AND hour(ts) <= 4),
    runs AS (
        SELECT user_id, night AS streak_start, night FROM nights
        UNION ALL
        SELECT runs.user_id, streak_start, nights.night
        FROM runs JOIN nights ON nights.user_id = runs.user_id AND nights.night = runs.night + 1)
    SELECT user_id, count(DISTINCT night) OVER (PARTITION BY user_id) AS night_dates,
           night - streak_start + 1 AS longest_streak, streak_start
    FROM runs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY longest_streak DESC, streak_start) = 1"""
