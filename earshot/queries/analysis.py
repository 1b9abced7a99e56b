"""The full listening analysis job, and a standalone query for each of its six results."""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs import analysis
from earshot.operators.genres import (
    favorite_genres,
    genre_loyalty,
    loyal_users,
    most_loyal_users,
)
from earshot.operators.night import night_owls_by_count, night_owls_by_share
from earshot.operators.songs import song_listen_stats
from earshot.plans.workspace import resolve_output_folder, run_concurrently
from earshot.queries.shared_sql import LOYALTY, NIGHT_COUNTS, with_csv_round_trip
from earshot.settings import RULES, SegmentRules
from earshot.sources.csv_folders import export_csv, save_csv
from earshot.sources.tables import read_plays, read_songs


def user_favorite_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each user's most played genre.

    One row per user, with the genre and its play count; plays with a null user are grouped into one row. This is the
    simplest summary of a listener's taste, and a starting point for home screen or email personalization.
    """
    favorites = favorite_genres(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    return save_csv(
        favorites, resolve_output_folder(spark, output_dir, analysis.FAVORITES)
    )


USER_FAVORITE_GENRES_SQL = (
    f"SELECT user_id, top_genre AS genre, top_genre_plays AS plays FROM {LOYALTY}"
)


def avg_listen_time_per_song(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each song's play count and average listen time, most played first.

    One row per played song and matching catalogue row; title and artist are null for songs not in the catalogue.
    Durations are used as logged, so see ``song_listen_time_spread`` for statistics that are robust to outliers.
    """
    stats = song_listen_stats(read_plays(spark, data_dir), read_songs(spark, data_dir))
    return save_csv(
        stats, resolve_output_folder(spark, output_dir, analysis.SONG_STATS)
    )


AVG_LISTEN_TIME_PER_SONG_SQL = """
    SELECT song_id, title, artist, avg_duration_sec, play_count
    FROM (SELECT song_id, avg(duration_sec) AS avg_duration_sec, count(*) AS play_count FROM plays GROUP BY song_id)
    LEFT JOIN songs USING (song_id)"""


def genre_loyalty_scores_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each user's loyalty score: the share of their plays in their favorite genre.

    One row per user. A score of 1 means a single genre, and a low score means broad taste. The row for plays with a
    null user has no score.
    """
    loyalty = genre_loyalty(read_plays(spark, data_dir), read_songs(spark, data_dir))
    return save_csv(loyalty, resolve_output_folder(spark, output_dir, analysis.LOYALTY))


GENRE_LOYALTY_SCORES_ALL_SQL = f"SELECT * FROM {LOYALTY}"


def genre_loyalty_scores_above_0_8(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the segment of users with over 80% of their plays in one genre.

    These are the ``genre_loyalty_scores_all`` rows with a score strictly above 0.8. A single play can qualify a user,
    so see ``loyal_users_by_wilson_bound`` for a segment that accounts for sample size.
    """
    segment = loyal_users(
        genre_loyalty(read_plays(spark, data_dir), read_songs(spark, data_dir)), 0.8
    )
    return save_csv(
        segment, resolve_output_folder(spark, output_dir, analysis.LOYAL_USERS)
    )


GENRE_LOYALTY_SCORES_ABOVE_0_8_SQL = (
    f"SELECT * FROM {LOYALTY} WHERE 5 * top_genre_plays > 4 * total_plays"
)


def top_loyal_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the highest genre loyalty scores.

    Useful as a preview of the loyalty table. Ties are broken by user id.
    """
    return most_loyal_users(
        genre_loyalty(read_plays(spark, data_dir), read_songs(spark, data_dir))
    )


TOP_LOYAL_USERS_SQL = f"SELECT * FROM {LOYALTY} WHERE user_id IS NOT NULL ORDER BY loyalty_score DESC, user_id LIMIT 10"


def night_owl_users_by_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SegmentRules = RULES,
) -> DataFrame:
    """Save the users with ten or more night plays (00:00 to 04:59), highest count first.

    This rule favors heavy listeners regardless of their usual hours. Plays with a null user count as one user.
    """
    night_owls = night_owls_by_count(
        read_plays(spark, data_dir), rules.night, rules.min_night_plays
    )
    return save_csv(
        night_owls, resolve_output_folder(spark, output_dir, analysis.OWLS_BY_COUNT)
    )


NIGHT_OWL_USERS_BY_COUNT_SQL = (
    f"SELECT user_id, night_play_count FROM {NIGHT_COUNTS} WHERE night_play_count >= 10"
)


def night_owl_users_by_proportion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SegmentRules = RULES,
) -> DataFrame:
    """Save the users with at least 20% of their plays at night, highest share first.

    This rule also finds light listeners. The denominator is all of a user's plays, even those with no valid timestamp.
    """
    night_owls = night_owls_by_share(
        read_plays(spark, data_dir), rules.night, rules.min_night_share
    )
    return save_csv(
        night_owls, resolve_output_folder(spark, output_dir, analysis.OWLS_BY_SHARE)
    )


NIGHT_OWL_USERS_BY_PROPORTION_SQL = f"""
    SELECT *, night_play_count / total_play_count AS night_play_proportion
    FROM {NIGHT_COUNTS} WHERE user_id IS NOT NULL AND 5 * night_play_count >= total_play_count"""


def listening_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the analysis job on a CSV export of the tables and return its control totals.

    One row per result folder, with its row count and total plays as read back from disk. Comparing these
    between runs reveals truncated input.
    """
    root = resolve_output_folder(spark, output_dir, "listening_analysis")
    plays_path = f"{root}/input/plays"
    songs_path = f"{root}/input/songs"
    multiline_log, multiline_songs = run_concurrently(
        spark,
        lambda: export_csv(read_plays(spark, data_dir), plays_path),
        lambda: export_csv(read_songs(spark, data_dir), songs_path),
    )
    report = analysis.run_analysis(
        spark,
        plays_path,
        songs_path,
        f"{root}/output",
        multiline_log=multiline_log,
        multiline_songs=multiline_songs,
    )
    return report.summary()


LISTENING_ANALYSIS_JOB_SQL = with_csv_round_trip(
    " UNION ALL ".join(
        f"SELECT '{name}' AS result_name, count(*) AS row_count, coalesce(sum({plays}), 0)::BIGINT AS play_sum "
        f"FROM ({statement})"
        for name, plays, statement in (
            (analysis.FAVORITES, "plays", USER_FAVORITE_GENRES_SQL),
            (analysis.SONG_STATS, "play_count", AVG_LISTEN_TIME_PER_SONG_SQL),
            (analysis.LOYALTY, "top_genre_plays", GENRE_LOYALTY_SCORES_ALL_SQL),
            (
                analysis.LOYAL_USERS,
                "top_genre_plays",
                GENRE_LOYALTY_SCORES_ABOVE_0_8_SQL,
            ),
            (analysis.OWLS_BY_COUNT, "night_play_count", NIGHT_OWL_USERS_BY_COUNT_SQL),
            (
                analysis.OWLS_BY_SHARE,
                "night_play_count",
                NIGHT_OWL_USERS_BY_PROPORTION_SQL,
            ),
        )
    )
)
