"""Queries that produce chart data."""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs import analysis, charts
from earshot.operators import listeners, night
from earshot.operators.genres import genre_loyalty, sample_by_favorite
from earshot.plans.workspace import resolve_output_folder, run_concurrently
from earshot.queries.shared_sql import (
    LOYALTY,
    NIGHT_PROFILE,
    TIMED_PLAYS,
    with_csv_round_trip,
    build_night_charts_sql,
    build_night_histogram_sql,
)
from earshot.sources.csv_folders import empty_text_as_null, export_csv, write_csv
from earshot.sources.tables import read_plays, read_songs


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per hour of day across all dates.

    Always returns 24 rows. Plays with an unknown user or song are included.
    """
    return night.plays_by_hour(read_plays(spark, data_dir))


PLAYS_BY_HOUR_SQL = f"""
    SELECT h::INTEGER AS hour_of_day, count(ts) AS play_count
    FROM range(24) AS hours(h) LEFT JOIN {TIMED_PLAYS} ON hour(ts) = h GROUP BY h"""


def night_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of night plays per user, to help choose a night-owl threshold.

    Returns the number of users for each play count from 0 to the maximum (at least 13), including empty bins.
    """
    return night.night_count_histogram(night.night_profile(read_plays(spark, data_dir)))


NIGHT_COUNT_HISTOGRAM_SQL = f"SELECT * FROM {build_night_histogram_sql(NIGHT_PROFILE)}"


def top_night_owls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by night play count.

    No threshold is applied, so users with zero night plays may appear. Ties are broken by user id.
    """
    return night.top_night_owls(night.night_profile(read_plays(spark, data_dir)))


TOP_NIGHT_OWLS_SQL = f"""
    SELECT user_id, night_play_count FROM {NIGHT_PROFILE} ORDER BY night_play_count DESC, user_id LIMIT 20"""


def loyalty_vs_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of genre loyalty against night share.

    One row per user. Metrics that cannot be computed default to 0.
    """
    user_metrics = listeners.loyalty_with_nights(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    return listeners.scatter_points(user_metrics)


LOYALTY_VS_NIGHT_SQL = f"""
    SELECT user_id, coalesce(loyalty_score, 0) AS loyalty_score,
           coalesce(night_play_proportion, 0) AS night_play_proportion
    FROM {LOYALTY} LEFT JOIN {NIGHT_PROFILE} USING (user_id)"""


def loyalty_night_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin users into a 10x10 histogram of loyalty and night share.

    An alternative to ``loyalty_vs_night`` when there are too many users to plot individually. Always returns 100 rows.
    """
    user_metrics = listeners.loyalty_with_nights(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    return listeners.loyalty_night_density(user_metrics)


LOYALTY_NIGHT_DENSITY_SQL = f"""
    WITH users AS (
        SELECT user_id, least(10 * top_genre_plays // total_plays, 9) * 10
                        + least(coalesce(10 * night_play_count // total_play_count, 0), 9) AS cell
        FROM {LOYALTY} LEFT JOIN {NIGHT_PROFILE} USING (user_id) WHERE user_id IS NOT NULL)
    SELECT (cell // 10)::INTEGER AS loyalty_bin, (cell % 10)::INTEGER AS night_bin, count(user_id) AS user_count
    FROM range(100) AS cells(cell) LEFT JOIN users USING (cell) GROUP BY cell"""


def stratified_listener_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of users, stratified by favorite genre.

    Returns one row per sampled user, with their stratum size. Sample sizes are rounded up so that even the smallest
    genres are represented.
    """
    return sample_by_favorite(
        genre_loyalty(read_plays(spark, data_dir), read_songs(spark, data_dir))
    )


def chart_data_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the chart job's inputs to a project folder, run the job and return the points for all charts.

    The play log and loyalty results are exported as CSV. Returns one plot-ready row per point in the 'hours',
    'night_counts', 'top_owls' and 'scatter' charts.
    """
    project_dir = resolve_output_folder(spark, output_dir, "chart_data")
    plays, songs = (
        empty_text_as_null(read(spark, data_dir)) for read in (read_plays, read_songs)
    )
    is_multiline, _ = run_concurrently(
        spark,
        lambda: export_csv(plays, f"{project_dir}/{charts.LOG_FILE_NAME}"),
        lambda: write_csv(
            genre_loyalty(plays, songs),
            f"{project_dir}/{charts.RESULTS_DIR_NAME}/{analysis.LOYALTY}",
        ),
    )
    return charts.to_chart_points(
        charts.run_charts(
            spark, project_dir, f"{project_dir}/charts", multiline_log=is_multiline
        ).tables
    )


CHART_DATA_JOB_SQL = with_csv_round_trip(
    f"""
    {build_night_charts_sql(NIGHT_PROFILE)}
    UNION ALL
    SELECT 'hours', hour_of_day::VARCHAR, hour_of_day, play_count FROM ({PLAYS_BY_HOUR_SQL})"""
)
