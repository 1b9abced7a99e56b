"""Maintenance of published results: feed drift checks, result refreshes, listener erasure and recap exports."""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs import analysis
from earshot.jobs.erasure import ListenerStore
from earshot.jobs.refresh import ResultPublisher
from earshot.operators.drift import FEATURES, compute_feed_drift
from earshot.operators.recaps import export_recaps, monthly_recaps
from earshot.plans.workspace import resolve_output_folder, save_parquet
from earshot.queries.catalogue import CATALOGUE_UPSERT_SQL
from earshot.queries.shared_sql import (
    LOG_AND_FEED,
    PARSED_PLAYS,
    TIMED_PLAYS,
    build_loyalty_sql,
)
from earshot.sources import tables


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the log and the feed, before the feed is used to refresh results.

    Returns one row per feature: user, song, duration, hour and genre. A spike in nulls, unseen values or divergence
    suggests a broken collector rather than a change in listening preferences.
    """
    events = tables.read_play_feed(spark, data_dir).drop("received_at").distinct()
    return compute_feed_drift(
        tables.read_plays(spark, data_dir), events, tables.read_songs(spark, data_dir)
    )


FEED_DRIFT_REPORT_SQL = f"""
    WITH observed AS (
        SELECT from_feed, unnest(['user', 'song', 'duration', 'hour']) AS feature,
               unnest([user_id, song_id, duration_sec::VARCHAR, hour(ts)::VARCHAR]) AS value
        FROM {LOG_AND_FEED}
        UNION ALL
        SELECT from_feed, 'genre', genre FROM {LOG_AND_FEED} LEFT JOIN songs USING (song_id)),
    shares AS (
        SELECT feature, value, old / sum(old) OVER alike AS p, new / sum(new) OVER alike AS q
        FROM (SELECT feature, value, count_if(NOT from_feed) AS old, count_if(from_feed) AS new
              FROM observed GROUP BY ALL)
        WINDOW alike AS (PARTITION BY feature) QUALIFY isfinite(p + q))
    SELECT feature, sum(p * (value IS NULL)::INT) AS log_null_share, sum(q * (value IS NULL)::INT) AS feed_null_share,
           sum(q * (p = 0)::INT) AS unseen_share,
           sum(p * log2(if(p = 0, 1, 2 * p / (p + q))) + q * log2(if(q = 0, 1, 2 * q / (p + q)))) / 2 AS js_divergence
    FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN shares USING (feature) GROUP BY feature"""


def results_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six results, refresh them with the feed and catalogue updates, and return the changes.

    Returns one row per result and user or song whose count differs from the baseline (the log and original catalogue).
    """
    root = resolve_output_folder(spark, output_dir, "published_results")
    publisher = ResultPublisher(spark, root)
    version = tables.get_tables_version(spark, data_dir, "plays", "songs")
    baseline = publisher.start(
        tables.read_plays(spark, data_dir), tables.read_songs(spark, data_dir), version
    )
    latest = publisher.refresh(
        tables.read_play_feed(spark, data_dir),
        tables.read_song_updates(spark, data_dir),
    )
    return save_parquet(publisher.changes(baseline, latest), f"{root}/changes")


def _result_counts_sql(plays: str, songs: str) -> str:
    night_counts = f"(SELECT user_id, count(*) FILTER (hour(ts) <= 4) AS n, count(*) AS total FROM {plays} GROUP BY ALL)"
    loyalty = f"user_id, top_genre_plays FROM {build_loyalty_sql(plays, songs)}"
    sql_by_result = {
        analysis.SONG_STATS: f"song_id AS id, count(*) AS n FROM {plays} GROUP BY song_id",
        analysis.FAVORITES: loyalty,
        analysis.LOYALTY: loyalty,
        analysis.LOYAL_USERS: f"{loyalty} WHERE 5 * top_genre_plays > 4 * total_plays",
        analysis.OWLS_BY_COUNT: f"user_id, n FROM {night_counts} WHERE n >= 10",
        analysis.OWLS_BY_SHARE: f"user_id, n FROM {night_counts} WHERE 5 * n >= total",
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS result_name, {fragment}"
        for name, fragment in sql_by_result.items()
    )


RESULTS_REFRESH_JOB_SQL = f"""
    SELECT result_name, id, was.n AS old_count, now.n AS new_count
    FROM ({_result_counts_sql(PARSED_PLAYS, "songs")}) AS was
    FULL JOIN ({_result_counts_sql(LOG_AND_FEED, f"({CATALOGUE_UPSERT_SQL})")}) AS now USING (result_name, id)
    WHERE id IS NOT NULL AND was.n IS DISTINCT FROM now.n"""


def listener_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply listener erasure requests to a stored log and its derived tables.

    Returns one row per remaining user in the loyalty and night tables, and per song that still has a play. Rerunning
    with the same output folder applies any new requests.
    """
    store = ListenerStore(
        spark, resolve_output_folder(spark, output_dir, "listener_store")
    )
    store.store(tables.read_plays(spark, data_dir), tables.read_songs(spark, data_dir))
    store.erase(tables.read_erasure_requests(spark, data_dir))
    return store.summary()


LISTENER_ERASURE_SQL = f"""
    WITH remaining AS (FROM {PARSED_PLAYS} ANTI JOIN erasure_requests USING (user_id))
    FROM (SELECT 'loyalty' AS table_name, user_id AS id, top_genre_plays AS play_count, loyalty_score AS figure
          FROM {build_loyalty_sql("remaining")}
          UNION ALL
          SELECT 'night', user_id, count(*) FILTER (hour(ts) <= 4) AS n, n / count(*) FROM remaining GROUP BY user_id
          UNION ALL
          SELECT 'songs', song_id, count(*), avg(duration_sec) FROM remaining GROUP BY song_id)
    WHERE id IS NOT NULL"""


def listener_recap_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each listener's monthly recap as a JSON document for display in the app.

    Returns one row per user and month with their play count, new song count, top songs and artists, and their rank
    among their top artist's listeners.
    """
    recaps = monthly_recaps(
        tables.read_plays(spark, data_dir), tables.read_songs(spark, data_dir)
    )
    return export_recaps(
        recaps, resolve_output_folder(spark, output_dir, "listener_recaps")
    )


LISTENER_RECAP_EXPORT_SQL = f"""
    WITH by_song AS (
        SELECT user_id, date_trunc('month', ts)::DATE AS month_start, song_id, count(*) AS n,
               min(month_start) OVER (PARTITION BY user_id, song_id) AS first_month
        FROM {TIMED_PLAYS} WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, month_start, song_id),
    by_artist AS (
        SELECT user_id, month_start, artist, sum(n) AS plays, count(*) OVER crowd AS listeners,
               rank() OVER (crowd ORDER BY plays DESC) AS place
        FROM by_song JOIN (SELECT DISTINCT song_id, artist FROM songs WHERE artist IS NOT NULL) USING (song_id)
        GROUP BY user_id, month_start, artist WINDOW crowd AS (PARTITION BY month_start, artist))
    SELECT * REPLACE (coalesce(top_artists, []) AS top_artists)
    FROM (SELECT user_id, month_start, sum(n)::BIGINT AS play_count,
                 count(*) FILTER (month_start = first_month) AS new_songs,
                 list(song_id ORDER BY n DESC, song_id)[:5] AS top_songs
          FROM by_song GROUP BY ALL)
    LEFT JOIN (SELECT user_id, month_start, list(artist ORDER BY plays DESC, artist)[:3] AS top_artists,
                      first(listeners ORDER BY plays DESC, artist) AS artist_listeners,
                      first(place ORDER BY plays DESC, artist) AS fan_rank
               FROM by_artist GROUP BY ALL) USING (user_id, month_start)"""
