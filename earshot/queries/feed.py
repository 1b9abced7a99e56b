"""Tables updated incrementally from the play feed by batch and streaming jobs.

The streaming queries replay the archived feed through the same jobs that consume the live feed.
"""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.maintenance import StoredDailyActivity, StoredSongStats
from earshot.plans.workspace import resolve_output_folder
from earshot.queries.shared_sql import (
    FEED_EVENTS,
    LOG_AND_FEED,
    build_loyalty_sql,
    build_sessions_sql,
)
from earshot.sources.stored import split_into_loads
from earshot.sources.tables import (
    read_play_feed,
    read_plays,
    read_songs,
    get_tables_version,
)
from earshot.streaming.activity import HourlyActivity, TrendingSongs
from earshot.streaming.landing import EnrichedPlays, LatePlayRouting
from earshot.streaming.listeners import GenreLoyalty, ListeningSessions, NightOwlAlerts


def incremental_song_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally update per-song play counts and mean listen times from the feed.

    The log is aggregated once. Deduplicated feed events are then merged in batches, so the cost of an update doesn't
    depend on the log's size. ``new_plays`` counts the plays that came from the feed. Reruns into the same folder
    process only new data.
    """
    stats = StoredSongStats(
        spark, resolve_output_folder(spark, output_dir, "song_stats")
    )
    stats.initialize(
        read_plays(spark, data_dir), get_tables_version(spark, data_dir, "plays")
    )
    for batch in split_into_loads(
        read_play_feed(spark, data_dir), "received_at", loads
    ):
        stats.merge(batch)
    return stats.read()


INCREMENTAL_SONG_STATS_SQL = f"""
    SELECT song_id, count(*) AS play_count, count(*) FILTER (from_feed) AS new_plays,
           avg(duration_sec) AS avg_duration_sec
    FROM {LOG_AND_FEED} WHERE song_id IS NOT NULL GROUP BY song_id"""


def late_play_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill late-arriving plays into a stored table of daily plays per user.

    The table is initialized from the log. Feed events are then merged by event date, with no lateness limit, and only
    the affected dates are rewritten. ``added_plays`` counts the plays that came from the feed. Reruns into the same
    folder process only new data.
    """
    daily_activity = StoredDailyActivity(
        spark, resolve_output_folder(spark, output_dir, "daily_activity")
    )
    daily_activity.initialize(
        read_plays(spark, data_dir), get_tables_version(spark, data_dir, "plays")
    )
    daily_activity.merge(read_play_feed(spark, data_dir))
    return daily_activity.read()


LATE_PLAY_BACKFILL_SQL = f"""
    SELECT ts::DATE AS play_date, user_id, count(*) AS play_count, count(*) FILTER (hour(ts) <= 4) AS night_play_count,
           count(*) FILTER (from_feed) AS added_plays
    FROM {LOG_AND_FEED} WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""


def stream_enriched_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into a table of deduplicated events with parsed timestamps and song attributes.

    As in ``enrich_plays``, the left join yields one row per matching catalogue row and keeps unmatched events.
    """
    job = EnrichedPlays(
        spark,
        resolve_output_folder(spark, output_dir, "enriched_plays"),
        read_songs(spark, data_dir),
    )
    return job.replay(read_play_feed(spark, data_dir))


STREAM_ENRICHED_PLAYS_SQL = f"""
    SELECT event_id, received_at, user_id, song_id, ts, duration_sec, title, artist, genre, mood
    FROM {FEED_EVENTS} LEFT JOIN songs USING (song_id)"""


def stream_late_play_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route feed events to outputs by arrival delay so that each category can be handled separately.

    Returns one row per event, with its delay and route: 'on_time' (within a day), 'late', 'future' or 'untimed'.
    """
    job = LatePlayRouting(
        spark, resolve_output_folder(spark, output_dir, "late_play_routing")
    )
    return job.replay(read_play_feed(spark, data_dir)).select(
        "event_id", "route", "delay_sec"
    )


STREAM_LATE_PLAY_ROUTING_SQL = f"""
    SELECT event_id,
           CASE WHEN delay_sec < 0 THEN 'future' WHEN delay_sec <= 86400 THEN 'on_time'
                WHEN delay_sec > 86400 THEN 'late' ELSE 'untimed' END AS route, delay_sec
    FROM (SELECT *, date_diff('second', ts, date_trunc('second', received_at)) AS delay_sec FROM {FEED_EVENTS})"""


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a streaming aggregate of plays and listen time per hour and genre.

    Events are grouped by event time, so a late event updates a previously stored hour.
    """
    job = HourlyActivity(
        spark,
        resolve_output_folder(spark, output_dir, "hourly_activity"),
        read_songs(spark, data_dir),
    )
    return job.replay(read_play_feed(spark, data_dir))


STREAM_HOURLY_ACTIVITY_SQL = f"""
    SELECT date_trunc('hour', ts) AS hour_start, genre, count(*) AS play_count,
           coalesce(sum(duration_sec), 0)::BIGINT AS listen_seconds
    FROM {FEED_EVENTS} LEFT JOIN songs USING (song_id) WHERE ts IS NOT NULL GROUP BY ALL"""


def stream_trending_songs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top 10 songs per 24-hour sliding window, with a 6-hour slide.

    Returns one row per window and rank. Each micro-batch refreshes only the windows that contain its events.
    """
    job = TrendingSongs(
        spark, resolve_output_folder(spark, output_dir, "trending_songs")
    )
    return job.replay(read_play_feed(spark, data_dir))


STREAM_TRENDING_SONGS_SQL = f"""
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song_id)::INTEGER AS place,
           song_id, count(*) AS play_count
    FROM (SELECT song_id, date_trunc('hour', ts) - to_hours(hour(ts) % 6 + unnest([0, 6, 12, 18])) AS window_start
          FROM {FEED_EVENTS} WHERE song_id IS NOT NULL AND ts IS NOT NULL)
    GROUP BY window_start, song_id QUALIFY place <= 10"""


def stream_genre_loyalty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize genre loyalty scores from the log, then update them incrementally from the feed.

    Returns one row per non-null user id, matching a full recomputation over the log and feed combined.
    """
    job = GenreLoyalty(
        spark,
        resolve_output_folder(spark, output_dir, "genre_loyalty"),
        read_songs(spark, data_dir),
    )
    job.initialize(read_plays(spark, data_dir))
    return job.replay(read_play_feed(spark, data_dir))


STREAM_GENRE_LOYALTY_SQL = (
    f"SELECT * FROM {build_loyalty_sql(plays=LOG_AND_FEED)} WHERE user_id IS NOT NULL"
)


def stream_night_owl_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert in the micro-batch where a user reaches 10 night plays.

    Returns one row per alerted user, with their running night play count and the timestamp of the tenth. The alerts
    are stored alongside this table, one per user.
    """
    job = NightOwlAlerts(
        spark, resolve_output_folder(spark, output_dir, "night_owl_alerts")
    )
    return job.replay(read_play_feed(spark, data_dir))


STREAM_NIGHT_OWL_ALERTS_SQL = f"""
    SELECT user_id, count(*) AS night_play_count, list(ts ORDER BY ts)[10] AS reached_at
    FROM {FEED_EVENTS} WHERE user_id IS NOT NULL AND hour(ts) <= 4 GROUP BY user_id HAVING count(*) >= 10"""


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain listening sessions from the feed, including open sessions.

    A late event may extend a stored session or merge two sessions. The result matches ``listening_sessions`` run on
    the feed's events.
    """
    job = ListeningSessions(
        spark, resolve_output_folder(spark, output_dir, "listening_sessions")
    )
    return job.replay(read_play_feed(spark, data_dir))


STREAM_LISTENING_SESSIONS_SQL = build_sessions_sql(FEED_EVENTS)
