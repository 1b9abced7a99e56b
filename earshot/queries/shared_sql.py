"""Subqueries shared by the SQL versions of the queries."""

VALID_TIME = """
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              AND timestamp >= '0001'
         THEN try_cast(timestamp AS TIMESTAMP) END"""

PARSED_PLAYS = f"(SELECT *, {VALID_TIME} AS ts FROM plays)"

TIMED_PLAYS = f"(SELECT * FROM {PARSED_PLAYS} WHERE ts IS NOT NULL)"

FEED_EVENTS = f"(SELECT DISTINCT *, {VALID_TIME} AS ts FROM play_feed)"

LOG_AND_FEED = f"""(
    SELECT user_id, song_id, ts, duration_sec, false AS from_feed FROM {PARSED_PLAYS}
    UNION ALL
    SELECT user_id, song_id, ts, duration_sec, true FROM {FEED_EVENTS})"""

NIGHT_COUNTS = f"""(
    SELECT user_id, count(*) FILTER (hour(ts) <= 4) AS night_play_count, count(*) AS total_play_count
    FROM {PARSED_PLAYS} GROUP BY user_id)"""

NIGHT_PROFILE = f"""(
    SELECT user_id, count(*) AS total_play_count, count(*) FILTER (hour(ts) <= 4) AS night_play_count,
           count(*) FILTER (hour(ts) <= 4) / count(*) AS night_play_proportion
    FROM {TIMED_PLAYS} WHERE user_id IS NOT NULL GROUP BY user_id)"""

SONG_TRANSITIONS = f"""(
    SELECT song_id, next_song_id, count(*) AS move_count
    FROM (SELECT song_id, ts, lead(song_id) OVER heard AS next_song_id, lead(ts) OVER heard AS next_ts
          FROM {TIMED_PLAYS} WHERE user_id IS NOT NULL AND song_id IS NOT NULL
          WINDOW heard AS (PARTITION BY user_id ORDER BY ts, song_id))
    WHERE next_song_id <> song_id AND next_ts <= ts + INTERVAL 1800 SECONDS
    GROUP BY ALL)"""


def build_loyalty_sql(plays: str = "plays", songs: str = "songs") -> str:
    return f"""(
    SELECT user_id, genre AS top_genre, n AS top_genre_plays,
           CASE WHEN user_id IS NOT NULL THEN sum(n) OVER (PARTITION BY user_id) END::BIGINT AS total_plays,
           top_genre_plays / total_plays AS loyalty_score
    FROM (SELECT user_id, genre, count(*) AS n FROM {plays} LEFT JOIN {songs} USING (song_id) GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre DESC NULLS LAST) = 1)"""


LOYALTY = build_loyalty_sql()


def build_night_histogram_sql(profile: str) -> str:
    return f"""(
    SELECT bin AS night_play_count, count(users.night_play_count) AS user_count
    FROM (SELECT unnest(range(greatest(13, max(night_play_count)) + 1)) AS bin FROM {profile})
    LEFT JOIN {profile} AS users ON users.night_play_count = bin
    GROUP BY bin)"""


def build_night_charts_sql(profile: str) -> str:
    return f"""
    SELECT 'night_counts' AS chart, night_play_count::VARCHAR AS label, night_play_count::DOUBLE AS x,
           user_count::DOUBLE AS y
    FROM {build_night_histogram_sql(profile)}
    UNION ALL
    SELECT 'top_owls', user_id, row_number() OVER (ORDER BY night_play_count DESC, user_id) AS place, night_play_count
    FROM {profile} QUALIFY place <= 20
    UNION ALL
    SELECT 'scatter', user_id, coalesce(loyalty_score, 0), coalesce(night_play_proportion, 0)
    FROM {LOYALTY} LEFT JOIN {profile} USING (user_id)"""


def build_sessions_sql(parsed_plays: str) -> str:
    return f"""
    WITH marked AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 1800 SECONDS AS opens
        FROM {parsed_plays} WHERE user_id IS NOT NULL AND ts IS NOT NULL),
    numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked)
    SELECT user_id, min(ts) AS session_start, max(ts) AS last_play, count(*) AS play_count,
           count(*) FILTER (hour(ts) <= 4) AS night_play_count, coalesce(sum(duration_sec), 0)::BIGINT AS listen_seconds
    FROM numbered GROUP BY user_id, session_no"""


def with_csv_round_trip(statement: str) -> str:
    """Wrap a statement to simulate a CSV round trip of the log and catalogue, which turns empty strings into nulls."""
    return f"""
    WITH exported_plays AS (
        SELECT nullif(user_id, '') AS user_id, nullif(song_id, '') AS song_id, timestamp, duration_sec FROM plays),
    exported_songs AS (SELECT * REPLACE (nullif(song_id, '') AS song_id, nullif(genre, '') AS genre) FROM songs)
    SELECT * FROM (WITH plays AS (FROM exported_plays), songs AS (FROM exported_songs) SELECT * FROM ({statement}))"""
