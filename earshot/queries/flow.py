"""Sessionization and song transition graph queries."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import sessions, song_graph
from earshot.queries.shared_sql import (
    SONG_TRANSITIONS,
    PARSED_PLAYS,
    build_sessions_sql,
)
from earshot.sources.tables import read_plays, read_songs

_NEIGHBOURS = f"""(
    SELECT song_id, neighbour, sum(move_count) AS move_count
    FROM (SELECT unnest([song_id, next_song_id]) AS song_id, unnest([next_song_id, song_id]) AS neighbour, move_count
          FROM {SONG_TRANSITIONS})
    GROUP BY ALL)"""


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays, starting a new session after a gap of more than 30 minutes.

    Returns one row per session, with its first and last play times, total and night play counts, and listen time.
    """
    return sessions.listening_sessions(read_plays(spark, data_dir))


LISTENING_SESSIONS_SQL = build_sessions_sql(PARSED_PLAYS)


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent next songs for each song, to drive autoplay.

    Returns up to three rows per song, with each successor's share of all outgoing transitions. Transitions exclude
    replays of the same song and gaps of more than 30 minutes.
    """
    return sessions.top_next_songs(
        sessions.count_song_transitions(read_plays(spark, data_dir))
    )


NEXT_SONG_TRANSITIONS_SQL = f"""
    SELECT song_id, row_number() OVER (PARTITION BY song_id ORDER BY move_count DESC, next_song_id)::INTEGER AS place,
           next_song_id, move_count, move_count / sum(move_count) OVER (PARTITION BY song_id) AS move_share
    FROM {SONG_TRANSITIONS} QUALIFY place <= 3"""


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the song transition graph to measure centrality, which play counts alone don't capture.

    Returns one row per song in the graph, with its score after 20 iterations. The scores sum to 1.
    """
    return song_graph.song_pagerank(
        sessions.count_song_transitions(read_plays(spark, data_dir))
    )


SONG_PAGERANK_SQL = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT song_id, next_song_id, move_count / sum(move_count) OVER (PARTITION BY song_id) AS part FROM {SONG_TRANSITIONS}),
    nodes AS MATERIALIZED (SELECT song_id FROM edges UNION SELECT next_song_id FROM edges),
    ranks AS (
        SELECT 0 AS step, song_id, 1 / count(*) OVER () AS score FROM nodes
        UNION ALL
        SELECT step + 1, song_id, 0.85 * received + (0.15 + 0.85 * (1 - sum(received) OVER ())) / count(*) OVER ()
        FROM (SELECT step, next_song_id AS song_id, sum(score * part) AS received
              FROM ranks JOIN (FROM edges UNION ALL SELECT song_id, song_id, 0 FROM nodes) USING (song_id)
              WHERE step < 20 GROUP BY step, next_song_id))
    SELECT song_id, score FROM ranks WHERE step = 20"""


def song_flow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the song transition graph.

    Two songs are connected if there are at least three transitions between them. Returns one row per connected song,
    with its component's id (the smallest song id) and size. Small components hold songs that autoplay would never
    reach or leave.
    """
    return song_graph.song_flow_components(
        sessions.count_song_transitions(read_plays(spark, data_dir))
    )


SONG_FLOW_COMPONENTS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT song_id, neighbour FROM {_NEIGHBOURS} WHERE move_count >= 3),
    reach AS (
        SELECT song_id, song_id AS origin FROM links GROUP BY song_id HAVING song_id < min(neighbour)
        UNION
        SELECT neighbour, origin FROM reach JOIN links USING (song_id) WHERE origin < neighbour)
    SELECT song_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_songs
    FROM reach GROUP BY song_id"""


def genre_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for each played song that lacks one, using label propagation on the transition graph.

    ``round_no`` is the number of hops to a labeled song, so lower values are more reliable. Songs unreachable from
    any labeled song get nulls.
    """
    plays = read_plays(spark, data_dir)
    return song_graph.propagate_genres(
        plays, read_songs(spark, data_dir), sessions.count_song_transitions(plays)
    )


GENRE_PROPAGATION_SQL = f"""
    WITH RECURSIVE edges AS MATERIALIZED {_NEIGHBOURS},
    known(song_id, genre, step) USING KEY (song_id) AS (
        SELECT song_id, max(genre), 0 FROM songs WHERE song_id IS NOT NULL AND genre IS NOT NULL GROUP BY song_id
        UNION ALL
        SELECT edges.song_id, voter.genre, (SELECT max(step) + 1 FROM known)
        FROM edges JOIN recurring.known AS voter ON voter.song_id = edges.neighbour
        WHERE edges.song_id NOT IN (SELECT song_id FROM recurring.known)
        GROUP BY edges.song_id, voter.genre
        QUALIFY row_number() OVER (PARTITION BY edges.song_id ORDER BY sum(move_count) DESC, voter.genre DESC) = 1)
    SELECT song_id, genre AS suggested_genre, step AS round_no
    FROM (SELECT DISTINCT song_id FROM plays WHERE song_id IS NOT NULL) LEFT JOIN known USING (song_id)
    WHERE step IS DISTINCT FROM 0"""
