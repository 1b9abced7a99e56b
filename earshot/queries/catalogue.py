"""Data quality and change-tracking queries for the song catalogue."""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.maintenance import StoredCatalogue, StoredFavorites
from earshot.operators import catalogue, repairs
from earshot.plans.workspace import resolve_output_folder, save_parquet
from earshot.queries.shared_sql import LOYALTY, TIMED_PLAYS, build_loyalty_sql
from earshot.sources.stored import split_into_loads
from earshot.sources.tables import (
    read_plays,
    read_song_updates,
    read_songs,
    get_tables_version,
)

# Updates deduplicated on (song_id, changed_at), keeping the highest update_id. valid_to is the next update's time.
_SONG_VERSIONS = """(
    SELECT *, lead(changed_at) OVER (PARTITION BY song_id ORDER BY changed_at) AS valid_to
    FROM (SELECT * FROM song_updates
          QUALIFY row_number() OVER (PARTITION BY song_id, changed_at ORDER BY update_id DESC) = 1))"""


def catalogue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue against the play log.

    Returns one row per song id in either table, with status 'unknown', 'conflicting', 'repeated', 'unplayed' or 'ok'.
    ``extra_plays`` is the overcount that duplicate catalogue rows cause in genre metrics, which helps prioritize fixes.
    """
    return catalogue.reconcile_catalogue(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


CATALOGUE_RECONCILIATION_SQL = """
    WITH listed AS (
        SELECT song_id, count(*) AS copies, count(DISTINCT [title, artist, genre, mood]) AS versions
        FROM songs GROUP BY song_id),
    played AS (SELECT song_id, count(*) AS n FROM plays GROUP BY song_id)
    SELECT song_id, coalesce(copies, 0) AS catalogue_rows, coalesce(n, 0) AS play_count,
           CASE WHEN copies IS NULL THEN 'unknown' WHEN versions > 1 THEN 'conflicting' WHEN copies > 1 THEN 'repeated'
                WHEN n IS NULL THEN 'unplayed' ELSE 'ok' END AS status,
           coalesce(n * (copies - 1), 0) AS extra_plays
    FROM listed FULL JOIN played USING (song_id) WHERE song_id IS NOT NULL"""


def catalogue_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case, whitespace and Unicode variants of artists, genres and moods, with their canonical spelling."""
    return repairs.find_spelling_variants(read_songs(spark, data_dir))


def catalogue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Store the catalogue, upsert its updates in batches and return the resulting table.

    The latest update per song takes precedence, regardless of arrival order. An updated song has one row with that
    update's id, or none if it was deleted. All other rows are unchanged.
    """
    stored_catalogue = StoredCatalogue(
        spark, resolve_output_folder(spark, output_dir, "catalogue")
    )
    stored_catalogue.initialize(
        read_songs(spark, data_dir), get_tables_version(spark, data_dir, "songs")
    )
    for batch in split_into_loads(
        read_song_updates(spark, data_dir), "update_id", loads
    ):
        stored_catalogue.merge(batch)
    return stored_catalogue.read()


CATALOGUE_UPSERT_SQL = f"""
    SELECT song_id, title, artist, genre, mood, update_id FROM {_SONG_VERSIONS} WHERE valid_to IS NULL AND NOT is_deleted
    UNION ALL
    SELECT songs.*, NULL FROM songs ANTI JOIN song_updates USING (song_id)"""


def catalogue_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue's SCD Type 2 history so that past reports can be reproduced.

    Returns one row per version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null bound is
    open-ended.
    """
    history = catalogue.catalogue_history(
        read_songs(spark, data_dir), read_song_updates(spark, data_dir)
    )
    return save_parquet(
        history, resolve_output_folder(spark, output_dir, "catalogue_history")
    )


CATALOGUE_HISTORY_SQL = f"""
    SELECT song_id, changed_at AS valid_from, valid_to, title, artist, genre, mood FROM {_SONG_VERSIONS} WHERE NOT is_deleted
    UNION ALL
    SELECT song_id, NULL, min(changed_at), songs.title, songs.artist, songs.genre, songs.mood
    FROM songs LEFT JOIN song_updates USING (song_id) WHERE song_id IS NOT NULL GROUP BY ALL"""


def genre_plays_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily plays and listen time by genre, using a point-in-time join to the catalogue.

    Unlike a join to the current catalogue, this keeps historical metrics stable when a song is retagged or deleted.
    """
    plays = read_plays(spark, data_dir)
    songs = read_songs(spark, data_dir)
    return catalogue.genre_plays_as_of(plays, songs, read_song_updates(spark, data_dir))


GENRE_PLAYS_AS_OF_SQL = f"""
    SELECT ts::DATE AS play_date,
           CASE WHEN v.update_id IS NULL THEN s.genre WHEN NOT v.is_deleted THEN v.genre END AS genre,
           count(*) AS play_count, coalesce(sum(duration_sec), 0)::BIGINT AS listen_seconds
    FROM {TIMED_PLAYS} AS p
    LEFT JOIN {_SONG_VERSIONS} AS v ON v.song_id = p.song_id AND changed_at <= ts AND ts < coalesce(valid_to, 'infinity')
    LEFT JOIN songs AS s ON s.song_id = CASE WHEN v.update_id IS NULL THEN p.song_id END
    GROUP BY 1, 2"""


def favorites_changed_by_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find users whose favorite genre changed as a result of catalogue updates.

    Favorites are stored using the original catalogue, then refreshed using the updated one, writing only changed
    rows. Returns one row per affected user, with their old and new favorite genre.
    """
    plays = read_plays(spark, data_dir)
    songs = read_songs(spark, data_dir)
    updated_songs = catalogue.apply_updates(
        songs, catalogue.latest_updates(read_song_updates(spark, data_dir))
    )
    favorites = StoredFavorites(
        spark, resolve_output_folder(spark, output_dir, "favorites")
    )
    favorites.refresh(plays, songs)
    return favorites.switched_in(favorites.refresh(plays, updated_songs))


FAVORITES_CHANGED_BY_UPDATES_SQL = f"""
    SELECT user_id, was.top_genre AS old_genre, was.top_genre_plays AS old_plays,
           now.top_genre AS new_genre, now.top_genre_plays AS new_plays
    FROM {LOYALTY} AS was JOIN {build_loyalty_sql(songs=f"({CATALOGUE_UPSERT_SQL})")} AS now USING (user_id)
    WHERE was.top_genre IS DISTINCT FROM now.top_genre"""
