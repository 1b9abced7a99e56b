"""Preparing and auditing the play log."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import prepare, repairs
from earshot.queries.shared_sql import PARSED_PLAYS, VALID_TIME
from earshot.sources.tables import read_plays, read_songs


def parse_play_timestamps(
    spark: SparkSession, data_dir: str, on_error: str = "null"
) -> DataFrame:
    """Add the parsed timestamp, hour of day and night flag to each play.

    By default, rows with an invalid timestamp are kept with nulls in these columns. ``on_error="drop"`` drops them,
    and ``"fail"`` raises on the first one.
    """
    return prepare.parse_plays(read_plays(spark, data_dir), on_error=on_error)


PARSE_PLAY_TIMESTAMPS_SQL = f"SELECT *, hour(ts)::INTEGER AS hour_of_day, hour(ts) <= 4 AS is_night FROM {PARSED_PLAYS}"


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join plays to the catalogue to add each song's title, artist, genre and mood.

    Unmatched plays are kept with null attributes. Duplicate catalogue rows cause join fan-out, which
    ``catalogue_reconciliation`` measures.
    """
    return prepare.enrich_plays(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


ENRICH_PLAYS_SQL = "SELECT plays.*, title, artist, genre, mood FROM plays LEFT JOIN songs USING (song_id)"


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the inputs before a run, reporting row counts and the number of plays without a valid timestamp.

    Always returns exactly one row.
    """
    return prepare.audit_inputs(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


INPUT_AUDIT_SQL = f"""
    SELECT count(*) AS play_rows, (SELECT count(*) FROM songs) AS song_rows, count(*) - count(ts) AS bad_timestamp_rows
    FROM {PARSED_PLAYS}"""


def recovered_play_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays excluded from time-based analyses, with their timestamp defect and recovered timestamp, if any."""
    return repairs.recover_timestamps(
        prepare.untimed_plays(read_plays(spark, data_dir))
    )


RECOVERED_PLAY_TIMESTAMPS_SQL = rf"""
    WITH classified AS (
        SELECT *, timestamp AS t, regexp_replace(t, '[0-9]', '9', 'g') AS shape,
               CASE WHEN coalesce(t, '') = '' THEN 'missing'
                    WHEN shape = '9999-99-99 99:99:99' THEN 'impossible'
                    WHEN trim(shape, ' ') = '9999-99-99 99:99:99' THEN 'padded'
                    WHEN regexp_full_match(shape, '9999-99-99 99:99:99\.9+') THEN 'fraction'
                    WHEN regexp_full_match(shape, '9999-99-99T99:99:99(\.9+)?Z?') THEN 'iso_8601'
                    WHEN shape = '99/99/9999 99:99:99' THEN 'month_first'
                    WHEN shape = '9999-99-99 99:99' THEN 'no_seconds'
                    WHEN shape = '9999-99-99' THEN 'date_only' ELSE 'unreadable' END AS defect
        FROM {PARSED_PLAYS} WHERE ts IS NULL)
    SELECT user_id, song_id, t AS timestamp, duration_sec, defect, ts
    FROM (SELECT * REPLACE ({VALID_TIME} AS ts)
          FROM (SELECT * REPLACE (
                    CASE WHEN defect IN ('padded', 'fraction', 'iso_8601') THEN replace(trim(t), 'T', ' ')[:19]
                         WHEN defect = 'month_first' THEN t[7:10] || '-' || t[1:2] || '-' || t[4:5] || t[11:]
                         WHEN defect = 'no_seconds' THEN t || ':00' END AS timestamp)
                FROM classified))"""
