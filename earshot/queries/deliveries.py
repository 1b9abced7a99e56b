"""Profiling and ingestion of delivered log files."""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.deliveries import PlayIngest, load_folders
from earshot.operators.log_files import (
    file_report,
    infer_column_types,
    find_duplicate_files,
)
from earshot.plans.workspace import resolve_output_folder
from earshot.queries.shared_sql import VALID_TIME
from earshot.sources.csv_folders import write_csv
from earshot.sources.tables import read_log_lines

# Non-empty lines with their parsed CSV fields (null if the quoting is malformed) and the file's header column names.
_LINES = """(
    SELECT *, first_value(fields) OVER file AS names, row_number() OVER file > 1 AS is_record,
           fields IS NULL OR coalesce(len(fields) > len(first_value(fields) OVER file), false) AS is_bad
    FROM (SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                         THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
                               FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')] END AS fields
          FROM log_lines WHERE line_text <> '')
    WINDOW file AS (PARTITION BY file_path ORDER BY line_no))"""

_RECORDS = f"""(
    SELECT *, nullif(fields[list_position(names, 'user_id')], '') AS user_id,
           nullif(fields[list_position(names, 'song_id')], '') AS song_id,
           nullif(fields[list_position(names, 'timestamp')], '') AS timestamp,
           nullif(fields[list_position(names, 'duration_sec')], '') AS duration_sec
    FROM {_LINES} WHERE is_record)"""


def log_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a folder load would read each delivered file, or why it would be skipped.

    Returns one row per file with its status, header, record count and first malformed line, for reporting issues to
    the data provider.
    """
    return file_report(read_log_lines(spark, data_dir)).drop("folder", "header_line")


LOG_FILE_REPORT_SQL = f"""
    WITH paths AS (
        SELECT file_path, string_split(file_path, '/') AS parts, len(parts) = 2 AND file_path LIKE '%.csv' AS direct
        FROM (SELECT DISTINCT file_path FROM log_lines)),
    choices AS (
        SELECT file_path, len(parts) = 1 OR direct
               OR (parts[-1] LIKE 'part-%.csv' AND NOT bool_or(direct) OVER (PARTITION BY parts[1])) AS chosen
        FROM paths)
    SELECT file_path,
           CASE WHEN NOT chosen THEN 'ignored' WHEN count(line_no) = 0 THEN 'empty'
                WHEN bool_or(is_bad) THEN 'broken' ELSE 'read' END AS status,
           max(line_text) FILTER (NOT is_record) AS header_text, count(*) FILTER (is_record) AS record_count,
           min(line_no) FILTER (is_bad) AS first_bad_line
    FROM choices LEFT JOIN {_LINES} USING (file_path) GROUP BY file_path, chosen"""


def resent_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate log files whose plays would be double-counted if loaded."""
    return find_duplicate_files(read_log_lines(spark, data_dir))


RESENT_LOG_FILES_SQL = """
    SELECT file_path,
           first_value(file_path) OVER (PARTITION BY content ORDER BY length(file_path), file_path) AS original_path,
           len(content) - 1 AS record_count
    FROM (SELECT file_path, list(line_no || ':' || line_text ORDER BY line_no) AS content
          FROM log_lines WHERE line_text <> '' GROUP BY file_path)
    QUALIFY file_path <> original_path AND record_count > 0"""


def read_log_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all delivered folders into one play log of raw strings, matching columns by name.

    Returns one row per record, with its source file and line number. Malformed files and folders with no readable
    data are skipped entirely with a warning. The warnings are also saved as a table.
    """
    load_result = load_folders(read_log_lines(spark, data_dir))
    write_csv(
        load_result.notices,
        resolve_output_folder(spark, output_dir, "log_folder_notices"),
    )
    return load_result.records


READ_LOG_FOLDERS_SQL = f"""
    SELECT file_path, line_no, user_id, song_id, timestamp, duration_sec
    FROM {_RECORDS} JOIN ({LOG_FILE_REPORT_SQL}) USING (file_path) WHERE status = 'read'"""


def infer_log_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from all of its values.

    Returns one row per file and column. A type that differs between files indicates schema drift in an exporter.
    """
    return infer_column_types(read_log_lines(spark, data_dir))


INFER_LOG_COLUMN_TYPES_SQL = rf"""
    WITH cells AS (
        SELECT file_path, column_no, names[column_no] AS column_name,
               CASE WHEN is_record AND NOT is_bad THEN nullif(fields[column_no], '') END AS v, v AS timestamp
        FROM (SELECT *, unnest(range(1, len(names) + 1))::INTEGER AS column_no FROM {_LINES})
        WHERE file_path LIKE '%.csv')
    SELECT file_path, column_no, column_name,
           CASE count(v) WHEN 0 THEN 'string'
                WHEN count(try_cast(v AS INTEGER)) FILTER (regexp_full_match(v, '-?[0-9]+')) THEN 'int'
                WHEN count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '-?[0-9]+')) THEN 'bigint'
                WHEN count(*) FILTER (regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                WHEN count({VALID_TIME}) THEN 'timestamp' ELSE 'string' END AS inferred_type,
           count(v) AS value_count
    FROM cells GROUP BY file_path, column_no, column_name"""


def ingest_log_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid records from delivered files into a typed play table and quarantine invalid ones.

    Returns one row per record, with its outcome and, if accepted, its values. Unlike a folder load, a malformed line
    does not reject the whole file. Reruns into the same folder are idempotent.
    """
    job = PlayIngest(spark, resolve_output_folder(spark, output_dir, "ingested_plays"))
    job.load(read_log_lines(spark, data_dir))
    return job.outcomes()


INGEST_LOG_WITH_QUARANTINE_SQL = rf"""
    WITH judged AS (
        SELECT *, {VALID_TIME} AS ts,
               try_cast(regexp_extract(duration_sec, '^(-?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER) AS seconds,
               CASE WHEN len(fields) IS DISTINCT FROM len(names) OR names IS NULL THEN 'malformed'
                    WHEN user_id IS NULL THEN 'no_user' WHEN song_id IS NULL THEN 'no_song'
                    WHEN ts IS NULL THEN 'bad_timestamp'
                    WHEN duration_sec IS NOT NULL AND seconds IS NULL THEN 'bad_duration'
                    ELSE 'accepted' END AS outcome, outcome = 'accepted' AS ok
        FROM {_RECORDS} WHERE file_path LIKE '%.csv')
    SELECT file_path, line_no, outcome, if(ok, user_id, NULL) AS user_id, if(ok, song_id, NULL) AS song_id,
           if(ok, ts, NULL) AS ts, if(ok, seconds, NULL) AS duration_sec
    FROM judged"""
