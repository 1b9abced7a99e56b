"""Log file ingestion: lenient loading that skips bad files, or strict validation that quarantines bad records."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.functions.names import quoted_col
from earshot.functions.times import date_of
from earshot.operators.log_files import (
    file_report,
    header_names,
    parse_records_by_header,
    validate_records,
)
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import (
    materialize,
    materialize_measured,
    release,
    run_concurrently,
)
from earshot.sources import files
from earshot.sources.csv_folders import read_if_uniform
from earshot.sources.tables import read_if_present
from earshot.sources.text_lines import read_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FolderLoadResult:
    """Loaded records, the status of each file, and a warning for each skipped file or folder."""

    records: DataFrame
    files: DataFrame
    notices: DataFrame


def _build_skip_warnings(report: DataFrame) -> DataFrame:
    skipped_files = report.filter("status IN ('empty', 'broken')").selectExpr(
        "file_path AS path",
        "if(status = 'empty', 'skipped, no header', concat('skipped, bad line ', first_bad_line)) AS notice",
    )
    unreadable_folders = (
        report.filter("folder IS NOT NULL")
        .groupBy("folder")
        .agg(F.expr("bool_or(status = 'read') AS readable"))
        .filter("NOT readable")
        .selectExpr("folder AS path", "'no readable CSV file in this folder' AS notice")
    )
    return skipped_files.unionByName(unreadable_folders)


def _collect_column_names(readable: DataFrame) -> list[str]:
    """Collect the distinct column names from the file headers, in order of first appearance."""
    names = readable.select(
        "file_path", F.posexplode(header_names()).alias("position", "name")
    ).filter("name != ''")
    first_seen = names.groupBy("name").agg(
        F.min(F.struct("file_path", "position")).alias("first_seen")
    )
    return [
        row.name for row in sorted(first_seen.collect(), key=lambda row: row.first_seen)
    ]


def load_folders(
    lines: DataFrame, columns: Sequence[str] | None = tuple(schemas.PLAYS.names)
) -> FolderLoadResult:
    """Load each folder's selected files into one table of strings, aligning ``columns`` (None for all) by name.

    Files with any malformed line and folders with no readable file are skipped entirely, with a warning.
    """
    report = materialize(file_report(lines))
    skip_warnings = _build_skip_warnings(report)
    for path, message in skip_warnings.toLocalIterator():
        log.warning("%s: %s", path, message)
    readable = report.filter("status = 'read'")
    records = parse_records_by_header(
        lines, readable, _collect_column_names(readable) if columns is None else columns
    )
    return FolderLoadResult(
        records.drop("line_text", "is_whole"), report, skip_warnings
    )


def load_csv_by_name(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Load a CSV file, or a folder of part files whose headers may differ, skipping unreadable files.

    Return the columns in ``schema``, or all columns as strings if it is omitted. Columns missing from a file are null.
    Quoted values may span lines. Raises ``FileNotFoundError`` if no file can be read.
    """
    files.require(spark, path)
    raw = read_if_uniform(spark, path)
    if raw is None:
        loaded = load_folders(
            read_records(spark, path), schema.names if schema else None
        )
        if loaded.files.filter("status = 'read'").isEmpty():
            raise FileNotFoundError(f"no readable CSV file at {path}")
        raw = loaded.records.drop("file_path", "line_no")
    if schema is None:
        return raw
    cols = {name: quoted_col(name) for name in raw.columns}
    return raw.select(
        *[
            cols.get(field.name, F.lit(None)).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


class PlayIngest:
    """Ingest plays into a typed, date-partitioned table at ``root/plays``, writing rejects to ``root/quarantine``.

    The manifest at ``root/files`` tracks started and completed loads by file path and content hash. Completed files are
    skipped. Existing records are read only for changed or partially loaded files, to exclude lines already ingested.
    Loads are therefore idempotent: the job can be interrupted at any point, or rerun on the same files, without
    creating duplicates.
    """

    _KEY = ["file_path", "line_no"]
    _PLAYS = (
        "file_path string, line_no bigint, user_id string, song_id string, ts timestamp_ntz, duration_sec int, "
        "play_date date"
    )
    _QUARANTINE = "file_path string, line_no bigint, line_text string, reason string"
    _FILES = "file_path string, content bigint, is_finished boolean"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.plays_path = f"{root}/plays"
        self.quarantine_path = f"{root}/quarantine"
        self.files_path = f"{root}/files"

    def plays(self) -> DataFrame:
        return read_if_present(
            self.spark, self.plays_path, StructType.fromDDL(self._PLAYS)
        )

    def quarantine(self) -> DataFrame:
        return read_if_present(
            self.spark, self.quarantine_path, StructType.fromDDL(self._QUARANTINE)
        )

    def outcomes(self) -> DataFrame:
        """Return all ingested records: accepted ones with their values, rejected ones with only the reason."""
        value_cols = ("user_id", "song_id", "ts", "duration_sec")
        accepted = self.plays().selectExpr(
            *self._KEY, "'accepted' AS outcome", *value_cols
        )
        rejected = self.quarantine().selectExpr(*self._KEY, "reason AS outcome")
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def load(self, lines: DataFrame) -> dict[str, int]:
        """Validate the lines from ``.csv`` files, append the new records and return their counts by outcome."""
        outcome_counts = {}
        pending, metrics = materialize_measured(
            self._pending_files(lines), any_begun=F.max("was_begun")
        )
        if metrics["any_begun"] is not None:
            records = validate_records(
                lookup_join(
                    lines, pending.select("file_path"), "file_path", "left_semi"
                )
            )
            if metrics["any_begun"]:
                started_files = pending.filter("was_begun").select("file_path")
                existing_keys = lookup_join(
                    self.outcomes().select(*self._KEY),
                    started_files,
                    "file_path",
                    "left_semi",
                )
                records = records.join(existing_keys, self._KEY, "left_anti")
            self._record(pending, is_finished=False)
            outcome_counts = self._append(records)
            self._record(pending, is_finished=True)
        release(pending)
        return outcome_counts

    def _pending_files(self, lines: DataFrame) -> DataFrame:
        """Return input files with no completed load for their ``content`` hash. ``was_begun`` flags any prior load."""
        manifest = read_if_present(
            self.spark, self.files_path, StructType.fromDDL(self._FILES)
        )
        history = manifest.groupBy("file_path").agg(
            F.expr("collect_set(if(is_finished, content, NULL)) AS finished")
        )
        file_hashes = lines.groupBy("file_path").agg(
            F.expr("bit_xor(xxhash64(line_no, line_text)) AS content")
        )
        return (
            file_hashes.join(history, "file_path", "left")
            .filter("finished IS NULL OR NOT array_contains(finished, content)")
            .selectExpr("file_path", "content", "finished IS NOT NULL AS was_begun")
        )

    def _record(self, pending: DataFrame, is_finished: bool) -> None:
        entries = pending.select(
            "file_path", "content", F.lit(is_finished).alias("is_finished")
        )
        entries.write.mode("append").parquet(self.files_path)

    def _append(self, records: DataFrame) -> dict[str, int]:
        records = materialize(records)
        accepted = (
            records.filter("outcome = 'accepted'")
            .drop("outcome", "line_text")
            .withColumn("play_date", date_of("ts"))
            .repartitionByRange("play_date", *self._KEY)
        )
        rejected = records.filter("outcome != 'accepted'").selectExpr(
            *self._KEY, "line_text", "outcome AS reason"
        )
        counts, *_ = run_concurrently(
            self.spark,
            records.groupBy("outcome").count().collect,
            lambda: accepted.write.mode("append")
            .partitionBy("play_date")
            .parquet(self.plays_path),
            lambda: rejected.write.mode("append").parquet(self.quarantine_path),
        )
        release(records)
        return dict(sorted(counts))
