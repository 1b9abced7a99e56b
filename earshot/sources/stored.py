"""Parquet tables updated by numbered, idempotent loads that are safe to replay after an interruption.

Loads are applied in ascending order by one writer at a time. In a stream, each micro-batch is a load.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from earshot.sources import files
from earshot.sources.tables import empty_table

LOAD_COLUMN = "load_no"
MARK_SUCCESS_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_once`` has finished writing a directory."""
    return files.exists(spark, f"{path}/_SUCCESS")


def write_once(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a directory unless an earlier run completed it. Partial output from an interrupted run is overwritten."""
    if not is_complete(df.sparkSession, path):
        writer = df.write.mode("overwrite").option(MARK_SUCCESS_CONF_KEY, True)
        writer.parquet(path, partitionBy=list(partition_by) or None)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the partitions present in ``df`` and leave all others unchanged."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def append_load(df: DataFrame, path: str, load_id: int, *partition_by: str) -> None:
    """Add a load's rows to an append-only table, partitioned by load ID so that a replay overwrites them."""
    overwrite_partitions(
        df.withColumn(LOAD_COLUMN, F.lit(load_id)), path, *partition_by, LOAD_COLUMN
    )


def split_into_loads(df: DataFrame, column: str, num_loads: int) -> list[DataFrame]:
    """Split a DataFrame into equal-width ranges of an integer or time column."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return [df] * num_loads
    upper_bounds = [
        min_value + (max_value - min_value) * i // num_loads
        for i in range(1, num_loads + 1)
    ]
    above_bound = [
        F.col(column) > F.lit(str(bound)).cast(df.schema[column].dataType)
        for bound in upper_bounds
    ]
    later_loads = [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in zip(above_bound, above_bound[1:])
    ]
    return [df.filter(~above_bound[0] | F.isnull(column)), *later_loads]


class LoadTracker:
    """Assigns IDs to a table's batch loads and tracks their start and completion with empty marker files.

    IDs are never reused, so new input cannot be mistaken for a replay of an earlier load.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @contextmanager
    def next(self, version: str | None = None) -> Iterator[int]:
        """Run a load under a new ID. Pass ``version`` if the load replaces the table's base data."""
        load_id = max(self._marked("begun"), default=-1) + 1
        self._mark(load_id, "begun", version)
        yield load_id
        self._mark(load_id, "done", version)

    def finished(self) -> list[int]:
        return sorted(self._marked("done"))

    def unfinished(self) -> int | None:
        """Return the latest load's ID if it did not complete."""
        latest_id = max(self._marked("begun"), default=None)
        return None if latest_id in self._marked("done") else latest_id

    def close(self, load_id: int) -> None:
        """Mark an interrupted load as resolved."""
        self._mark(load_id, "done", None)

    def holding(self, version: str) -> int | None:
        """Return the ID of the load that wrote this base data version, if it completed and has not been superseded."""
        latest_id = max(
            (
                load_id
                for load_id, load_version in self._marked("begun").items()
                if load_version
            ),
            default=None,
        )
        return (
            latest_id
            if self._marked("done").get(latest_id) == quote(version, safe="")
            else None
        )

    def _mark(self, load_id: int, state: str, version: str | None) -> None:
        files.touch(
            self.spark,
            f"{self.path}/{state}-{load_id:010d}-{quote(version or '', safe='')}",
        )

    def _marked(self, state: str) -> dict[int, str]:
        markers = (
            path.rpartition("/")[2].split("-", 2)
            for path in files.glob_paths(self.spark, f"{self.path}/{state}-*")
        )
        return {int(load_id): version for _, load_id, version in markers}


class EventLedger:
    """Deduplicates feed events across loads, turning at-least-once delivery into exactly-once processing.

    Duplicates of an event share its ``received_at``, so the ledger is partitioned by that date and a load lists and
    reads only the dates it contains. Unlike a watermark it never expires events, and unlike a state store it keeps
    nothing in memory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def take(self, events: DataFrame, load_id: int) -> DataFrame:
        """Record and return the events that no earlier load has ingested. A replay returns the same events."""
        received_on = F.expr("coalesce(string(date(received_at)), 'unknown')")
        dates = [date for (date,) in events.select(received_on).distinct().collect()]
        seen_events = self._read(dates, events.schema).filter(
            F.col(LOAD_COLUMN) < load_id
        )
        new_events = events.dropDuplicates(["event_id"]).join(
            seen_events.select("event_id"), "event_id", "left_anti"
        )
        append_load(
            new_events.withColumn("received_on", received_on),
            self.path,
            load_id,
            "received_on",
        )
        return (
            self._read(dates, events.schema)
            .filter(F.col(LOAD_COLUMN) == load_id)
            .select(*events.columns)
        )

    def taken_by(self, load_id: int, event_schema: StructType) -> DataFrame:
        """Return the events that a load has recorded so far."""
        partition_paths = files.glob_paths(
            self.spark, f"{self.path}/received_on=*/{LOAD_COLUMN}={load_id}"
        )
        if not partition_paths:
            return empty_table(self.spark, event_schema)
        return self.spark.read.schema(event_schema).parquet(*partition_paths)

    def _read(self, dates: list[str], event_schema: StructType) -> DataFrame:
        schema = StructType(
            [
                *event_schema,
                StructField("received_on", StringType()),
                StructField(LOAD_COLUMN, LongType()),
            ]
        )
        partition_paths = [f"{self.path}/received_on={date}" for date in dates]
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )
