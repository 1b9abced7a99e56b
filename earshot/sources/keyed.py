"""Merge-on-read Parquet tables with one row per key, upserted by numbered loads without rewriting unchanged rows.

Each load writes only its changed rows, as a version that becomes visible once committed. Reads return the latest row
for each key. Versions are periodically compacted into a snapshot to keep reads fast.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from earshot.functions.times import DAY, period_index
from earshot.sources import files
from earshot.sources.stored import (
    LOAD_COLUMN,
    MARK_SUCCESS_CONF_KEY,
    is_complete,
    overwrite_partitions,
    write_once,
)
from earshot.sources.tables import empty_table

TOMBSTONE_COLUMN = "is_removed"

_DAY_COLUMN = "day_no"


def _format_version(kind: str, load_id: int) -> str:
    return f"{kind}-{load_id:010d}"


def _parse_version(path: str) -> tuple[int, str]:
    kind, load_id = re.findall(r"(changes|snapshot)-(\d{10})", path)[-1]
    return int(load_id), kind


def _versions_since_snapshot(folders: Iterable[str]) -> list[str]:
    """Return the latest snapshot folder, if any, and the change folders that follow it."""
    live_folders = []
    for folder in sorted(folders, key=_parse_version):
        live_folders = (
            [folder]
            if _parse_version(folder)[1] == "snapshot"
            else [*live_folders, folder]
        )
    return live_folders


class KeyedTable:
    """A keyed table for moderate data volumes.

    Key lookups scan the whole table, which is compacted into a snapshot every ``snapshot_every`` loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        snapshot_every: int = 20,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in keys]
        self.snapshot_every = snapshot_every
        self._layout = (
            StructType(list(self.schema))
            .add(LOAD_COLUMN, LongType())
            .add(TOMBSTONE_COLUMN, BooleanType())
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to load ``before``."""
        folders = self._live_folders(before)
        return (
            self._latest(self._scan(folders))
            if len(folders) > 1
            else self._present(self._scan(folders))
        )

    def matching(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows matching ``keys_df`` prior to load ``before``. It may hold a subset of the key columns."""
        lookup_keys = keys_df.distinct().toDF(
            *[f"wanted_{key}" for key in keys_df.columns]
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"wanted_{key}")) for key in keys_df.columns
        ]
        return self.near(
            keys_df,
            before,
            lambda versions: versions.join(lookup_keys, join_condition, "left_semi"),
        )

    def near(
        self,
        keys_df: DataFrame,
        before: int,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the rows that ``filter_fn`` selects from the partitions for ``keys_df``, prior to load ``before``.

        The filter runs before versions are merged, so if it keeps one version of a key it must keep all later ones.
        """
        return self._latest(filter_fn(self._scan(self._live_folders(before))))

    def written_by(self, load_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given load."""
        return self._present(
            self._scan(self._folders_of(_format_version("changes", load_id)))
        )

    def upsert(self, df: DataFrame, load_id: int) -> None:
        """Upsert rows, one per key. Keys are deleted where the optional ``is_removed`` column is true."""
        applied_ids = [
            applied_id for applied_id, _ in self._complete_versions(before=None)
        ]
        if load_id not in applied_ids and load_id < max(applied_ids, default=load_id):
            raise ValueError(
                f"load {load_id} comes too late: {self.path} already holds load {max(applied_ids)}"
            )
        self._write(self._stamped(df, load_id), _format_version("changes", load_id))
        if to_compact := self._overdue_folders(load_id):
            self._write(
                self._stamped(self._latest(self._scan(to_compact)), load_id),
                _format_version("snapshot", load_id),
            )

    def add(
        self, increments: DataFrame, load_id: int, touched: DataFrame | None = None
    ) -> None:
        """Add increments to a table whose non-key columns are all sums.

        If ``increments`` is expensive to compute, pass ``touched`` as a cheaper source of its values for a subset of
        the key columns. The load then rewrites all rows matching those values.
        """
        existing = self.matching(
            increments.select(*self.keys) if touched is None else touched,
            before=load_id,
        )
        sums = [F.sum(name).alias(name) for name in self.values]
        self.upsert(
            existing.unionByName(increments).groupBy(*self.keys).agg(*sums), load_id
        )

    def _complete_versions(self, before: int | None) -> list[tuple[int, str]]:
        versions = map(
            _parse_version,
            files.glob_paths(
                self.spark, f"{self.path}/{{changes,snapshot}}-*/_SUCCESS"
            ),
        )
        return [
            (load_id, kind)
            for load_id, kind in versions
            if before is None or load_id < before
        ]

    def _folders_of(self, version: str) -> list[str]:
        return [f"{self.path}/{version}"]

    def _live_folders(self, before: int | None) -> list[str]:
        return _versions_since_snapshot(
            f"{self.path}/{_format_version(kind, load_id)}"
            for load_id, kind in self._complete_versions(before)
        )

    def _overdue_folders(self, load_id: int) -> list[str]:
        live_folders = self._live_folders(before=load_id + 1)
        return live_folders if len(live_folders) > self.snapshot_every else []

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self._layout)
        return self.spark.read.schema(self._layout).parquet(*folders)

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, LOAD_COLUMN).alias(name)
            for name in (*self.values, TOMBSTONE_COLUMN)
        ]
        return self._present(versions.groupBy(*self.keys).agg(*latest_values))

    def _present(self, versions: DataFrame) -> DataFrame:
        return versions.filter(f"NOT {TOMBSTONE_COLUMN}").select(*self.schema.names)

    def _stamped(self, df: DataFrame, load_id: int) -> DataFrame:
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        tombstone_expr = TOMBSTONE_COLUMN if TOMBSTONE_COLUMN in df.columns else "false"
        return df.selectExpr(
            *cast_exprs,
            f"{load_id}L AS {LOAD_COLUMN}",
            f"{tombstone_expr} AS {TOMBSTONE_COLUMN}",
        )

    def _write(self, df: DataFrame, version: str) -> None:
        write_once(df, f"{self.path}/{version}")


class DailyTable(KeyedTable):
    """A keyed table partitioned by day on its first key column, which must be a non-null date or timestamp.

    Each load reads, writes and compacts only the partitions it affects.
    """

    def near(
        self,
        keys_df: DataFrame,
        before: int,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        committed_versions = self._complete_versions(before)
        days = (
            keys_df.select(period_index(self.keys[0], DAY)).distinct().collect()
            if committed_versions
            else []
        )
        return self._latest(
            filter_fn(
                self._scan(sum(self._live_by_day(before, [day for (day,) in days]), []))
            )
        )

    def _folders_of(self, version: str, day_glob: str = "*") -> list[str]:
        return files.glob_paths(
            self.spark, f"{self.path}/days/{_DAY_COLUMN}={day_glob}/version={version}"
        )

    def _live_by_day(
        self, before: int | None, days: list | None = None
    ) -> list[list[str]]:
        committed_versions = set(self._complete_versions(before))
        candidate_folders = self._folders_of(
            "*", "*" if days is None else f"{{{','.join(map(str, days))}}}"
        )
        committed_folders = (
            folder
            for folder in candidate_folders
            if _parse_version(folder) in committed_versions
        )
        return [
            _versions_since_snapshot(folders)
            for _, folders in groupby(committed_folders, self._day_of)
        ]

    def _live_folders(self, before: int | None) -> list[str]:
        return sum(self._live_by_day(before), [])

    def _overdue_folders(self, load_id: int) -> list[str]:
        if len(self._complete_versions(before=load_id + 1)) <= self.snapshot_every:
            return []
        changed_days = [
            self._day_of(folder)
            for folder in self._folders_of(_format_version("changes", load_id))
        ]
        return sum(
            (
                folders
                for folders in self._live_by_day(load_id + 1, changed_days)
                if len(folders) > self.snapshot_every
            ),
            [],
        )

    def _write(self, df: DataFrame, version: str) -> None:
        if not is_complete(self.spark, f"{self.path}/{version}"):
            output_df = df.withColumns(
                {
                    _DAY_COLUMN: period_index(self.keys[0], DAY),
                    "version": F.lit(version),
                }
            )
            overwrite_partitions(
                output_df.hint("rebalance", _DAY_COLUMN),
                f"{self.path}/days",
                _DAY_COLUMN,
                "version",
            )
            files.touch(self.spark, f"{self.path}/{version}/_SUCCESS")

    @staticmethod
    def _day_of(folder: str) -> str:
        return folder.rpartition(f"/{_DAY_COLUMN}=")[2].partition("/")[0]


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog, so folders are temporarily registered as external tables.
    Dropping such a table leaves its files in place.
    """
    table_name = f"earshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketedTable(KeyedTable):
    """A keyed table hash-bucketed by its first key column, which must be non-null.

    Lookup joins shuffle only the incoming keys, not the stored rows. The first load fixes the number of buckets at
    the cluster's default parallelism (one per core).
    """

    def matching(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows matching ``keys_df`` on the first key column, prior to load ``before``."""
        key, num_buckets = self.keys[0], self._buckets()
        lookup_keys = (
            keys_df.select(key)
            .distinct()
            .repartition(num_buckets, key)
            .hint("shuffle_hash")
        )
        versions = [
            self._bucketed(folder, num_buckets) for folder in self._live_folders(before)
        ]
        matches = [version.join(lookup_keys, key, "left_semi") for version in versions]
        return self._latest(reduce(DataFrame.unionByName, matches, self._scan([])))

    def _buckets(self) -> int:
        markers = files.glob_paths(self.spark, f"{self.path}/buckets-*")
        return (
            int(markers[0].rpartition("-")[2])
            if markers
            else self.spark.sparkContext.defaultParallelism
        )

    def _bucketed(self, folder: str, num_buckets: int) -> DataFrame:
        escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self._layout.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.keys[0]}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            return self.spark.table(table_name)

    def _write(self, df: DataFrame, version: str) -> None:
        folder = f"{self.path}/{version}"
        key = self.keys[0]
        num_buckets = self._buckets()
        if not is_complete(self.spark, folder):
            files.touch(self.spark, f"{self.path}/buckets-{num_buckets}")
            writer = (
                df.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .option(MARK_SUCCESS_CONF_KEY, True)
            )
            with _temporary_table_name(self.spark) as table_name:
                writer.saveAsTable(table_name, "parquet", "overwrite", path=folder)
