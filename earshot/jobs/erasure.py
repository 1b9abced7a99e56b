"""A play log and its derived tables, with support for permanently erasing all data of a listener."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators.genres import genre_loyalty
from earshot.operators.night import night_counts
from earshot.operators.prepare import drop_null_rows
from earshot.operators.songs import duration_aggregates
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize_measured, release, run_concurrently
from earshot.sources import files
from earshot.sources.stored import LoadTracker

log = logging.getLogger(__name__)

_LAYOUTS = {
    "loyalty": "user_id string, top_genre string, top_genre_plays bigint, total_plays bigint, loyalty_score double",
    "night": "user_id string, night_play_count bigint, total_play_count bigint",
    "songs": "song_id string, play_count bigint, measured_plays bigint, listen_seconds bigint",
}

# The id, count and metric expressions selected from each table for the summary.
_SUMMARY = {
    "loyalty": ("user_id", "top_genre_plays", "loyalty_score"),
    "night": ("user_id", "night_play_count", "night_play_count / total_play_count"),
    "songs": ("song_id", "play_count", "try_divide(listen_seconds, measured_plays)"),
}


@dataclass(frozen=True)
class ErasureReport:
    """The number of users and plays removed by an erasure."""

    users: int
    plays: int


def _user_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def _overwrite(table: DataFrame, path: str, *partition_by: str) -> None:
    table.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_by).parquet(path)


class ListenerStore:
    """Stores the play log in ``root/plays``, partitioned by user hash, alongside ``loyalty``, ``night`` and ``songs``.

    An erasure reads and rewrites only the buckets of the requested users. It writes the new data to ``root/staged`` and
    then copies it over the tables, a step that is safe to retry after a failure. Both locations are overwritten each
    time and no history is kept, so no data of an erased user remains.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.staged = f"{root}/staged"
        self.publications = LoadTracker(spark, f"{root}/published")

    def store(self, plays: DataFrame, songs: DataFrame, buckets: int = 8) -> None:
        """Write the log and derived tables. No-op if the store exists, as overwriting would restore erased plays."""
        if self._buckets():
            log.warning("%s already holds a log, which is kept as it is", self.root)
            return
        user_plays = drop_null_rows(plays, "user_id")
        tables = {
            "loyalty": genre_loyalty(user_plays, songs),
            "night": night_counts(user_plays),
            "songs": drop_null_rows(plays, "song_id")
            .groupBy("song_id")
            .agg(*duration_aggregates()),
        }
        self._write(
            plays.withColumn("bucket", _user_bucket(buckets)).hint(
                "rebalance", "bucket"
            ),
            tables,
            self.root,
        )
        files.touch(self.spark, f"{self.root}/buckets-{buckets}")

    def erase(self, requests: DataFrame) -> ErasureReport:
        """Erase every ``user_id`` in ``requests``. Null, unknown and already erased ids are ignored."""
        if not self._buckets():
            raise FileNotFoundError(
                f"{self.root} holds no stored log to erase listeners from"
            )
        if (interrupted_load := self.publications.unfinished()) is not None:
            self._publish()
            self.publications.close(interrupted_load)
        requested_ids = drop_null_rows(requests, "user_id").select("user_id").distinct()
        users, user_metrics = materialize_measured(
            requested_ids, buckets=F.collect_set(_user_bucket(self._buckets()))
        )
        candidate_plays = self._log(self.root).filter(
            F.col("bucket").isin(user_metrics["buckets"])
        )
        matched_plays = lookup_join(candidate_plays, users, "user_id", "left_semi")
        erased_totals, metrics = materialize_measured(
            matched_plays.groupBy("bucket", "song_id").agg(*duration_aggregates()),
            plays=F.zeroifnull(F.sum("play_count")),
            buckets=F.collect_set("bucket"),
        )
        report = ErasureReport(
            self.table("night").join(users, "user_id", "left_semi").count(),
            metrics["plays"],
        )
        if report.plays:
            self._stage(users, erased_totals, metrics["buckets"])
            with self.publications.next():
                self._publish()
        release(users, erased_totals)
        log.info("erased %d users and %d plays", report.users, report.plays)
        return report

    def plays(self) -> DataFrame:
        return self._log(self.root).drop("bucket")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_LAYOUTS[name]).parquet(f"{self.root}/{name}")

    def summary(self) -> DataFrame:
        """Union the three derived tables into a common schema: ``table_name, id, play_count, figure``."""
        tables = [
            self.table(name).selectExpr(f"'{name}'", *columns)
            for name, columns in _SUMMARY.items()
        ]
        return reduce(DataFrame.union, tables).toDF(
            "table_name", "id", "play_count", "figure"
        )

    def _buckets(self) -> int | None:
        markers = files.glob_paths(self.spark, f"{self.root}/buckets-*")
        return int(markers[0].rpartition("-")[2]) if markers else None

    def _log(self, folder: str) -> DataFrame:
        return self.spark.read.schema(f"{schemas.PLAYS.toDDL()}, bucket int").parquet(
            f"{folder}/plays"
        )

    def _write(
        self, plays: DataFrame, tables: dict[str, DataFrame], folder: str
    ) -> None:
        writes = [
            partial(_overwrite, table, f"{folder}/{name}")
            for name, table in tables.items()
        ]
        run_concurrently(
            self.spark, partial(_overwrite, plays, f"{folder}/plays", "bucket"), *writes
        )

    def _stage(
        self, users: DataFrame, erased_totals: DataFrame, buckets: list[int]
    ) -> None:
        sum_cols = self.table("songs").columns[1:]
        deltas = erased_totals.select(
            "song_id", *[(-F.col(name)).alias(name) for name in sum_cols]
        )
        song_totals = (
            self.table("songs")
            .union(deltas)
            .groupBy("song_id")
            .agg(*[F.sum(c).alias(c) for c in sum_cols])
        )
        tables = {
            name: self.table(name).join(users, "user_id", "left_anti")
            for name in ("loyalty", "night")
        }
        tables |= {
            "songs": song_totals.filter("play_count > 0"),
            "buckets": erased_totals.select("bucket").distinct(),
        }
        bucket_plays = self._log(self.root).filter(F.col("bucket").isin(buckets))
        self._write(
            lookup_join(bucket_plays, users, "user_id", "left_anti"),
            tables,
            self.staged,
        )

    def _publish(self) -> None:
        """Publish the staged data. Buckets are overwritten individually, as a partitioned write skips empty ones."""
        outputs = {
            name: self.spark.read.schema(_LAYOUTS[name]).parquet(
                f"{self.staged}/{name}"
            )
            for name in _LAYOUTS
        }
        staged_plays = self._log(self.staged)
        for (bucket,) in (
            self.spark.read.schema("bucket int")
            .parquet(f"{self.staged}/buckets")
            .collect()
        ):
            outputs[f"plays/bucket={bucket}"] = staged_plays.filter(
                F.col("bucket") == bucket
            ).drop("bucket")
        run_concurrently(
            self.spark,
            *[
                partial(_overwrite, df, f"{self.root}/{name}")
                for name, df in outputs.items()
            ],
        )
