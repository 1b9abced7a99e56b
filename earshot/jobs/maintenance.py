"""Persistent tables maintained by incremental batch loads.

Each table tracks its own load ids, so it is safe to rerun with the same or appended input, including after a failure.
``initialize`` takes a ``version`` of its input, such as ``files.version``, and reads that input only if it has changed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.functions.numbers import total
from earshot.operators.catalogue import latest_updates, apply_updates
from earshot.operators.genres import favorite_genres
from earshot.operators.night import daily_activity
from earshot.operators.prepare import drop_null_rows
from earshot.operators.songs import duration_aggregates
from earshot.plans.workspace import materialize_measured, release
from earshot.settings import NIGHT, NightHours
from earshot.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from earshot.sources.stored import (
    EventLedger,
    LoadTracker,
    overwrite_partitions,
    write_once,
)
from earshot.sources.tables import read_if_present


def _compute_deltas(target: DataFrame, current: DataFrame, *keys: str) -> DataFrame:
    """Return the ``target`` totals minus the ``current`` totals per key, omitting unchanged keys."""
    sum_cols = [name for name in target.columns if name not in keys]
    combined = target.unionByName(
        current.select(*keys, *[(-F.col(name)).alias(name) for name in sum_cols])
    )
    has_changed = " OR ".join(f"{name} != 0" for name in sum_cols)
    return (
        combined.groupBy(*keys)
        .agg(*[total(name).alias(name) for name in sum_cols])
        .filter(has_changed)
    )


class StoredCatalogue:
    """The song catalogue, maintained from a change feed of inserts, updates and deletes.

    The latest update for each song, including deletes, is stored alongside the original rows, so a late-arriving
    older update can neither overwrite a newer one nor restore a deleted song.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.original_path = f"{root}/original"
        self.winners = KeyedTable(
            spark, f"{root}/updates", schemas.SONG_UPDATES.toDDL(), ["song_id"]
        )
        self.loads = LoadTracker(spark, f"{root}/loads")

    def initialize(self, songs: DataFrame, version: str) -> None:
        if self.loads.holding(version) is None:
            with self.loads.next(version):
                songs.write.mode("overwrite").parquet(self.original_path)

    def merge(self, updates: DataFrame) -> None:
        """Upsert each song's latest update, unless the stored one is at least as recent."""
        with self.loads.next() as load_id:
            stored = self.winners.matching(updates.select("song_id"), before=load_id)
            stored_versions = stored.selectExpr(
                "song_id", "struct(changed_at, update_id) AS held"
            )
            incoming = latest_updates(updates).join(stored_versions, "song_id", "left")
            self.winners.upsert(
                incoming.filter("held IS NULL OR struct(changed_at, update_id) > held"),
                load_id,
            )

    def read(self) -> DataFrame:
        """Return the current catalogue, with the source ``update_id`` of each changed row."""
        return apply_updates(
            read_if_present(self.spark, self.original_path, schemas.SONGS),
            self.winners.read(),
        )


class StoredFavorites:
    """Every known user's favorite genre, refreshed when the catalogue or the log has changed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(
            spark, root, "user_id string, genre string, plays bigint", ["user_id"]
        )
        self.loads = LoadTracker(spark, f"{root}/loads")

    def refresh(self, plays: DataFrame, songs: DataFrame) -> int:
        """Upsert the users whose favorite genre or its play count has changed, and return the load id."""
        with self.loads.next() as load_id:
            current = favorite_genres(drop_null_rows(plays, "user_id"), songs)
            stored = self.table.read(before=load_id).toDF(
                "user_id", "old_genre", "old_plays"
            )
            joined = current.join(stored, "user_id", "full").withColumn(
                TOMBSTONE_COLUMN, F.isnull("plays")
            )
            self.table.upsert(
                joined.filter("NOT (genre <=> old_genre AND plays <=> old_plays)"),
                load_id,
            )
        return load_id

    def read(self) -> DataFrame:
        return self.table.read()

    def switched_in(self, load_id: int) -> DataFrame:
        """Return the users whose favorite genre changed in the given load."""
        old = self.table.read(before=load_id).toDF("user_id", "old_genre", "old_plays")
        new = self.table.written_by(load_id).toDF("user_id", "new_genre", "new_plays")
        return old.join(new, "user_id").filter("NOT old_genre <=> new_genre")


class IncrementalFeedTable(ABC):
    """Base class for aggregates that are initialized from the play log and apply each feed event exactly once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.loads = LoadTracker(spark, f"{root}/loads")
        self.ledger = EventLedger(spark, f"{root}/events")

    def initialize(self, plays: DataFrame, version: str) -> None:
        """Recompute the log's contribution to the aggregates from ``plays``, preserving the feed's contribution."""
        self._resume()
        if self.loads.holding(version) is None:
            with self.loads.next(version) as load_id:
                self._set_log(plays, load_id)

    def merge(self, events: DataFrame) -> None:
        """Apply the feed events that no earlier load has ingested."""
        self._resume()
        with self.loads.next() as load_id:
            self._add_events(self.ledger.take(events, load_id), load_id)

    def _resume(self) -> None:
        """Complete an interrupted load using only the events it had claimed. Others are left for the next load."""
        if (load_id := self.loads.unfinished()) is not None:
            self._add_events(self.ledger.taken_by(load_id, schemas.PLAY_FEED), load_id)
            self.loads.close(load_id)

    @abstractmethod
    def _set_log(self, plays: DataFrame, load_id: int) -> None:
        """Replace the log's contribution to the aggregates."""

    @abstractmethod
    def _add_events(self, events: DataFrame, load_id: int) -> None:
        """Apply new events. Must be idempotent: retrying a load may only complete its missing writes."""


class StoredSongStats(IncrementalFeedTable):
    """Play count and mean listen time per song, stored as separate totals for the log and the feed."""

    _SCHEMA = "song_id string, from_feed boolean, play_count bigint, measured_plays bigint, listen_seconds bigint"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.sums = KeyedTable(
            spark, f"{root}/songs", self._SCHEMA, ["song_id", "from_feed"]
        )

    def read(self) -> DataFrame:
        return (
            self.sums.read()
            .filter("play_count > 0")
            .groupBy("song_id")
            .agg(
                F.sum("play_count").alias("play_count"),
                F.expr("sum(if(from_feed, play_count, 0)) AS new_plays"),
                F.expr(
                    "try_divide(sum(listen_seconds), sum(measured_plays)) AS avg_duration_sec"
                ),
            )
        )

    def _set_log(self, plays: DataFrame, load_id: int) -> None:
        stored = self.sums.read(before=load_id).filter("NOT from_feed")
        self.sums.add(
            _compute_deltas(self._sum(plays, from_feed=False), stored, *self.sums.keys),
            load_id,
        )

    def _add_events(self, events: DataFrame, load_id: int) -> None:
        self.sums.add(self._sum(events, from_feed=True), load_id)

    @staticmethod
    def _sum(plays: DataFrame, from_feed: bool) -> DataFrame:
        valid_plays = drop_null_rows(plays, "song_id").withColumn(
            "from_feed", F.lit(from_feed)
        )
        return valid_plays.groupBy("song_id", "from_feed").agg(*duration_aggregates())


class StoredDailyActivity(IncrementalFeedTable):
    """Plays and night plays per date and user, as a plain Parquet table partitioned by date under ``root/daily``.

    A load rewrites only the affected partitions, staging them in full before publishing. Publishing can be retried
    from the staged copy, so a partial failure neither loses a partition nor double-counts a play.
    """

    _KEY = ("play_date", "user_id")
    _SUMS = ("play_count", "night_play_count", "added_plays", "added_night_plays")
    _SCHEMA = ", ".join(
        ["play_date date", "user_id string", *[f"{name} bigint" for name in _SUMS]]
    )

    def __init__(
        self, spark: SparkSession, root: str, night: NightHours = NIGHT
    ) -> None:
        super().__init__(spark, root)
        self.path = f"{root}/daily"
        self.night = night

    def read(self) -> DataFrame:
        return self._stored().filter("play_count > 0").drop("added_night_plays")

    def _stored(self) -> DataFrame:
        return read_if_present(self.spark, self.path, StructType.fromDDL(self._SCHEMA))

    def _set_log(self, plays: DataFrame, load_id: int) -> None:
        feed_zeros = dict.fromkeys(self._SUMS[2:], F.lit(0).cast("long"))
        target = daily_activity(plays, self.night).withColumns(feed_zeros)
        if load_id == 0:
            write_once(target.repartitionByRange(*self._KEY), self.path, "play_date")
            return
        log_counts = {
            name: F.col(name) - F.col(feed_col)
            for name, feed_col in zip(self._SUMS, feed_zeros)
        }
        self._correct(
            _compute_deltas(
                target, self._stored().withColumns(log_counts | feed_zeros), *self._KEY
            ),
            load_id,
        )

    def _add_events(self, events: DataFrame, load_id: int) -> None:
        daily = daily_activity(events, self.night)
        self._correct(
            daily.selectExpr(
                "*",
                "play_count AS added_plays",
                "night_play_count AS added_night_plays",
            ),
            load_id,
        )

    def _correct(self, deltas: DataFrame, load_id: int) -> None:
        epoch_day = F.unix_date("play_date")
        staging_path = f"{self.root}/staged/{load_id}"
        deltas, metrics = materialize_measured(deltas, days=F.collect_set(epoch_day))
        merged = (
            self._stored()
            .filter(epoch_day.isin(list(metrics["days"])))
            .unionByName(deltas)
        )
        sum_exprs = [F.sum(name).alias(name) for name in self._SUMS]
        write_once(
            merged.repartitionByRange(*self._KEY).groupBy(*self._KEY).agg(*sum_exprs),
            staging_path,
        )
        overwrite_partitions(
            self.spark.read.schema(self._SCHEMA).parquet(staging_path),
            self.path,
            "play_date",
        )
        release(deltas)
