"""Incremental refresh of the six listening analysis results as new plays and catalogue updates arrive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.jobs import analysis
from earshot.jobs.maintenance import IncrementalFeedTable, StoredCatalogue
from earshot.plans.workspace import materialize, release
from earshot.settings import RULES, SegmentRules
from earshot.sources.csv_folders import read_saved_csv, write_results
from earshot.sources.stored import LoadTracker, append_load, write_once
from earshot.sources.tables import read_if_present

_SUMS = """user_id string, song_id string, play_count bigint, measured_plays bigint, listen_seconds bigint,
    night_play_count bigint"""
_LOYALTY = "user_id string, top_genre string, top_genre_plays bigint, total_plays bigint, loyalty_score double"
_NIGHTS = "user_id string, night_play_count bigint"
_LAYOUTS = {
    analysis.FAVORITES: "user_id string, genre string, plays bigint",
    analysis.SONG_STATS: "song_id string, title string, artist string, avg_duration_sec double, play_count bigint",
    analysis.LOYALTY: _LOYALTY,
    analysis.LOYAL_USERS: _LOYALTY,
    analysis.OWLS_BY_COUNT: _NIGHTS,
    analysis.OWLS_BY_SHARE: f"{_NIGHTS}, total_play_count bigint, night_play_proportion double",
}


class ResultPublisher(IncrementalFeedTable):
    """Publishes the six CSV folders atomically, as numbered snapshots (editions) under ``root/editions``.

    An edition is committed only once all six are written, so readers never see mixed results. Plays are stored as
    totals per user and song, so catalogue updates can be applied to historical plays without rescanning the log.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: SegmentRules = RULES
    ) -> None:
        super().__init__(spark, root)
        self.rules = rules
        self.catalogue = StoredCatalogue(spark, f"{root}/catalogue")
        self.editions = LoadTracker(spark, f"{root}/published")

    def start(self, plays: DataFrame, songs: DataFrame, version: str) -> int:
        """Publish baseline results from only this log and catalogue, once per ``version``, and return their edition."""
        self.initialize(plays, version)
        self.catalogue.initialize(songs, version)
        edition = self.editions.holding(version)
        if edition is None:
            edition = self._publish(
                self._sums("log_sums"), self._log_by_song(), songs, version
            )
        return edition

    def refresh(self, events: DataFrame, updates: DataFrame) -> int:
        """Merge new feed events and catalogue updates, then publish the next edition."""
        self.merge(events)
        self.catalogue.merge(updates)
        songs = materialize(self.catalogue.read())
        feed_sums = self._sums("feed_sums")
        by_song = materialize(
            analysis.aggregate_song_totals(feed_sums, self._log_by_song())
        )
        edition = self._publish(
            self._sums("log_sums").unionByName(feed_sums), by_song, songs
        )
        release(songs, by_song)
        return edition

    def read(self, edition: int | None = None) -> dict[str, DataFrame]:
        """Read the six results of an edition, defaulting to the latest committed one."""
        folder = f"{self.root}/editions/{max(self.editions.finished()) if edition is None else edition}"
        return {
            name: read_saved_csv(self.spark, f"{folder}/{name}", schema)
            for name, schema in _LAYOUTS.items()
        }

    def changes(self, old_edition: int, new_edition: int) -> DataFrame:
        """Return the users or songs in each result whose count differs between two editions. Null means absent."""
        counts = [
            table.select(F.lit(name), table[0], analysis.PLAY_COLUMNS[name]).toDF(
                "result_name", "id", count_col
            )
            for count_col, edition in (
                ("old_count", old_edition),
                ("new_count", new_edition),
            )
            for name, table in self.read(edition).items()
        ]
        return (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
            )
            .groupBy("result_name", "id")
            .agg(
                F.max("old_count").alias("old_count"),
                F.max("new_count").alias("new_count"),
            )
            .filter("id IS NOT NULL AND NOT old_count <=> new_count")
        )

    def _sums(self, name: str) -> DataFrame:
        return read_if_present(
            self.spark, f"{self.root}/{name}", StructType.fromDDL(_SUMS)
        )

    def _log_by_song(self) -> DataFrame:
        """Return the log's song totals, cached in a hidden subfolder that overwriting ``log_sums`` invalidates."""
        by_song = analysis.aggregate_song_totals(self._sums("log_sums"))
        path = f"{self.root}/log_sums/_totals/songs"
        write_once(by_song, path)
        return self.spark.read.schema(by_song.schema).parquet(path)

    def _set_log(self, plays: DataFrame, load_id: int) -> None:
        analysis.aggregate_user_song_totals(plays, self.rules.night).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/log_sums")

    def _add_events(self, events: DataFrame, load_id: int) -> None:
        append_load(
            analysis.aggregate_user_song_totals(events, self.rules.night),
            f"{self.root}/feed_sums",
            load_id,
        )

    def _publish(
        self,
        sums: DataFrame,
        by_song: DataFrame,
        songs: DataFrame,
        version: str | None = None,
    ) -> int:
        with self.editions.next(version) as edition:
            write_results(
                analysis.analyse(sums, songs, self.rules, by_song=by_song),
                f"{self.root}/editions/{edition}",
            )
        return edition
