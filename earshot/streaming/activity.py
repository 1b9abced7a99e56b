"""Feed jobs that maintain time-windowed aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.functions.times import HOUR, period_start
from earshot.operators.prepare import join_weighted_attributes, timed_plays
from earshot.operators.songs import play_count_ordering
from earshot.plans.ordered import top_n_per_group
from earshot.plans.skew import prefilter_by_keys
from earshot.sources.keyed import DailyTable, KeyedTable
from earshot.streaming.feed import FeedJob


class HourlyActivity(FeedJob):
    """Aggregates plays and listen time per clock hour and genre. A late event updates the hour it was played in."""

    _SCHEMA = "hour_start timestamp_ntz, genre string, play_count bigint, listen_seconds bigint"

    def __init__(self, spark: SparkSession, root: str, songs: DataFrame) -> None:
        super().__init__(spark, root)
        self.songs = songs
        self.hours = KeyedTable(
            spark, f"{root}/hours", self._SCHEMA, ["hour_start", "genre"]
        )

    def apply(self, events: DataFrame, load_id: int) -> None:
        plays = timed_plays(events).select(
            "song_id", "duration_sec", period_start("ts", HOUR).alias("hour_start")
        )
        increments = (
            join_weighted_attributes(
                plays,
                prefilter_by_keys(self.songs, events, "song_id"),
                "genre",
                skewed_like=events,
            )
            .groupBy("hour_start", "genre")
            .agg(
                F.sum("weight").alias("play_count"),
                total(F.expr("weight * duration_sec")).alias("listen_seconds"),
            )
        )
        self.hours.add(increments, load_id, touched=plays.select("hour_start"))

    def read(self) -> DataFrame:
        return self.hours.read()


class TrendingSongs(FeedJob):
    """Maintains the ``n`` most-played songs for each sliding window.

    Counts only increase, so a window's new top N can only contain songs from its previous top N or the current batch.
    The window's other songs do not need to be reranked.
    """

    _COUNTS = "window_start timestamp_ntz, song_id string, play_count bigint"
    _LISTS = "window_start timestamp_ntz, place int, song_id string, play_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        n: int = 10,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
    ) -> None:
        super().__init__(spark, root)
        self.n = n
        self.length = window_duration
        self.slide = slide_duration
        self.counts = DailyTable(
            spark, f"{root}/counts", self._COUNTS, ["window_start", "song_id"]
        )
        self.lists = KeyedTable(
            spark, f"{root}/lists", self._LISTS, ["window_start", "place"]
        )

    def apply(self, events: DataFrame, load_id: int) -> None:
        windowed = timed_plays(events, "song_id").select(
            "song_id", F.window("ts", self.length, self.slide)
        )
        keys = [F.col("window.start").alias("window_start"), "song_id"]
        self.counts.add(
            windowed.groupBy(*keys).agg(F.count("*").alias("play_count")), load_id
        )

        updated_counts = self.counts.written_by(load_id)
        previous_top_songs = self.lists.matching(
            updated_counts.select("window_start"), before=load_id
        )
        candidates = (
            self._leaders(updated_counts)
            .unionByName(previous_top_songs)
            .groupBy("window_start", "song_id")
            .agg(F.max("play_count").alias("play_count"))
        )
        self.lists.upsert(self._leaders(candidates), load_id)

    def read(self) -> DataFrame:
        return self.lists.read()

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_n_per_group(counts, ["window_start"], play_count_ordering(), self.n)
