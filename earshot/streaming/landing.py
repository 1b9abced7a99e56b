"""Feed jobs that append each event to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.times import DAY, seconds_between
from earshot.operators.prepare import enrich_plays, play_time
from earshot.plans.skew import prefilter_by_keys
from earshot.sources.stored import append_load
from earshot.sources.tables import empty_table, read_if_present
from earshot.streaming.feed import FeedJob


class EnrichedPlays(FeedJob):
    """Writes the feed to ``root/plays`` with parsed timestamps and song attributes."""

    def __init__(self, spark: SparkSession, root: str, songs: DataFrame) -> None:
        super().__init__(spark, root)
        self.songs = songs
        self.path = f"{root}/plays"

    def apply(self, events: DataFrame, load_id: int) -> None:
        append_load(self._enrich(events), self.path, load_id)

    def read(self) -> DataFrame:
        return read_if_present(
            self.spark,
            self.path,
            self._enrich(empty_table(self.spark, schemas.PLAY_FEED)).schema,
        )

    def _enrich(self, events: DataFrame) -> DataFrame:
        parsed_events = events.withColumn(
            "timestamp", play_time(events)
        ).withColumnRenamed("timestamp", "ts")
        return enrich_plays(
            parsed_events, prefilter_by_keys(self.songs, events, "song_id")
        )


class LatePlayRouting(FeedJob):
    """Writes each whole event to ``root/routes/route=<route>`` by how long it took to arrive.

    The routes are 'on_time', 'late' (for backfills), 'future' (played after it was received) and 'untimed'.
    """

    def __init__(
        self, spark: SparkSession, root: str, late_after_seconds: int = DAY
    ) -> None:
        super().__init__(spark, root)
        self.late_after_seconds = late_after_seconds
        self.path = f"{root}/routes"

    def apply(self, events: DataFrame, load_id: int) -> None:
        append_load(self._route(events), self.path, load_id, "route")

    def read(self) -> DataFrame:
        return read_if_present(
            self.spark,
            self.path,
            self._route(empty_table(self.spark, schemas.PLAY_FEED)).schema,
        )

    def _route(self, events: DataFrame) -> DataFrame:
        return events.withColumn(
            "delay_sec", seconds_between(play_time(events), F.col("received_at"))
        ).selectExpr(
            "*",
            f"""CASE WHEN delay_sec IS NULL THEN 'untimed'
                     WHEN delay_sec < 0 THEN 'future'
                     WHEN delay_sec > {self.late_after_seconds} THEN 'late'
                     ELSE 'on_time' END AS route""",
        )
