"""Shared infrastructure for feed jobs: the streaming source, event deduplication and restart recovery.

Plays can arrive weeks late and must still be counted, so these jobs use no watermark. State is kept in Parquet tables
because a state store could never evict it without one. Spark's checkpoint replays an unfinished batch with the same
ID and rows, and every write is keyed by that ID, so each event is counted exactly once.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot import schemas
from earshot.sources import files
from earshot.sources.stored import EventLedger, split_into_loads


def read_feed(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that the collector writes to ``input_dir``."""
    reader = spark.readStream.schema(schemas.PLAY_FEED)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


class FeedJob(ABC):
    """Updates tables under ``root`` from the feed. The checkpoint is also stored there and must stay with them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.ledger = EventLedger(spark, f"{root}/events")

    @abstractmethod
    def apply(self, events: DataFrame, load_id: int) -> None:
        """Merge new events into the job's tables. Must be idempotent for a given load."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = batch_id + 1  # Load 0 is reserved for a table's initial data.
        self.apply(self.ledger.take(batch_df, load_id), load_id)

    def start(self, feed: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the streaming query, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        checkpoint_dir = f"{self.root}/checkpoint"
        if files.exists(self.spark, self.ledger.path) and not files.exists(
            self.spark, checkpoint_dir
        ):
            raise ValueError(
                f"{checkpoint_dir} is gone, so new batches would be taken for replays; start in a new root"
            )
        writer = feed.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", checkpoint_dir
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, feed: DataFrame) -> None:
        """Process all available data, then stop."""
        query = self.start(feed, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, archive: DataFrame, num_deliveries: int = 3) -> DataFrame:
        """Stream an archived feed through the job in arrival order, restarting the query between deliveries."""
        input_dir = f"{self.root}/inbox"
        for delivery in split_into_loads(archive, "received_at", num_deliveries):
            delivery.write.mode("append").parquet(input_dir)
            self.catch_up(read_feed(self.spark, input_dir))
        return self.read()
