"""Readers for the service's Parquet tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.sources import files


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PLAYS).parquet(f"{data_dir}/plays.parquet")


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SONGS).parquet(f"{data_dir}/songs.parquet")


def read_play_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PLAY_FEED).parquet(f"{data_dir}/play_feed.parquet")


def read_song_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SONG_UPDATES).parquet(
        f"{data_dir}/song_updates.parquet"
    )


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.LOG_LINES).parquet(f"{data_dir}/log_lines.parquet")


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ERASURE_REQUESTS).parquet(
        f"{data_dir}/erasure_requests.parquet"
    )


def get_tables_version(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return the combined ``files.version`` of the given tables."""
    return files.version(spark, *[f"{data_dir}/{name}.parquet" for name in table_names])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with columns in schema order, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
