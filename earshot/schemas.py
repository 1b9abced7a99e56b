"""Schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SONG_ATTRIBUTES = ("title", "artist", "genre", "mood")

_ATTRIBUTE_FIELDS = [StructField(name, StringType()) for name in SONG_ATTRIBUTES]

PLAYS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("song_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("duration_sec", IntegerType()),
    ]
)

SONGS = StructType([StructField("song_id", StringType()), *_ATTRIBUTE_FIELDS])

PLAY_FEED = StructType(
    [
        StructField("event_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *PLAYS.fields,
    ]
)

SONG_UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("song_id", StringType()),
        StructField("is_deleted", BooleanType()),
        *_ATTRIBUTE_FIELDS,
    ]
)

LOG_LINES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

ERASURE_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("user_id", StringType()),
    ]
)
