"""Shared preprocessing: parse play timestamps, join song attributes and audit input row counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.functions.times import LOG_TIME_FORMAT, parse_time
from earshot.plans.skew import ROWS_PER_TASK, KeyShares, fan_out_join, lookup_join
from earshot.settings import NIGHT, NightHours


def play_time(plays: DataFrame) -> Column:
    """Return the ``ts`` column if ``parse_plays`` has already added it, otherwise parse ``timestamp``."""
    return F.col("ts") if "ts" in plays.columns else parse_time("timestamp")


def at_night(timestamp: Column | str, night: NightHours = NIGHT) -> Column:
    return night.contain(F.hour(timestamp))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def timed_plays(plays: DataFrame, *required_columns: str) -> DataFrame:
    """Return plays with a valid timestamp, parsed as ``ts``, and no nulls in ``required_columns``."""
    if "ts" not in plays.columns:
        # The generator blocks predicate pushdown. A filter pushed through a projection would parse every row twice.
        plays = plays.withColumn("ts", F.explode(F.array(play_time(plays))))
    return drop_null_rows(plays, "ts", *required_columns)


def untimed_plays(plays: DataFrame) -> DataFrame:
    """Return plays whose timestamp is missing or invalid."""
    return plays.filter(play_time(plays).isNull())


def parse_plays(
    plays: DataFrame,
    fmt: str = LOG_TIME_FORMAT,
    on_error: str = "null",
    night: NightHours = NIGHT,
) -> DataFrame:
    """Add ``ts``, ``hour_of_day`` and ``is_night``.

    A missing or invalid timestamp yields nulls (``on_error="null"``), drops the row (``"drop"``) or fails the job
    (``"fail"``).
    """
    if on_error not in ("null", "drop", "fail"):
        raise ValueError(f"on_error must be 'null', 'drop' or 'fail', got {on_error!r}")
    parsed = plays.withColumn("ts", parse_time("timestamp", fmt))
    if on_error == "drop":
        parsed = drop_null_rows(parsed, "ts")
    elif on_error == "fail":
        # Validate in a filter so that column pruning cannot remove the check when ``ts`` is unused downstream.
        parse_error = F.raise_error(
            F.format_string("invalid play timestamp: %s", "timestamp")
        )
        parsed = parsed.filter(F.when(F.isnull("ts"), parse_error).otherwise(True))
    return parsed.withColumns(
        {"hour_of_day": F.hour("ts"), "is_night": at_night("ts", night)}
    )


def enrich_plays(
    plays: DataFrame, songs: DataFrame, hits: KeyShares | None = None
) -> DataFrame:
    """Left join plays to the catalogue, giving one row per matching catalogue row, or nulls for an unknown song.

    Pass ``hits`` (hot keys and their shares of the plays) to skip hot key detection when joining a large catalogue.
    """
    attributes = [name for name in songs.columns if name != "song_id"]
    return fan_out_join(plays, songs, "song_id", hot_keys=hits).select(
        *plays.columns, *attributes
    )


def listings(songs: DataFrame, *attributes: str) -> DataFrame:
    """Count catalogue rows per song and combination of ``attributes``."""
    return (
        drop_null_rows(songs, "song_id")
        .groupBy("song_id", *attributes)
        .agg(F.count("*").alias("listings"))
    )


def song_genres(songs: DataFrame) -> DataFrame:
    """Return one ``genre`` for each song that has any, taking the maximum when catalogue rows conflict."""
    return (
        drop_null_rows(songs, "song_id", "genre")
        .groupBy("song_id")
        .agg(F.max("genre").alias("genre"))
    )


def join_weighted_attributes(
    plays: DataFrame,
    songs: DataFrame,
    *attributes: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join song ``attributes`` and a ``weight``: the number of rows ``enrich_plays`` would produce with those values.

    Summing the weight equals counting rows in the enriched log, without join fan-out from duplicate catalogue rows.
    If the catalogue is too large to broadcast, the task count scales with the log so that task size stays bounded.
    """
    song_lookup = listings(songs, *attributes)
    joined = lookup_join(
        plays,
        song_lookup,
        "song_id",
        skewed_like=skewed_like,
        rows_per_task=ROWS_PER_TASK,
    )
    return joined.withColumn("weight", F.coalesce("listings", F.lit(1))).drop(
        "listings"
    )


def audit_inputs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return one row with both inputs' row counts and the number of plays with a missing or invalid timestamp."""
    log_stats = plays.agg(
        F.count("*").alias("play_rows"),
        F.count_if(play_time(plays).isNull()).alias("bad_timestamp_rows"),
    )
    song_stats = songs.agg(F.count("*").alias("song_rows"))
    metrics = ("play_rows", "song_rows", "bad_timestamp_rows")
    return log_stats.unionByName(song_stats, allowMissingColumns=True).agg(
        *[total(name).alias(name) for name in metrics]
    )
