"""Song catalogue reconciliation, upserts, version history and point-in-time lookups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.functions.times import date_of, ceil_to_second
from earshot.operators.prepare import listings, timed_plays, drop_null_rows
from earshot.operators.songs import play_counts
from earshot.plans.ordered import with_next_row
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize
from earshot.schemas import SONG_ATTRIBUTES


def reconcile_catalogue(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """For each song ID in the log or catalogue, report its data quality status and the plays overcounted by duplicates."""
    catalogue_counts = (
        listings(songs, *SONG_ATTRIBUTES)
        .groupBy("song_id")
        .agg(F.sum("listings").alias("catalogue_rows"), F.count("*").alias("versions"))
    )
    return (
        catalogue_counts.join(play_counts(plays), "song_id", "full")
        .fillna(0, ["catalogue_rows", "play_count"])
        .selectExpr(
            "song_id",
            "catalogue_rows",
            "play_count",
            """CASE WHEN catalogue_rows = 0 THEN 'unknown'
                    WHEN versions > 1 THEN 'conflicting'
                    WHEN catalogue_rows > 1 THEN 'repeated'
                    WHEN play_count = 0 THEN 'unplayed'
                    ELSE 'ok' END AS status""",
            "play_count * greatest(catalogue_rows - 1, 0) AS extra_plays",
        )
    )


def latest_updates(updates: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest update per song and any ``extra_keys``, breaking ties by the highest ``update_id``."""
    keys = ["song_id", *extra_keys]
    value_cols = [name for name in updates.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct("changed_at", "update_id"))
    return updates.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")


def apply_updates(songs: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``latest_updates`` to the catalogue. Unchanged rows get a null ``update_id``."""
    unchanged = lookup_join(songs, latest.select("song_id"), "song_id", "left_anti")
    upserts = latest.filter("NOT is_deleted").select(
        "song_id", *SONG_ATTRIBUTES, "update_id"
    )
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def _first_update_times(updates: DataFrame) -> DataFrame:
    return updates.groupBy("song_id").agg(F.min("changed_at").alias("first_change"))


def catalogue_history(songs: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the catalogue's SCD Type 2 history, with each song version valid over ``[valid_from, valid_to)``.

    Original versions have a null ``valid_from`` and current ones a null ``valid_to``. A delete closes a version.
    """
    changes = with_next_row(
        latest_updates(updates, "changed_at"),
        ["song_id"],
        ["changed_at"],
        skewed_like=updates,
    )
    updated = changes.filter("NOT is_deleted").selectExpr(
        "song_id",
        "changed_at AS valid_from",
        "next.changed_at AS valid_to",
        *SONG_ATTRIBUTES
    )
    end_times = _first_update_times(updates).withColumnRenamed(
        "first_change", "valid_to"
    )
    original = lookup_join(
        drop_null_rows(songs, "song_id").distinct(),
        end_times,
        "song_id",
        skewed_like=songs,
    )
    return updated.unionByName(original, allowMissingColumns=True)


def _sums() -> list[Column]:
    return [
        F.sum("play_count").alias("play_count"),
        F.sum("listen_seconds").alias("listen_seconds"),
    ]


def _split_plays_at_first_update(
    plays: DataFrame, songs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate plays before their song's first update by date and genre, and the rest by song and ``moment``.

    Most songs are never updated, so this leaves few rows that need an as-of genre lookup.
    """
    is_first_genre = (
        F.row_number().over(Window.partitionBy("song_id").orderBy("genre")) == 1
    )
    original = listings(songs, "genre").withColumn("is_first_genre", is_first_genre)
    genre_lookup = materialize(
        original.join(_first_update_times(updates), "song_id", "full")
    )
    valid_plays = timed_plays(plays).select("song_id", "ts", "duration_sec")
    return (
        lookup_join(valid_plays, genre_lookup, "song_id", skewed_like=plays)
        .withColumn("updated", F.expr("coalesce(ts >= first_change, false)"))
        # An updated song has a single version, so keep one row per play even if it originally had several genres.
        .filter("NOT updated OR is_first_genre IS NOT false")
        .withColumn("weight", F.expr("if(updated, 1, coalesce(listings, 1))"))
        .groupBy(
            date_of("ts").alias("play_date"),
            F.expr("if(updated, NULL, genre) AS genre"),
            F.expr("if(updated, song_id, NULL) AS song_id"),
            F.expr("if(updated, ts, NULL) AS moment"),
        )
        .agg(
            F.sum("weight").alias("play_count"),
            total(F.expr("weight * duration_sec")).alias("listen_seconds"),
        )
    )


def _with_genre_as_of(play_totals: DataFrame, updates: DataFrame) -> DataFrame:
    """Assign plays of updated songs the ``genre`` from the latest update at or before their ``moment``.

    This as-of join uses a union and forward fill, because a regular join would match every play of a popular song with
    every one of its updates. State is filled within each song and day first, and then across days from end-of-day state.
    """
    # Play timestamps are whole seconds, so only the last update between two consecutive seconds matters.
    effective_updates = updates.drop("title", "artist", "mood").withColumn(
        "moment", ceil_to_second(F.col("changed_at"))
    )
    changes = latest_updates(effective_updates, "moment").selectExpr(
        "song_id",
        "date(moment) AS play_date",
        "moment",
        "changed_at",
        "struct(if(is_deleted, NULL, genre) AS genre) AS state",
    )
    latest_state = F.last("state", ignorenulls=True)
    return (
        play_totals.unionByName(changes, allowMissingColumns=True)
        .withColumn(
            "state",
            latest_state.over(
                Window.partitionBy("song_id", "play_date").orderBy("moment")
            ),
        )
        .groupBy("song_id", "play_date", "state")
        .agg(*_sums(), F.max("changed_at").alias("set_at"))
        # Plays before the day's first update have a null set_at, so they sort first and inherit an earlier day's state.
        .withColumn(
            "state",
            latest_state.over(
                Window.partitionBy("song_id").orderBy("play_date", "set_at")
            ),
        )
        .filter("play_count > 0")
        .select("play_date", "state.genre", "play_count", "listen_seconds")
    )


def genre_plays_as_of(
    plays: DataFrame, songs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate daily plays and listen time by each song's genre as of the time it was played."""
    play_totals = materialize(_split_plays_at_first_update(plays, songs, updates))
    unchanged = play_totals.filter("moment IS NULL").drop("song_id", "moment")
    updated = _with_genre_as_of(
        play_totals.filter("moment IS NOT NULL").drop("genre"), updates
    )
    return unchanged.unionByName(updated).groupBy("play_date", "genre").agg(*_sums())
