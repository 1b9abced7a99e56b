"""Sessionization of plays, and song-to-song transitions within sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.functions.times import to_epoch_seconds, period_index
from earshot.operators.prepare import at_night, timed_plays, drop_null_rows
from earshot.plans.ordered import top_n_per_group, with_next_row
from earshot.settings import NIGHT, SESSION_GAP_SECONDS, NightHours


def build_session_fragments(
    plays: DataFrame, gap: int = SESSION_GAP_SECONDS, night: NightHours = NIGHT
) -> DataFrame:
    """Pre-aggregate each user's plays into time buckets of ``gap`` seconds.

    All plays in a bucket belong to the same session. At the default gap, even the busiest account has at most
    48 rows per day.
    """
    return (
        timed_plays(plays, "user_id")
        .groupBy("user_id", period_index("ts", gap).alias("period"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("last_play"),
            F.count("*").alias("play_count"),
            F.count_if(at_night("ts", night)).alias("night_play_count"),
            total("duration_sec").alias("listen_seconds"),
        )
        .drop("period")
    )


def with_session_number(
    fragments: DataFrame, gap: int = SESSION_GAP_SECONDS, *extra_keys: str
) -> DataFrame:
    """Add ``session_no``, numbering sessions per user and ``extra_keys``.

    Fragments that overlap or are at most ``gap`` seconds apart share a session number.
    """
    window = Window.partitionBy("user_id", *extra_keys).orderBy("session_start")
    previous_end = F.max("last_play").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        to_epoch_seconds("session_start") - to_epoch_seconds(previous_end) > gap
    )
    flagged = fragments.withColumn("opens", is_new_session)
    return flagged.withColumn("session_no", F.count_if("opens").over(window)).drop(
        "opens"
    )


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge fragments into a session."""
    sums = [
        F.sum(name).alias(name)
        for name in ("play_count", "night_play_count", "listen_seconds")
    ]
    return [
        F.min("session_start").alias("session_start"),
        F.max("last_play").alias("last_play"),
        *sums,
    ]


def merge_session_fragments(
    fragments: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge fragments into complete sessions."""
    numbered = with_session_number(fragments, gap)
    return (
        numbered.groupBy("user_id", "session_no")
        .agg(*session_aggregates())
        .drop("session_no")
    )


def listening_sessions(
    plays: DataFrame, gap: int = SESSION_GAP_SECONDS, night: NightHours = NIGHT
) -> DataFrame:
    """Return one row per session, splitting where a user's consecutive plays start more than ``gap`` seconds apart."""
    return merge_session_fragments(build_session_fragments(plays, gap, night), gap)


def count_song_transitions(
    plays: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count direct transitions from ``song_id`` to a different ``next_song_id`` within a session.

    A user's plays are ordered by time, then song id.
    """
    plays = drop_null_rows(plays, "user_id")
    events = timed_plays(plays, "song_id").select(
        "user_id", to_epoch_seconds("ts").alias("second"), "song_id"
    )
    return (
        with_next_row(events, ["user_id"], ["second", "song_id"], skewed_like=plays)
        .filter(f"next.song_id != song_id AND next.second - second <= {gap}")
        .groupBy("song_id", F.col("next.song_id").alias("next_song_id"))
        .agg(F.count("*").alias("move_count"))
    )


def top_next_songs(transitions: DataFrame, n: int = 3) -> DataFrame:
    """Return each song's ``n`` most frequent successors and their share of its outgoing transitions.

    ``transitions`` is the output of ``count_song_transitions``.
    """
    outgoing_totals = transitions.groupBy("song_id").agg(
        F.sum("move_count").alias("leaving")
    )
    return (
        top_n_per_group(
            transitions, ["song_id"], [F.desc("move_count"), "next_song_id"], n
        )
        .join(outgoing_totals, "song_id")
        .selectExpr(
            "song_id",
            "place",
            "next_song_id",
            "move_count",
            "move_count / leaving AS move_share",
        )
    )
