"""Feed jobs that maintain per-listener metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import date_of
from earshot.operators.genres import genre_counts, loyalty_from_counts
from earshot.operators.prepare import at_night, timed_plays, drop_null_rows
from earshot.operators.sessions import (
    merge_session_fragments,
    build_session_fragments,
    session_aggregates,
    with_session_number,
)
from earshot.plans.ordered import top_n_per_group
from earshot.plans.skew import prefilter_by_keys
from earshot.settings import NIGHT, RULES, SESSION_GAP_SECONDS, NightHours, SegmentRules
from earshot.sources import files
from earshot.sources.keyed import (
    TOMBSTONE_COLUMN,
    BucketedTable,
    DailyTable,
    KeyedTable,
)
from earshot.streaming.feed import FeedJob

log = logging.getLogger(__name__)


class GenreLoyalty(FeedJob):
    """Maintains each known user's favorite genre and loyalty score. Only users with plays in the batch are upserted."""

    _COUNTS = "user_id string, genre string, plays bigint"
    _SCORES = "user_id string, top_genre string, top_genre_plays bigint, total_plays bigint, loyalty_score double"

    def __init__(self, spark: SparkSession, root: str, songs: DataFrame) -> None:
        super().__init__(spark, root)
        self.songs = songs
        self.counts = BucketedTable(
            spark, f"{root}/genre_counts", self._COUNTS, ["user_id", "genre"]
        )
        self.scores = KeyedTable(spark, f"{root}/scores", self._SCORES, ["user_id"])

    def initialize(self, plays: DataFrame) -> None:
        """Bootstrap the state from the play log. Call this before the first batch."""
        if files.exists(self.spark, self.ledger.path):
            log.warning(
                "%s already follows the feed, so it keeps the log that it started from",
                self.root,
            )
        else:
            self.apply(plays, 0)

    def apply(self, events: DataFrame, load_id: int) -> None:
        plays = drop_null_rows(events, "user_id")
        increments = genre_counts(
            plays, prefilter_by_keys(self.songs, plays, "song_id")
        )
        # The load rewrites every genre count for the affected users, so its rows alone are enough to score them.
        self.counts.add(increments, load_id, touched=plays.select("user_id"))
        self.scores.upsert(
            loyalty_from_counts(self.counts.written_by(load_id)), load_id
        )

    def read(self) -> DataFrame:
        return self.scores.read()


class NightOwlAlerts(FeedJob):
    """Emits one alert per user, in the batch where their night play count reaches the threshold.

    A user's state holds only their count and their earliest ``min_night_plays`` night play timestamps, which is enough
    to move ``reached_at`` earlier when older plays arrive late.
    """

    _STATE = "user_id string, night_play_count bigint, earliest array<timestamp_ntz>, previous_count bigint"
    _ALERTS = "user_id string, night_play_count bigint, reached_at timestamp_ntz, raised_in_load bigint"

    def __init__(
        self, spark: SparkSession, root: str, rules: SegmentRules = RULES
    ) -> None:
        super().__init__(spark, root)
        self.night = rules.night
        self.needed = rules.min_night_plays
        self.state = BucketedTable(spark, f"{root}/listeners", self._STATE, ["user_id"])
        self.alerts = KeyedTable(spark, f"{root}/alerts", self._ALERTS, ["user_id"])

    def apply(self, events: DataFrame, load_id: int) -> None:
        night_plays = (
            timed_plays(events, "user_id")
            .filter(at_night("ts", self.night))
            .select("user_id", "ts")
        )
        counts = night_plays.groupBy("user_id").agg(F.count("*").alias("added"))
        earliest_by_user = top_n_per_group(
            night_plays, ["user_id"], ["ts"], self.needed
        ).groupBy("user_id")
        previous_state = self.state.matching(events.select("user_id"), before=load_id)
        updated_state = (
            counts.join(
                earliest_by_user.agg(F.collect_list("ts").alias("times")), "user_id"
            )
            .join(previous_state, "user_id", "left")
            .selectExpr(
                "user_id",
                "zeroifnull(night_play_count) AS previous_count",
                "zeroifnull(night_play_count) + added AS night_play_count",
                f"slice(sort_array(coalesce(concat(earliest, times), times)), 1, {self.needed}) AS earliest",
            )
        )
        self.state.upsert(updated_state, load_id)
        not_yet_alerted = self.state.written_by(load_id).filter(
            F.col("previous_count") < self.needed
        )
        self.alerts.upsert(
            self._owls(not_yet_alerted).withColumn("raised_in_load", F.lit(load_id)),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return the alerted users with their current count and the time of the play that reached the threshold."""
        return self._owls(self.state.read())

    def _owls(self, state: DataFrame) -> DataFrame:
        qualifying_users = state.filter(F.col("night_play_count") >= self.needed)
        return qualifying_users.select(
            "user_id", "night_play_count", F.array_max("earliest").alias("reached_at")
        )


class ListeningSessions(FeedJob):
    """Maintains listening sessions, which new events can extend in either direction or merge.

    Sessions are split at midnight for storage and merged on read, so a batch only needs the dates it contains.
    """

    _SCHEMA = (
        "user_id string, session_start timestamp_ntz, last_play timestamp_ntz, "
        "play_count bigint, night_play_count bigint, listen_seconds bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
        night: NightHours = NIGHT,
    ) -> None:
        super().__init__(spark, root)
        self.gap = gap_seconds
        self.night = night
        self.sessions = DailyTable(
            spark, f"{root}/sessions", self._SCHEMA, ["session_start", "user_id"]
        )

    def apply(self, events: DataFrame, load_id: int) -> None:
        fragments = build_session_fragments(events, self.gap, self.night)
        self.sessions.upsert(
            self._merged(fragments, self._within_reach(fragments, load_id)), load_id
        )

    def read(self) -> DataFrame:
        return merge_session_fragments(self.sessions.read(), self.gap)

    def _within_reach(self, fragments: DataFrame, load_id: int) -> DataFrame:
        """Return stored sessions that could merge with new plays. Sessions only grow, so later versions match too."""
        user_ranges = fragments.groupBy(F.col("user_id").alias("listener")).agg(
            F.min("session_start").alias("earliest"), F.max("last_play").alias("latest")
        )
        gap = f"INTERVAL {self.gap} SECONDS"
        within_gap = F.expr(
            f"user_id = listener AND last_play >= earliest - {gap} AND session_start <= latest + {gap}"
        )
        return self.sessions.near(
            fragments,
            load_id,
            lambda versions: versions.join(user_ranges, within_gap, "left_semi"),
        )

    def _merged(self, fragments: DataFrame, stored_sessions: DataFrame) -> DataFrame:
        """Return the merged sessions that have new plays, plus a tombstone for each session start they supersede."""
        all_fragments = fragments.unionByName(
            stored_sessions.selectExpr("*", "session_start AS stored_start"),
            allowMissingColumns=True,
        )
        updated_sessions = (
            with_session_number(
                all_fragments.withColumn("day", date_of("session_start")),
                self.gap,
                "day",
            )
            .groupBy("user_id", "day", "session_no")
            .agg(
                *session_aggregates(),
                F.collect_list("stored_start").alias("absorbed"),
                F.expr("bool_or(stored_start IS NULL) AS has_new_plays"),
            )
            .filter("has_new_plays")
        )
        exploded = updated_sessions.withColumn(
            "start", F.expr("explode(array_union(absorbed, array(session_start)))")
        )
        return exploded.withColumns(
            {
                TOMBSTONE_COLUMN: F.expr("start != session_start"),
                "session_start": F.col("start"),
            }
        )
