"""Listening analysis job: read a CSV play log and song catalogue and write six result folders."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from earshot import schemas
from earshot.functions.numbers import total
from earshot.functions.times import LOG_TIME_FORMAT, parse_time
from earshot.operators.genres import (
    favorites_from_loyalty,
    loyal_users,
    loyalty_with_metrics,
)
from earshot.operators.night import (
    filter_night_owls_by_count,
    filter_night_owls_by_share,
)
from earshot.operators.prepare import play_time
from earshot.operators.songs import duration_aggregates, with_titles
from earshot.plans.skew import hot_keys_from_counts
from earshot.plans.workspace import (
    materialize,
    materialize_measured,
    release,
    run_concurrently,
)
from earshot.settings import NIGHT, RULES, NightHours, SegmentRules
from earshot.sources import files
from earshot.sources.csv_folders import read_csv, write_results

log = logging.getLogger(__name__)

# Result folder names. These are fixed regardless of the configured thresholds.
FAVORITES = "user_favorite_genres"
SONG_STATS = "avg_listen_time_per_song"
LOYALTY = "genre_loyalty_scores_all"
LOYAL_USERS = "genre_loyalty_scores_above_0_8"
OWLS_BY_COUNT = "night_owl_users_by_count"
OWLS_BY_SHARE = "night_owl_users_by_proportion"

# Input schemas, limited to the columns the analysis uses. Exports may contain fractional durations.
_LOG = StructType([*schemas.PLAYS[:3], StructField("duration_sec", DoubleType())])
_CATALOGUE = StructType([field for field in schemas.SONGS if field.name != "mood"])

PLAY_COLUMNS = {
    FAVORITES: "plays",
    SONG_STATS: "play_count",
    LOYALTY: "top_genre_plays",
    LOYAL_USERS: "top_genre_plays",
    OWLS_BY_COUNT: "night_play_count",
    OWLS_BY_SHARE: "night_play_count",
}

_PREVIEW_ORDER = {
    FAVORITES: "plays",
    SONG_STATS: "play_count",
    LOYALTY: "loyalty_score",
    OWLS_BY_COUNT: "night_play_count",
    OWLS_BY_SHARE: "night_play_proportion",
}


def _format_table(rows: list[Sequence]) -> str:
    cells = [
        [
            " ".join(str("NULL" if value is None else value).splitlines())[:60]
            for value in row
        ]
        for row in rows
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join("  ".join(map(str.ljust, row, widths)).rstrip() for row in cells)


@dataclass(frozen=True)
class AnalysisReport:
    """Input counts and saved results of an analysis run."""

    play_rows: int
    song_rows: int
    bad_timestamps: int
    results: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Return control totals: the row count and total plays for each result folder."""
        totals = [
            self.results[name].selectExpr(
                f"'{name}' AS result_name",
                "count(*) AS row_count",
                f"zeroifnull(sum({column})) AS play_sum",
            )
            for name, column in PLAY_COLUMNS.items()
        ]
        return reduce(DataFrame.unionByName, totals)

    def show(self, rows: int = 10) -> None:
        """Print the input row counts and the top rows of each analysis."""
        print(
            f"{self.play_rows} plays, {self.song_rows} catalogue rows, {self.bad_timestamps} bad timestamps"
        )
        top_dfs = [
            self.results[name].orderBy(F.desc(column)).limit(rows)
            for name, column in _PREVIEW_ORDER.items()
        ]
        previews = run_concurrently(
            top_dfs[0].sparkSession, *[df.collect for df in top_dfs]
        )
        for (name, column), df, preview in zip(
            _PREVIEW_ORDER.items(), top_dfs, previews
        ):
            print(f"\n{name}, by {column}\n{_format_table([df.columns, *preview])}")


def aggregate_user_song_totals(
    plays: DataFrame, night: NightHours = NIGHT
) -> DataFrame:
    """Aggregate plays by user and song. All six results can be derived from these totals and any catalogue."""
    plays_with_hour = plays.select(
        "user_id", "song_id", "duration_sec", F.hour(play_time(plays)).alias("hour")
    )
    return plays_with_hour.groupBy("user_id", "song_id").agg(
        *duration_aggregates(),
        F.count_if(night.contain(F.col("hour"))).alias("night_play_count"),
        F.count_if(F.isnull("hour")).alias("untimed_plays"),
    )


def aggregate_song_totals(sums: DataFrame, *previous_totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_user_song_totals`` output by song and add any ``previous_totals``.

    ``summed_rows`` counts the user-song rows aggregated for each song.
    """
    metric_cols = ("play_count", "measured_plays", "listen_seconds", "summed_rows")
    current = sums.withColumn("summed_rows", F.lit(1)).select("song_id", *metric_cols)
    combined = reduce(DataFrame.unionByName, previous_totals, current)
    return combined.groupBy("song_id").agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def analyse(
    sums: DataFrame,
    songs: DataFrame,
    rules: SegmentRules = RULES,
    *,
    by_song: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the six results, keyed by folder name, from ``aggregate_user_song_totals`` output.

    Five results share a per-user table that is materialized once. The sixth uses a materialized per-song table, which
    also supplies the hot keys for the catalogue join. To reuse saved ``aggregate_song_totals`` output, pass it as
    ``by_song``.
    """
    if by_song is None:
        by_song = materialize(aggregate_song_totals(sums))
    hot_keys = hot_keys_from_counts(by_song, "song_id", "summed_rows")
    counts = sums.select("user_id", "song_id", "play_count", "night_play_count")
    user_metrics = materialize(loyalty_with_metrics(counts, songs, hits=hot_keys))
    loyalty = user_metrics.drop("play_count", "night_play_count")
    night_counts = user_metrics.selectExpr(
        "user_id", "night_play_count", "play_count AS total_play_count"
    )
    mean_duration = F.try_divide("listen_seconds", "measured_plays").alias(
        "avg_duration_sec"
    )
    song_stats = by_song.select("song_id", mean_duration, "play_count")
    return {
        FAVORITES: favorites_from_loyalty(loyalty),
        SONG_STATS: with_titles(song_stats, songs),
        LOYALTY: loyalty,
        LOYAL_USERS: loyal_users(loyalty, rules.loyalty_threshold),
        OWLS_BY_COUNT: filter_night_owls_by_count(night_counts, rules.min_night_plays),
        OWLS_BY_SHARE: filter_night_owls_by_share(night_counts, rules.min_night_share),
    }


def run_analysis(
    spark: SparkSession,
    plays_path: str,
    songs_path: str,
    output_root: str,
    rules: SegmentRules = RULES,
    *,
    time_format: str = LOG_TIME_FORMAT,
    preview_rows: int = 10,
    multiline_log: bool = False,
    multiline_songs: bool = True,
) -> AnalysisReport:
    """Analyse a CSV log and catalogue, overwrite the six result folders under ``output_root`` and show previews.

    Nothing is written unless both inputs exist. Each result is fully overwritten, so an interrupted job can be rerun
    safely. The log is scanned once and only its aggregates are kept. The two ``multiline`` options allow values to
    span lines; when one is enabled, each file of that input is read by a single task.
    """
    files.require(spark, plays_path, songs_path)

    def aggregate_plays():
        raw = read_csv(spark, plays_path, _LOG, multiline=multiline_log)
        totals = aggregate_user_song_totals(
            raw.withColumn("ts", parse_time("timestamp", time_format)), rules.night
        )
        return materialize_measured(
            totals, rows=total("play_count"), untimed=total("untimed_plays")
        )

    def load_songs():
        raw = read_csv(spark, songs_path, _CATALOGUE, multiline=multiline_songs)
        return materialize_measured(raw, rows=F.count("*"))

    (totals, log_metrics), (songs, catalogue_metrics) = run_concurrently(
        spark, aggregate_plays, load_songs
    )
    log.info(
        "read %d plays and %d catalogue rows",
        log_metrics["rows"],
        catalogue_metrics["rows"],
    )
    if log_metrics["untimed"]:
        log.warning(
            "%d plays have no timestamp of the form %s and count as day plays",
            log_metrics["untimed"],
            time_format,
        )

    results = write_results(analyse(totals, songs, rules), output_root)
    release(totals, songs)
    log.info("saved %d results under %s", len(results), output_root)
    report = AnalysisReport(
        log_metrics["rows"], catalogue_metrics["rows"], log_metrics["untimed"], results
    )
    if preview_rows:
        report.show(preview_rows)
    return report
