"""Build the tables for the four listening charts from the data available in a project folder.

A project folder contains the play log and, under ``output/``, the listening analysis results. Night metrics come from
the log, falling back to a saved night result. Loyalty comes from a saved loyalty result or, if there is none, is
rebuilt from the saved favorites and the log. Charts with missing inputs are skipped with a warning.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.functions.numbers import total
from earshot.functions.times import LOG_TIME_FORMAT, parse_time
from earshot.jobs.analysis import (
    FAVORITES,
    LOYAL_USERS,
    LOYALTY,
    OWLS_BY_COUNT,
    OWLS_BY_SHARE,
)
from earshot.jobs.deliveries import load_csv_by_name
from earshot.operators.conform import (
    UnusableResultError,
    conform_favorites,
    conform_loyalty,
    conform_night,
)
from earshot.operators.genres import loyalty_from_favorites
from earshot.operators.listeners import loyalty_vs_night
from earshot.operators.night import (
    hour_totals,
    night_count_histogram,
    profile_from_hours,
    top_night_owls,
    count_plays_by_user_hour,
)
from earshot.plans.workspace import (
    materialize,
    materialize_measured,
    release,
    run_concurrently,
)
from earshot.settings import NIGHT, NightHours
from earshot.sources import files
from earshot.sources.csv_folders import read_csv, write_results

log = logging.getLogger(__name__)

# Locations of the play log and results within a project folder.
LOG_FILE_NAME = "listening_logs.csv"
RESULTS_DIR_NAME = "output"

# Result folders to look for, the most complete first.
LOYALTY_FOLDERS = ("genre_loyalty_scores", LOYALTY, LOYAL_USERS)
NIGHT_FOLDERS = ("night_owl_users", OWLS_BY_SHARE, OWLS_BY_COUNT)

_LOG_SCHEMA = StructType([schemas.PLAYS["user_id"], schemas.PLAYS["timestamp"]])

# The (label, x, y) columns for each chart.
_CHART_AXES = {
    "hours": ("hour_of_day", "hour_of_day", "play_count"),
    "night_counts": ("night_play_count", "night_play_count", "user_count"),
    "top_owls": ("user_id", "position", "night_play_count"),
    "scatter": ("user_id", "loyalty_score", "night_play_proportion"),
}


@dataclass(frozen=True)
class ChartReport:
    """Saved tables by chart name, the number of plays dropped for invalid timestamps, and the loyalty source folder."""

    tables: dict[str, DataFrame]
    bad_timestamps: int
    loyalty_folder: str | None


def _aggregate_log(
    read_log: Callable[[], DataFrame], time_format: str
) -> tuple[DataFrame | None, int]:
    """Return materialized play counts by user and hour, and the number of plays with invalid timestamps.

    The charts need nothing else from the log. Return ``(None, 0)`` if the log is missing.
    """
    try:
        raw = read_log()
    except FileNotFoundError as exc:
        log.warning("no play log: %s", exc)
        return None, 0
    hourly_counts, metrics = materialize_measured(
        count_plays_by_user_hour(
            raw.withColumn("ts", parse_time("timestamp", time_format))
        ),
        untimed=total(F.expr("if(hour_of_day IS NULL, play_count, 0)")),
    )
    level = logging.WARNING if metrics["untimed"] else logging.INFO
    log.log(
        level,
        "dropping %d plays without a timestamp of the form %s",
        metrics["untimed"],
        time_format,
    )
    return hourly_counts, metrics["untimed"]


def _load_first_usable_result(
    spark: SparkSession,
    results_dir: str,
    folders: Iterable[str],
    conform: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame | None, str | None]:
    """Return the first saved result that can be conformed, and its folder. Part files are aligned by column name."""
    for folder in folders:
        path = f"{results_dir}/{folder}"
        if not files.exists(spark, path):
            continue
        try:
            conformed = conform(load_csv_by_name(spark, path))
        except (FileNotFoundError, UnusableResultError) as exc:
            log.warning("cannot use %s: %s", path, exc)
        else:
            log.info("using %s", path)
            return conformed, folder
    return None, None


def _find_loyalty_folders(spark: SparkSession, results_dir: str) -> Iterator[str]:
    """Yield candidate loyalty folders that directly contain CSV files.

    ``LOYALTY_FOLDERS`` come first, then other folders with "loyal" in their name, then any with a ``*loyal*.csv`` file.
    """
    names = [
        path.rpartition("/")[2] for path in files.glob_paths(spark, f"{results_dir}/*")
    ]
    candidates = [
        *LOYALTY_FOLDERS,
        *[
            name
            for name in names
            if "loyal" in name.lower() and name not in LOYALTY_FOLDERS
        ],
    ]
    yield from (
        name
        for name in candidates
        if name in names and files.glob_exists(spark, f"{results_dir}/{name}/*.csv")
    )
    if names:
        rel_path = F.regexp_replace(
            "path", files.path_prefix_pattern(files.depth(spark, results_dir)), ""
        )
        parents = files.list_files(spark, results_dir, names="*loyal*.csv").select(
            F.regexp_replace(rel_path, r"/?[^/]+\z", "")
        )
        yield from (
            folder
            for (folder,) in sorted(parents.distinct().collect())
            if folder not in candidates
        )


def rebuild_loyalty(saved_favorites: DataFrame, profile: DataFrame) -> DataFrame:
    """Rebuild loyalty scores from saved favorites and the log's night profile.

    Raises ``UnusableResultError`` if required columns are missing.
    """
    return loyalty_from_favorites(conform_favorites(saved_favorites), profile)


def build_chart_tables(
    hourly_counts: DataFrame | None,
    profile: DataFrame | None,
    loyalty: DataFrame | None,
    top_n: int = 20,
) -> dict[str, DataFrame]:
    """Build a table for each chart whose input is available."""
    tables = {}
    if hourly_counts is not None:
        tables["hours"] = hour_totals(hourly_counts)
    if profile is not None:
        position = F.row_number().over(
            Window.orderBy(F.desc("night_play_count"), "user_id")
        )
        tables["night_counts"] = night_count_histogram(profile).orderBy(
            "night_play_count"
        )
        tables["top_owls"] = top_night_owls(profile, top_n).withColumn(
            "position", position
        )
    if loyalty is not None:
        empty_profile = loyalty.selectExpr(
            "user_id", "0D AS night_play_proportion"
        ).limit(0)
        tables["scatter"] = loyalty_vs_night(
            loyalty, empty_profile if profile is None else profile
        )
    return tables


def run_charts(
    spark: SparkSession,
    project_root: str,
    output_dir: str,
    top_n: int = 20,
    *,
    night: NightHours = NIGHT,
    time_format: str = LOG_TIME_FORMAT,
    multiline_log: bool = False,
    mixed_parts: bool = False,
) -> ChartReport:
    """Overwrite one CSV folder per chart under ``output_dir``.

    Part files of saved results are always aligned by column name, and unreadable ones are skipped. Set ``mixed_parts``
    to read the log the same way, at the cost of extra scans.
    """
    results_dir = f"{project_root}/{RESULTS_DIR_NAME}"
    log_path = f"{project_root}/{LOG_FILE_NAME}"
    read_log = (
        load_csv_by_name if mixed_parts else partial(read_csv, multiline=multiline_log)
    )
    (hourly_counts, bad_timestamps), (loyalty, source) = run_concurrently(
        spark,
        lambda: _aggregate_log(
            lambda: read_log(spark, log_path, _LOG_SCHEMA), time_format
        ),
        lambda: _load_first_usable_result(
            spark,
            results_dir,
            _find_loyalty_folders(spark, results_dir),
            conform_loyalty,
        ),
    )
    if hourly_counts is None:
        profile, _ = _load_first_usable_result(
            spark, results_dir, NIGHT_FOLDERS, conform_night
        )
    else:
        profile = materialize(profile_from_hours(hourly_counts, night))
        if loyalty is None:
            loyalty, source = _load_first_usable_result(
                spark,
                results_dir,
                [FAVORITES],
                partial(rebuild_loyalty, profile=profile),
            )

    tables = build_chart_tables(hourly_counts, profile, loyalty, top_n)
    for chart in _CHART_AXES:
        if chart not in tables:
            log.warning("skipping chart %r: its input is missing", chart)
    saved_tables = write_results(tables, output_dir)
    if hourly_counts is not None:
        release(hourly_counts, profile)
    return ChartReport(saved_tables, bad_timestamps, source)


def to_chart_points(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union one or more chart tables into long format for plotting: ``chart, label, x, y``."""
    points = []
    for chart, table in tables.items():
        label, x, y = _CHART_AXES[chart]
        points.append(
            table.selectExpr(
                f"'{chart}'", f"string({label})", f"double({x})", f"double({y})"
            )
        )
    return reduce(DataFrame.union, points).toDF("chart", "label", "x", "y")
