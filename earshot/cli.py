"""Command-line interface. See ``python -m earshot <command> --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from earshot import schemas
from earshot.functions.times import LOG_TIME_FORMAT
from earshot.jobs.analysis import run_analysis
from earshot.jobs.charts import run_charts
from earshot.jobs.deliveries import PlayIngest
from earshot.plans.workspace import save_parquet
from earshot.queries.index import all_queries, stores_output
from earshot.session import build_session
from earshot.settings import RULES, NightHours, SegmentRules
from earshot.sources import files
from earshot.sources.text_lines import read_lines
from earshot.streaming.activity import HourlyActivity, TrendingSongs
from earshot.streaming.feed import read_feed
from earshot.streaming.landing import EnrichedPlays, LatePlayRouting
from earshot.streaming.listeners import GenreLoyalty, ListeningSessions, NightOwlAlerts

_STREAMS_REQUIRING_CATALOGUE = {
    "enriched-plays": EnrichedPlays,
    "hourly-activity": HourlyActivity,
    "loyalty": GenreLoyalty,
}
_STREAMS = {
    "late-plays": LatePlayRouting,
    "night-owls": NightOwlAlerts,
    "sessions": ListeningSessions,
    "trending": TrendingSongs,
}


def _handle_analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    rules = SegmentRules(
        NightHours(*args.night),
        args.min_night_plays,
        args.min_night_share,
        args.loyalty_threshold,
    )
    options = {"time_format": args.time_format, "multiline_log": args.multiline_log}
    run_analysis(
        spark,
        args.plays,
        args.songs,
        args.out,
        rules,
        multiline_songs=not args.single_line_songs,
        **options,
    )


def _handle_charts(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "night": NightHours(*args.night),
        "multiline_log": args.multiline_log,
        "mixed_parts": args.mixed_parts,
    }
    if not run_charts(
        spark, args.root, args.out, args.top_n, time_format=args.time_format, **options
    ).tables:
        raise FileNotFoundError(
            f"{args.root} holds neither a play log nor usable results"
        )


def _handle_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    outcome_counts = PlayIngest(spark, args.out).load(
        read_lines(spark, args.landing, keep_own_name=False)
    )
    print(
        ", ".join(f"{count} {outcome}" for outcome, count in outcome_counts.items())
        or "no new records"
    )


def _handle_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    files.require(spark, *filter(None, (args.inbox, args.songs, args.plays)))
    if args.job in _STREAMS:
        job = _STREAMS[args.job](spark, args.out)
    elif args.songs:
        job = _STREAMS_REQUIRING_CATALOGUE[args.job](
            spark, args.out, spark.read.schema(schemas.SONGS).parquet(args.songs)
        )
    else:
        raise ValueError(f"{args.job} needs --songs")
    if args.plays and isinstance(job, GenreLoyalty):
        job.initialize(spark.read.schema(schemas.PLAYS).parquet(args.plays))

    feed = read_feed(spark, args.inbox, args.max_files)
    if args.every:
        job.start(feed, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(feed)
        job.read().show()


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> None:
    files.require(spark, args.data)
    query = all_queries()[args.name]
    if stores_output(query):
        result = query(spark, args.data, output_dir=args.out)
    elif args.out:
        result = save_parquet(query(spark, args.data), f"{args.out}/{args.name}")
    else:
        result = query(spark, args.data)
    result.show(args.rows, truncate=60)


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _add_log_options(parser: argparse.ArgumentParser) -> None:
    hours = (RULES.night.first, RULES.night.last)
    parser.add_argument(
        "--night",
        nargs=2,
        type=int,
        default=hours,
        metavar=("FIRST", "LAST"),
        help="night hours",
    )
    parser.add_argument(
        "--time-format",
        default=LOG_TIME_FORMAT,
        help="Spark datetime pattern of the timestamps",
    )
    parser.add_argument(
        "--multiline-log", action="store_true", help="values in the log may span lines"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="earshot", description="Listening analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    analyse = commands.add_parser(
        "analyse", help="turn a CSV log and catalogue into the six result folders"
    )
    analyse.add_argument(
        "--plays", required=True, help="CSV file or folder of the play log"
    )
    analyse.add_argument(
        "--songs", required=True, help="CSV file or folder of the catalogue"
    )
    analyse.add_argument("--out", default="output", help="root of the result folders")
    analyse.add_argument("--min-night-plays", type=int, default=RULES.min_night_plays)
    analyse.add_argument("--min-night-share", type=float, default=RULES.min_night_share)
    analyse.add_argument(
        "--loyalty-threshold", type=float, default=RULES.loyalty_threshold
    )
    analyse.add_argument(
        "--single-line-songs",
        action="store_true",
        help="no value in the catalogue spans lines",
    )
    _add_log_options(analyse)
    analyse.set_defaults(handle=_handle_analyse)

    charts = commands.add_parser(
        "charts", help="write the tables behind the four charts"
    )
    charts.add_argument(
        "--root", default=".", help="project folder with the log and the saved results"
    )
    charts.add_argument("--out", default="charts", help="root of the chart tables")
    charts.add_argument(
        "--top-n", type=int, default=20, help="length of the night-owl ranking"
    )
    charts.add_argument(
        "--mixed-parts",
        action="store_true",
        help="align the log's parts by name, skip damaged ones",
    )
    _add_log_options(charts)
    charts.set_defaults(handle=_handle_charts)

    ingest = commands.add_parser(
        "ingest", help="validate delivered CSV files into a play table and a quarantine"
    )
    ingest.add_argument(
        "--landing", required=True, help="folder that holds the deliveries"
    )
    ingest.add_argument(
        "--out", required=True, help="root of the play table and the quarantine"
    )
    ingest.set_defaults(handle=_handle_ingest)

    follow = commands.add_parser(
        "follow", help="keep a table current from the play feed"
    )
    follow.add_argument(
        "job", choices=sorted({**_STREAMS, **_STREAMS_REQUIRING_CATALOGUE})
    )
    follow.add_argument(
        "--inbox", required=True, help="folder in which the feed's Parquet files arrive"
    )
    follow.add_argument(
        "--out", required=True, help="root of the job's tables and checkpoint"
    )
    follow.add_argument("--songs", help="Parquet catalogue")
    follow.add_argument("--plays", help="Parquet log that the loyalty job starts from")
    follow.add_argument("--max-files", type=int, help="most files in one batch")
    follow.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else catch up once",
    )
    follow.set_defaults(handle=_handle_follow)

    query = commands.add_parser(
        "query", help="run a ready-made query over a folder of Parquet tables"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of the Parquet tables")
    query.add_argument("--out", help="folder to save into")
    query.add_argument("--rows", type=int, default=20, help="rows to show")
    query.set_defaults(handle=_handle_query)

    commands.add_parser("list", help="list the ready-made queries")
    return parser


def run(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    try:
        args.handle(build_session(f"earshot {args.command}"), args)
    except (FileNotFoundError, ValueError) as exc:
        print(f"earshot: {exc}", file=sys.stderr)
        return 1
    return 0
