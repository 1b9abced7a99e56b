"""Test the batch jobs end to end through the CLI. The corrupt files are synthetic."""

import pytest

from earshot import schemas
from earshot.cli import run
from earshot.jobs import analysis, charts
from earshot.jobs.deliveries import PlayIngest
from earshot.plans.workspace import materialize_measured
from earshot.queries.index import all_queries
from earshot.sources.csv_folders import read_csv
from tests import example
from tests.support import (
    assert_rows_equal,
    read_csv_lines,
    corrupt_files,
    collect_rows,
    recorded_scans,
    stopped_after,
    write_csv_file,
    write_file,
)


@pytest.fixture
def log_path(tmp_path):
    return write_csv_file(tmp_path / charts.LOG_FILE_NAME, schemas.PLAYS, example.PLAYS)


@pytest.fixture
def songs_path(tmp_path):
    return write_csv_file(tmp_path / "songs.csv", schemas.SONGS, example.SONGS)


def test_cli_runs_analysis_and_charts(
    spark, tmp_path, log_path, songs_path, capsys, caplog
):
    results_dir = tmp_path / charts.RESULTS_DIR_NAME
    write_file(
        results_dir / analysis.LOYALTY / "part-left-by-a-stopped-run.csv", "stale"
    )
    input_args = ["--plays", log_path, "--songs", songs_path]
    assert (
        run(
            [
                "analyse",
                *input_args,
                "--out",
                str(results_dir),
                "--min-night-share",
                "0.5",
            ]
        )
        == 0
    )

    assert "12 plays, 3 catalogue rows" in capsys.readouterr().out
    assert len(list(results_dir.iterdir())) == 6
    assert "stale" not in read_csv_lines(results_dir / analysis.LOYALTY)
    assert read_csv_lines(results_dir / analysis.OWLS_BY_COUNT) == [
        "user_id,night_play_count"
    ]
    assert read_csv_lines(results_dir / analysis.OWLS_BY_SHARE)[1:] == [
        "u1,2,2,1.0",
        "u4,1,2,0.5",
    ]
    assert read_csv_lines(results_dir / analysis.SONG_STATS)[1:] == [
        "s1,One,A,80.0,6",
        "s2,Two,A,140.0,5",
        "s9,,,50.0,1",
    ]

    output_dir = tmp_path / "charts"
    assert (
        run(
            [
                "charts",
                "--root",
                str(tmp_path),
                "--out",
                str(output_dir),
                "--top-n",
                "2",
            ]
        )
        == 0
    )
    assert "dropping 2 plays" in caplog.text
    assert sorted(folder.name for folder in output_dir.iterdir()) == [
        "hours",
        "night_counts",
        "scatter",
        "top_owls",
    ]
    assert read_csv_lines(output_dir / "top_owls")[1:] == ["u1,2,1", "u2,1,2"]
    assert "u2,0.8,0.2" in read_csv_lines(output_dir / "scatter")


def test_analysis_writes_no_output_when_input_is_missing(
    spark, tmp_path, log_path, capsys
):
    output_dir = tmp_path / "out"
    assert (
        run(
            [
                "analyse",
                "--plays",
                log_path,
                "--songs",
                str(tmp_path / "absent.csv"),
                "--out",
                str(output_dir),
            ]
        )
        == 1
    )
    assert "absent.csv" in capsys.readouterr().err
    assert not output_dir.exists()


def test_charts_recompute_loyalty_from_favorites_when_saved_result_is_unusable(
    spark, tmp_path, log_path, caplog
):
    results_dir = tmp_path / charts.RESULTS_DIR_NAME
    write_file(results_dir / analysis.LOYALTY / "part-0.csv", "user_id,total", "u2,5")
    write_file(
        results_dir / analysis.FAVORITES / "part-0.csv",
        "UserKey,genre,play_total",
        "u2,Pop,4",
    )
    tables = charts.run_charts(spark, str(tmp_path), str(tmp_path / "charts")).tables
    assert_rows_equal(tables["scatter"], [("u2", 0.8, 0.2)])
    assert "cannot use" in caplog.text


def test_charts_fall_back_to_saved_results_when_log_is_missing(spark, tmp_path, caplog):
    results_dir = tmp_path / charts.RESULTS_DIR_NAME
    write_file(
        results_dir / "night_owl_users" / "part-0.csv",
        "user_id,night_plays,total_play_count",
        "u1,3,4",
    )
    write_file(
        results_dir / "Loyal fans" / "export.csv", "user_id,Score", "u1,0.5", "u2,1"
    )
    tables = charts.run_charts(spark, str(tmp_path), str(tmp_path / "charts")).tables
    assert list(tables) == ["night_counts", "top_owls", "scatter"]
    assert_rows_equal(tables["scatter"], [("u1", 0.5, 0.75), ("u2", 1.0, 0.0)])
    assert "skipping chart 'hours'" in caplog.text


def test_charts_handle_mismatched_and_corrupt_part_files(spark, tmp_path):
    write_file(
        tmp_path / charts.LOG_FILE_NAME / "a.csv",
        "user_id,timestamp",
        "u1,2025-03-01 01:00:00",
    )
    write_file(
        tmp_path / charts.LOG_FILE_NAME / "b.csv",
        "timestamp,user_id",
        "2025-03-01 12:00:00,u1",
    )
    write_file(
        tmp_path / charts.LOG_FILE_NAME / "c.csv",
        "user_id,timestamp",
        "u1,2025-03-01 01:00:00",
        '"u1',
    )
    write_file(
        tmp_path / charts.RESULTS_DIR_NAME / analysis.LOYALTY / "a.csv",
        "user_id,Score",
        "u1,0.25",
    )
    write_file(
        tmp_path / charts.RESULTS_DIR_NAME / analysis.LOYALTY / "b.csv",
        "Score,user_id",
        "1,u2",
    )
    tables = charts.run_charts(
        spark, str(tmp_path), str(tmp_path / "charts"), mixed_parts=True
    ).tables
    assert_rows_equal(tables["scatter"], [("u1", 0.25, 0.5), ("u2", 1.0, 0.0)])


def test_charts_build_scatter_when_only_loyalty_is_available(spark, tmp_path):
    write_file(
        tmp_path / charts.RESULTS_DIR_NAME / "exports" / "old_loyalty.csv",
        "user_id,loyalty_score",
        "u1,0.5",
    )
    tables = charts.run_charts(spark, str(tmp_path), str(tmp_path / "charts")).tables
    assert_rows_equal(charts.to_chart_points(tables), [("scatter", "u1", 0.5, 0.0)])


def test_charts_find_loyalty_recursively_and_handle_mismatched_and_corrupt_files(
    spark, tmp_path, log_path, caplog
):
    results_dir = tmp_path / charts.RESULTS_DIR_NAME
    write_file(results_dir / analysis.LOYALTY / "notes.txt", "moved")
    write_file(
        results_dir / "old runs/2024/may/loyalty.csv", "user_id,loyalty_score", "u1,0.5"
    )
    write_file(
        results_dir / "old runs/2024/may/rest.csv", "loyalty_score,user_id", "0.8,u2"
    )
    write_file(results_dir / "old runs/2024/may/a.csv", '"')
    report = charts.run_charts(spark, str(tmp_path), str(tmp_path / "charts"))
    assert_rows_equal(report.tables["scatter"], [("u1", 0.5, 1.0), ("u2", 0.8, 0.2)])
    assert (
        report.loyalty_folder == "old runs/2024/may" and "a.csv: skipped" in caplog.text
    )


def test_analysis_and_charts_accept_time_format_and_warn_on_invalid_timestamps(
    spark, tmp_path, songs_path, caplog
):
    timestamps = ["2024-03-10T02:30:00Z"] * 10 + [
        "2024-03-10t02:30:00z",
        "0000-03-10T02:30:00Z",
        "2024-03-10 12:30:00",
    ]
    log_path = write_csv_file(
        tmp_path / charts.LOG_FILE_NAME,
        schemas.PLAYS,
        [("u1", "s1", ts, 1) for ts in timestamps],
    )
    results_dir = tmp_path / charts.RESULTS_DIR_NAME
    format_args = ["--time-format", "yyyy-MM-dd'T'HH:mm:ss'Z'"]
    analyse_command = [
        "analyse",
        "--plays",
        log_path,
        "--songs",
        songs_path,
        "--out",
        str(results_dir),
    ]
    assert run(analyse_command) == 0 and "12 plays have no timestamp" in caplog.text
    assert (
        run([*analyse_command, *format_args]) == 0
        and "3 plays have no timestamp" in caplog.text
    )
    assert read_csv_lines(results_dir / analysis.OWLS_BY_COUNT)[1:] == ["u1,10"]
    assert (
        run(
            [
                "charts",
                "--root",
                str(tmp_path),
                "--out",
                str(tmp_path / "charts"),
                *format_args,
            ]
        )
        == 0
    )
    assert (
        "2,10" in read_csv_lines(tmp_path / "charts" / "hours")
        and "dropping 3 plays" in caplog.text
    )


def test_analysis_splits_large_inputs_and_aggregates_plays_before_materializing(
    spark, tmp_path, configured, monkeypatch
):
    log_path = write_csv_file(tmp_path / "log.csv", schemas.PLAYS, example.PLAYS * 500)
    catalogue = [(f"s{i}", "x" * 99, "A", "Pop", "Calm") for i in range(1000)]
    songs_path = write_csv_file(tmp_path / "songs.csv", schemas.SONGS, catalogue)
    input_dfs, materialized_counts = [], []

    def read_csv_spy(*args, **options):
        input_dfs.append(df := read_csv(*args, **options))
        return df

    def materialize_spy(df, **aggregates):
        materialized_counts.append(df.count())
        return materialize_measured(df, **aggregates)

    monkeypatch.setattr(analysis, "read_csv", read_csv_spy)
    monkeypatch.setattr(analysis, "materialize_measured", materialize_spy)
    with configured({"spark.sql.files.maxPartitionBytes": "30000"}):
        command = [
            "analyse",
            "--plays",
            log_path,
            "--songs",
            songs_path,
            "--out",
            str(tmp_path / "out"),
        ]
        assert run([*command, "--single-line-songs"]) == 0
        assert [df.rdd.getNumPartitions() > 2 for df in input_dfs] == [True, True]
    assert sorted(materialized_counts) == [8, 1000]


def test_analysis_scans_aggregates_once_for_users_and_once_for_songs(
    spark, tmp_path, without_broadcasts
):
    edge_case_plays = [
        ("u1", None, "2025-03-01 01:00:00", 7),
        (None, None, None, None),
        ("u7", "s3", "", None),
    ] * 2
    log_path = write_csv_file(
        tmp_path / "log.csv", schemas.PLAYS, [*example.PLAYS, *edge_case_plays]
    )
    catalogue = [
        *example.SONGS,
        ("s3", "Again", None, None, None),
        (None, "Lost", "C", "Pop", None),
    ]
    songs_path = write_csv_file(tmp_path / "songs.csv", schemas.SONGS, catalogue)
    with recorded_scans(spark) as scans:
        results = analysis.run_analysis(
            spark, log_path, songs_path, str(tmp_path / "out"), preview_rows=0
        ).results
    assert (
        sum({"song_id", "user_id", "play_count"} <= columns for columns in scans) == 1
    )
    # Only the catalogue is still sampled for hot keys.
    assert scans.count({"song_id"}) == 1
    expected_stats = [
        ("s1", 80.0, 6),
        ("s2", 140.0, 5),
        ("s9", 50.0, 1),
        ("s3", None, 2),
        ("s3", None, 2),
        (None, 7.0, 4),
    ]
    assert_rows_equal(
        results[analysis.SONG_STATS].drop("title", "artist"), expected_stats
    )
    favorites_df = results[analysis.FAVORITES].filter(
        "user_id IN ('u1', 'u7') OR user_id IS NULL"
    )
    assert_rows_equal(
        favorites_df, [("u1", None, 2), ("u7", "Jazz", 2), (None, None, 2)]
    )


def test_charts_compute_night_profile_once(spark, tmp_path, log_path):
    write_file(
        tmp_path / charts.RESULTS_DIR_NAME / analysis.LOYALTY / "a.csv",
        "user_id,loyalty_score",
        "u2,0.8",
        ",",
    )
    with recorded_scans(spark) as scans:
        tables = charts.run_charts(
            spark, str(tmp_path), str(tmp_path / "charts")
        ).tables
    assert scans.count({"user_id", "hour_of_day", "play_count"}) == 1
    assert_rows_equal(tables["scatter"], [("u2", 0.8, 0.2), (None, 0.0, 0.0)])


def test_charts_fail_on_empty_project(spark, tmp_path):
    assert (
        run(["charts", "--root", str(tmp_path), "--out", str(tmp_path / "charts")]) == 1
    )


def test_ingest_resumes_interrupted_run_and_is_idempotent(spark, tmp_path, configured):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    write_csv_file(landing_dir / "drop_1" / "a.csv", schemas.PLAYS, example.PLAYS)
    command = ["ingest", "--landing", str(landing_dir), "--out", str(output_dir)]
    with stopped_after(PlayIngest, "_append"):
        run(command)
    ingest = PlayIngest(spark, str(output_dir))
    initial_outcomes = collect_rows(ingest.outcomes())
    assert_rows_equal(
        ingest.quarantine(),
        [
            ("drop_1/a.csv", 11, "u4,s2,not-a-time,60", "bad_timestamp"),
            ("drop_1/a.csv", 12, "u5,s1,,100", "bad_timestamp"),
            ("drop_1/a.csv", 13, ",s2,2025-03-05 02:00:00,100", "no_user"),
        ],
    )

    for uncommitted_file in (output_dir / "plays" / "play_date=2025-03-02").glob(
        "*.parquet"
    ):
        uncommitted_file.unlink()
    assert ingest.plays().count() == 4
    write_file(landing_dir / "drop_2" / "a.csv", "user_id", "u1")
    assert run(command) == 0
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run(command) == 0
    assert_rows_equal(
        ingest.outcomes(),
        [*initial_outcomes, ("drop_2/a.csv", 2, "no_song", None, None, None, None)],
    )


def test_ingest_reads_existing_records_only_for_modified_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    command = ["ingest", "--landing", str(landing_dir), "--out", str(output_dir)]
    write_csv_file(landing_dir / "drop_1" / "a.csv", schemas.PLAYS, example.PLAYS[:2])
    assert run(command) == 0
    restore_files = corrupt_files(output_dir.glob("plays/*/*.parquet"))
    write_csv_file(landing_dir / "drop_2" / "a.csv", schemas.PLAYS, example.PLAYS[:3])
    assert run(command) == 0
    restore_files()
    write_csv_file(landing_dir / "drop_1" / "a.csv", schemas.PLAYS, example.PLAYS[:4])
    assert run(command) == 0
    counts_by_file_df = (
        PlayIngest(spark, str(output_dir)).plays().groupBy("file_path").count()
    )
    assert_rows_equal(counts_by_file_df, [("drop_1/a.csv", 4), ("drop_2/a.csv", 3)])


def test_cli_lists_and_runs_queries_by_name(spark, small_dir, tmp_path, capsys):
    assert run(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    for name in ("plays_by_hour", "user_favorite_genres"):
        assert run(["query", name, "--data", small_dir, "--out", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "plays_by_hour")).count() == 24
    assert read_csv_lines(tmp_path / "user_favorite_genres")[0] == "user_id,genre,plays"
