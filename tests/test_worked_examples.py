"""Tests against hand-computed results, mostly for boundary cases. All IDs and log lines are synthetic."""

import math
from datetime import date, datetime

from earshot import schemas
from earshot.operators import (
    audience,
    catalogue,
    durations,
    genres,
    listeners,
    log_files,
    night,
    sessions,
)
from earshot.operators import night_statistics as statistics
from earshot.operators import songs as charts
from earshot.operators.payouts import artist_payout_shares
from earshot.settings import SegmentRules
from tests.support import assert_rows_equal, create_dataframe


def create_plays_df(spark, *plays):
    """Create March 2025 plays from 'user song day time seconds' strings. Mondays are the 3rd, 10th, 17th and 24th."""
    records = [
        (user, song, f"2025-03-{day} {time}", int(duration))
        for user, song, day, time, duration in map(str.split, plays)
    ]
    return create_dataframe(spark, records, schemas.PLAYS)


def create_daily_plays_df(spark, **days_by_user):
    return create_plays_df(
        spark,
        *[
            f"{user} s1 {day:02} 12:00:00 1"
            for user, days in days_by_user.items()
            for day in days
        ],
    )


def march_date(day, *time_parts):
    return datetime(2025, 3, day, *time_parts) if time_parts else date(2025, 3, day)


def create_log_lines_df(spark, lines_by_path):
    records = [
        (path, line_number, line)
        for path, lines in lines_by_path.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return create_dataframe(spark, records, schemas.LOG_LINES)


def test_listener_is_active_for_seven_days_including_play_date(spark):
    rolling_df = audience.rolling_active_listeners(
        create_daily_plays_df(spark, a=[1], b=[7, 8])
    )
    assert_rows_equal(
        rolling_df,
        [
            (march_date(1), 1, 1, 1, 0),
            (march_date(7), 1, 2, 2, 0),
            (march_date(8), 1, 1, 2, 0),
        ],
    )


def test_cohorts_start_on_mondays(spark):
    cohorts_df = audience.weekly_cohort_retention(
        create_daily_plays_df(spark, a=[3, 17], b=[9], c=[10])
    )
    assert_rows_equal(
        cohorts_df,
        [
            (march_date(3), 0, 2, 2, 1.0),
            (march_date(3), 2, 1, 2, 0.5),
            (march_date(10), 0, 1, 1, 1.0),
        ],
    )


def test_lifecycle_reports_churn_in_empty_weeks_but_not_after_log_ends(spark):
    lifecycle_df = audience.weekly_listener_lifecycle(
        create_daily_plays_df(spark, a=[3, 17, 24], b=[4], c=[18])
    )
    expected = [
        (3, 2, 2, 0, 0, 0),
        (10, 0, 0, 0, 0, 2),
        (17, 2, 1, 0, 1, 0),
        (24, 1, 0, 1, 0, 1),
    ]
    assert_rows_equal(
        lifecycle_df, [(march_date(day), *counts) for day, *counts in expected]
    )


def test_peak_concurrency_uses_exclusive_end_times_and_spans_midnight(spark):
    plays_df = create_plays_df(
        spark,
        "a s1 01 23:58:00 60",
        "b s1 01 23:59:00 120",
        "c s1 02 00:00:59 5",
        "d s1 02 00:00:59 0",
    )
    expected = [
        (march_date(1), 1, march_date(1, 23, 58)),
        (march_date(2), 2, march_date(2, 0, 0, 59)),
    ]
    assert_rows_equal(audience.peak_concurrent_plays(plays_df), expected)


def test_two_hour_play_is_counted_with_overlaps_reported_separately(spark):
    overlapping_plays = [
        "a s1 01 10:00:00 7200",
        "a s1 01 10:30:00 60",
        "a s1 01 10:30:30 60",
        "a s1 01 10:45:00 0",
    ]
    overlaps_df = audience.simultaneous_listening(
        create_plays_df(
            spark, *overlapping_plays, "b s1 01 10:00:00 60", "b s1 01 10:01:00 60"
        )
    )
    assert_rows_equal(overlaps_df, [("a", 4, 2, 1, 3, march_date(1, 10, 30, 30))])


def test_cube_distinguishes_subtotals_from_null_genres(plays, songs):
    cube_df = (
        audience.genre_mood_hour_cube(plays, songs)
        .filter("rolled_up IN (3, 7)")
        .drop("mood", "hour_of_day")
    )
    assert_rows_equal(
        cube_df,
        [
            (3, "Pop", 5, 2, 300),
            (3, "Rock", 4, 3, 640),
            (3, None, 1, 1, 50),
            (7, None, 10, 4, 990),
        ],
    )


def test_night_statistics(plays):
    sweep_df = statistics.threshold_sweep(
        plays, last_hours=[3, 4], min_plays=[1], min_percents=[20, 51]
    )
    assert_rows_equal(
        sweep_df, [(3, 1, 20, 3), (3, 1, 51, 0), (4, 1, 20, 3), (4, 1, 51, 1)]
    )
    profile_df = night.night_profile(plays).filter("user_id = 'u1'")
    assert_rows_equal(
        statistics.night_significance(profile_df),
        [("u1", 2, 2, 10 / 24, 38 / math.sqrt(190))],
    )
    expected_distribution = [
        (0, 0, 361 / 576),
        (1, 0, 190 / 576),
        (2, 1, 25 / 576),
        (3, 0, 0.0),
    ]
    assert_rows_equal(
        statistics.compare_night_counts_to_expected(profile_df, last_count=3),
        expected_distribution,
    )


def test_quartiles_interpolate_and_percentiles_do_not(plays, songs):
    spread_df = durations.song_listen_time_spread(
        plays.filter("song_id = 's1' AND user_id != 'u5'"), skip_below=60
    )
    assert_rows_equal(spread_df, [("s1", 4, 52.5, 80.0, 102.5, 0.25)])
    percentiles_df = durations.genre_listen_time_percentiles(
        plays, songs, [40, 41]
    ).filter("genre = 'Rock'")
    assert_rows_equal(percentiles_df, [("Rock", 40, 5, 60), ("Rock", 41, 5, 100)])


def test_high_volume_user_skews_only_pro_rata_share(spark, songs):
    plays_df = create_plays_df(
        spark,
        *["a s1 01 12:00:00 30"] * 3,
        "b s3 01 12:00:00 200",
        "b s1 01 12:00:00 29",
    )
    assert_rows_equal(
        artist_payout_shares(plays_df, songs),
        [("A", 3.0, 0.75, 0.5), ("B", 1.0, 0.25, 0.5)],
    )


def test_multi_genre_song_counts_per_genre_but_once_in_play_totals(spark, plays, songs):
    catalogue_df = songs.union(
        create_dataframe(spark, [("s1", "One", "A", "Jazz", None)], schemas.SONGS)
    )
    profile_df = listeners.listener_profiles(plays, catalogue_df).filter(
        "user_id = 'u1'"
    )
    assert_rows_equal(
        profile_df,
        [
            (
                "u1",
                2,
                2,
                300,
                1,
                2,
                march_date(1, 4, 59, 59),
                "Rock",
                1 / 3,
                math.log2(3),
            )
        ],
    )


def test_loyalty_vs_night_listening_metrics(plays, songs):
    users_df = listeners.loyalty_with_nights(plays, songs)
    density_df = listeners.loyalty_night_density(users_df).filter("user_count > 0")
    assert_rows_equal(density_df, [(5, 9, 1), (8, 2, 1), (9, 0, 2), (9, 9, 1)])
    expected_correlations = [
        ("Pop", 2, 0.9, 0.1, -1.0),
        ("Rock", 2, 0.75, 1.0, None),
        (None, 1, 1.0, 0.0, None),
    ]
    assert_rows_equal(
        listeners.loyalty_night_correlation(users_df), expected_correlations
    )
    overlap_df = listeners.segment_overlap(plays, songs).filter("user_count > 0")
    assert_rows_equal(
        overlap_df,
        [(False, False, True, 2), (True, False, False, 2), (True, False, True, 1)],
    )
    lift_df = listeners.night_owl_taste_lift(
        plays, songs, SegmentRules(min_night_plays=2)
    ).drop("mood")
    assert_rows_equal(
        lift_df, [("Pop", 6, 1, 11 / 12), ("Rock", 4, 1, 11 / 8), (None, 1, 0, 0.0)]
    )


def test_song_and_artist_metrics(plays, songs):
    assert_rows_equal(
        charts.artist_listen_stats(plays, songs), [("A", 11, 2, 4, 110.0, 5 / 11)]
    )
    assert_rows_equal(
        charts.top_songs_per_genre(plays, songs),
        [("Pop", 1, "s1", 6, 1.0), ("Rock", 1, "s2", 5, 1.0)],
    )
    assert_rows_equal(
        charts.find_heavy_hitter_songs(plays, min_share=0.5), [("s1", 6, 12)]
    )


def test_previous_rank_can_exceed_chart_size(spark):
    first_week_plays = [f"a s{number:02} 09 23:59:59 1" for number in range(1, 46)]
    plays_df = create_plays_df(
        spark,
        *first_week_plays,
        "a s45 10 00:00:00 1",
        "a s45 10 00:00:00 1",
        "b new 16 12:00:00 1",
    )
    second_week_df = (
        charts.weekly_song_chart(plays_df)
        .filter("day(week_start) = 10")
        .drop("week_start")
    )
    assert_rows_equal(second_week_df, [(1, "s45", 2, 1, 45), (2, "new", 1, 1, None)])


def test_streak_ties_resolve_to_earliest_and_peak_window_can_span_midnight(spark):
    night_plays_df = create_plays_df(
        spark,
        *[f"a s1 0{day} 04:59:59 1" for day in (1, 2, 2, 4, 5)],
        "a s1 03 05:00:00 1",
    )
    assert_rows_equal(night.night_streaks(night_plays_df), [("a", 4, 2, march_date(1))])
    evening_plays_df = create_plays_df(
        spark, "a s1 01 22:00:00 1", "a s1 02 02:59:59 1", "a s1 02 12:00:00 1"
    )
    assert_rows_equal(
        night.peak_listening_windows(evening_plays_df), [("a", 22, 2, 2 / 3)]
    )


def test_perfect_loyalty_needs_eleven_plays_to_pass_wilson_bound(spark, songs):
    loyalty_df = genres.genre_loyalty(
        create_daily_plays_df(spark, c=[1] * 11, b=[1] * 10, a=[1]), songs
    )
    assert_rows_equal(
        genres.loyal_users_by_wilson_bound(loyalty_df).select(
            "user_id", "loyalty_floor"
        ),
        [("c", 11 / (11 + 1.645**2))],
    )
    assert_rows_equal(
        genres.most_loyal_users(loyalty_df, 2).select("user_id"), [("a",), ("b",)]
    )


def test_gap_of_exactly_30_minutes_continues_session(spark):
    plays_df = create_plays_df(
        spark,
        "a s1 01 04:30:00 5",
        "a s3 01 05:00:00 5",
        "a s2 01 05:00:00 5",
        "a s1 01 05:30:01 7",
    )
    last_play_ts = march_date(1, 5, 30, 1)
    expected = [
        ("a", march_date(1, 4, 30), march_date(1, 5), 3, 1, 15),
        ("a", last_play_ts, last_play_ts, 1, 0, 7),
    ]
    assert_rows_equal(sessions.listening_sessions(plays_df), expected)
    next_songs_df = sessions.top_next_songs(sessions.count_song_transitions(plays_df))
    assert_rows_equal(next_songs_df, [("s1", 1, "s2", 1, 1.0), ("s2", 1, "s3", 1, 1.0)])


def test_reconciliation_counts_extra_plays_from_duplicate_catalogue_rows(plays, songs):
    played_songs = [
        ("s1", 2, 6, "repeated", 6),
        ("s2", 1, 5, "ok", 0),
        ("s9", 0, 1, "unknown", 0),
    ]
    expected = [*played_songs, ("s3", 1, 0, "unplayed", 0)]
    assert_rows_equal(
        catalogue.reconcile_catalogue(
            plays, songs.union(songs.filter("song_id = 's1'"))
        ),
        expected,
    )


def test_catalogue_version_is_valid_from_update_time_until_deletion(spark, songs):
    noon = march_date(1, 12)
    one_pm = march_date(1, 13)
    changes = [
        (1, noon, False, "Ska"),
        (2, noon, False, "Folk"),
        (3, one_pm, True, None),
    ]
    records = [
        (update_id, ts, "s1", is_deleted, None, None, genre, None)
        for update_id, ts, is_deleted, genre in changes
    ]
    updates_df = create_dataframe(spark, records, schemas.SONG_UPDATES)
    history_df = catalogue.catalogue_history(songs, updates_df).filter("song_id = 's1'")
    assert_rows_equal(
        history_df.select("valid_from", "valid_to", "genre"),
        [(None, noon, "Pop"), (noon, one_pm, "Folk")],
    )
    plays_df = create_plays_df(
        spark, "a s1 01 11:59:59 1", "a s1 01 12:00:00 2", "a s1 01 13:00:00 4"
    )
    as_of_df = catalogue.genre_plays_as_of(plays_df, songs, updates_df).drop(
        "play_date"
    )
    assert_rows_equal(as_of_df, [("Pop", 1, 1), ("Folk", 1, 2), (None, 1, 4)])


def test_log_file_validation_duplicate_detection_and_type_inference(spark):
    valid_lines = ["n,big,at", "1,2147483648,2025-03-01 00:00:00", "", '"2",1,']
    lines_by_path = {
        "d/a.csv": valid_lines,
        "d/old/part-0.csv": valid_lines,
        "d/wide.csv": ["x", "0.5", "1,2"],
        "d/blank.csv": [""],
    }
    lines_df = create_log_lines_df(spark, lines_by_path)
    expected_statuses = dict(
        zip(
            lines_by_path,
            [("read", None), ("ignored", None), ("broken", 3), ("empty", None)],
        )
    )
    report_df = log_files.file_report(lines_df).select(
        "file_path", "status", "first_bad_line"
    )
    assert_rows_equal(
        report_df, [(path, *status) for path, status in expected_statuses.items()]
    )
    assert_rows_equal(
        log_files.find_duplicate_files(lines_df), [("d/old/part-0.csv", "d/a.csv", 2)]
    )
    types_df = log_files.infer_column_types(
        lines_df.filter("file_path NOT LIKE '%old%'")
    ).drop("file_path")
    assert_rows_equal(
        types_df,
        [
            (1, "n", "int", 2),
            (2, "big", "bigint", 2),
            (3, "at", "timestamp", 1),
            (1, "x", "double", 1),
        ],
    )
