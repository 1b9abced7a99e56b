"""Tests for user erasure, result refresh, monthly recaps and data drift, using hand-computed examples."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from earshot import schemas
from earshot.jobs import analysis, erasure, refresh
from earshot.jobs.erasure import ErasureReport, ListenerStore
from earshot.operators.drift import compute_feed_drift
from earshot.operators.recaps import export_recaps, monthly_recaps
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    collect_rows,
    recorded_scans,
    stopped_after,
)


def create_user_requests_df(spark, *user_ids):
    return create_dataframe(
        spark, [(user_id,) for user_id in user_ids], "user_id string"
    )


def read_user_ids(directory):
    return {
        row.get("user_id")
        for path in directory.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    }


def test_erasure_removes_all_user_rows_and_is_idempotent_on_retry(
    spark, tmp_path, plays, songs
):
    store = ListenerStore(spark, str(tmp_path))
    store.store(plays, songs)
    assert store.erase(
        create_user_requests_df(spark, "u3", "u3", "U1", None, "nobody")
    ) == ErasureReport(users=1, plays=1)
    with stopped_after(ListenerStore, "_publish"):
        store.erase(create_user_requests_df(spark, "u2"))
    with stopped_after(erasure, "_overwrite"):
        store.erase(create_user_requests_df(spark, "u2"))
    store.store(plays, songs)
    assert store.erase(
        create_user_requests_df(spark, "u2", "u4", "u5")
    ) == ErasureReport(users=2, plays=3)

    remaining_songs = [("songs", "s1", 1, 100.0), ("songs", "s2", 2, 150.0)]
    assert_rows_equal(
        store.summary(),
        [("loyalty", "u1", 1, 0.5), ("night", "u1", 2, 1.0), *remaining_songs],
    )
    assert store.plays().count() == 3 and read_user_ids(tmp_path) == {"u1", None}


def test_refresh_publishes_new_version_atomically(spark, tmp_path, plays, songs):
    events_df = create_dataframe(
        spark, [(1, datetime(2025, 3, 9), "u6", "s3", None, 10)] * 2, schemas.PLAY_FEED
    )
    updates_df = create_dataframe(
        spark,
        [(1, datetime(2025, 3, 9), "s2", False, "Two", "A", "Pop", None)],
        schemas.SONG_UPDATES,
    )
    publisher = refresh.ResultPublisher(spark, str(tmp_path))
    initial_version = publisher.start(plays, songs, "first")
    initial_rows = {
        name: collect_rows(table) for name, table in publisher.read().items()
    }
    with stopped_after(refresh, "write_results"):
        publisher.refresh(events_df, updates_df)
    assert {
        name: collect_rows(table) for name, table in publisher.read().items()
    } == initial_rows

    changes_df = publisher.changes(
        initial_version, publisher.refresh(events_df, updates_df)
    )
    count_changes = [("u1", 1, 2), ("u2", 4, 5), ("u6", None, 1)]
    expected = [
        (name, *change)
        for name in (analysis.FAVORITES, analysis.LOYALTY)
        for change in count_changes
    ]
    expected += [
        (analysis.LOYAL_USERS, user_id, None, count)
        for user_id, _, count in count_changes
    ]
    assert_rows_equal(changes_df, [*expected, (analysis.SONG_STATS, "s3", None, 1)])


def test_song_totals_are_aggregated_once_and_recomputed_when_log_is_replaced(
    spark, tmp_path, plays, songs
):
    incomplete_plays = [
        ("u1", None, None, 8),
        (None, "s1", "", None),
        ("", "", None, None),
    ]
    events = [
        (event_id, datetime(2025, 3, 9), *play)
        for event_id, play in enumerate([*incomplete_plays, ("u6", "s1", None, 10)])
    ]
    publisher = refresh.ResultPublisher(spark, str(tmp_path))
    publisher.start(plays, songs, "first")
    with recorded_scans(spark, "log_sums") as scans:
        publisher.start(
            create_dataframe(spark, incomplete_plays * 2, schemas.PLAYS),
            songs,
            "second",
        )
        publisher.refresh(
            create_dataframe(spark, events * 2, schemas.PLAY_FEED),
            create_dataframe(spark, [], schemas.SONG_UPDATES),
        )
    assert sum("listen_seconds" in columns for columns in scans) == 1
    expected = [
        (None, None, None, 8.0, 3),
        ("s1", "One", "A", 10.0, 4),
        ("", None, None, None, 3),
    ]
    assert_rows_equal(publisher.read()[analysis.SONG_STATS], expected)


def test_recaps_count_discoveries_rank_tied_fans_equally_and_overwrite_exports(
    spark, tmp_path, plays, songs
):
    april_df = create_dataframe(
        spark,
        [("u1", song, "2025-04-01 00:00:00", 1) for song in ("s3", "s1")],
        schemas.PLAYS,
    )
    tie_df = create_dataframe(
        spark, [("u4", "s2", "2025-03-31 23:59:59", 1)], schemas.PLAYS
    )
    march = date(2025, 3, 1)
    expected = [
        ("u1", march, 2, 2, ["s1", "s2"], ["A"], 3, 2),
        ("u2", march, 5, 2, ["s1", "s2"], ["A"], 3, 1),
        ("u3", march, 1, 1, ["s9"], [], None, None),
        ("u4", march, 2, 1, ["s2"], ["A"], 3, 2),
        ("u1", date(2025, 4, 1), 2, 1, ["s1", "s3"], ["A", "B"], 1, 1),
    ]
    recaps_df = monthly_recaps(plays.union(april_df).union(tie_df), songs)
    assert_rows_equal(export_recaps(recaps_df, str(tmp_path)), expected)
    assert_rows_equal(
        export_recaps(recaps_df.filter("month(month_start) = 4"), str(tmp_path)),
        expected[-1:],
    )
    assert [partition_dir.name for partition_dir in tmp_path.glob("month=*")] == [
        "month=2025-04"
    ]


@pytest.mark.parametrize(("threshold", "top_artists"), [("-1", 3), ("10m", 0)])
def test_recaps_count_multi_artist_songs_once(
    spark, configured, threshold, top_artists
):
    song_artists = [
        ("duet", "B"),
        ("duet", "A"),
        ("duet", "A"),
        ("solo", "B"),
        ("solo", None),
        ("bare", None),
        (None, "C"),
    ]
    songs_df = create_dataframe(spark, song_artists, "song_id string, artist string")
    records = [
        ("u1", "duet", 3),
        ("u1", "duet", 3),
        ("u1", "solo", 3),
        ("u1", "bare", 3),
        ("u1", None, 3),
    ]
    records += [
        ("u1", "duet", 4),
        ("u1", "", 4),
        ("", "duet", 3),
        ("", "bare", 4),
        ("", "bare", 5),
    ]
    records += [(None, "duet", 3), ("u2", "duet", 13)]
    plays_df = create_dataframe(
        spark,
        [(*ids, f"2025-{month:02d}-09 12:00:00", None) for *ids, month in records],
        schemas.PLAYS,
    )
    expected = [
        (
            "u1",
            date(2025, 3, 1),
            4,
            3,
            ["duet", "bare", "solo"],
            ["B", "A"][:top_artists],
            2,
            1,
        ),
        ("u1", date(2025, 4, 1), 2, 1, ["", "duet"], ["A", "B"][:top_artists], 1, 1),
        ("", date(2025, 3, 1), 1, 1, ["duet"], ["A", "B"][:top_artists], 2, 2),
        ("", date(2025, 4, 1), 1, 1, ["bare"], [], None, None),
        ("", date(2025, 5, 1), 1, 0, ["bare"], [], None, None),
    ]
    with configured({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows_equal(
            monthly_recaps(plays_df, songs_df, top_artists=top_artists), expected
        )


def test_recaps_avoid_extra_scans_for_discoveries_and_artist_ranks(
    spark, plays, songs, without_broadcasts
):
    with recorded_scans(spark) as scans:
        monthly_recaps(plays, songs).collect()
    assert sum({"user_id", "song_id"} <= columns for columns in scans) == 2
    assert scans.count({"user_id", "month_start", "artist", "plays"}) == 1


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark, songs):
    baseline_df = create_dataframe(
        spark, [("u1", "s1", None, 1), ("u1", "s2", None, None)], schemas.PLAYS
    )
    feed_df = create_dataframe(spark, [("u2", "s1", "soon", 1)], schemas.PLAYS)
    half_overlap_drift = 1.5 - 0.75 * math.log2(3)
    expected = [
        ("user", 0.0, 0.0, 1.0, 1.0),
        ("hour", 1.0, 1.0, 0.0, 0.0),
        ("duration", 0.5, 0.0, 0.0, half_overlap_drift),
    ]
    expected += [
        (feature, 0.0, 0.0, 0.0, half_overlap_drift) for feature in ("song", "genre")
    ]
    assert_rows_equal(compute_feed_drift(baseline_df, feed_df, songs), expected)
    assert_rows_equal(
        compute_feed_drift(baseline_df, feed_df.limit(0), songs),
        [(feature, None, None, None, None) for feature, *_ in expected],
    )
