"""Tests for the streaming jobs with duplicate delivery, out-of-order events and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earshot import schemas
from earshot.cli import run
from earshot.queries import feed as statements
from earshot.settings import SegmentRules
from earshot.sources.tables import read_plays, read_songs
from earshot.streaming.activity import HourlyActivity, TrendingSongs
from earshot.streaming.feed import read_feed
from earshot.streaming.landing import EnrichedPlays, LatePlayRouting
from earshot.streaming.listeners import GenreLoyalty, ListeningSessions, NightOwlAlerts
from tests import awkward
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    connect_duckdb,
    create_dataframe,
    corrupt_files,
)

EXPECTED_SQL = {
    EnrichedPlays: statements.STREAM_ENRICHED_PLAYS_SQL,
    HourlyActivity: statements.STREAM_HOURLY_ACTIVITY_SQL,
    GenreLoyalty: statements.STREAM_GENRE_LOYALTY_SQL,
    LatePlayRouting: statements.STREAM_LATE_PLAY_ROUTING_SQL,
    TrendingSongs: statements.STREAM_TRENDING_SONGS_SQL,
    NightOwlAlerts: statements.STREAM_NIGHT_OWL_ALERTS_SQL,
    ListeningSessions: statements.STREAM_LISTENING_SESSIONS_SQL,
}


def write_input_batches(input_dir, *batches):
    for index, events in enumerate(batches):
        pq.write_table(
            create_arrow_table(events, schemas.PLAY_FEED),
            input_dir / f"{index}.parquet",
        )
    return str(input_dir)


def create_play_feed_df(spark, *times):
    records = [
        (event_id, datetime(2025, 3, 9), "u1", "s1", f"2025-03-01 {time}", 10)
        for event_id, time in enumerate(times)
    ]
    return create_dataframe(spark, records, schemas.PLAY_FEED)


@pytest.fixture(scope="module")
def resumed_jobs(spark, awkward_dir, tmp_path_factory):
    """Interrupt each job after it writes its second batch but before Spark commits it, then resume the job."""
    shuffled_events = awkward.tables()["play_feed"]
    input_dir = write_input_batches(
        tmp_path_factory.mktemp("inbox"),
        shuffled_events[0::3],
        shuffled_events[1::3],
        shuffled_events[2::3],
    )
    job_dirs = {
        job_cls: str(tmp_path_factory.mktemp("job")) for job_cls in EXPECTED_SQL
    }

    def create_job(job_cls):
        needs_songs = job_cls in (EnrichedPlays, HourlyActivity, GenreLoyalty)
        job = (
            job_cls(spark, job_dirs[job_cls], read_songs(spark, awkward_dir))
            if needs_songs
            else job_cls(spark, job_dirs[job_cls])
        )
        if job_cls is GenreLoyalty:
            job.initialize(read_plays(spark, awkward_dir))
        return job

    def interrupt_and_resume(job_cls):
        failing_job = create_job(job_cls)

        def apply_and_interrupt(events, load_id):
            job_cls.apply(failing_job, events, load_id)
            if load_id == 2:
                raise InterruptedError("stopped by the test")

        failing_job.apply = apply_and_interrupt
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            failing_job.catch_up(read_feed(spark, input_dir, max_files_per_batch=1))
        resumed_job = create_job(job_cls)
        resumed_job.catch_up(read_feed(spark, input_dir, max_files_per_batch=1))
        return resumed_job

    with ThreadPoolExecutor(4) as pool:
        return {
            job_cls: pool.submit(interrupt_and_resume, job_cls)
            for job_cls in EXPECTED_SQL
        }


@pytest.mark.parametrize("kind", EXPECTED_SQL)
def test_resumed_job_does_not_drop_or_duplicate_events(resumed_jobs, awkward_dir, kind):
    expected = connect_duckdb(awkward_dir).sql(EXPECTED_SQL[kind])
    assert_rows_equal(
        resumed_jobs[kind].result().read().select(*expected.columns),
        expected.fetchall(),
    )


def test_night_owl_alert_fires_once_and_metrics_keep_updating(spark, tmp_path):
    job = NightOwlAlerts(spark, str(tmp_path), SegmentRules(min_night_plays=2))
    for load_id, times in enumerate(
        [["03:00:00", "05:00:00"], ["04:00:00"], ["01:00:00"]], 1
    ):
        job.apply(create_play_feed_df(spark, *times), load_id)
    assert_rows_equal(job.alerts.read(), [("u1", 2, datetime(2025, 3, 1, 4), 2)])
    assert_rows_equal(job.read(), [("u1", 3, datetime(2025, 3, 1, 3))])


def test_late_plays_merge_sessions_and_update_session_start(spark, tmp_path):
    job = ListeningSessions(spark, str(tmp_path))
    job.apply(create_play_feed_df(spark, "10:00:00", "11:00:00", "11:30:01"), 1)
    assert job.read().count() == 3
    job.apply(create_play_feed_df(spark, "10:30:00", "09:45:00"), 2)
    assert_rows_equal(
        job.read().select("session_start", "play_count"),
        [(datetime(2025, 3, 1, 9, 45), 4), (datetime(2025, 3, 1, 11, 30, 1), 1)],
    )
    assert job.sessions.written_by(2).count() == 1


def create_events_df(spark, *plays):
    """Create ten-second play events in March 2025 from (user, song, 'day time') tuples."""
    received_at = datetime(2025, 3, 9)
    records = [
        (event_id, received_at, user, song, f"2025-03-{time}", 10)
        for event_id, (user, song, time) in enumerate(plays)
    ]
    return create_dataframe(spark, records, schemas.PLAY_FEED)


def test_session_extends_past_midnight_without_reading_previous_day(spark, tmp_path):
    job = ListeningSessions(spark, str(tmp_path))
    job.apply(create_events_df(spark, ("u1", "s1", "01 23:45:00")), 1)
    restore_files = corrupt_files(tmp_path.glob("sessions/days/*/*/*.parquet"))
    job.apply(create_events_df(spark, ("u1", "s1", "02 00:15:00")), 2)
    restore_files()
    assert_rows_equal(
        job.read(),
        [("u1", datetime(2025, 3, 1, 23, 45), datetime(2025, 3, 2, 0, 15), 2, 1, 20)],
    )


def test_two_batches_match_hand_computed_results(spark, tmp_path, songs):
    first_batch = create_events_df(
        spark, ("u1", "s1", "01 05:59:59"), ("u1", "s9", "01 06:00:00")
    )
    second_batch = create_events_df(
        spark,
        ("u1", "s2", "01 05:00:00"),
        (None, "s2", "01 05:10:00"),
        ("u2", "s1", "soon"),
    )

    def run_batches(job):
        job.apply(first_batch, 1)
        job.apply(second_batch, 2)
        return job.read()

    enriched_df = run_batches(EnrichedPlays(spark, f"{tmp_path}/a", songs)).selectExpr(
        "user_id", "title", "hour(ts)"
    )
    assert_rows_equal(
        enriched_df,
        [
            ("u1", "One", 5),
            ("u1", None, 6),
            ("u1", "Two", 5),
            (None, "Two", 5),
            ("u2", "One", None),
        ],
    )
    five_am = datetime(2025, 3, 1, 5)
    six_am = datetime(2025, 3, 1, 6)
    expected_hourly = [
        (five_am, "Pop", 1, 10),
        (five_am, "Rock", 2, 20),
        (six_am, None, 1, 10),
    ]
    assert_rows_equal(
        run_batches(HourlyActivity(spark, f"{tmp_path}/b", songs)), expected_hourly
    )
    expected_loyalty = [("u1", "Rock", 1, 3, 1 / 3), ("u2", "Pop", 1, 1, 1.0)]
    assert_rows_equal(
        run_batches(GenreLoyalty(spark, f"{tmp_path}/c", songs)), expected_loyalty
    )
    window_starts = [
        datetime(2025, 2, 28, 6),
        datetime(2025, 2, 28, 12),
        datetime(2025, 2, 28, 18),
        datetime(2025, 3, 1),
    ]
    expected_trending = [
        *[(start, 1, "s2", 2) for start in window_starts],
        (six_am, 1, "s9", 1),
    ]
    assert_rows_equal(
        run_batches(TrendingSongs(spark, f"{tmp_path}/d", n=1)), expected_trending
    )


def test_catch_up_raises_when_tables_exist_without_checkpoint(
    spark, tmp_path, tmp_path_factory
):
    job = LatePlayRouting(spark, str(tmp_path))
    job.process(create_play_feed_df(spark, "10:00:00"), batch_id=0)
    with pytest.raises(ValueError, match="checkpoint is gone"):
        job.catch_up(read_feed(spark, str(tmp_path_factory.mktemp("inbox"))))


def test_each_route_partition_contains_all_event_columns(spark, tmp_path_factory):
    input_dir = write_input_batches(
        tmp_path_factory.mktemp("inbox"), awkward.tables()["play_feed"]
    )
    output_dir = tmp_path_factory.mktemp("out")
    assert (
        run(["follow", "late-plays", "--inbox", input_dir, "--out", str(output_dir)])
        == 0
    )
    for route in ("on_time", "late", "future", "untimed"):
        assert set(schemas.PLAY_FEED.names) < set(
            spark.read.parquet(f"{output_dir}/routes/route={route}").columns
        )
