"""Test upserts, idempotent replays and failure recovery for tables maintained by batch loads."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.times import from_epoch_seconds
from earshot.jobs import maintenance
from earshot.queries.index import all_queries, result_sql
from earshot.sources.keyed import BucketedTable, DailyTable, KeyedTable
from earshot.sources.stored import EventLedger, split_into_loads
from tests import awkward, example
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    create_dataframe,
    corrupt_files,
    collect_rows,
    stopped_after,
    write_tables,
)

COUNTS_SCHEMA = "name string, n bigint"


def feed(spark, *events):
    """Build a play feed DataFrame from (event ID, day received, play timestamp) tuples."""
    records = [
        (event_id, datetime(2025, 3, day), "u1", "s1", played_at, 10)
        for event_id, day, played_at in events
    ]
    return create_dataframe(spark, records, schemas.PLAY_FEED)


def test_keyed_table_sums_by_key_across_replays_and_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["name"], snapshot_every=2)
    for load_id in (0, 1, 1, 2, 2, 3, 0):
        table.add(
            create_dataframe(spark, [(None, 1), (f"k{load_id}", 5)], COUNTS_SCHEMA),
            load_id,
        )
    assert list(tmp_path.glob("snapshot-*"))
    assert_rows_equal(
        table.read(), [(None, 4), ("k0", 5), ("k1", 5), ("k2", 5), ("k3", 5)]
    )
    assert_rows_equal(table.read(before=2), [(None, 2), ("k0", 5), ("k1", 5)])
    assert_rows_equal(table.written_by(3), [(None, 4), ("k3", 5)])


def test_deleted_key_is_absent_until_reinserted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["name"])
    table.upsert(create_dataframe(spark, [("a", 1), ("b", 1)], COUNTS_SCHEMA), 0)
    table.upsert(
        create_dataframe(
            spark,
            [("a", 1, True), ("b", None, False)],
            f"{COUNTS_SCHEMA}, is_removed boolean",
        ),
        1,
    )
    assert_rows_equal(table.read(), [("b", None)])
    table.upsert(create_dataframe(spark, [("a", 3)], COUNTS_SCHEMA), 2)
    assert_rows_equal(table.read(), [("a", 3), ("b", None)])


def test_uncommitted_load_is_invisible_and_rewritten_on_retry(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["name"])
    table.upsert(create_dataframe(spark, [("half", 1)], COUNTS_SCHEMA), 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert table.read().isEmpty()
    table.upsert(create_dataframe(spark, [("whole", 2)], COUNTS_SCHEMA), 0)
    assert_rows_equal(table.read(), [("whole", 2)])


def test_out_of_order_load_is_rejected(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["name"])
    table.upsert(create_dataframe(spark, [("a", 1)], COUNTS_SCHEMA), 2)
    with pytest.raises(ValueError, match="too late"):
        table.upsert(create_dataframe(spark, [("a", 5)], COUNTS_SCHEMA), 1)


def test_unaffected_day_partitions_are_not_read_or_rewritten(spark, tmp_path):
    df = spark.range(96).select(
        from_epoch_seconds(3600 * (F.col("id") - 24)).alias("at"), F.lit(1).alias("n")
    )
    table = DailyTable(
        spark, str(tmp_path), "at timestamp_ntz, n bigint", ["at"], snapshot_every=2
    )
    table.add(df, 0)
    restore_files = corrupt_files(tmp_path.glob("days/day_no=[012]/*/*.parquet"))
    for load_id in (1, 2, 2, 3):
        table.add(df.filter("day(at) = 31 AND hour(at) < 2"), load_id)
    table.add(df.filter("false"), 4)
    restore_files()
    assert [
        path.parent.name for path in tmp_path.glob("days/*/version=snapshot-*")
    ] == ["day_no=-1"]
    assert_rows_equal(table.read().groupBy("n").count(), [(1, 94), (4, 2)])


def test_bucketed_table_lookup_does_not_shuffle_stored_rows(
    spark, tmp_path, without_broadcasts
):
    table = BucketedTable(
        spark, str(tmp_path / "it's here"), COUNTS_SCHEMA, ["name"], snapshot_every=2
    )
    for load_id, num_keys in [(0, 1000), (1, 3), (2, 2), (2, 2), (3, 1)]:
        table.add(
            spark.range(num_keys).selectExpr("string(id) AS name", "1L AS n"), load_id
        )
    matched = table.matching(spark.range(4).selectExpr("string(id) AS name"), before=4)
    assert_rows_equal(matched, [("0", 4), ("1", 3), ("2", 2), ("3", 1)])
    *above_scans, _ = get_final_plan(matched).split("FileScan")
    assert len(above_scans) == 2 and not any(
        "Exchange" in fragment.rpartition("HashJoin")[2] for fragment in above_scans
    )
    assert table.read().count() == 1000 and not spark.catalog.listTables()


def test_ledger_deduplicates_events_across_loads_and_replays_idempotently(
    spark, tmp_path
):
    ledger = EventLedger(spark, str(tmp_path))
    loads = {
        1: feed(spark, (1, 1, None), (1, 1, None), (2, 2, None)),
        2: feed(spark, (1, 1, None), (3, 9, None)),
    }
    for load_id, expected in [
        (1, [(1,), (2,)]),
        (2, [(3,)]),
        (2, [(3,)]),
        (1, [(1,), (2,)]),
    ]:
        assert_rows_equal(
            ledger.take(loads[load_id], load_id).select("event_id"), expected
        )


def test_split_into_loads_covers_each_row_once_including_boundary_values(spark):
    values = [(-(2**63),), (0,), (0,), (2**63 - 1,), (None,)]
    loads = split_into_loads(create_dataframe(spark, values, "id bigint"), "id", 3)
    assert_rows_equal([row for load in loads for row in collect_rows(load)], values)
    assert not any(load.isEmpty() for load in loads)


def test_stale_update_does_not_overwrite_newer_update_or_delete(spark, tmp_path, songs):
    def create_updates(*changes):
        records = [
            (
                update_id,
                datetime(2025, 1, day),
                song_id,
                is_removed,
                None,
                None,
                genre,
                None,
            )
            for update_id, day, song_id, is_removed, genre in changes
        ]
        return create_dataframe(spark, records, schemas.SONG_UPDATES)

    catalogue = maintenance.StoredCatalogue(spark, str(tmp_path))
    catalogue.initialize(songs, "first")
    catalogue.merge(
        create_updates((1, 5, "s1", True, None), (2, 5, "s2", False, "New"))
    )
    for _ in range(2):
        catalogue.merge(
            create_updates(
                (3, 4, "s1", False, "Old"),
                (4, 4, "s2", False, "Old"),
                (5, 1, "s4", False, "Ska"),
            )
        )
    expected = [("s2", "New", 2), ("s3", "Jazz", None), ("s4", "Ska", 5)]
    assert_rows_equal(
        catalogue.read().select("song_id", "genre", "update_id"), expected
    )


def test_refresh_writes_only_changed_favorites(spark, tmp_path, plays, songs):
    favorites = maintenance.StoredFavorites(spark, str(tmp_path))
    favorites.refresh(plays, songs)
    favorites.refresh(
        plays,
        create_dataframe(
            spark, [("s1", None, None, "Rock", None), *example.SONGS[1:]], schemas.SONGS
        ),
    )
    assert_rows_equal(
        favorites.table.written_by(1),
        [("u1", "Rock", 2), ("u2", "Rock", 5), ("u5", "Rock", 1)],
    )
    assert_rows_equal(
        favorites.switched_in(1),
        [("u2", "Pop", 4, "Rock", 5), ("u5", "Pop", 1, "Rock", 1)],
    )


def test_song_stats_ignore_replays_and_duplicates_in_later_loads(
    spark, tmp_path, plays
):
    stats = maintenance.StoredSongStats(spark, str(tmp_path))
    stats.initialize(plays, "first")
    for events in [[(1, 1, None)], [(1, 1, None)], [(1, 1, None), (2, 1, None)]]:
        stats.merge(feed(spark, *events))
    stats.initialize(
        plays.filter(F.raise_error("the same log must not be read again").isNull()),
        "first",
    )
    assert_rows_equal(stats.read().filter("song_id = 's1'"), [("s1", 8, 2, 60.0)])


def test_backfill_overwrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, plays
):
    daily = maintenance.StoredDailyActivity(spark, str(tmp_path))
    daily.initialize(plays, "first")
    files_before = set(tmp_path.glob("daily/*/*.parquet"))
    late_events = feed(
        spark, (1, 20, "2025-03-01 01:00:00"), (2, 20, "2025-03-19 12:00:00")
    )

    with stopped_after(maintenance, "overwrite_partitions"):
        daily.merge(late_events)
    daily.merge(late_events)
    daily.merge(
        feed(spark, (1, 20, "2025-03-01 01:00:00"), (3, 21, "2025-03-01 09:00:00"))
    )
    daily.initialize(plays, "first")
    daily.merge(late_events)

    expected = [(date(2025, 3, 1), "u1", 4, 3, 2), (date(2025, 3, 19), "u1", 1, 0, 1)]
    assert_rows_equal(daily.read().filter("user_id = 'u1'"), expected)
    assert {path.parent.name for path in files_before if not path.exists()} == {
        "play_date=2025-03-01"
    }


@pytest.mark.parametrize(
    ("name", "stop"),
    [
        ("incremental_song_stats", (EventLedger, "take", 2)),
        ("incremental_song_stats", (KeyedTable, "upsert", 3)),
        ("late_play_backfill", (maintenance, "write_once", 2)),
        ("catalogue_upsert", (KeyedTable, "upsert", 2)),
        ("favorites_changed_by_updates", (KeyedTable, "upsert", 2)),
        ("results_refresh_job", (KeyedTable, "upsert", 1)),
    ],
)
def test_full_rerun_after_interrupted_partial_run_matches_fresh_run(
    spark, tmp_path, name, stop
):
    query = all_queries()[name]
    full_tables = awkward.tables()
    output_dir = str(tmp_path / "out")
    with stopped_after(*stop):
        query(
            spark,
            write_tables(
                tmp_path, {table: rows[::2] for table, rows in full_tables.items()}
            ),
            output_dir,
        )
    result = query(spark, write_tables(tmp_path, full_tables), output_dir)
    assert_matches_sql(
        result.columns, collect_rows(result), result_sql(query), tmp_path
    )
