"""Test skew handling, windowing, materialization and the physical plans of the analyses."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from earshot.operators import genres, listeners, night, sessions
from earshot.operators.audience import (
    genre_mood_hour_cube,
    peak_concurrent_plays,
    simultaneous_listening,
)
from earshot.operators.durations import song_listen_time_spread
from earshot.operators.prepare import enrich_plays
from earshot.operators.songs import artist_listen_stats, top_songs_per_genre
from earshot.plans import workspace
from earshot.plans.ordered import with_next_row, with_running_total
from earshot.plans.skew import (
    hot_keys_from_counts,
    copartition_for_join,
    fan_out_join,
    hot_key_salt_count,
    lookup_join,
    prefilter_by_keys,
)
from earshot.sources.tables import read_plays, read_songs
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    create_dataframe,
    collect_rows,
    get_physical_plan,
)


@pytest.fixture
def log(spark, small_dir):
    return read_plays(spark, small_dir)


@pytest.fixture
def catalogue(spark, small_dir):
    return read_songs(spark, small_dir)


def find_plays_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "plays.parquet" in line
    ]


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, configured, without_broadcasts, hot_key
):
    df = spark.range(0, 90_000, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup = spark.range(90_000).selectExpr("id AS key", "-id AS value")
    with configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    ):
        joined = lookup_join(df, lookup, "key").select(F.spark_partition_id(), "value")
        partition_sizes = Counter(
            partition_id for partition_id, _ in collect_rows(joined)
        )
    assert sum(partition_sizes.values()) == 90_000
    assert max(partition_sizes.values()) < 0.1 * 90_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, without_broadcasts, how):
    df = spark.range(6000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id % 50 END AS key", "id"
    )
    lookup = create_dataframe(
        spark, [(2, "a"), (2, "b"), (3, "c"), (None, "d")], "key bigint, value string"
    )
    salted = lookup_join(df, lookup, "key", how)
    assert "_salt" in get_physical_plan(salted)
    assert_rows_equal(salted, collect_rows(df.join(lookup, "key", how)))


def test_salted_join_is_correct_after_shuffle_output_loss(
    spark, configured, without_broadcasts
):
    df = (
        spark.range(30_000)
        .repartition(8, "id")
        .selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with configured({"spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(df, spark.range(30_000).toDF("key"), "key", "inner").rdd
        collected_ids = []
        for partitions in ([0, 1, 2, 3], [4, 5, 6, 7]):
            collected_ids += spark.sparkContext.runJob(
                joined, lambda rows: [row.id for row in rows], partitions
            )
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(collected_ids) == list(range(30_000))


def test_hot_key_detection_is_deterministic(spark):
    borderline_keys = spark.range(160_000).selectExpr("id % 16 AS key")
    assert (
        len({str(hot_key_salt_count(borderline_keys, ["key"])) for _ in range(3)}) == 1
    )


def test_copartitioned_join_shuffles_each_side_once_and_bounds_partition_size(
    spark, without_broadcasts
):
    df = spark.range(40_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id % 1000 AS partner"
    )
    df, lookup, join_keys = copartition_for_join(
        df, spark.range(40_000).toDF("key"), "key", "partner", rows_per_task=2000
    )
    with_counts = df.selectExpr(
        "*", f"count(*) OVER (PARTITION BY {', '.join(join_keys)}, partner) AS n"
    )
    joined = lookup_join(with_counts, lookup, join_keys, hot_keys={}).select(
        F.spark_partition_id(), "n"
    )
    assert get_final_plan(joined).count("Exchange") == 2
    partition_ids, counts = zip(*joined.collect())
    assert len(partition_ids) == 40_000 and max(counts) == 14
    assert max(Counter(partition_ids).values()) < 4000


def test_hot_keys_from_counts_returns_exact_shares(spark):
    rare_keys = [(f"s{i}", 1) for i in range(50)]
    counts = workspace.materialize(
        create_dataframe(
            spark, [("hit", 30), (None, 20), *rare_keys], "key string, n bigint"
        )
    )
    assert hot_keys_from_counts(counts, "key", "n") == {"hit": 0.3, None: 0.2}
    assert hot_keys_from_counts(counts.limit(0), "key", "n") == {}


def test_salt_count_uses_known_hot_key_shares_without_scanning_input(spark):
    unreadable = spark.range(1).selectExpr(
        "string(raise_error('was read')) AS name", "id AS number"
    )
    salt_count = hot_key_salt_count(
        unreadable, ["name", "number"], {("a", 1): 0.5, (None, 2): 0.1, ("b", 3): 0.01}
    )
    keys = create_dataframe(
        spark, [("a", 1), (None, 2), ("b", 3), ("a", 4)], "name string, number bigint"
    )
    assert_rows_equal(
        keys.select("number", salt_count), [(1, 32), (2, 8), (3, 1), (4, 1)]
    )
    assert hot_key_salt_count(unreadable, ["name"], {}) is None
    with pytest.raises(ValueError, match="share"):
        hot_key_salt_count(unreadable, ["name"], {"a": 30})


def test_inaccurate_hot_keys_do_not_drop_plays(log, catalogue, without_broadcasts):
    enriched = enrich_plays(
        log, catalogue, hits={"trk_2": 0.3, None: 0.2, "never played": 0.4}
    )
    assert "_salt" in get_physical_plan(enriched)
    assert_rows_equal(
        enriched,
        collect_rows(log.join(catalogue, "song_id", "left").select(*enriched.columns)),
    )


def test_salted_fan_out_join_keeps_each_unmatched_key_once(spark, without_broadcasts):
    key_expr = "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN 3 END AS key"
    right = spark.range(0, 6000, 1, 2).selectExpr(key_expr, "'copy' AS value")
    left = create_dataframe(spark, [(2,), (4,), (None,)], "key int")
    salted = fan_out_join(left, right, "key")
    assert "_salt" in get_physical_plan(salted)
    assert_rows_equal(salted, [(2, "copy")] * 2000 + [(4, None), (None, None)])


def test_fan_out_join_with_skew_on_both_sides_matches_unsalted_join(
    spark, without_broadcasts
):
    left = spark.range(300).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN id END AS key", "id AS a"
    )
    right = spark.range(200).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 6 WHEN 2 THEN id END AS key", "id AS b"
    )
    assert_rows_equal(
        fan_out_join(left, right, "key"), collect_rows(left.join(right, "key", "left"))
    )


def test_prefilter_applies_only_to_large_table_with_small_batch(spark, configured):
    large = spark.range(10_000)
    small = spark.range(9_998, 10_003)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert_rows_equal(prefilter_by_keys(large, small, "id"), [(9_998,), (9_999,)])
        assert (
            prefilter_by_keys(large, large, "id") is large
            and prefilter_by_keys(small, small, "id") is small
        )


def test_range_partitioned_windows_match_full_group_sort(spark, configured):
    rng = random.Random(2)
    groups = {
        key: sorted(rng.sample(range(-500, 500), 120))
        for key in (None, "null", "", "a")
    }
    df = create_dataframe(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value bigint",
    )
    range_bucket = F.floor(F.col("value") / 20)

    skewed_keys = spark.range(9000).selectExpr(
        "array(NULL, 'null', 'a')[id % 3] AS key"
    )
    with configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    ):
        with_next = with_next_row(
            df, ["key"], ["value"], skewed_like=skewed_keys
        ).select("key", "value", "next.value")
    expected_pairs = [
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(values, [*values[1:], None])
    ]
    assert_rows_equal(with_next, expected_pairs)

    running_totals = with_running_total(
        df, ["key"], range_bucket, ["value"], F.col("value")
    )
    expected_totals = [
        (key, value, cumulative_sum, sum(values))
        for key, values in groups.items()
        for value, cumulative_sum in zip(values, itertools.accumulate(values))
    ]
    assert_rows_equal(running_totals, expected_totals)


def test_same_second_burst_is_sorted_in_balanced_partitions(spark, configured):
    burst = spark.range(20_000).selectExpr("'u1' AS key", "0 AS second", "id AS song")
    with configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    ):
        with_next = with_next_row(burst, ["key"], ["second", "song"], skewed_like=burst)
    assert with_next.where("next.song = song + 1").count() == 19_999
    rows_per_file = (
        spark.read.parquet(*with_next.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert rows_per_file.where("count > 4000").isEmpty()


def test_catalogue_is_broadcast_only_below_threshold(log, catalogue, configured):
    assert "BroadcastHashJoin" in get_physical_plan(
        genres.genre_loyalty(log, catalogue)
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "100"}):
        plan = get_physical_plan(genres.genre_loyalty(log, catalogue))
    assert "Broadcast" not in plan and "_salt" in plan


@pytest.mark.parametrize(
    ("analysis", "columns"),
    [
        (genres.genre_loyalty, "user_id:string,song_id:string"),
        (
            lambda plays, _: night.night_owls_by_share(plays),
            "user_id:string,timestamp:string",
        ),
        (
            lambda plays, _: night.night_count_histogram(night.night_profile(plays)),
            "user_id:string,timestamp:string",
        ),
        (lambda plays, _: night.plays_by_hour(plays), "timestamp:string"),
        (
            lambda plays, _: song_listen_time_spread(plays),
            "song_id:string,duration_sec:int",
        ),
        (
            lambda plays, _: peak_concurrent_plays(plays),
            "timestamp:string,duration_sec:int",
        ),
        (
            lambda plays, _: simultaneous_listening(plays),
            "user_id:string,timestamp:string,duration_sec:int",
        ),
        (
            listeners.loyalty_with_nights,
            "user_id:string,song_id:string,timestamp:string",
        ),
        (artist_listen_stats, "user_id:string,song_id:string,duration_sec:int"),
        (
            genre_mood_hour_cube,
            "user_id:string,song_id:string,timestamp:string,duration_sec:int",
        ),
    ],
)
def test_plays_are_scanned_once_with_column_pruning_and_no_python_udfs(
    log, catalogue, analysis, columns
):
    plan = get_final_plan(analysis(log, catalogue))
    (scan,) = find_plays_scans(plan)
    assert f"ReadSchema: struct<{columns}>" in scan
    assert plan.count("try_cast(timestamp") == columns.count("timestamp")
    assert not any(
        node in plan for node in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )


def test_listener_profiles_scan_plays_twice(log, catalogue, without_broadcasts):
    assert (
        len(
            find_plays_scans(
                get_final_plan(listeners.listener_profiles(log, catalogue))
            )
        )
        == 2
    )


def test_wide_catalogue_is_not_broadcast_despite_small_compressed_size(spark):
    wide_lookup = workspace.materialize(
        spark.range(5000).selectExpr("id AS key", "repeat('la', 5000) AS title")
    )
    df = spark.range(10**7).selectExpr("id % 5000 AS key")
    assert "Broadcast" in get_physical_plan(df.join(wide_lookup, "key", "left"))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, wide_lookup, "key")
    ) + get_physical_plan(fan_out_join(df, wide_lookup, "key"))
    assert "Broadcast" in get_physical_plan(
        lookup_join(df, wide_lookup.select("key"), "key")
    )


def test_global_running_total_shuffles_only_block_totals_to_single_partition(spark):
    running_totals = with_running_total(
        spark.range(-9000, 9000), [], F.col("id"), ["id"], F.lit(1), doubled=F.lit(2)
    )
    assert_rows_equal(
        running_totals,
        [(i, i + 9001, 18_000, 2 * (i + 9001)) for i in range(-9000, 9000)],
    )
    lines = get_physical_plan(running_totals).splitlines()
    exchange_inputs = [
        child for line, child in zip(lines, lines[1:]) if "SinglePartition" in line
    ]
    assert exchange_inputs and all(
        "keys=[_block" in line and "_part" not in line for line in exchange_inputs
    )


def test_with_next_row_preserves_duplicates_for_hot_key(spark, configured):
    df = spark.range(0, 6000, 1, 12).selectExpr("'u1' AS key", "id % 2 AS value")
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with_next = with_next_row(df, ["key"], ["value"], skewed_like=df).select(
            "value", "next.value"
        )
    assert Counter(collect_rows(with_next)) == {
        (0, 0): 2999,
        (0, 1): 1,
        (1, 1): 2999,
        (1, None): 1,
    }


def test_top_n_limit_is_applied_before_shuffle(log, catalogue):
    for ranking in (
        top_songs_per_genre(log, catalogue),
        sessions.top_next_songs(sessions.count_song_transitions(log)),
    ):
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in get_physical_plan(ranking).splitlines()
        )
    assert "TakeOrderedAndProject" in get_physical_plan(
        night.top_night_owls(night.night_profile(log))
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    materialized, metrics = workspace.materialize_measured(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert all(
        workspace.get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized.inputFiles()
    )


def test_cleanup_deletes_temp_files_but_keeps_step_result_and_external_input(
    spark, tmp_path
):
    source = workspace.save_parquet(spark.range(5), str(tmp_path))
    temp_files = []

    def run_step():
        temp_files.extend((intermediate := workspace.materialize(source)).inputFiles())
        return intermediate

    result = workspace.materialize_step(run_step)
    workspace.release(source)
    assert source.count() == result.count() == 5
    assert temp_files and not any(
        workspace.files.exists(spark, path) for path in temp_files
    )


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.get_shared_folder(cluster_session) == "hdfs:///shared"
