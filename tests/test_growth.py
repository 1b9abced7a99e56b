"""Test shuffle size and rows per partition when no table is small enough to broadcast."""

from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest

from earshot.models.embeddings import song_embeddings
from earshot.models.recommendations import recommend_songs
from earshot.operators import similarity
from earshot.operators.prepare import join_weighted_attributes
from earshot.operators.song_graph import song_pagerank
from earshot.plans import workspace

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the test's shuffle bytes after each table is saved: newly written (``made``) and still on disk (``kept``)."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def save_parquet_spy(df, path):
        saved_df = original_save(df, path)
        current_sizes = get_shuffle_file_sizes()
        metrics.made.append(
            sum(current_sizes[file] for file in current_sizes.keys() - seen_files)
        )
        metrics.kept.append(
            sum(current_sizes[file] for file in current_sizes.keys() - initial_files)
        )
        seen_files.update(current_sizes)
        return saved_df

    metrics = SimpleNamespace(made=[], kept=[])
    original_save = workspace.save_parquet
    initial_files = set(get_shuffle_file_sizes())
    seen_files = set(initial_files)
    monkeypatch.setattr(workspace, "save_parquet", save_parquet_spy)
    return metrics


def generate_random_transitions(spark, num_songs, num_rows):
    id_exprs = [
        f"concat('s', pmod(hash(id, '{column}'), {num_songs})) AS {column}"
        for column in ("song_id", "next_song_id")
    ]
    return spark.range(num_rows).selectExpr(*id_exprs, "1 + id % 3 AS move_count")


def test_embedding_iterations_do_not_accumulate_shuffle_files(spark, shuffled):
    assert (
        song_embeddings(generate_random_transitions(spark, 1000, 10_000)).count()
        == 1000
    )
    total_edge_vector_bytes = 2 * 10_000 * 32 * 8
    assert max(shuffled.kept) < total_edge_vector_bytes


def generate_random_plays(spark, num_users, num_songs, num_rows):
    return spark.range(num_rows).selectExpr(
        f"concat('u', id % {num_users}) AS user_id",
        f"concat('s', pmod(hash(id), {num_songs})) AS song_id",
        f"string(timestampadd(MINUTE, id DIV {num_users}, TIMESTAMP_NTZ'2024-03-01 00:00:00')) AS timestamp",
    )


def test_recommendation_shuffle_bytes_per_play_are_bounded(spark, shuffled):
    recommendations_df = workspace.materialize(
        recommend_songs(generate_random_plays(spark, 1000, 2000, 40_000))
    )
    assert recommendations_df.count() == 10 * 1000
    assert sum(shuffled.made) / 40_000 < 280


def count_rows_per_partition(df):
    return [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def test_large_catalogue_join_scales_beyond_configured_shuffle_partitions(
    spark, configured
):
    songs_df = spark.range(50_000).selectExpr(
        "concat('s', id) AS song_id", "string(id % 12) AS genre"
    )
    plays_df = generate_random_plays(spark, 1000, 50_000, 3_000_000).selectExpr(
        "if(user_id < 'u2', 's0', song_id) AS song_id"
    )
    with configured({"spark.sql.shuffle.partitions": "2"}):
        partition_sizes = count_rows_per_partition(
            join_weighted_attributes(plays_df, songs_df, "genre")
        )
    assert sum(partition_sizes) == 3_000_000
    assert max(partition_sizes) < 1_000_000


def test_member_ranking_scales_beyond_configured_shuffle_partitions(spark, configured):
    members_df = spark.range(1_000_000).selectExpr(
        "id DIV 20 AS owner", "id % 30011 AS member"
    )
    with configured({"spark.sql.shuffle.partitions": "2"}):
        ranked_df = similarity._rank_members(
            members_df, similarity._summarize_sets(members_df, 5)
        )
        partition_sizes = count_rows_per_partition(
            ranked_df.filter("remaining BETWEEN 1 AND 20")
        )
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 300_000


def test_pagerank_iteration_shuffles_less_than_8_bytes_per_edge(spark, shuffled):
    assert (
        song_pagerank(
            generate_random_transitions(spark, 4000, 40_000), iterations=3
        ).count()
        == 4000
    )
    assert 0 < shuffled.made[-1] / 40_000 < 8
