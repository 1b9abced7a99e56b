"""Compare the pruning and iterative algorithms with brute force on data shapes the sample tables do not cover."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from earshot.operators import similarity, song_graph
from earshot.operators.artist_sets import frequent_artist_sets
from earshot.plans import components, tiles, workspace
from tests.support import assert_rows_equal, create_dataframe

TRANSITIONS_SCHEMA = "song_id string, next_song_id string, move_count bigint"
USER_SONG_SCHEMA = "user_id string, song_id string"


def generate_playlists(seed, users=70):
    """Generate variants of a few playlists of varying length, with one song in all and one user playing every song."""
    rng = random.Random(seed)
    all_songs = [f"s{i}" for i in range(60)]
    base_playlists = [rng.sample(all_songs, size) for size in (3, 6, 6, 12, 25)]
    playlists = {"all": set(all_songs)}
    for i in range(users):
        sampled_songs = {
            song for song in rng.choice(base_playlists) if rng.random() < 0.8
        }
        playlists[f"u{i}"] = sampled_songs | {
            "s0",
            *rng.sample(all_songs, rng.randrange(3)),
        }
    return playlists


def create_user_song_df(spark, playlists):
    pairs = [
        (user, song) for user, songs in playlists.items() for song in sorted(songs)
    ]
    return create_dataframe(
        spark, pairs + pairs[::5] + [(None, "s0"), ("u1", None)], USER_SONG_SCHEMA
    )


def compute_similar_pairs(playlists, min_shared, min_jaccard):
    overlaps = [
        (a, b, len(playlists[a] & playlists[b]), len(playlists[a] | playlists[b]))
        for a, b in itertools.combinations(sorted(playlists), 2)
    ]
    return [
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if shared >= min_shared and shared >= Fraction(min_jaccard) * union
    ]


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "chunk"),
    [(5, "0.5", 4), (1, "0.3", 4096), (2, "1", 3)],
)
def test_similar_listeners_matches_brute_force_for_any_chunk_size(
    spark, monkeypatch, min_shared, min_jaccard, chunk
):
    monkeypatch.setattr(similarity, "_CHUNK_MEMBERS", chunk)
    playlists = generate_playlists(chunk)
    expected = compute_similar_pairs(playlists, min_shared, min_jaccard)
    assert expected
    assert_rows_equal(
        similarity.similar_listeners(
            create_user_song_df(spark, playlists), min_shared, float(min_jaccard)
        ),
        expected,
    )


def test_similar_listeners_deduplicates_identical_sets_and_returns_all_pairs(
    spark, monkeypatch, without_broadcasts
):
    group_sizes = {"abcdef": 60, "abcdeg": 40, "abcdefg": 1, "uvwxyz": 2, "abcd": 30}
    playlists = {
        f"{i}{songs}": set(songs)
        for songs, num_users in group_sizes.items()
        for i in range(num_users)
    }
    candidate_counts = []
    original_overlaps = similarity._overlaps

    def overlaps_spy(candidates, members):
        candidate_counts.append(candidates.count())
        return original_overlaps(candidates, members)

    monkeypatch.setattr(similarity, "_overlaps", overlaps_spy)
    assert_rows_equal(
        similarity.similar_listeners(create_user_song_df(spark, playlists)),
        compute_similar_pairs(playlists, 5, "0.5"),
    )
    assert candidate_counts == [3]


def test_pairs_of_identical_listeners_are_spread_across_partitions(spark):
    plays_df = spark.range(600).selectExpr(
        "string(id) AS user_id", "explode(sequence(1, 6)) AS song_id"
    )
    counts_df = (
        similarity.similar_listeners(plays_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == math.comb(600, 2)
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.parametrize(
    ("users", "min_listeners", "one_in"), [(70, 6, 1000), (70, 1, 6), (2000, 20, 7)]
)
def test_artist_sets_are_exact_without_expanding_largest_baskets(
    spark, users, min_listeners, one_in
):
    baskets = generate_playlists(5, users)
    credits_df = create_dataframe(
        spark,
        [(song, song) for song in baskets["all"]],
        "song_id string, artist string",
    )
    counts = Counter(
        itemset
        for basket in baskets.values()
        for size in (1, 2, 3)
        for itemset in itertools.combinations(sorted(basket), size)
    )
    n = len(baskets)
    expected = [
        (
            *(*itemset, None)[:3],
            count,
            count / n / math.prod(counts[(artist,)] / n for artist in itemset),
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= min_listeners and count * one_in >= n
    ]
    assert_rows_equal(
        frequent_artist_sets(
            create_user_song_df(spark, baskets), credits_df, min_listeners, one_in
        ),
        expected,
    )


def test_artist_sets_count_thousands_of_large_baskets_using_bitmaps(spark):
    def create_plays(prefix, num_users, artists_expr):
        return spark.range(num_users).selectExpr(
            f"concat('{prefix}', id) AS user_id", f"explode({artists_expr}) AS song_id"
        )

    # Each of the 60 artists has at least 10,000 listeners, but only artists 1 to 3 have that many in common.
    plays_df = create_plays("long", 5000, "sequence(1, 60)").union(
        create_plays("trio", 5000, "sequence(1, 3)")
    )
    plays_df = plays_df.union(
        create_plays("single", 57 * 5000, "array(int(4 + id % 57))")
    )
    credits_df = spark.range(1, 61).selectExpr(
        "int(id) AS song_id", "string(id) AS artist"
    )
    result_df = frequent_artist_sets(plays_df, credits_df, min_listeners=10_000).drop(
        "lift"
    )
    assert_rows_equal(
        result_df,
        [
            (*artists, 10_000)
            for artists in [("1", "2", None), ("1", "3", None), ("2", "3", None), "123"]
        ],
    )


def test_pagerank_cleans_up_intermediate_scores(spark):
    existing_paths = set(
        workspace.files.glob_paths(
            spark, f"{workspace.get_shared_folder(spark)}/earshot/scratch-*"
        )
    )
    song_graph.song_pagerank(
        create_dataframe(spark, [("a", "b", 1), ("b", "c", 2)], TRANSITIONS_SCHEMA),
        iterations=5,
    )
    assert (
        len(
            set(
                workspace.files.glob_paths(
                    spark, f"{workspace.get_shared_folder(spark)}/earshot/scratch-*"
                )
            )
            - existing_paths
        )
        <= 2
    )


def test_connected_components_converge_in_few_iterations_on_long_chains(
    spark, monkeypatch
):
    song_ids = [f"s{i:03}" for i in range(200)]
    random.Random(3).shuffle(song_ids)
    chains = [song_ids[:150], sorted(song_ids[150:])]
    edges = [
        edge
        for chain in chains
        for a, b in zip(chain, chain[1:])
        for edge in ((a, b, 2), (b, a, 1))
    ]
    below_threshold_edges = [
        (chains[0][0], chains[1][0], 2),
        ("alone", chains[0][0], 1),
    ]

    calls = []
    original_step = components._toward_stars
    monkeypatch.setattr(
        components,
        "_toward_stars",
        lambda *args: calls.append(1) or original_step(*args),
    )
    components_df = song_graph.song_flow_components(
        create_dataframe(spark, edges + below_threshold_edges, TRANSITIONS_SCHEMA)
    )
    assert_rows_equal(
        components_df,
        [(song, min(chain), len(chain)) for chain in chains for song in chain],
    )
    assert len(calls) <= 9


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_with_dangling_nodes_matches_power_iteration(spark, iterations):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 5), (4, 0, 2)]
    adjacency = np.zeros((5, 5))
    for source, target, count in edges:
        adjacency[source, target] = count
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(iterations):
        scores = 0.15 / 5 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    ranks_df = song_graph.song_pagerank(
        create_dataframe(
            spark, [(str(a), str(b), n) for a, b, n in edges], TRANSITIONS_SCHEMA
        ),
        iterations,
    )
    assert_rows_equal(
        ranks_df, [(str(song), float(score)) for song, score in enumerate(scores)]
    )


def test_pagerank_is_exact_when_hub_edges_are_split_across_blocks(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(tiles, "_LINKS_PER_BLOCK", 40)
    edges = [(0, song, 1 + song % 3) for song in range(1, 200)] + [
        (song, song // 2, 1) for song in range(1, 200)
    ]
    adjacency = np.zeros((200, 200))
    for source, target, count in edges:
        adjacency[source, target] = count
    scores = np.full(200, 1 / 200)
    for _ in range(3):
        scores = 0.15 / 200 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    ranks_df = song_graph.song_pagerank(
        create_dataframe(
            spark, [(str(a), str(b), n) for a, b, n in edges], TRANSITIONS_SCHEMA
        ),
        3,
    )
    assert_rows_equal(
        ranks_df, [(str(song), float(score)) for song, score in enumerate(scores)]
    )


def test_genres_propagate_one_hop_per_iteration_and_are_never_overwritten(spark):
    song_genres = [("pop", "Pop"), ("rock", "Rock"), ("rock", "Blues"), ("a", None)]
    songs_df = create_dataframe(spark, song_genres, "song_id string, genre string")
    edges = [
        ("pop", "a", 2),
        ("a", "rock", 1),
        ("rock", "a", 1),
        ("a", "b", 9),
        ("b", "c", 1),
    ]
    edges += [("d", "pop", 1), ("d", "a", 50), ("x", "y", 1)]
    plays_df = create_dataframe(
        spark, [("u1", song) for song in ["pop", "rock", *"abcdxy"]], USER_SONG_SCHEMA
    )
    assert_rows_equal(
        song_graph.propagate_genres(
            plays_df, songs_df, create_dataframe(spark, edges, TRANSITIONS_SCHEMA)
        ),
        [
            ("a", "Rock", 1),
            ("b", "Rock", 2),
            ("c", "Rock", 3),
            ("d", "Pop", 1),
            ("x", None, None),
            ("y", None, None),
        ],
    )
