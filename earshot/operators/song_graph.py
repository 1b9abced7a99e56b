"""Graph algorithms over song-to-song transitions (``sessions.count_song_transitions``).

A popular song is incident to a large share of all edges, so edge joins are salted and sums are partially aggregated
before the shuffle. Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one step.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.operators.prepare import song_genres, drop_null_rows
from earshot.plans.components import connected_components
from earshot.plans.skew import ROWS_PER_TASK, SaltedLayout, laid_out, lookup_join
from earshot.plans.tiles import explode_block_values, tiled, with_slots
from earshot.plans.workspace import materialize, materialize_measured, release


def _explode_both_directions(moves: DataFrame) -> DataFrame:
    stack_expr = (
        "stack(2, song_id, next_song_id, next_song_id, song_id) AS (song_id, neighbour)"
    )
    return moves.selectExpr(stack_expr, "move_count")


def build_undirected_edges(moves: DataFrame) -> DataFrame:
    """Return ``song_id, neighbour, move_count`` summed over both directions, listing each edge once per endpoint."""
    return (
        _explode_both_directions(moves)
        .groupBy("song_id", "neighbour")
        .agg(F.sum("move_count").alias("move_count"))
    )


@contextmanager
def neighbours_by_song(moves: DataFrame) -> Iterator[SaltedLayout]:
    """Yield the same edges as ``build_undirected_edges``, aggregated and partitioned by ``song_id`` in one shuffle."""
    moves = materialize(moves)
    edges = _explode_both_directions(moves)
    with laid_out(
        edges,
        "song_id",
        "neighbour",
        F.sum("move_count").alias("move_count"),
        skewed_like=edges,
    ) as layout:
        yield layout
    release(moves)


def _build_weighted_slot_edges(
    moves: DataFrame, songs: DataFrame, damping: float
) -> DataFrame:
    """Replace each edge's song ids with blocks and slots, and add its damped transition probability as ``weight``."""
    targets = songs.selectExpr(
        "song_id AS next_song_id", "block AS target_block", "slot AS target_slot"
    )
    with_target = lookup_join(
        moves, targets, "next_song_id", "inner", rows_per_task=ROWS_PER_TASK
    ).drop("next_song_id")
    edges = lookup_join(
        with_target,
        songs,
        "song_id",
        "inner",
        skewed_like=moves,
        rows_per_task=ROWS_PER_TASK,
    )
    weight = damping * F.zeroifnull(F.try_divide("move_count", "leaving")).cast(
        "double"
    )
    return edges.select(
        "block", "slot", "target_block", "target_slot", weight.alias("weight")
    )


def song_pagerank(
    moves: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every song in ``moves``, weighted by transition count.

    Dangling nodes (songs with no outgoing transitions) distribute their score uniformly across all songs.
    """
    moves = materialize(moves)
    endpoints = moves.selectExpr(
        "stack(2, song_id, move_count, next_song_id, 0L) AS (song_id, leaving)"
    )
    songs, graph_metrics = materialize_measured(
        with_slots(
            endpoints.groupBy("song_id").agg(F.sum("leaving").alias("leaving")),
            "song_id",
            moves.count(),
        ),
        size=F.count("*"),
        width=F.max("slot") + 1,
    )
    if not graph_metrics["size"]:
        return songs.selectExpr("song_id", "0D AS score")

    # Each score is a uniform base score plus contributions from incoming edges. Only the contributions are stored.
    base_score = 1 / graph_metrics["size"]
    contribs = songs.selectExpr("block", "array(0D) AS values").limit(0)
    with tiled(
        _build_weighted_slot_edges(moves, songs, damping), graph_metrics["width"]
    ) as propagate_scores:
        for _ in range(iterations):
            previous_contribs = contribs
            contribs, metrics = materialize_measured(
                propagate_scores(contribs, base_score), earned=total("total")
            )
            release(previous_contribs)
            # Scores sum to 1, so the remaining mass comes from teleportation and dangling nodes.
            base_score = (1 - metrics["earned"]) / graph_metrics["size"]
    release(moves)
    scores = songs.join(
        explode_block_values(contribs, "earned").hint("merge"),
        ["block", "slot"],
        "left",
    )
    return scores.select(
        "song_id", (base_score + F.zeroifnull("earned")).alias("score")
    )


def song_flow_components(moves: DataFrame, min_moves: int = 3) -> DataFrame:
    """Find connected components of songs linked by at least ``min_moves`` transitions, counting both directions.

    Each component is identified by its smallest song id.
    """
    edges = (
        moves.groupBy(
            F.expr("greatest(song_id, next_song_id) AS high"),
            F.expr("least(song_id, next_song_id) AS low"),
        )
        .agg(F.sum("move_count").alias("move_count"))
        .filter(F.col("move_count") >= min_moves)
        .drop("move_count")
    )
    members = connected_components(edges).toDF("song_id", "component_id")
    sizes = members.groupBy("component_id").agg(F.count("*").alias("component_songs"))
    return lookup_join(members, sizes, "component_id", "inner").select(
        "song_id", "component_id", "component_songs"
    )


def propagate_genres(plays: DataFrame, songs: DataFrame, moves: DataFrame) -> DataFrame:
    """Suggest a genre for each played song that has none, using label propagation weighted by transition count.

    Labels propagate one hop per round until convergence; ``round_no`` is the round in which a song was labelled.
    Ties go to the genre that sorts last. Only the frontier (songs labelled in the previous round) votes, since all
    neighbours of earlier songs already have a genre.
    """
    labelled = materialize(song_genres(songs))
    unlabelled = (
        drop_null_rows(plays, "song_id")
        .select("song_id")
        .distinct()
        .join(labelled, "song_id", "left_anti")
    )
    edges = _explode_both_directions(materialize(moves))
    pending_edges = materialize(
        lookup_join(edges, labelled.select("song_id"), "song_id", "left_anti")
    )

    frontier, suggestions = labelled, []
    for round_no in count(1):
        votes = (
            lookup_join(
                pending_edges, frontier.toDF("neighbour", "genre"), "neighbour", "inner"
            )
            .groupBy("song_id", "genre")
            .agg(F.sum("move_count").alias("votes"))
        )
        frontier, metrics = materialize_measured(
            votes.groupBy("song_id").agg(
                F.expr("max(struct(votes, genre)).genre AS genre")
            ),
            reached=F.count("*"),
        )
        suggestions.append(
            frontier.selectExpr(
                "song_id", "genre AS suggested_genre", f"{round_no} AS round_no"
            )
        )
        if not metrics["reached"]:
            break
        previous_edges = pending_edges
        pending_edges = materialize(
            lookup_join(
                previous_edges, frontier.select("song_id"), "song_id", "left_anti"
            )
        )
        release(previous_edges)
    release(pending_edges)
    return unlabelled.join(
        reduce(DataFrame.unionByName, suggestions), "song_id", "left"
    )
