"""Song embeddings in which songs played in similar contexts have similar vectors.

MLlib's Word2Vec holds all vectors on one machine and broadcasts them to every task, so it does not scale to a large
catalogue. This module uses a spectral method instead (based on Chen et al., "Fast and Accurate Network Embeddings via
Very Sparse Random Projection", 2019): vectors are randomly initialised, then iteratively averaged over neighbours in
the transition graph. Each step is a join and an aggregation, and the vectors stay in a DataFrame throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.song_graph import build_undirected_edges
from earshot.plans.skew import fits_broadcast, repeated_lookup
from earshot.plans.workspace import (
    frugal_scratch,
    materialize,
    materialize_measured,
    release,
)

# Self-loop weight, in transitions. Non-integer so that two songs never collapse to the same vector in one step.
_OWN_MOVES = 1.5


def _centre_and_normalize(
    vectors: DataFrame, dim_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Mean-centre and L2-normalize the vectors, so that averaging does not converge to a common direction.

    Returns the new vectors and the scratch table backing them.
    """
    materialized, means = materialize_measured(
        vectors, **{dim: F.expr(f"zeroifnull(avg({dim}))") for dim in dim_cols}
    )
    centred = materialized.selectExpr(
        "song_id", "moves", *[f"{dim} - {means[dim]!r}D AS {dim}" for dim in dim_cols]
    )
    return _normalize_vectors(centred, dim_cols), materialized


def _normalize_vectors(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    norm_expr = f"greatest(sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)}), 1e-12) AS length"
    scaled_exprs = [f"{dim} / length AS {dim}" for dim in dim_cols]
    return vectors.selectExpr("*", norm_expr).selectExpr(
        "song_id", "moves", *scaled_exprs
    )


def song_embeddings(
    transitions: DataFrame, dimensions: int = 32, steps: int = 6, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` per song from the output of ``count_song_transitions``.

    The ``moves`` column holds the number of transitions that each embedding was trained on.
    """
    dim_cols = [f"x{index}" for index in range(dimensions)]
    raw_edges = materialize(build_undirected_edges(transitions))
    songs = raw_edges.groupBy("song_id").agg(F.sum("move_count").alias("moves"))
    init_exprs = [
        f"hash(song_id, {seed}, {index}) / 2147483648 AS {dim}"
        for index, dim in enumerate(dim_cols)
    ]
    vectors, materialized = _centre_and_normalize(
        songs.selectExpr("*", *init_exprs), dim_cols
    )
    # If the vectors can be broadcast, partition edges by destination so that they aggregate before the shuffle.
    # Otherwise the join needs them partitioned by source, and handles that itself.
    edges = (
        materialize(raw_edges.repartitionByRange("neighbour", "song_id"))
        if fits_broadcast(vectors)
        else raw_edges
    )

    # Each step shuffles up to one vector per edge, so its files must be cleaned up before the next step.
    with frugal_scratch(transitions.sparkSession), repeated_lookup(
        edges, vectors, "song_id"
    ) as join_edges:
        for _ in range(steps):
            # Down-weight popular songs: they co-occur with everything and carry little signal about their neighbours.
            messages = join_edges(vectors).selectExpr(
                "neighbour AS song_id", "move_count / sqrt(moves) AS weight", *dim_cols
            )
            self_loops = vectors.selectExpr(
                "*", f"{_OWN_MOVES} / sqrt(moves) AS weight"
            )
            averaged = (
                messages.unionByName(self_loops, allowMissingColumns=True)
                .groupBy("song_id")
                .agg(
                    F.max("moves").alias("moves"),
                    *[F.expr(f"sum(weight * {dim}) AS {dim}") for dim in dim_cols],
                )
            )
            previous = materialized
            vectors, materialized = _centre_and_normalize(
                _normalize_vectors(averaged, dim_cols), dim_cols
            )
            release(previous)
    release(raw_edges, edges)
    return vectors.selectExpr(
        "song_id",
        "moves",
        f"CAST(array({', '.join(dim_cols)}) AS array<float>) AS embedding",
    )


def find_similar_songs(embeddings: DataFrame, song_id: str, n: int = 10) -> DataFrame:
    """Return the ``n`` nearest neighbours of ``song_id`` by cosine ``similarity``."""
    seed_song = embeddings.filter(F.col("song_id") == song_id).first()
    if seed_song is None:
        raise KeyError(f"song {song_id!r} has no embedding")
    products = F.zip_with("embedding", F.lit(seed_song.embedding), lambda a, b: a * b)
    similarity = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    candidates = embeddings.filter(F.col("song_id") != song_id).select(
        "song_id", similarity.alias("similarity")
    )
    return candidates.orderBy(F.desc("similarity"), "song_id").limit(n)
