"""Group near-duplicate embeddings by cosine similarity, using an exact metric range join.

On the unit sphere, a minimum cosine similarity corresponds to a maximum distance, the radius. Each vector is assigned
to the Voronoi cell of its nearest pivot. By the triangle inequality, it can match a vector in another cell only if it
lies within the radius of their boundary, so it is replicated there only in that case. Cells are joined independently
and emit a match count and one edge per vector instead of all matching pairs.

Pruning efficiency depends on the data. Clustered vectors are replicated to few cells. Uniformly distributed
high-dimensional vectors are near most boundaries, and any exact join on them takes quadratic time. Disk usage stays
bounded because replicas are shuffled in waves of about twice the table's size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    binary_array,
    list_array,
    counts_to_segment_ids,
    concat_ranges,
    spanning_forest_edges,
)
from earshot.llm.groups import compare_in_tiles, with_component_representative
from earshot.llm.texts import Texts
from earshot.plans.components import connected_components
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import frugal_scratch, materialize_measured, release

COSINE_THRESHOLD = 0.9
VECTORS_PER_CELL = 4096

# Cap the broadcast pivots and their distance matrix at 32 MB each. Larger cells are split into more tiles.
MOST_PIVOTS, MOST_PIVOT_VALUES = 2048, 1 << 22

_DIGEST_COLUMNS = ["digest", "second_digest"]
_VALUES_PER_SLICE = 1 << 22
_COPIES_PER_WAVE = 2
_ROWS_PER_PRODUCT = 128
_VALUES_PER_EXACT_BATCH = 1 << 18
_ROUNDING_TOLERANCE = 1e-9


def _scale_rows(matrix: np.ndarray) -> np.ndarray:
    """Return float64 rows scaled so that squaring cannot overflow. Scaling by a power of two is exact."""
    return np.ldexp(
        matrix,
        -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1],
        dtype=np.float64,
    )


def _to_padded_matrix(vectors: pa.ListArray, min_dim: int = 1) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with scaled rows."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dim)))
    matrix[counts_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return _scale_rows(matrix)


def _pack_vectors(vectors: pa.ListArray) -> pa.BinaryArray:
    """Serialize each vector to one binary value, which Spark copies in bulk rather than element by element."""
    dtype = "<f4" if vectors.type.value_type == pa.float32() else "<f8"
    return binary_array(
        vectors.flatten().to_numpy().astype(dtype), vectors.value_lengths().to_numpy()
    )


def _unpack_vectors(packed: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Deserialize packed vectors of dimension ``dim`` into a matrix with scaled rows."""
    row_bytes = Texts.of(packed).data.reshape(len(packed), -1)
    return _scale_rows(row_bytes.view(f"<f{row_bytes.shape[1] // dim}"))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, pivot_distances: np.ndarray, radius: float
) -> pa.StructArray:
    """Return each point's ``home`` cell and target ``cells``, given unit pivots and their pairwise distances.

    Between any two cells, boundary points are replicated in only one direction so that each pair is compared once.
    The parity of the cell ids determines the direction.
    """
    similarities = points @ pivots.T
    cell_ids = np.arange(len(pivots))
    home_cells = similarities.argmax(axis=1)
    near_boundary = (
        similarities.max(axis=1, keepdims=True) - similarities
        <= radius * pivot_distances[home_cells] + _ROUNDING_TOLERANCE
    )
    can_replicate = ((home_cells[:, None] + cell_ids) % 2 == 0) == (
        cell_ids >= home_cells[:, None]
    )
    is_assigned = near_boundary & can_replicate
    return pa.StructArray.from_arrays(
        [home_cells, list_array(np.nonzero(is_assigned)[1], is_assigned.sum(axis=1))],
        ["home", "cells"],
    )


def _cell_assignment_column(
    nodes: DataFrame, num_nodes: int, max_dim: int, threshold: float, cell_vectors: int
) -> Column:
    num_pivots = max(
        min(
            math.ceil(num_nodes / cell_vectors),
            MOST_PIVOTS,
            MOST_PIVOT_VALUES // max_dim,
        ),
        1,
    )
    pivot_sample = (
        nodes.filter(F.pmod("digest", F.lit(max(num_nodes, 1))) < 2 * num_pivots + 64)
        .orderBy("second_digest")
        .limit(num_pivots)
    )
    pivots = _normalize_rows(
        _to_padded_matrix(
            pa.array(
                [row.embedding for row in pivot_sample.select("embedding").collect()]
                or [[1.0]]
            )
        )
    )
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * pivots @ pivots.T, 0) + _ROUNDING_TOLERANCE
    )
    pivot_broadcast = nodes.sparkSession.sparkContext.broadcast(
        (pivots, pivot_distances)
    )
    radius = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
    pivot_dim = pivots.shape[1]

    def assign_batch(vectors: pa.Array) -> pa.Array:
        blocks = (
            vectors[start : start + _ROWS_PER_PRODUCT]
            for start in range(0, len(vectors), _ROWS_PER_PRODUCT)
        )
        normalized_blocks = (
            _normalize_rows(_to_padded_matrix(block, pivot_dim))[:, :pivot_dim]
            for block in blocks
        )
        assignments = pa.concat_arrays(
            [
                assign_cells(block, *pivot_broadcast.value, radius)
                for block in normalized_blocks
            ]
        )
        return pa.StructArray.from_arrays(
            [*assignments.flatten(), _pack_vectors(vectors)],
            ["home", "cells", "packed"],
        )

    return F.arrow_udf(
        assign_batch, "struct<home: long, cells: array<long>, packed: binary>"
    )("embedding")


def _exact_cosines(
    vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute float64 cosine similarities of row pairs, in batches because every pair in a tile may need checking."""
    cosines = np.empty(len(left_idx))
    batch_size = max(_VALUES_PER_EXACT_BATCH // vectors.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        left = vectors[left_idx[batch]]
        right = vectors[right_idx[batch]]
        cosines[batch] = (left * right).sum(axis=1) / np.sqrt(
            np.square(left).sum(axis=1) * np.square(right).sum(axis=1)
        )
    return cosines


def _join_tile(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Return a tile's nonzero match counts as ``node, links`` rows and its spanning forest as ``node, low`` rows."""
    combined = pa.concat_tables([left, right])
    num_left = len(left)
    nodes, copies, in_home_cell = (
        combined[name].to_numpy() for name in ("node", "copies", "leading")
    )
    vectors = _unpack_vectors(combined["packed"], combined["width"][0].as_py())
    # Prefilter pairs in float32. The margin bounds the rounding error of a dot product of two unit vectors.
    unit_vectors = _normalize_rows(vectors).astype(np.float32)
    margin = (vectors.shape[1] + 4) * 2.0**-23
    match_counts = np.zeros(len(combined), np.int64)
    high = nodes[:0]
    low = nodes[:0]
    for start in range(0, num_left, _ROWS_PER_PRODUCT):
        cosines = (
            unit_vectors[start : min(start + _ROWS_PER_PRODUCT, num_left)]
            @ unit_vectors[num_left:].T
        )
        candidates = np.flatnonzero(cosines >= threshold - margin)
        left_idx, right_idx = np.divmod(candidates, len(right))
        left_idx = left_idx + start
        right_idx = right_idx + num_left
        is_match = ~in_home_cell[right_idx] | (nodes[left_idx] < nodes[right_idx])
        near_threshold = is_match & (cosines.flat[candidates] < threshold + margin)
        is_match[near_threshold] = (
            _exact_cosines(vectors, left_idx[near_threshold], right_idx[near_threshold])
            >= threshold
        )
        left_idx = left_idx[is_match]
        right_idx = right_idx[is_match]
        np.add.at(
            match_counts,
            np.concatenate([left_idx, right_idx]),
            np.concatenate([copies[right_idx], copies[left_idx]]),
        )
        high, low = spanning_forest_edges(
            np.concatenate([high, nodes[left_idx]]),
            np.concatenate([low, nodes[right_idx]]),
        )
    degrees = pa.table(
        {"node": nodes[match_counts > 0], "links": match_counts[match_counts > 0]}
    )
    return pa.concat_tables(
        [degrees, pa.table({"node": high, "low": low})], promote_options="default"
    )


def _replicate_to_cells(cells: Column, assigned_nodes: DataFrame) -> DataFrame:
    return assigned_nodes.withColumn("cell", F.explode(cells)).selectExpr(
        "width",
        "cell",
        "node",
        "copies",
        "place.packed",
        "weight",
        "cell = place.home AS leading",
    )


def _join_within_cells(
    assigned_nodes: DataFrame, total_weight: float, threshold: float
) -> DataFrame:
    def get_wave_members(wave_keys: DataFrame) -> DataFrame:
        # Safe to collect: there are at most ``MOST_PIVOTS`` cells.
        cells = [cell for (cell,) in wave_keys.select("cell").distinct().collect()]
        return _replicate_to_cells(
            F.filter("place.cells", lambda cell: cell.isin(cells)), assigned_nodes
        )

    # Size each wave to hold at least one tile (two slices) per core.
    wave_weight = max(
        _COPIES_PER_WAVE * total_weight,
        2 * assigned_nodes.sparkSession.sparkContext.defaultParallelism,
    )
    return compare_in_tiles(
        _replicate_to_cells(F.col("place.cells"), assigned_nodes),
        ["width", "cell"],
        lambda *tile: _join_tile(*tile, threshold),
        "node long, links long, low long",
        wave_weight,
        get_wave_members,
    )


def find_embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    cell_vectors: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row; other columns are ignored.

    Rows match if their float64 cosine similarity is at least ``threshold``. Each group is identified by its smallest
    id, and that row is marked ``kept``. Vectors that are null, empty or zero, or contain a null or non-finite element,
    never match, nor do vectors of different dimensions. Duplicate rows match each other. A group's id is null only if
    all its members have null ids. Empty input returns no rows. ``cell_vectors`` affects only partitioning.
    """
    if not 0 < threshold <= 1 or cell_vectors < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and cell_vectors positive"
        )
    is_valid = "forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    hashed_vectors = vectors.selectExpr(
        "vec_id", f"if({is_valid}, embedding, NULL) AS embedding"
    ).selectExpr(
        "*", "xxhash64(embedding) AS digest", "xxhash64(1, embedding) AS second_digest"
    )
    with frugal_scratch(vectors.sparkSession):
        nodes, metrics = materialize_measured(
            hashed_vectors.filter("embedding IS NOT NULL")
            .groupBy(*_DIGEST_COLUMNS, "embedding")
            .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
            .withColumns(
                {"node": F.monotonically_increasing_id(), "width": F.size("embedding")}
            ),
            count=F.count("*"),
            width=F.max("width"),
        )
        cell_assignment = _cell_assignment_column(
            nodes, metrics["count"], metrics["width"] or 1, threshold, cell_vectors
        )
        weight = F.greatest(
            F.col("width") / _VALUES_PER_SLICE, F.lit(0.5 / cell_vectors)
        )
        assigned_nodes = nodes.withColumns(
            {"place": cell_assignment, "weight": weight}
        ).drop("embedding")
        assigned_nodes, metrics = materialize_measured(
            assigned_nodes, weight=F.zeroifnull(F.sum("weight"))
        )
        release(nodes)
        matches = _join_within_cells(assigned_nodes, metrics["weight"], threshold)
        components = connected_components(
            matches.filter("low IS NOT NULL").selectExpr("node AS high", "low")
        )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    labeled_nodes = with_component_representative(
        assigned_nodes.select(*_DIGEST_COLUMNS, "node", "first", "copies"), components
    )
    groups = labeled_nodes.join(degrees, "node", "left")
    return lookup_join(
        hashed_vectors.drop("embedding"), groups, _DIGEST_COLUMNS
    ).selectExpr(
        "vec_id",
        "zeroifnull(links) + zeroifnull(copies - 1) AS n_links",
        "coalesce(first, vec_id) AS component_id",
        "vec_id <=> coalesce(first, vec_id) AS kept",
    )
