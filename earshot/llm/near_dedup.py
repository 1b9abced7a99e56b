"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
2. Turn each MinHash bucket into a star graph centred on its smallest node: one candidate per member, not all pairs.
3. Verify candidates against their full shingle sets, and compute connected components from the resulting edges.
4. Two leaves can match even if neither matches the centre. When a star's leaves span several components, compare those
   outside the largest component with the rest in tiles, so that no match within a bucket is lost.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    spanning_forest_edges,
    segment_sums,
)
from earshot.llm.groups import compare_in_tiles, with_component_representative
from earshot.llm.minhash import band_buckets, num_bands_for_threshold, shingle_sets
from earshot.llm.texts import Texts, map_texts, unique_column_name
from earshot.plans.components import connected_components
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import (
    frugal_scratch,
    materialize,
    materialize_measured,
    release,
)

THRESHOLD = 0.8
SHINGLE_WORDS = 5

_DOC_KEY = "concat_ws(':', doc_id, xxhash64(text))"
_DIGEST = ["digest", "second_digest"]
_SLICE_SETS, _SLICE_SHINGLES = 1024, 1 << 19
_SHINGLES_PER_PRODUCT = 2048


def _meets_jaccard_threshold(intersection_size, total_size, threshold: Fraction):
    """Test the Jaccard threshold in integer arithmetic on columns or arrays. ``total_size`` sums both set sizes."""
    return (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _compute_sketches(docs: DataFrame, width: int, num_bands: int) -> DataFrame:
    def sketch_batch(texts: Texts) -> pa.Array:
        shingles, counts = shingle_sets(texts, width)
        digests = [
            segment_sums(hashes.view(np.int64), counts_to_offsets(counts))
            for hashes in (shingles, mix64(shingles))
        ]
        buckets = list_array(
            band_buckets(shingles, counts, num_bands).ravel(),
            np.full(len(texts), num_bands),
        )
        return pa.StructArray.from_arrays(
            [counts, *digests, buckets], ["n_shingles", *_DIGEST, "buckets"]
        )

    result_type = "struct<n_shingles: long, digest: long, second_digest: long, buckets: array<long>>"
    sketches = docs.select(
        "doc_id",
        "doc_key",
        map_texts("text", sketch_batch, result_type).alias("sketch"),
    )
    return sketches.select(
        "doc_id", "doc_key", "sketch.*", F.monotonically_increasing_id().alias("row")
    )


def _build_candidate_stars(nodes: DataFrame) -> DataFrame:
    """Return candidate edges as ``centre, node``. Buckets with the same centre form one star graph."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    centres = materialize(
        members.groupBy("bucket")
        .agg(F.min("node").alias("centre"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    stars = materialize(
        lookup_join(members, centres, "bucket", "inner")
        .filter("node != centre")
        .drop("bucket")
        .distinct()
    )
    release(centres)
    return stars


def _compute_candidate_shingles(
    docs: DataFrame, nodes: DataFrame, stars: DataFrame, width: int
) -> DataFrame:
    """Return ``node, shingles`` for candidate nodes only, since shingle sets take more space than their texts."""

    def shingle_batch(texts: Texts) -> pa.Array:
        shingles, counts = shingle_sets(texts, width)
        return list_array(shingles.view(np.int64), counts)

    candidate_nodes = stars.selectExpr(
        "explode(array(centre, node)) AS node"
    ).distinct()
    candidate_keys = nodes.select("node", "first.doc_key").join(candidate_nodes, "node")
    texts = (
        docs.join(candidate_keys.hint("shuffle_hash"), "doc_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return texts.select(
        "node", map_texts("text", shingle_batch, "array<long>").alias("shingles")
    )


def _verify_candidate_edges(
    stars: DataFrame, node_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = lookup_join(
        stars, node_shingles.toDF("centre", "central"), "centre", "inner"
    ).join(node_shingles.hint("shuffle_hash"), "node")
    intersection_size = F.size(F.array_intersect("central", "shingles"))
    total_size = F.size("central") + F.size("shingles")
    is_match = _meets_jaccard_threshold(
        intersection_size.cast("long"), total_size.cast("long"), threshold
    )
    return pairs.filter(is_match).selectExpr("node AS high", "centre AS low")


def _count_common_shingles(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying indicator matrices."""
    sides = [
        (
            sets.flatten().to_numpy(),
            counts_to_segment_ids(sets.value_lengths().to_numpy()),
        )
        for sets in (left, right)
    ]
    shared_shingles = np.intersect1d(sides[0][0], sides[1][0])
    coordinates = []
    for shingles, set_ids in sides:
        order = np.argsort(shingles)
        order = order[np.isin(shingles[order], shared_shingles)]
        coordinates.append(
            (set_ids[order], np.searchsorted(shared_shingles, shingles[order]))
        )

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _SHINGLES_PER_PRODUCT):
        matrices = [
            np.zeros((len(sets), _SHINGLES_PER_PRODUCT), np.float32)
            for sets in (left, right)
        ]
        for matrix, (set_ids, columns) in zip(matrices, coordinates):
            block = slice(
                *np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT])
            )
            matrix[set_ids[block], columns[block] - start] = 1
        intersection_sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersection_sizes


def _find_tile_edges(left: pa.Table, right: pa.Table, threshold: Fraction) -> pa.Table:
    left_sets = left["shingles"].combine_chunks()
    right_sets = right["shingles"].combine_chunks()
    total_sizes = np.add.outer(
        left_sets.value_lengths().to_numpy(),
        right_sets.value_lengths().to_numpy(),
        dtype=np.int64,
    )
    left_idx, right_idx = np.nonzero(
        _meets_jaccard_threshold(
            _count_common_shingles(left_sets, right_sets), total_sizes, threshold
        )
    )
    high, low = spanning_forest_edges(
        left["component"].to_numpy()[left_idx], right["component"].to_numpy()[right_idx]
    )
    return pa.table({"high": high, "low": low})


def _find_unresolved_leaves(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return the leaves of stars that span components, marking those outside the star's largest as ``leading``."""
    leaves = stars.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    largest_components = (
        leaves.groupBy("centre", "component")
        .count()
        .groupBy("centre")
        .agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    unresolved_leaves = lookup_join(
        leaves, largest_components, "centre", "inner", skewed_like=stars
    )
    return unresolved_leaves.selectExpr(
        "centre", "node", "component", "component != largest AS leading"
    )


def _find_edges_between_leaves(
    leaves: DataFrame, node_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare the leaves of each star to find additional edges between components.

    Shared boilerplate puts unrelated texts in the same star, so nodes with too many unshared shingles to meet the
    threshold are pruned before tiling.
    """
    node_shingles = node_shingles.join(leaves, "node", "left_semi")
    unshared_counts = (
        node_shingles.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    num_shingles = F.size("shingles").cast("long")
    num_shared = num_shingles - F.zeroifnull("unshared")
    candidates = materialize(
        node_shingles.join(unshared_counts, "node", "left").filter(
            _meets_jaccard_threshold(num_shared, num_shingles + num_shared, threshold)
        )
    )
    weight = F.greatest(num_shingles / _SLICE_SHINGLES, F.lit(1 / _SLICE_SETS))
    members = leaves.join(
        candidates.select("node", "shingles", weight.alias("weight")).hint(
            "shuffle_hash"
        ),
        "node",
    )
    edges = compare_in_tiles(
        members,
        ["centre"],
        lambda *tile: _find_tile_edges(*tile, threshold),
        "high long, low long",
    )
    release(candidates)
    return edges


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    stars = _build_candidate_stars(nodes)
    node_shingles = materialize(_compute_candidate_shingles(docs, nodes, stars, width))
    components = connected_components(
        _verify_candidate_edges(stars, node_shingles, threshold)
    )
    leaves, metrics = materialize_measured(
        _find_unresolved_leaves(stars, components), n=F.count("*")
    )
    if metrics["n"]:
        leaf_edges = _find_edges_between_leaves(leaves, node_shingles, threshold)
        if not leaf_edges.isEmpty():
            components = connected_components(
                leaf_edges.union(components.filter("node != component"))
            )
        release(leaf_edges)
    release(stars, node_shingles, leaves)
    return components


def _with_group_representative(
    docs: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return ``doc_id, n_shingles, first`` per row, where ``first`` holds the group representative's id and key."""
    if not 0.5 <= threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be from 0.5 to 1, and shingles must have at least one word"
        )
    docs = docs.selectExpr("doc_id", f"{_DOC_KEY} AS doc_key", "text")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "doc_key")
    with frugal_scratch(docs.sparkSession):
        sketches = materialize(
            _compute_sketches(docs, width, num_bands_for_threshold(threshold))
        )
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy(*_DIGEST)
            .agg(
                F.min("row").alias("node"),
                F.min(sort_key).alias("first"),
                F.first("buckets").alias("buckets"),
            )
        )
        components = _find_duplicate_components(
            docs, nodes, Fraction(threshold).limit_denominator(10_000), width
        )
    representatives = with_component_representative(
        nodes.drop("buckets"), components
    ).drop("node")
    labeled_docs = lookup_join(sketches.drop("buckets"), representatives, _DIGEST)
    return labeled_docs.select(
        "doc_id", "n_shingles", F.coalesce("first", sort_key).alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row; other columns are ignored.

    Documents match if the Jaccard similarity of their ``shingle_sets`` is at least ``threshold``. Each group is
    identified by its smallest id, and that document is marked ``kept``. Null, empty and blank texts never match, and
    long texts are not truncated. Duplicate rows get the same result. A group's id is null only if all its members have
    null ids. Empty input returns no rows.
    """
    return _with_group_representative(docs, threshold, width).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``near_duplicate_groups``, preserving all columns."""
    key_col = unique_column_name(docs, "_key")
    representative_keys = (
        _with_group_representative(docs, threshold, width)
        .select(F.col("first.doc_key").alias(key_col))
        .distinct()
    )
    keyed_docs = docs.withColumn(key_col, F.expr(_DOC_KEY))
    return (
        keyed_docs.join(representative_keys.hint("shuffle_hash"), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
