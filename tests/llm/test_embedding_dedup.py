import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm.embedding_dedup import (
    _join_tile,
    assign_cells,
    find_embedding_duplicate_groups,
)
from tests.llm.brute_force import cosine_edges, label_connected_components
from tests.llm.corpus import to_multiset, with_clashing_columns


def collect_embedding_groups(spark, rows, element_type="double", **options):
    df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)
    return find_embedding_duplicate_groups(
        with_clashing_columns(df), **options
    ).collect()


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.995), (8, 0.9)])
def test_finds_duplicates_across_cells_and_within_skewed_cell(
    spark, without_broadcasts, dimensions, threshold
):
    rng = np.random.default_rng(dimensions)
    cluster = rng.normal(size=dimensions) + 0.2 * rng.normal(size=(200, dimensions))
    vectors = [
        *rng.normal(size=(400, dimensions)).tolist(),
        *cluster.tolist(),
        *[cluster[0].tolist()] * 30,
    ]
    vectors += rng.normal(size=(40, 2)).tolist()
    edges = cosine_edges(vectors, threshold)
    degrees = Counter(node for edge in edges for node in edge)
    labels = label_connected_components(len(vectors), edges)
    actual = collect_embedding_groups(
        spark, list(enumerate(vectors)), threshold=threshold, cell_vectors=16
    )
    assert sorted(actual) == [
        (i, degrees[i], label, label == i) for i, label in enumerate(labels)
    ]


def test_replicates_only_boundary_vectors_in_one_direction():
    points = np.array(
        [[math.cos(angle), math.sin(angle)] for angle in (0.1, 0.75, 0.82, 1.5)]
    )
    assignments = assign_cells(
        points, np.eye(2), math.sqrt(2) * (1 - np.eye(2)), radius=0.1
    ).to_pylist()
    assert [(row["home"], row["cells"]) for row in assignments] == [
        (0, [0]),
        (0, [0]),
        (1, [0, 1]),
        (1, [1]),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [3.0, None, 0.0],
        [3.0, math.nan, 0.0],
        [math.inf, 1.0, 0.0],
    ] * 2
    at_threshold = [(1, [3.0, 1.0, 0.0]), (2, [3.0, 0.0, 1.0])]
    other_rows = [
        (3, [3.0, 1.0]),
        (4, [0.0, -1.0, 0.0]),
        (4, [0.0, -1.0, 0.0]),
        (None, [-0.0, -5.0, 0.0]),
        (None, None),
    ]
    actual = collect_embedding_groups(
        spark, [*at_threshold, *other_rows, *enumerate(invalid_vectors, 10)], "float"
    )
    duplicates = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 2, 4, False),
    ]
    assert to_multiset(actual) == to_multiset(
        [*duplicates, *((i, 0, i, True) for i in (3, None, *range(10, 22)))]
    )


def test_pairs_within_float32_error_of_threshold_are_classified_exactly(spark):
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64)))[0]
    rows, expected = [], []
    for i in range(0, 64, 2):
        is_match = i % 4 == 0
        cosine = 0.9 + (1e-11 if is_match else -1e-11)
        rows += [
            (i, axes[i].tolist()),
            (
                i + 1,
                (cosine * axes[i] + math.sqrt(1 - cosine**2) * axes[i + 1]).tolist(),
            ),
        ]
        expected += [
            (i, is_match, i, True),
            (i + 1, is_match, i + 1 - is_match, not is_match),
        ]
    assert sorted(collect_embedding_groups(spark, rows)) == expected


def test_tile_memory_is_bounded_when_all_pairs_are_at_threshold():
    vectors = np.hstack([np.full((512, 1), 3.0), np.eye(512)])
    constant_columns = {
        "copies": [1] * 512,
        "leading": [True] * 512,
        "width": [513] * 512,
    }
    tile = pa.table(
        {
            "node": np.arange(512),
            "packed": [vector.tobytes() for vector in vectors],
            **constant_columns,
        }
    )
    tracemalloc.start()
    try:
        link_counts = _join_tile(tile, tile, 0.9).select(["node", "links"]).drop_null()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        np.bincount(link_counts["node"], link_counts["links"]).tolist() == [511] * 512
    )
    assert peak_bytes < 64 << 20


def test_ignores_magnitude_even_when_squares_would_overflow(spark):
    actual = collect_embedding_groups(
        spark, [(1, [1e300, 2e300]), (2, [1e-300, 2e-300])]
    )
    assert sorted(actual) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_empty_input_returns_no_groups(spark):
    assert collect_embedding_groups(spark, []) == []
