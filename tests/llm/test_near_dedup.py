import random

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import near_dedup
from earshot.llm.minhash import shingle_sets, compute_signatures
from earshot.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from earshot.llm.texts import Texts
from tests.llm.brute_force import (
    jaccard_edges,
    build_shingles,
    label_connected_components,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    with_words_replaced,
)


def assert_groups(spark, texts, threshold=0.85):
    doc_shingles = [build_shingles(text) for text in texts]
    labels = label_connected_components(
        len(doc_shingles), jaccard_edges(doc_shingles, threshold)
    )
    expected = [
        (i, len(doc_shingles[i]), label, label == i) for i, label in enumerate(labels)
    ]
    assert (
        sorted(
            near_duplicate_groups(
                documents(spark, enumerate(texts)), threshold
            ).collect()
        )
        == expected
    )
    return labels


def make_near_duplicates(count):
    """Return copies of a text with two or three edits each, so similarities fall on both sides of the threshold."""
    rng = random.Random(0)
    original = generate_prose("original", 200)
    return [
        with_words_replaced(
            original, rng.sample(range(200), rng.randint(2, 3)), f"e{i}."
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("length", [12, 60, 3000])
def test_minhash_estimate_is_unbiased_regardless_of_empty_bins(length):
    errors = []
    for seed in range(30):
        texts = [generate_prose(seed, length), generate_prose(seed, length * 3 // 4)]
        signature_a, signature_b = compute_signatures(
            *shingle_sets(Texts.of(pa.array(texts)), 5), 210
        )
        assert signature_a.all() and signature_b.all()
        errors.append(
            np.mean(signature_a == signature_b)
            - len(build_shingles(texts[1])) / len(build_shingles(texts[0]))
        )
    assert abs(np.mean(errors)) < 0.02


def test_groups_exact_duplicates_transitive_matches_and_short_texts(spark):
    original = generate_prose("chain", 300)
    chain = [
        with_words_replaced(original, range(0, 21 * step, 7), "x") for step in range(12)
    ]
    short_texts = [
        "Two Words",
        "two \n words",
        "two words more",
        "\u00c9t\u00e9",
        "\u00e9t\u00e9",
        "",
        "",
        None,
    ]
    labels = assert_groups(
        spark,
        [
            *reversed(chain),
            *short_texts,
            *[generate_prose("copy", 50)] * 40,
            generate_prose("alone", 300),
        ],
    )
    assert labels[:20] == [0] * 12 + [12, 12, 14, 15, 16, 17, 18, 19]


def test_threshold_is_inclusive(spark):
    texts = [
        generate_prose(seed, num_shingles + 4)
        for seed, num_shingles in [(1, 100), (1, 85), (2, 100), (2, 84)]
    ]
    assert assert_groups(spark, texts) == [0, 0, 2, 3]


def test_matches_bucket_members_dissimilar_to_their_representative(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_SLICE_SETS", 40)
    boilerplate = [
        f"{generate_prose('boilerplate', 150)} {generate_prose(i, 30)}"
        for i in range(60)
    ]
    labels = assert_groups(
        spark, [*make_near_duplicates(200), *boilerplate, f"{boilerplate[-1]} more"]
    )
    assert 5 < len(set(labels[:200])) < 190 and labels[200:] == [*range(200, 260), 259]


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (9100, generate_prose("nameless", 70))]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    groups = [9100 if text == rows[-1][1] else doc_id for doc_id, text in rows]
    assert to_multiset(actual) == to_multiset(
        (i, len(build_shingles(text)), group, i == group)
        for (i, text), group in zip(rows, groups)
    )

    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, rows).columns
    assert to_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_multiset(set(rows) - {(None, rows[-1][1])})


def test_empty_input_returns_no_groups(spark):
    assert assert_groups(spark, []) == []
