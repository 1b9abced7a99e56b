import numpy as np
import pytest

from earshot.llm.arrays import window_hashes
from earshot.llm.fingerprints import (
    sketch_to_hex,
    merge_sketches_by_group,
    containment,
    fingerprint,
    merge_sketches,
    resemblance,
    sketch,
)
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_prose


def reference_sketch(text):
    hashes = window_hashes(np.frombuffer((text or "").encode(), np.uint8), 12) >> 1
    return sorted({value for value in hashes.tolist() if value < 2**63 // 32})


def reference_byte_trigrams(text):
    data = b"\xff\xff" + (text or "").encode() + b"\xff"
    return sorted(
        {
            int.from_bytes(data[start : start + 3]) - 2**24
            for start in range(len(data) - 2)
        }
    )


def shingles(text):
    data = (text or "").encode()
    return {data[start : start + 12] for start in range(len(data) - 11)}


def compare_sketches(spark, text_a, text_b, fraction=1 / 32):
    pair_df = spark.createDataFrame([(text_a, text_b)], "a string, b string").coalesce(
        1
    )
    sketches_df = pair_df.select(
        sketch("a", fraction).alias("a"), sketch("b", fraction).alias("b")
    )
    return sketches_df.select(
        resemblance("a", "b"),
        containment("a", "b"),
        containment("b", merge_sketches("a", "b")),
    ).first()


def test_sketch_is_independent_of_other_rows(spark):
    actual = (
        documents(spark, edge_case_rows())
        .select("doc_id", sketch("text"), sketch_to_hex(sketch("text")))
        .collect()
    )
    assert to_multiset((i, *hashes) for i, hashes, _ in actual) == to_multiset(
        (i, *reference_sketch(text)) for i, text in edge_case_rows()
    )
    assert all(
        hex_string == ",".join(f"{value:X}" for value in hashes)
        for _, hashes, hex_string in actual
    )


def test_unsampled_sketches_give_exact_similarity(spark):
    text_a = generate_prose(1, 300)
    text_b = f"{generate_prose(1, 200)} {generate_prose(2, 400)}"
    a, b = shingles(text_a), shingles(text_b)
    assert compare_sketches(spark, text_a, text_b, 1) == pytest.approx(
        (len(a & b) / len(a | b), len(a & b) / len(a), 1)
    )


def test_containment_is_accurate_for_very_different_text_lengths(spark):
    book = generate_prose("book", 100_000)
    half_quoted = f"{book[50_000:60_000]} {generate_prose('new', 1600).upper()}"
    estimated_resemblance, estimated_containment, _ = compare_sketches(
        spark, half_quoted, book
    )
    exact_containment = len(shingles(half_quoted) & shingles(book)) / len(
        shingles(half_quoted)
    )
    assert estimated_resemblance < 0.03 and estimated_containment == pytest.approx(
        exact_containment, abs=0.06
    )


def test_empty_sketches(spark):
    assert compare_sketches(spark, None, "") == (1, None, None)
    assert compare_sketches(spark, "", generate_prose(1, 200)) == (0, None, 1)
    assert documents(spark, []).select(sketch("text")).collect() == []


def test_resemblance_is_null_for_null_sketch(spark):
    pairs_df = spark.createDataFrame(
        [(None, [1]), ([], None), (None, None)], "a array<long>, b array<long>"
    )
    assert to_multiset(pairs_df.select(resemblance("a", "b")).collect()) == {(None,): 3}


def test_short_texts_fall_back_to_byte_trigrams(spark):
    cases = [
        ("yes", "yes", 1),
        ("yes", "no", 0),
        (None, "", 1),
        ("", "no", 0),
        ("yes", generate_prose(1, 200), 0),
    ]
    cases += [("hello", "hellp", 4 / 8)]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "a string, b string"
    ).coalesce(1)
    assert to_multiset(
        pairs_df.select(
            "a", "b", resemblance(fingerprint("a"), fingerprint("b"))
        ).collect()
    ) == to_multiset(cases)


def test_fingerprint_equals_sketch_unless_sketch_is_empty(spark):
    for text, hashes in (
        documents(spark, edge_case_rows()).select("text", fingerprint("text")).collect()
    ):
        assert hashes == (reference_sketch(text) or reference_byte_trigrams(text))


def test_group_sketch_is_union_of_member_sketches(spark):
    texts = [
        generate_prose(1, 300),
        generate_prose(1, 500),
        generate_prose(2, 100),
        None,
    ]
    sketches_df = documents(spark, [(7, text) for text in texts]).withColumn(
        "sketch", sketch("text")
    )
    expected = {(7, value) for text in texts for value in reference_sketch(text)}
    assert to_multiset(
        merge_sketches_by_group(sketches_df, ["doc_id"]).collect()
    ) == to_multiset(expected)
