import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import repeats
from earshot.llm.anchors import Anchors, decode_marks, plan_shuffle_hops, shared_anchors
from earshot.llm.substring_dedup import remove_repeated_passages
from earshot.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from earshot.llm.texts import Texts
from tests.llm.brute_force import repeated_window_masks, mask_to_spans, split_words
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    with_words_replaced,
)


def rows_with_repeats():
    passage = generate_prose("passage", 120)
    original = generate_prose("original", 400)
    texts = [
        f"{generate_prose(i, 5 + i)} {passage} {generate_prose(-i, 60 - i)}"
        for i in range(1, 45)
    ]
    texts += [
        original,
        original,
        with_words_replaced(original, {100, 130, 300}, "new"),
        original.replace(" ", "\n "),
    ]
    texts += [
        "again " * 300,
        f"{generate_prose('loop', 23)} " * 9,
        *(generate_prose(f"clean {i}", 200) for i in range(5)),
    ]
    return [*enumerate(texts), *edge_case_rows()]


def generate_two_symbol_texts(seed, separator):
    """Generate texts from a two-symbol alphabet, so that short windows repeat in every possible way."""
    rng = random.Random(seed)
    return [
        (i, separator.join(rng.choices("ab", k=rng.randint(0, 70)))) for i in range(40)
    ]


def assert_bytes_removed(spark, rows, min_length, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            doc_id,
            len(text),
            sum(mask),
            tuple(mask_to_spans(mask)),
            bytes(b for b, is_repeated in zip(text, mask) if not is_repeated),
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, repeated_window_masks(texts, min_length)
        )
    ]
    actual = remove_repeated_bytes(
        documents(spark, rows), min_length, **options
    ).collect()
    assert to_multiset(
        (r.doc_id, r.n_bytes, r.n_removed, tuple(r.spans), bytes(r.kept))
        for r in actual
    ) == to_multiset(expected)
    assert all(row["_row"] == row["a.b"] == "extra" for row in actual)


def assert_words_removed(spark, rows, window, **options):
    texts = [split_words(text) for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            sum(mask),
            tuple(mask_to_spans(mask)),
            tuple(w for w, is_repeated in zip(words, mask) if not is_repeated),
        )
        for (doc_id, _), words, mask in zip(
            rows, texts, repeated_window_masks(texts, window)
        )
    ]
    actual = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_removed, tuple(r.spans), split_words(r.text))
        for r in actual
    ) == to_multiset(expected)
    assert all((row.doc_id, row.text) in rows for row in actual if not row.n_removed)
    assert all(row["_cut"] == row["a.b"] == "extra" for row in actual)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=30).map(
            b"".join
        ),
        max_size=6,
    )
)
def test_suffix_array_is_in_byte_order(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert (
        build_suffix_array(Texts.of(pa.array(texts, pa.binary()))).tolist() == expected
    )


def test_suffix_array_is_sorted_when_chunks_reuse_earlier_pointers():
    texts = [
        with_words_replaced(generate_prose(i % 7, 60), {i % 60}, "x").encode()
        for i in range(300)
    ]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    assert build_suffix_array(Texts.of(pa.array(texts))).tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )


@pytest.mark.parametrize("bucket_limit", [2048, 2])
def test_repeated_byte_removal_matches_brute_force(spark, bucket_limit):
    assert_bytes_removed(spark, rows_with_repeats(), 400, bucket_limit=bucket_limit)


@pytest.mark.parametrize("bucket_limit", [2048, 2])
def test_repeated_passage_removal_matches_brute_force(spark, bucket_limit):
    assert_words_removed(spark, rows_with_repeats(), 35, bucket_limit=bucket_limit)


@pytest.mark.parametrize(("window", "bucket_limit"), [(1, 1), (11, 2048), (12, 3)])
def test_short_windows_with_small_alphabet(
    spark, without_broadcasts, window, bucket_limit
):
    assert_bytes_removed(
        spark, generate_two_symbol_texts(window, ""), window, bucket_limit=bucket_limit
    )
    assert_words_removed(
        spark, generate_two_symbol_texts(window, " "), window, bucket_limit=bucket_limit
    )


def test_keeps_repeat_one_byte_below_min_length(spark):
    text_a, text_b = (random.Random(seed).randbytes(200).hex() for seed in (1, 2))
    rows = [
        (1, f"<{text_a[:399]}>"),
        (2, f"({text_a[:399]})"),
        (3, f"<{text_b}>"),
        (4, f"({text_b})"),
    ]
    actual_df = remove_repeated_bytes(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert sorted(actual_df.collect()) == [(1, 0), (2, 0), (3, 400), (4, 400)]


def test_removes_only_full_window_repeats_at_every_alignment(spark):
    rows = [
        (
            length,
            " ".join(
                [
                    *(f"{side}{shift}.{length}.{i}" for i in range(prefix_length)),
                    generate_prose(f"{shift} {length}", length),
                ]
            ),
        )
        for length in (34, 35)
        for shift in range(19)
        for side, prefix_length in (("a", shift), ("b", 3))
    ]
    actual_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert to_multiset(actual_df.collect()) == {(34, 0): 38, (35, 35): 38}


@pytest.mark.parametrize("expected", [3, 4 << 20])
def test_shared_anchors_preserve_large_offsets(spark, expected):
    anchors = Anchors(
        np.array([7, 8, 7], np.uint64),
        np.zeros(3, int),
        np.array([1, 2, 2**31 - 2]),
        np.arange(3) == 0,
    )
    (actual,) = shared_anchors(
        spark.sql("SELECT 5L AS row, '' AS text"), lambda _: anchors, expected, 2
    ).collect()
    assert (actual.row, *map(list, decode_marks(actual.marks))) == (
        5,
        [1, 2**31 - 2],
        [True, True],
    )


@given(st.integers(1, 1 << 30), st.integers(2, 1 << 14))
def test_shuffle_plan_reaches_all_shards_in_fewest_hops(shards, fan_out):
    hops = plan_shuffle_hops(shards, fan_out)
    assert hops[-1] >= shards and (
        len(hops) == 1 or fan_out ** (len(hops) - 1) < shards
    )
    assert all(
        after % before == 0 and after <= before * fan_out
        for before, after in zip([1, *hops], hops)
    )


@pytest.mark.parametrize("shards", [9, 27])
def test_multi_hop_shuffle_finds_same_repeats(spark, monkeypatch, shards):
    monkeypatch.setattr(
        repeats,
        "shared_anchors",
        lambda texts_df, find_anchors, _: shared_anchors(
            texts_df, find_anchors, shards << 20, 3
        ),
    )
    assert_words_removed(spark, rows_with_repeats(), 35)
    assert_bytes_removed(spark, rows_with_repeats(), 400)
    assert_words_removed(spark, [], 35)


def test_empty_input_returns_no_rows(spark):
    assert_bytes_removed(spark, [], 400)
    assert_words_removed(spark, [], 35)
