"""Test conforming saved results to the expected schema, using synthetic schema drift and invalid values."""

import pytest

from earshot.operators.conform import (
    UnusableResultError,
    conform_favorites,
    conform_loyalty,
    conform_night,
    conform_variants,
)
from tests.support import assert_rows_equal, create_dataframe


def saved(spark, columns, *rows):
    return create_dataframe(
        spark, rows, ", ".join(f"c{index} string" for index in range(len(columns)))
    ).toDF(*columns)


def test_night_counts_are_truncated_before_computing_share(spark):
    columns = ["user_id", "night_plays", "total_play_count"]
    rows = [
        ("a", "3.7", "10"),
        ("b", "x", "5"),
        ("c", "2", "0"),
        ("d", None, "?"),
        ("e", "NaN", "1"),
    ]
    df = saved(spark, columns, *rows)
    assert_rows_equal(
        conform_night(df),
        [("a", 3, 0.3), ("b", 0, 0.0), ("c", 2, 0.0), ("d", 0, 0.0), ("e", 0, 0.0)],
    )


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (["user_id", "count", "night_count"], ("a", 4, 0.0)),
        (["user_id", "Night_Count", "other"], ("a", 0, 0.0)),
        (["user_id", "night_play_proportion", "night_play_count"], ("a", 4, 0.5)),
    ],
)
def test_night_columns_are_resolved_by_exact_name_in_priority_order(
    spark, names, expected
):
    assert_rows_equal(conform_night(saved(spark, names, ("a", "0.5", "4"))), [expected])


@pytest.mark.parametrize(
    ("names", "score"),
    [
        (["user_id", "score_base", "loyalty_score"], 2.0),
        (["user_id", "LOYALTY_SCORE", "loyalty_score"], 2.0),
        (["user_id", "total", "Loyal.Pct"], 2.0),
        (["user_id", "RawScore", "loyal_share"], 1.0),
    ],
)
def test_score_column_is_resolved_by_exact_name_then_first_partial_match(
    spark, names, score
):
    assert_rows_equal(
        conform_loyalty(saved(spark, names, ("a", "1", "2"))), [("a", score)]
    )


def test_same_column_is_not_resolved_as_both_user_and_count(spark):
    df = saved(spark, ["UserAccount", "genre", "play_total"], ("a", "Pop", "3"))
    assert_rows_equal(conform_favorites(df), [("a", "Pop", 3)])


@pytest.mark.parametrize(
    ("repair", "names"),
    [
        (conform_night, ["listener", "night_play_count"]),
        (conform_loyalty, ["user_id", "total"]),
        (conform_loyalty, ["user", "loyalty_score"]),
        (conform_favorites, ["user_id", "plays"]),
        (conform_favorites, ["user_id", "genre"]),
        (conform_favorites, ["genre", "plays"]),
    ],
)
def test_results_missing_required_column_are_rejected(spark, repair, names):
    with pytest.raises(UnusableResultError):
        repair(saved(spark, names))


def test_unusable_variants_are_logged_and_skipped(spark, caplog):
    variants = {
        "good": saved(spark, ["user_id", "score"], ("a", "1")),
        "bad": saved(spark, ["user_id"], ("a",)),
    }
    assert_rows_equal(conform_variants(variants, conform_loyalty), [("good", "a", 1.0)])
    assert "'bad' is unusable" in caplog.text
