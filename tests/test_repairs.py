"""Test opt-in data repairs. The malformed timestamps and spelling variants are synthetic test data."""

import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

from earshot import schemas
from earshot.operators.night import night_profile
from earshot.operators.repairs import (
    recover_timestamps,
    find_spelling_variants,
    normalize_spellings,
)
from earshot.queries.catalogue import catalogue_spelling_variants
from tests.support import assert_rows_equal, connect_duckdb, create_dataframe

COMPOSED, DECOMPOSED = "Forr\u00f3", "Forro\u0301"


def test_recovered_timestamps_are_used_by_downstream_analyses(spark):
    expected_ts = datetime(2024, 3, 10, 2, 30)
    expected = [
        ("2024-03-10 02:30:00", None, expected_ts),
        (" 2024-03-10 02:30:00  ", "padded", expected_ts),
        ("2024-03-10 02:30:00.999", "fraction", expected_ts),
        ("2024-03-10T02:30:00Z", "iso_8601", expected_ts),
        ("03/10/2024 02:30:00", "month_first", expected_ts),
        ("2024-03-10 02:30", "no_seconds", expected_ts),
        ("2024-02-30 02:30", "no_seconds", None),
        ("2024-03-10 25:00:00", "impossible", None),
        ("2024-03-10", "date_only", None),
        ("2024-03-10T02:30:00+02:00", "unreadable", None),
        (None, "missing", None),
    ]
    recovered = recover_timestamps(
        create_dataframe(
            spark, [("u1", "s1", raw_ts, 1) for raw_ts, _, _ in expected], schemas.PLAYS
        )
    )
    assert_rows_equal(recovered.select("timestamp", "defect", "ts"), expected)
    assert_rows_equal(night_profile(recovered), [("u1", 6, 6, 1.0)])


def test_spelling_match_ignores_case_padding_and_unicode_form_but_not_accents(
    spark, without_broadcasts
):
    genres = [
        COMPOSED,
        COMPOSED,
        DECOMPOSED,
        f" {COMPOSED.upper()}",
        "Forro",
        "pop",
        "Pop",
        None,
    ]
    songs = create_dataframe(
        spark, list(enumerate(genres)), "song_id int, genre string"
    )
    assert_rows_equal(
        find_spelling_variants(songs, ("genre",)).drop("attribute"),
        [
            (DECOMPOSED, COMPOSED, 1),
            (f" {COMPOSED.upper()}", COMPOSED, 1),
            ("pop", "Pop", 1),
        ],
    )
    assert_rows_equal(
        normalize_spellings(songs, "genre"),
        list(enumerate([*[COMPOSED] * 4, "Forro", "Pop", "Pop", None])),
    )


def test_catalogue_spelling_variants_match_brute_force(spark, medium_dir):
    expected = []
    for attribute in ("artist", "genre", "mood"):
        spelling_counts = defaultdict(Counter)
        for (text,) in (
            connect_duckdb(medium_dir)
            .sql(f"SELECT {attribute} FROM songs WHERE {attribute} IS NOT NULL")
            .fetchall()
        ):
            spelling_counts[unicodedata.normalize("NFC", text.strip(" ")).lower()][
                text
            ] += 1
        for counts in spelling_counts.values():
            canonical, *variants = sorted(
                counts.items(), key=lambda entry: (-entry[1], entry[0])
            )
            expected += [
                (attribute, text, canonical[0], count) for text, count in variants
            ]
    assert expected
    assert_rows_equal(catalogue_spelling_variants(spark, medium_dir), expected)
