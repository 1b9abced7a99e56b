"""Test the core analyses against hand-computed results."""

import itertools
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from earshot import schemas
from earshot.jobs.charts import build_chart_tables
from earshot.operators import genres, listeners, night, prepare
from earshot.operators.songs import song_listen_stats
from earshot.settings import NightHours, SegmentRules
from tests import awkward, example
from tests.support import assert_rows_equal, create_dataframe, collect_rows


def test_favorite_genres_break_ties_by_name_descending_and_include_unknown_songs(
    plays, songs
):
    assert_rows_equal(
        genres.favorite_genres(plays, songs),
        [
            ("u1", "Rock", 1),
            ("u2", "Pop", 4),
            ("u3", None, 1),
            ("u4", "Rock", 2),
            ("u5", "Pop", 1),
            (None, "Rock", 1),
        ],
    )


def test_null_genre_ranks_last_in_ties(spark, songs):
    plays_df = create_dataframe(
        spark, [("u1", "s3", None, 1), ("u1", "s9", None, 1)], schemas.PLAYS
    )
    assert_rows_equal(genres.favorite_genres(plays_df, songs), [("u1", "Jazz", 1)])


def test_loyalty_score_is_null_for_null_user(plays, songs):
    assert_rows_equal(
        genres.genre_loyalty(plays, songs).select(
            "user_id", "total_plays", "loyalty_score"
        ),
        [
            ("u1", 2, 0.5),
            ("u2", 5, 0.8),
            ("u3", 1, 1.0),
            ("u4", 2, 1.0),
            ("u5", 1, 1.0),
            (None, None, None),
        ],
    )


def test_loyalty_threshold_is_exclusive(plays, songs):
    assert_rows_equal(
        genres.loyal_users(genres.genre_loyalty(plays, songs)).select("user_id"),
        [("u3",), ("u4",), ("u5",)],
    )


def test_duplicate_song_doubles_genre_counts_but_not_song_metrics(spark, plays):
    duplicated_songs_df = create_dataframe(
        spark, example.SONGS + example.SONGS[:1], schemas.SONGS
    )
    assert_rows_equal(
        genres.genre_loyalty(plays, duplicated_songs_df).filter("user_id = 'u1'"),
        [("u1", "Pop", 2, 3, 2 / 3)],
    )
    assert_rows_equal(
        song_listen_stats(plays, duplicated_songs_df).filter("song_id = 's1'"),
        [("s1", "One", "A", 80.0, 6)] * 2,
    )


def test_song_stats_count_null_duration_plays_and_sort_by_play_count_descending(
    plays, songs
):
    assert collect_rows(song_listen_stats(plays, songs)) == [
        ("s1", "One", "A", 80.0, 6),
        ("s2", "Two", "A", 140.0, 5),
        ("s9", None, None, 50.0, 1),
    ]


def test_night_owls_by_count_include_null_user(plays):
    assert collect_rows(night.night_owls_by_count(plays, min_plays=1)) == [
        ("u1", 2),
        (None, 1),
        ("u2", 1),
        ("u4", 1),
    ]


@pytest.mark.parametrize("min_share", [0.2, 0])
def test_night_owls_by_share_count_invalid_timestamps_and_require_a_night_play(
    plays, min_share
):
    night_owls_df = night.night_owls_by_share(plays, min_share=min_share)
    assert collect_rows(night_owls_df) == [
        ("u1", 2, 2, 1.0),
        ("u4", 1, 2, 0.5),
        ("u2", 1, 5, 0.2),
    ]


def test_night_hours_are_configurable(plays):
    assert collect_rows(night.night_owls_by_count(plays, NightHours(3, 5), 2)) == [
        ("u2", 2)
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: NightHours(22, 4),
        lambda: NightHours(0, 24),
        lambda: SegmentRules(min_night_share=20),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_night_profile_drops_invalid_timestamps_and_keeps_daytime_listeners(plays):
    expected = [
        ("u1", 2, 2, 1.0),
        ("u2", 5, 1, 0.2),
        ("u3", 1, 0, 0.0),
        ("u4", 1, 1, 1.0),
    ]
    assert_rows_equal(night.night_profile(plays), expected)


def test_plays_by_hour_fills_missing_hours_with_zero(plays):
    counts = {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 12: 3, 23: 1}
    assert collect_rows(night.plays_by_hour(plays)) == [
        (hour, counts.get(hour, 0)) for hour in range(24)
    ]


@pytest.mark.parametrize(
    ("largest", "bins"), [(2, 14), (13, 14), (14, 15), (140_000, 140_001)]
)
def test_histogram_includes_every_bin_up_to_max_count(spark, largest, bins):
    profile_df = create_dataframe(
        spark,
        [("a", 1), ("b", 1), ("c", largest)],
        "user_id string, night_play_count bigint",
    )
    expected = [(count, {1: 2, largest: 1}.get(count, 0)) for count in range(bins)]
    assert (
        collect_rows(build_chart_tables(None, profile_df, None)["night_counts"])
        == expected
    )


def test_top_night_owls_break_ties_by_id(plays):
    assert collect_rows(night.top_night_owls(night.night_profile(plays), 2)) == [
        ("u1", 2),
        ("u2", 1),
    ]


def test_scatter_fills_missing_metrics_with_zero(plays, songs):
    assert_rows_equal(
        listeners.loyalty_vs_night(
            genres.genre_loyalty(plays, songs), night.night_profile(plays)
        ),
        [
            ("u1", 0.5, 1.0),
            ("u2", 0.8, 0.2),
            ("u3", 1.0, 0.0),
            ("u4", 1.0, 1.0),
            ("u5", 1.0, 0.0),
            (None, 0.0, 0.0),
        ],
    )


def test_loyalty_from_favorites_is_not_clamped(plays, songs):
    loyalty_df = genres.loyalty_from_favorites(
        genres.favorite_genres(plays, songs), night.night_profile(plays)
    )
    assert_rows_equal(
        loyalty_df.select("user_id", "total_plays", "loyalty_score"),
        [
            ("u1", 2, 0.5),
            ("u2", 5, 0.8),
            ("u3", 1, 1.0),
            ("u4", 1, 2.0),
            ("u5", 0, 0.0),
            (None, 0, 0.0),
        ],
    )


def test_genre_loyalty_supports_numeric_ids(spark, without_broadcasts):
    plays_df = create_dataframe(
        spark, [(1, 7)] * 400 + [(1, 8)] * 100, "user_id bigint, song_id int"
    )
    songs_df = create_dataframe(
        spark, [(7, "Pop"), (8, "Rock")], "song_id bigint, genre string"
    )
    assert_rows_equal(
        genres.genre_loyalty(plays_df, songs_df), [(1, "Pop", 400, 500, 0.8)]
    )


def test_enrichment_keeps_unknown_songs_and_audit_counts_invalid_timestamps(
    plays, songs
):
    enriched_df = prepare.enrich_plays(plays, songs)
    assert (enriched_df.count(), enriched_df.filter("title IS NULL").count()) == (12, 1)
    assert_rows_equal(prepare.audit_inputs(plays, songs), [(12, 3, 2)])


def test_parse_plays_applies_on_error_mode_to_invalid_timestamps(plays):
    assert_rows_equal(
        prepare.parse_plays(plays).selectExpr("count(*)", "count(ts)"), [(12, 10)]
    )
    assert prepare.parse_plays(plays, on_error="drop").count() == 10
    assert (
        prepare.parse_plays(plays.filter("user_id = 'u2'"), on_error="fail").count()
        == 5
    )
    with pytest.raises(PySparkException, match="invalid play timestamp"):
        prepare.parse_plays(plays, on_error="fail").count()
    with pytest.raises(ValueError):
        prepare.parse_plays(plays, on_error="ignore")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_valid_timestamps_in_exact_format_are_parsed(spark, configured, ansi):
    raw_df = create_dataframe(
        spark,
        [(text,) for text in awkward.INVALID_TIMESTAMPS + awkward.BOUNDARY_TIMESTAMPS],
        "timestamp string",
    )
    expected = [
        (text, datetime.fromisoformat(text), int(text[11:13]))
        for text in awkward.BOUNDARY_TIMESTAMPS
    ]
    with configured({"spark.sql.ansi.enabled": ansi}):
        parsed_df = prepare.parse_plays(raw_df).drop("is_night")
        assert_rows_equal(
            parsed_df,
            expected + [(text, None, None) for text in awkward.INVALID_TIMESTAMPS],
        )


def test_malformed_timestamps_of_valid_length_are_rejected(spark):
    # Generate almost-valid timestamps: every two-character substitution and combination of shortened fields and padding.
    template = "2024-11-12 13:14:15"
    chars = "01 -:.+TZ\t\x7f"
    candidates = set()
    for (i, j), (a, b) in itertools.product(
        itertools.combinations(range(19), 2), itertools.product(chars, repeat=2)
    ):
        candidates.add(template[:i] + a + template[i + 1 : j] + b + template[j + 1 :])
    for prefix, *fields in itertools.product(
        ["", "  ", "11", *chars], *[["1", "11"]] * 5
    ):
        unpadded = "{}2024-{}-{} {}:{}:{}".format(prefix, *fields)
        suffixes = itertools.product(chars, repeat=min(max(19 - len(unpadded), 0), 3))
        candidates.update(
            (unpadded + "".join(suffix)).ljust(19, "0") for suffix in suffixes
        )

    def is_valid(text):
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").isoformat(" ") == text
        except ValueError:
            return False

    valid_df = prepare.timed_plays(
        create_dataframe(spark, [(text,) for text in candidates], "timestamp string")
    ).select("timestamp")
    assert_rows_equal(valid_df, [(text,) for text in candidates if is_valid(text)])


def test_plays_parsed_with_custom_timestamp_format_work_downstream(spark):
    plays_df = create_dataframe(
        spark,
        [("u1", "s1", "10/03/2024 02:30", 1), ("u1", "s1", "31/02/2024 02:30", 1)],
        schemas.PLAYS,
    )
    parsed_df = prepare.parse_plays(plays_df, "dd/MM/yyyy HH:mm")
    assert_rows_equal(night.plays_by_hour(parsed_df).filter("play_count > 0"), [(2, 1)])
