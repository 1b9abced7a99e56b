"""Validate estimates and models against exact results, brute-force references and holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from earshot import schemas
from earshot.models.automation import score_listeners
from earshot.models.clusters import cluster_listeners
from earshot.models.embeddings import find_similar_songs, song_embeddings
from earshot.models.evaluation import area_under_roc
from earshot.models.forecast import forecast_hourly_plays
from earshot.models.listen_time import backtest_listen_time
from earshot.models.night_share import fit_night_prior
from earshot.models.recommendations import recommend_songs, detect_song_groups
from earshot.models.retention import predict_returns
from earshot.operators.genres import sample_by_favorite
from earshot.operators.sessions import count_song_transitions
from earshot.queries import audience, charts, models
from earshot.queries.shared_sql import LOYALTY, NIGHT_PROFILE, TIMED_PLAYS
from earshot.sources.tables import read_plays, read_songs
from tests.support import (
    assert_rows_equal,
    read_csv_lines,
    connect_duckdb,
    create_dataframe,
    collect_rows,
)

NON_NULL_PLAYS_SQL = (
    f"(SELECT * FROM {TIMED_PLAYS} WHERE user_id IS NOT NULL AND song_id IS NOT NULL)"
)


@pytest.fixture
def ask(medium_dir):
    connection = connect_duckdb(medium_dir)
    return lambda statement: connection.sql(statement).fetchall()


def rmse(actual, predicted):
    return math.sqrt(np.mean((np.array(actual) - np.array(predicted)) ** 2))


def auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_approx_reach_is_within_tolerance_and_play_counts_are_exact(
    spark, medium_dir, ask
):
    exact = ask(f"""
        SELECT genre, date_trunc('week', ts)::DATE AS monday, count(*), count(DISTINCT user_id)
        FROM {TIMED_PLAYS} LEFT JOIN songs USING (song_id) WHERE user_id IS NOT NULL
        GROUP BY GROUPING SETS ((genre, monday), (genre))""")
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(audience.approx_genre_reach(spark, medium_dir))
    }
    assert len(estimates) == len(exact)
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_stratified_sample_takes_ten_percent_per_genre_regardless_of_row_order(
    spark, medium_dir, ask
):
    users = ask(
        f"SELECT user_id, top_genre, loyalty_score FROM {LOYALTY} WHERE user_id IS NOT NULL"
    )
    sample = collect_rows(charts.stratified_listener_sample(spark, medium_dir))
    assert {row[:3] for row in sample} <= set(users)
    for genre, size in Counter(genre for _, genre, _ in users).items():
        scores = [
            score
            for _, favorite, score, stratum_size in sample
            if (favorite, stratum_size) == (genre, size)
        ]
        assert len(scores) == math.ceil(size / 10)
        stratum_mean = np.mean(
            [score for _, favorite, score in users if favorite == genre]
        )
        assert abs(np.mean(scores) - stratum_mean) <= 1 / math.sqrt(len(scores))
    reordered = create_dataframe(
        spark, users[::-1], "user_id string, top_genre string, loyalty_score double"
    ).repartition(5)
    assert_rows_equal(sample_by_favorite(reordered), sample)


def test_clusters_are_compact_and_centroid_distances_are_exact(
    spark, medium_dir, ask, tmp_path
):
    members = collect_rows(models.listener_clusters(spark, medium_dir, str(tmp_path)))
    users, labels, distances = map(np.array, zip(*members))
    counts = defaultdict(dict)
    for user, genre, count in ask("""
        SELECT user_id, genre, count(*) FROM plays JOIN songs USING (song_id)
        WHERE user_id IS NOT NULL AND genre IS NOT NULL GROUP BY ALL"""):
        counts[user][genre] = count
    assert sorted(users) == sorted(counts) and set(labels) == set(range(8))

    genres = sorted(
        {genre for genre_counts in counts.values() for genre in genre_counts}
    )
    vectors = np.array(
        [[counts[user].get(genre, 0) for genre in genres] for user in users], float
    )
    vectors /= vectors.sum(axis=1, keepdims=True)
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(8)])
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(users)), labels], rtol=0, atol=1e-7
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (distances**2).sum() <= 0.55 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert (
        read_csv_lines(tmp_path / "listener_clusters")[0]
        == "cluster_id,listeners,genre,mean_share"
    )


def test_clustering_separates_listeners_of_rare_genres(spark):
    songs = spark.range(70).selectExpr("id AS song_id", "string(id) AS genre")
    mainstream_plays = spark.range(400).selectExpr(
        "concat('broad', id) AS user_id", "explode(sequence(0L, 62)) AS song_id"
    )
    niche_plays = spark.range(35).selectExpr(
        "concat('narrow', id) AS user_id", "63 + id % 7 AS song_id"
    )
    members = cluster_listeners(mainstream_plays.union(niche_plays), songs).members
    assert sorted(
        size for _, size in collect_rows(members.groupBy("cluster_id").count())
    ) == [5] * 7 + [400]


def test_single_song_transition_affects_recommendations(spark):
    histories = [
        ("a", "s1", 0),
        ("b", "s1", 0),
        ("b", "s2", 5),
        ("c", "s3", 0),
        ("d", "s3", 0),
    ]
    plays = create_dataframe(
        spark,
        [
            (user, song, f"2024-03-01 10:0{minute}:00", 60)
            for user, song, minute in histories
        ],
        schemas.PLAYS,
    )
    assert_rows_equal(
        recommend_songs(plays).filter("user_id = 'a'").select("place", "song_id"),
        [(1, "s2"), (2, "s3")],
    )


def test_recommendations_beat_popularity_baseline_on_holdout_week(
    spark, medium_dir, ask
):
    train_pairs = set(
        ask(
            f"SELECT user_id, song_id FROM {NON_NULL_PLAYS_SQL} WHERE ts < '2024-04-01'"
        )
    )
    holdout_pairs = set(
        ask(
            f"SELECT user_id, song_id FROM {NON_NULL_PLAYS_SQL} WHERE ts >= '2024-04-01'"
        )
    )
    users = {user for user, _ in train_pairs}
    recommended = {
        (user, song)
        for user, _, song, _ in collect_rows(
            models.song_recommendations(spark, medium_dir)
        )
    }
    assert Counter(user for user, _ in recommended) == dict.fromkeys(users, 10)
    assert not recommended & train_pairs

    listener_counts = Counter(song for _, song in train_pairs)
    ranking = sorted(listener_counts, key=lambda song: (-listener_counts[song], song))
    baseline = {
        pair
        for user in users
        for pair in [
            (user, song) for song in ranking if (user, song) not in train_pairs
        ][:10]
    }
    assert len(recommended & holdout_pairs) > len(baseline & holdout_pairs)


def test_recommendations_match_brute_force_top_k_even_with_few_unplayed_songs(spark):
    rng = random.Random(4)
    catalogue = [f"s{i:02}" for i in range(45)]
    histories = {
        f"u{n}": catalogue[:n] + rng.choices(catalogue[:n], k=9)
        for n in (1, 5, 11, 30, 42, 45)
    }
    histories |= {f"v{i}": rng.choices(catalogue, k=12) for i in range(20)}
    start = datetime(2024, 3, 1)
    records = [
        (user, song, str(start + timedelta(minutes=minute)), 60)
        for user, history in histories.items()
        for minute, song in enumerate(history)
    ]
    plays = create_dataframe(
        spark,
        [*records, (None, "s00", str(start), 1), ("u1", "s44", None, 1)],
        schemas.PLAYS,
    )
    groups = {song: song for song in catalogue} | dict(
        collect_rows(detect_song_groups(count_song_transitions(plays)))
    )
    listener_counts = Counter(
        song for history in histories.values() for song in set(history)
    )

    recommended = defaultdict(list)
    for user, _, song, score in sorted(
        collect_rows(recommend_songs(plays, jump_chance=0.25))
    ):
        recommended[user].append((song, score))
    for user, history in histories.items():
        affinity = {song: math.log1p(count) for song, count in Counter(history).items()}
        scores = {
            song: 0.75
            * np.average(
                [groups[played] == groups[song] for played in affinity],
                weights=list(affinity.values()),
            )
            * listener_counts[song]
            / sum(
                listener_counts[other]
                for other in catalogue
                if groups[other] == groups[song]
            )
            + 0.25 * listener_counts[song] / listener_counts.total()
            for song in set(catalogue) - set(history)
        }
        assert [score for _, score in recommended[user]] == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )
        assert all(
            score == pytest.approx(scores[song]) for song, score in recommended[user]
        )


def test_listen_time_model_beats_mean_baseline(spark, medium_dir, ask, tmp_path):
    rows = collect_rows(models.listen_time_model(spark, medium_dir, str(tmp_path)))
    valid_plays_sql = f"{NON_NULL_PLAYS_SQL} WHERE duration_sec BETWEEN 1 AND 3600"
    holdout_sql = f"SELECT user_id, song_id, count(*), avg(duration_sec) FROM {valid_plays_sql} AND ts >= '2024-04-01' GROUP BY ALL"
    assert_rows_equal([row[:4] for row in rows], ask(holdout_sql))

    *_, actual, predicted = zip(*rows)
    ((mean,),) = ask(
        f"SELECT avg(duration_sec) FROM {valid_plays_sql} AND ts < '2024-04-01'"
    )
    assert rmse(actual, predicted) <= 0.85 * rmse(actual, mean)
    reported = read_csv_lines(tmp_path / "listen_time_model" / "metrics")[1].split(",")
    assert [float(value) for value in reported] == pytest.approx(
        [rmse(actual, predicted), rmse(actual, mean)]
    )


def test_return_probabilities_discriminate_and_are_calibrated(
    spark, medium_dir, ask, tmp_path
):
    rows = collect_rows(models.listener_return_model(spark, medium_dir, str(tmp_path)))
    expected = ask(f"""
        SELECT user_id, count(*) FILTER (ts < '2024-04-01') AS n, bool_or(ts >= '2024-04-01' AND ts < '2024-04-08')
        FROM {TIMED_PLAYS} WHERE user_id IS NOT NULL GROUP BY user_id HAVING n > 0""")
    assert_rows_equal([row[:3] for row in rows], expected)

    *_, returned, probabilities = zip(*rows)
    assert auc(returned, probabilities) >= 0.75
    assert abs(np.mean(probabilities) - np.mean(returned)) <= 0.1
    reported = read_csv_lines(tmp_path / "listener_return_model" / "metrics")[1]
    assert float(reported) == pytest.approx(auc(returned, probabilities))


def test_auc_counts_ties_as_half(spark):
    scored = create_dataframe(
        spark,
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)],
        "hit boolean, p double",
    )
    assert area_under_roc(scored, "hit", "p") == 0.875
    assert area_under_roc(scored.filter("hit"), "hit", "p") is None


def test_forecast_beats_trailing_mean_baseline(spark, medium_dir, ask):
    hours, actual, forecast = zip(
        *sorted(collect_rows(models.hourly_plays_forecast(spark, medium_dir)))
    )
    counts = dict(
        ask(f"SELECT date_trunc('hour', ts), count(*) FROM {TIMED_PLAYS} GROUP BY ALL")
    )
    assert list(hours) == [
        datetime(2024, 4, 1) + timedelta(hours=hour) for hour in range(168)
    ]
    assert list(actual) == [counts.get(hour, 0) for hour in hours]
    trailing_mean = np.mean(
        [counts.get(hours[0] - timedelta(hours=lag + 1), 0) for lag in range(28 * 24)]
    )
    assert rmse(actual, forecast) < 0.95 * rmse(actual, trailing_mean)


def test_forecast_ignores_outage_and_downweights_early_outlier(spark):
    cutoff = datetime(2024, 4, 1)
    baseline_lags = [lag for lag in range(1, 14 * 24 + 1) if not 48 < lag <= 96] * 3

    def run_forecast(lag_hours):
        timestamps = [(str(cutoff - timedelta(hours=lag)),) for lag in lag_hours]
        return forecast_hourly_plays(
            create_dataframe(spark, timestamps, "timestamp string"), cutoff.date()
        )

    def get_weight(day_offset, volume):
        return 2 ** (day_offset / 28) / (1 + (0.1 * (12 * 72 + 1) / 13 / volume) ** 4)

    assert_rows_equal(
        run_forecast(baseline_lags).select("forecast_plays"), [(3.0,)] * 168
    )
    sunday_total = float(
        np.average(
            [72, 72, 1],
            weights=[get_weight(-1, 72), get_weight(-8, 72), get_weight(-50, 1)],
        )
    )
    daily = (
        run_forecast([*baseline_lags, 50 * 24])
        .selectExpr("day(hour_start) AS day", "forecast_plays")
        .groupBy("day")
    )
    assert_rows_equal(
        daily.sum("forecast_plays"),
        [*[(day, 72.0) for day in range(1, 7)], (7, sunday_total)],
    )
    assert 71.99 < sunday_total < 72


def test_nine_week_old_play_affects_forecast(spark):
    plays = create_dataframe(
        spark, [("2024-01-29 03:00:00",), ("2024-03-25 10:00:00",)], "timestamp string"
    )
    monday = forecast_hourly_plays(plays, models.CUTOFF).filter(
        "day(hour_start) = 1 AND forecast_plays > 0"
    )
    assert_rows_equal(
        monday.selectExpr("hour(hour_start)", "forecast_plays"), [(3, 0.2), (10, 0.8)]
    )


def test_post_cutoff_data_does_not_leak_into_predictions(spark, small_dir):
    plays = read_plays(spark, small_dir)
    songs = read_songs(spark, small_dir)
    train_plays = plays.filter("timestamp < '2024-04-01'")
    for predict, label_col in [
        (forecast_hourly_plays, "actual_plays"),
        (predict_returns, "returned"),
    ]:
        expected = predict(train_plays, models.CUTOFF).drop(label_col)
        assert_rows_equal(
            predict(plays, models.CUTOFF).drop(label_col), collect_rows(expected)
        )

    masked_duration = "if(timestamp >= '2024-04-01' AND duration_sec BETWEEN 1 AND 3600, 1, duration_sec) AS duration_sec"
    expected = backtest_listen_time(
        plays.selectExpr("user_id", "song_id", "timestamp", masked_duration),
        songs,
        models.CUTOFF,
    )
    actual = backtest_listen_time(plays, songs, models.CUTOFF)
    assert_rows_equal(
        actual.drop("actual_sec"), collect_rows(expected.drop("actual_sec"))
    )


def assert_prior_maximizes_likelihood(counts, alpha, beta):
    def log_likelihood(a, b):
        terms = (
            math.lgamma(k + a) + math.lgamma(n - k + b) - math.lgamma(n + a + b)
            for n, k in counts
        )
        return (
            sum(terms) / len(counts)
            + math.lgamma(a + b)
            - math.lgamma(a)
            - math.lgamma(b)
        )

    def build_grid(value):
        return np.clip(
            [*np.geomspace(1e-3, 1e3, 13), *(value * np.geomspace(0.5, 2, 11))],
            1e-3,
            1e3,
        )

    assert 1e-3 <= min(alpha, beta) and max(alpha, beta) <= 1e3
    assert (
        log_likelihood(alpha, beta)
        >= max(
            log_likelihood(a, b) for a in build_grid(alpha) for b in build_grid(beta)
        )
        - 1e-5
    )


def test_night_share_shrinkage_uses_maximum_likelihood_prior(spark, medium_dir, ask):
    rows = collect_rows(models.night_share_shrinkage(spark, medium_dir))
    alpha, beta = rows[0][3:5]
    profile = ask(
        f"SELECT user_id, total_play_count, night_play_count FROM {NIGHT_PROFILE}"
    )
    assert_rows_equal(
        rows,
        [
            (user, n, k, alpha, beta, (k + alpha) / (n + alpha + beta))
            for user, n, k in profile
        ],
    )
    assert_prior_maximizes_likelihood([row[1:] for row in profile], alpha, beta)


@pytest.mark.parametrize(
    "counts",
    [
        [(5, 0), (9, 0)],
        [(5, 5), (9, 9)],
        [(5, 5), (9, 0), (1, 0)],
        [(100, 20)] * 3,
        [(1, 1), (1, 0), (1, 0)],
        [(10**7, 10**6), (10**7 + 9, 10**6 + 3), (50, 20), (3, 0)],
    ],
)
def test_prior_fit_handles_extreme_count_distributions(spark, counts):
    profile = create_dataframe(
        spark, counts, "total_play_count bigint, night_play_count bigint"
    )
    assert_prior_maximizes_likelihood(counts, *fit_night_prior(profile))


def test_embedding_nearest_neighbors_share_held_out_genre(spark, medium_dir, ask):
    embeddings = models.song_embeddings(spark, medium_dir)
    ids, _, vectors = map(np.array, zip(*collect_rows(embeddings)))
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -1)

    genre_by_song = dict(ask("SELECT song_id, max(genre) FROM songs GROUP BY song_id"))
    genres = np.array([genre_by_song.get(song) or song for song in ids])
    random_baseline = (genres[:, None] == genres).mean()
    assert (genres[similarity.argmax(axis=1)] == genres).mean() > max(
        0.5, 4 * random_baseline
    )
    similar_songs = [
        song for song, _ in collect_rows(find_similar_songs(embeddings, str(ids[0]), 3))
    ]
    assert similar_songs == list(ids[np.argsort(-similarity[0])[:3]])


def test_single_song_pair_produces_unit_vectors(spark):
    transitions = create_dataframe(
        spark, [("a", "b", 1)], "song_id string, next_song_id string, move_count bigint"
    )
    vectors = [
        vector
        for *_, vector in collect_rows(
            song_embeddings(transitions, dimensions=4, steps=2)
        )
    ]
    assert np.linalg.norm(vectors, axis=1) == pytest.approx([1, 1])


def test_injected_bots_are_flagged_with_few_false_positives(spark, medium_dir):
    # Inject three synthetic bot accounts into the sample data.
    start = datetime(2024, 3, 1)
    bot_plays = [
        ("looper", "s1", str(start + timedelta(hours=8 * step)), 31)
        for step in range(90)
    ]
    bot_plays += [
        ("burster", f"s{step}", str(start + timedelta(seconds=5 * step)), 5)
        for step in range(600)
    ]
    bot_plays += [
        ("sleepless", f"s{step}", str(start + timedelta(hours=step)), 200)
        for step in range(240)
    ]
    plays = read_plays(spark, medium_dir).union(
        create_dataframe(spark, bot_plays, schemas.PLAYS)
    )
    scores = collect_rows(
        score_listeners(plays).select("user_id", "main_signal", "is_suspicious")
    )
    flagged = {user: signal for user, signal, suspicious in scores if suspicious}
    assert (flagged["looper"], flagged["sleepless"]) == ("repetition", "hours")
    assert flagged["burster"] in ("bursts", "volume")
    assert len(flagged) <= 0.01 * len(scores)
