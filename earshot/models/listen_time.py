"""Predict listen time as a song's smoothed mean listen time scaled by a per-user factor."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.models.evaluation import split_by_date
from earshot.operators.prepare import song_genres, timed_plays
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize, materialize_measured

SHORTEST_SEC, LONGEST_SEC = 1, 3600

# Pseudo-counts, in plays, that shrink genres toward the global mean, songs toward their genre and user factors toward 1.
_GENRE_PRIOR, _SONG_PRIOR, _USER_PRIOR = 20, 2, 5


def _aggregate_by_user_song(plays: DataFrame) -> DataFrame:
    return plays.groupBy("user_id", "song_id").agg(
        F.count("*").alias("plays"), F.sum("duration_sec").alias("seconds")
    )


def _sums(df: DataFrame, key: str, *columns: str) -> DataFrame:
    return df.groupBy(key).agg(*[F.sum(name).alias(name) for name in columns])


@dataclass(frozen=True)
class ListenTimeModel:
    """``songs`` holds each song's ``typical_sec``; ``users`` holds each user's ``patience``, a multiplier around 1."""

    mean_sec: float
    songs: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, plays: DataFrame, songs: DataFrame) -> "ListenTimeModel":
        """Fit the model on plays with valid durations. Songs with no plays fall back to their genre's estimate."""
        pairs, totals = materialize_measured(
            _aggregate_by_user_song(plays),
            plays=total("plays"),
            seconds=total("seconds"),
        )
        mean = (
            totals["seconds"] / totals["plays"]
            if totals["plays"]
            else float(SHORTEST_SEC)
        )

        song_totals = _sums(pairs, "song_id", "plays", "seconds")
        per_song = materialize(
            song_totals.join(song_genres(songs), "song_id", "full").fillna(
                0, ["plays", "seconds"]
            )
        )
        per_genre = _sums(per_song, "genre", "plays", "seconds").selectExpr(
            "genre",
            f"(seconds + {_GENRE_PRIOR * mean}D) / (plays + {_GENRE_PRIOR}) AS genre_sec",
        )
        song_mean_expr = f"(seconds + {_SONG_PRIOR} * coalesce(genre_sec, {mean}D)) / (plays + {_SONG_PRIOR}) AS typical_sec"
        song_means = materialize(
            lookup_join(per_song, per_genre, "genre").selectExpr(
                "song_id", song_mean_expr
            )
        )

        expected = lookup_join(pairs, song_means, "song_id", "inner").selectExpr(
            "*", "plays * typical_sec AS expected"
        )
        user_factor_expr = f"(seconds + {_USER_PRIOR * mean}D) / (expected + {_USER_PRIOR * mean}D) AS patience"
        users = materialize(
            _sums(expected, "user_id", "seconds", "expected").selectExpr(
                "user_id", user_factor_expr
            )
        )
        return cls(mean, song_means, users)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_sec`` to each ``user_id, song_id`` pair, including users and songs unseen in training."""
        prediction_expr = (
            f"coalesce(typical_sec, {self.mean_sec}D) * coalesce(patience, 1)"
        )
        return lookup_join(
            lookup_join(pairs, self.songs, "song_id"),
            self.users,
            "user_id",
            skewed_like=pairs,
        ).selectExpr(
            *pairs.columns,
            f"least(greatest({prediction_expr}, {SHORTEST_SEC}), {LONGEST_SEC}) AS predicted_sec",
        )


def backtest_listen_time(plays: DataFrame, songs: DataFrame, cutoff: date) -> DataFrame:
    """Train on plays before ``cutoff`` and predict each user-song pair played on or after it.

    The training mean is included as ``baseline_sec``.
    """
    valid_plays = timed_plays(plays, "user_id", "song_id").filter(
        F.col("duration_sec").between(SHORTEST_SEC, LONGEST_SEC)
    )
    train, test = split_by_date(valid_plays, cutoff)
    model = ListenTimeModel.fit(train, songs)
    actual = _aggregate_by_user_song(test).selectExpr(
        "user_id", "song_id", "plays AS play_count", "seconds / plays AS actual_sec"
    )
    return model.predict(materialize(actual)).withColumn(
        "baseline_sec", F.lit(model.mean_sec)
    )
