"""Royalty pool allocation across artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.prepare import drop_null_rows
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize, materialize_measured


def artist_payout_shares(
    plays: DataFrame, songs: DataFrame, min_seconds: int = 30
) -> DataFrame:
    """Compute each artist's pro-rata (equal weight per play) and user-centric (equal weight per user) payout share.

    A play is eligible if it has a user id and lasts at least ``min_seconds``. It is split evenly among the song's
    distinct artists. A ``pro_rata_share`` far above the ``user_centric_share`` suggests a few heavy accounts.
    """
    credits = (
        drop_null_rows(songs, "song_id", "artist")
        .select("song_id", "artist")
        .distinct()
    )
    splits = credits.groupBy("song_id").agg((1 / F.count("*")).alias("split"))
    eligible = (
        drop_null_rows(plays, "user_id")
        .filter(F.col("duration_sec") >= min_seconds)
        .select("user_id", "song_id")
    )
    user_artist_plays = materialize(
        lookup_join(
            eligible,
            materialize(lookup_join(credits, splits, "song_id", skewed_like=songs)),
            "song_id",
            "inner",
        )
        .groupBy("user_id", "artist")
        .agg(F.sum("split").alias("plays"))
    )
    user_totals = user_artist_plays.groupBy("user_id").agg(
        F.sum("plays").alias("own_plays")
    )
    artist_totals, pool_totals = materialize_measured(
        lookup_join(user_artist_plays, user_totals, "user_id", "inner")
        .groupBy("artist")
        .agg(
            F.sum("plays").alias("earning_plays"),
            F.expr("sum(plays / own_plays) AS listeners"),
        ),
        plays=F.sum("earning_plays"),
        listeners=F.sum("listeners"),
    )
    return artist_totals.select(
        "artist",
        "earning_plays",
        (F.col("earning_plays") / pool_totals["plays"]).alias("pro_rata_share"),
        (F.col("listeners") / pool_totals["listeners"]).alias("user_centric_share"),
    )
