"""Co-listening queries: similar songs, similar listeners and frequent artist sets."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import artist_sets, similarity
from earshot.sources.tables import read_plays, read_songs


def _similar_sets_sql(owner: str, member: str, columns: str) -> str:
    return f"""
    WITH sets AS (
        SELECT {owner} AS owner, {member} AS member, count(*) OVER (PARTITION BY {owner}) AS size
        FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id)
    SELECT * FROM (
        SELECT a.owner, b.owner, count(*), count(*) / (a.size + b.size - count(*))
        FROM sets AS a JOIN sets AS b ON a.member = b.member AND a.owner < b.owner
        GROUP BY a.owner, b.owner, a.size, b.size
        HAVING count(*) >= 5 AND 3 * count(*) >= a.size + b.size) AS pairs({columns})"""


def song_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of songs whose audiences largely overlap.

    A pair needs at least five shared listeners and a Jaccard similarity of at least 0.5. Such pairs are typically
    tracks from the same album, duplicates, or part of a playlist on repeat.
    """
    return similarity.song_audience_overlap(read_plays(spark, data_dir))


SONG_AUDIENCE_OVERLAP_SQL = _similar_sets_sql(
    "song_id", "user_id", "song_a, song_b, shared_listeners, jaccard"
)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that have played largely the same songs.

    A pair needs at least five shared songs and a Jaccard similarity of at least 0.5. This indicates similar tastes or
    a bot network. The search has no false negatives.
    """
    return similarity.similar_listeners(read_plays(spark, data_dir))


APPROX_SIMILAR_LISTENERS_SQL = _similar_sets_sql(
    "user_id", "song_id", "user_a, user_b, shared_songs, jaccard"
)


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs and triples of artists that share many listeners, for line-ups and mixes.

    The minimum support is 20 listeners and 0.1% of the audience. A ``lift`` well above 1 means real affinity, not just
    popularity.
    """
    return artist_sets.frequent_artist_sets(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


FREQUENT_ARTIST_SETS_SQL = """
    WITH heard AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY artist) / n AS share
        FROM (SELECT user_id, artist, count(DISTINCT user_id) OVER () AS n
              FROM plays JOIN songs USING (song_id) WHERE user_id IS NOT NULL AND artist IS NOT NULL
              GROUP BY user_id, artist)),
    pairs AS MATERIALIZED (
        SELECT user_id, a.n, a.artist AS artist_a, b.artist AS artist_b, a.share * b.share AS share
        FROM heard AS a JOIN heard AS b USING (user_id) WHERE a.artist < b.artist
        QUALIFY count(*) OVER (PARTITION BY a.artist, b.artist) >= 20),
    sets AS (
        SELECT n, artist_a, artist_b, NULL AS artist_c, share FROM pairs
        UNION ALL
        SELECT pairs.n, artist_a, artist_b, artist, pairs.share * heard.share
        FROM pairs JOIN heard USING (user_id) WHERE artist_b < artist)
    SELECT artist_a, artist_b, artist_c, count(*) AS listeners, count(*) / max(n) / max(share) AS lift
    FROM sets GROUP BY artist_a, artist_b, artist_c HAVING count(*) >= 20 AND 1000 * count(*) >= max(n)"""
