"""Frequent itemset mining for pairs and triples of artists that share many listeners.

Uses level-wise Apriori mining (Agrawal and Srikant, 1994). MLlib's FP-growth cannot cap itemsets at three items, so
a group of accounts sharing one long playlist would make it enumerate every subset of that playlist.

Four optimizations bound the work per listener as the log grows. Baskets hold only frequent artists, of which there
are at most ``inverse_support`` times the mean basket size. Identical baskets are deduplicated and expanded once, with
a weight. The longest baskets are never expanded: they are encoded in per-artist bitmaps and counted only for
candidates whose support in the other baskets is close to the threshold. Finally, candidate triples are generated only
from artists that form a frequent pair with the triple's least frequent artist.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.prepare import drop_null_rows
from earshot.plans.ordered import with_running_total
from earshot.plans.skew import lookup_join, get_shuffle_partitions
from earshot.plans.workspace import (
    materialize,
    materialize_measured,
    release,
    run_concurrently,
)


def _rank_by_count(counts: DataFrame, key: str) -> DataFrame:
    """Assign a zero-based ``rank`` by ascending ``count``. A hash splits up large groups of ties."""
    ranked = with_running_total(
        counts, [], F.expr(f"256 * count + pmod(hash({key}), 256)"), [key], F.lit(1)
    )
    return ranked.selectExpr(key, "count", "running_total - 1 AS rank")


def _merged(baskets: DataFrame, *keys: str) -> DataFrame:
    """Sum the weights of identical baskets, and repartition to keep the subsequent explode parallel."""
    summed = baskets.groupBy(*keys, "basket").agg(F.sum("weight").alias("weight"))
    return summed.repartition(get_shuffle_partitions(baskets.sparkSession), "basket")


def _explode_basket_suffixes(baskets: DataFrame, item_col: str) -> DataFrame:
    """Explode each basket into one row per artist in ``item_col``, with the artists after it as the new ``basket``."""
    exploded = baskets.selectExpr("*", f"posexplode(basket) AS (position, {item_col})")
    return exploded.withColumn(
        "basket", F.expr("slice(basket, position + 2, size(basket))")
    ).drop("position")


def _count_frequent_itemsets(
    suffixes: DataFrame,
    item_cols: str,
    bitmaps: DataFrame,
    min_support: int,
    num_bitmap_baskets: int,
) -> DataFrame:
    """Extend each prefix with the artists in its suffix, add bitmap support, and return the frequent itemsets."""
    partial_support = (
        suffixes.withColumn(item_cols[-1], F.explode("basket"))
        .groupBy(*item_cols)
        .agg(F.sum("weight").alias("listeners"))
    )
    candidates = materialize(
        partial_support.filter(F.col("listeners") >= min_support - num_bitmap_baskets)
    )
    bitmap_words = lookup_join(
        candidates.select(*item_cols),
        bitmaps.toDF(item_cols[0], "word", f"bits_{item_cols[0]}"),
        item_cols[0],
        "inner",
    )
    for item_col in item_cols[1:]:
        bitmap_words = bitmap_words.join(
            bitmaps.toDF(item_col, "word", f"bits_{item_col}"), [item_col, "word"]
        )
    bitmap_support = bitmap_words.selectExpr(
        *item_cols,
        f"bit_count({' & '.join(f'bits_{item_col}' for item_col in item_cols)}) AS listeners",
    )
    total_support = (
        candidates.unionByName(bitmap_support)
        .groupBy(*item_cols)
        .agg(F.sum("listeners").alias("listeners"))
    )
    frequent = materialize(total_support.filter(F.col("listeners") >= min_support))
    release(candidates)
    return frequent


def _with_lift(
    itemsets: DataFrame, artists: DataFrame, total_listeners: int
) -> DataFrame:
    with_artists = itemsets
    for item_col in "abc":
        with_artists = lookup_join(
            with_artists,
            artists.toDF(f"artist_{item_col}", f"baskets_{item_col}", item_col),
            item_col,
            skewed_like=itemsets,
        )
    expected_support = f"baskets_a * (baskets_b / {total_listeners}) * coalesce(baskets_c / {total_listeners}, 1)"
    return with_artists.withColumn(
        "names", F.array_sort(F.array("artist_a", "artist_b", "artist_c"))
    ).selectExpr(
        "names[0] AS artist_a",
        "names[1] AS artist_b",
        "names[2] AS artist_c",
        "listeners",
        f"listeners / ({expected_support}) AS lift",
    )


def frequent_artist_sets(
    plays: DataFrame,
    songs: DataFrame,
    min_listeners: int = 20,
    inverse_support: int = 1000,
) -> DataFrame:
    """Find artist pairs and triples shared by at least ``min_listeners`` and ``1 / inverse_support`` of all listeners.

    ``lift`` is the ratio of the itemset's observed support to its expected support if the artists were independent.
    """
    spark = plays.sparkSession
    song_artists = (
        drop_null_rows(songs, "song_id", "artist")
        .select("song_id", "artist")
        .distinct()
    )
    user_plays = drop_null_rows(plays, "user_id").select("user_id", "song_id")
    user_artists = materialize(
        lookup_join(user_plays, song_artists, "song_id", "inner")
        .select("user_id", "artist")
        .distinct()
    )
    basket_sizes, metrics = materialize_measured(
        user_artists.groupBy("user_id").count(), listeners=F.count("*")
    )
    total_listeners = metrics["listeners"]
    min_support = max(min_listeners, -(-total_listeners // inverse_support), 1)

    # The bitmaps hold fewer baskets than the minimum support, so every frequent itemset occurs in a regular basket.
    num_bitmap_baskets = min_support // 2
    bit_positions = _rank_by_count(basket_sizes, "user_id").selectExpr(
        "user_id", f"{total_listeners} - 1 - rank AS bit"
    )
    bitmap_users, artists = run_concurrently(
        spark,
        lambda: materialize(bit_positions.filter(F.col("bit") < num_bitmap_baskets)),
        lambda: materialize(
            _rank_by_count(
                user_artists.groupBy("artist")
                .count()
                .filter(F.col("count") >= min_support),
                "artist",
            )
        ),
    )
    ranked_items = lookup_join(
        user_artists, artists.select("artist", "rank"), "artist", "inner"
    )
    regular_by_user = lookup_join(
        ranked_items, bitmap_users, "user_id", "left_anti", skewed_like=user_artists
    ).groupBy("user_id")
    word_index = F.expr("bit DIV 64 AS word")
    bits_by_word = lookup_join(
        ranked_items, bitmap_users, "user_id", "inner", skewed_like=user_artists
    ).groupBy("rank", word_index)
    baskets, bitmaps = run_concurrently(
        spark,
        lambda: materialize(
            regular_by_user.agg(
                F.expr("sort_array(collect_list(rank)) AS basket"),
                F.expr("1L AS weight"),
            )
        ),
        lambda: materialize(
            bits_by_word.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        ),
    )

    suffixes = _explode_basket_suffixes(_merged(baskets), "a")
    pairs = _count_frequent_itemsets(
        suffixes, "ab", bitmaps, min_support, num_bitmap_baskets
    )
    partners = materialize(
        pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))
    )
    pruned = (
        lookup_join(
            suffixes,
            partners,
            "a",
            "inner",
            skewed_like=baskets.selectExpr("explode(basket) AS a"),
        )
        .withColumn("basket", F.array_intersect("basket", "partners"))
        .filter("size(basket) > 1")
    )
    triples = _count_frequent_itemsets(
        _explode_basket_suffixes(_merged(pruned, "a"), "b"),
        "abc",
        bitmaps,
        min_support,
        num_bitmap_baskets,
    )
    release(user_artists, basket_sizes, bitmap_users, baskets, bitmaps, partners)
    return _with_lift(
        pairs.unionByName(triples, allowMissingColumns=True), artists, total_listeners
    )
