"""Exact Jaccard similarity self-join, for finding songs with similar audiences and listeners with similar songs.

Comparing all sets that share a member would be quadratic in a popular song's audience. Prefix filtering (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008) avoids that. With each set sorted by ascending member
frequency, two similar sets must share a member in their prefixes, so only the prefixes are joined. This excludes
popular songs and highly active accounts, which sort last. None of the filters produce false negatives.

Groups of accounts that loop the same songs, or that play only hits, yield few distinct sets. Identical sets are
therefore deduplicated before the join, and only the matching pairs are expanded back to their owners.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.prepare import drop_null_rows
from earshot.plans.ordered import with_running_total
from earshot.plans.skew import (
    ROWS_PER_TASK,
    SALT_COLUMN,
    fan_out_join,
    lookup_join,
    repartition_if_needed,
    choose_partition_count,
    replicate_per_salt,
    add_salt,
    get_shuffle_partitions,
)
from earshot.plans.workspace import materialize, materialize_step, release

# Sets are ranked and intersected in chunks of about this many members, so no set has to fit in one task.
_CHUNK_MEMBERS = 4096
_SIGNATURE_WORDS = 4
_DIGEST = ["size", "digest", "second_digest"]
# Member rows include their set's signature, which makes them about twice as wide as usual.
_MEMBERS_PER_TASK = ROWS_PER_TASK // 2


def _ceil_share_sql(ratio: Fraction, size: str) -> str:
    """Return SQL for ``ceil(ratio * size)`` using integer arithmetic."""
    return f"(({ratio.numerator} * ({size}) + {ratio.denominator - 1}) DIV {ratio.denominator})"


def _summarize_sets(members: DataFrame, min_shared: int) -> DataFrame:
    """Compute the size, 128-bit digest and bitmap signature of each set with at least ``min_shared`` members.

    Each member flips one bit of the signature, so the Hamming distance between two signatures is a lower bound
    on the size of the sets' symmetric difference.
    """
    bits = members.withColumn(
        "bit", F.pmod(F.hash("member"), F.lit(64 * _SIGNATURE_WORDS))
    )
    words = [
        f"bit_xor(if(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(_SIGNATURE_WORDS)
    ]
    return (
        bits.groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            F.expr("bit_xor(xxhash64(member)) AS digest"),
            F.expr("bit_xor(xxhash64(1, member)) AS second_digest"),
            F.expr(f"array({', '.join(words)}) AS signature"),
        )
        .filter(F.col("size") >= min_shared)
    )


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return one summary per distinct set, with its smallest ``owner`` and its number of ``owners``."""
    representative_aggs = [
        F.min("owner").alias("owner"),
        F.first("signature").alias("signature"),
    ]
    return summaries.groupBy(*_DIGEST).agg(
        *representative_aggs, F.count("*").alias("owners")
    )


def _rank_members(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Rank each set's members by ascending ``frequency``; ``remaining`` counts a member and those ranked after it."""
    frequencies = members.groupBy("member").agg(F.count("*").alias("frequency"))
    with_frequency = lookup_join(
        members, frequencies, "member", "inner", rows_per_task=ROWS_PER_TASK
    )
    summaries = summaries.select("owner", "size", "signature")
    enriched = lookup_join(
        with_frequency,
        summaries,
        "owner",
        "inner",
        skewed_like=members,
        rows_per_task=ROWS_PER_TASK,
    )
    sort_key = F.expr("256 * frequency + pmod(hash(member), 256)")
    bucket = F.when(F.col("size") > _CHUNK_MEMBERS, sort_key).otherwise(0)
    partitions = choose_partition_count(
        members.sparkSession, members.count(), _MEMBERS_PER_TASK
    )
    ranked = with_running_total(
        enriched,
        ["owner"],
        bucket,
        [sort_key, "member"],
        F.lit(1),
        partitions=partitions,
    )
    return ranked.selectExpr(
        "owner",
        "member",
        "size",
        "signature",
        "frequency",
        "size - running_total + 1 AS remaining",
    )


def _generate_candidate_pairs(
    ranked: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the pairs of a ``small`` and a ``large`` set that pass the prefix, positional and signature filters."""
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    prefixes = materialize(
        ranked.filter(
            f"frequency > 1 AND remaining >= greatest({min_shared}, {_ceil_share_sql(min_jaccard, 'size')})"
        )
    )
    # Matching a set of equal or greater size requires more overlap, so the smaller side can use a shorter prefix.
    short_prefixes = prefixes.filter(
        f"remaining >= {_ceil_share_sql(overlap_ratio, '2 * size')}"
    )

    keys = ["member", SALT_COLUMN]
    partitions = choose_partition_count(
        ranked.sparkSession, prefixes.count(), _MEMBERS_PER_TASK
    )
    n_salts = F.least(
        F.ceil(F.col("frequency") / 1024),
        F.lit(get_shuffle_partitions(ranked.sparkSession)),
    ).cast("int")
    min_overlap = f"greatest({min_shared}, {_ceil_share_sql(overlap_ratio, 'small.size + large.size')})"
    hamming_dist = " + ".join(
        f"bit_count(small.signature[{w}] ^ large.signature[{w}])"
        for w in range(_SIGNATURE_WORDS)
    )
    return (
        repartition_if_needed(add_salt(prefixes, n_salts), partitions, keys)
        .alias("large")
        .join(
            repartition_if_needed(
                replicate_per_salt(short_prefixes, n_salts), partitions, keys
            ).alias("small"),
            keys,
        )
        .filter("(small.size, small.owner) < (large.size, large.owner)")
        .filter(f"least(small.remaining, large.remaining) >= {min_overlap}")
        .filter(f"{hamming_dist} <= small.size + large.size - 2 * {min_overlap}")
        .select("small.owner", "small.size", "large.owner", "large.size")
        .toDF("small", "small_size", "large", "large_size")
        .distinct()
    )


def _chunk_count_sql(size: str) -> str:
    """Return SQL for a set's chunk count. It is a power of two, so a larger set's chunks nest in a smaller set's."""
    return f"shiftleft(1, int(ceil(log2(ceil({size} / {_CHUNK_MEMBERS})))))"


def _overlaps(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Add the exact number of ``shared`` members to each candidate pair."""
    candidate_sets = candidates.selectExpr(
        "stack(2, small, small_size, large, large_size) AS (owner, size)"
    ).distinct()
    chunks = materialize(
        lookup_join(
            members, candidate_sets, "owner", "inner", rows_per_task=ROWS_PER_TASK
        )
        .groupBy(
            "owner", F.expr(f"pmod(hash(member), {_chunk_count_sql('size')}) AS chunk")
        )
        .agg(F.collect_list("member").alias("members"))
    )
    chunk_pairs = candidates.selectExpr(
        "*",
        f"explode(sequence(0, {_chunk_count_sql('large_size')} - 1)) AS large_chunk",
    )
    chunk_pairs = chunk_pairs.selectExpr(
        "*", f"large_chunk % {_chunk_count_sql('small_size')} AS small_chunk"
    )
    joined = chunk_pairs
    for side in ("small", "large"):
        keys = [side, f"{side}_chunk"]
        joined = lookup_join(
            joined,
            chunks.toDF(*keys, f"{side}_members"),
            keys,
            "inner",
            skewed_like=chunk_pairs,
        )
    shared_count = F.sum(F.size(F.array_intersect("small_members", "large_members")))
    return joined.groupBy(*candidates.columns).agg(shared_count.alias("shared"))


def _find_similar_distinct_sets(
    members: DataFrame, sets: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return ``small, large, shared, jaccard`` per similar pair, plus a self-pair for each set with multiple owners."""
    candidates = materialize(
        _generate_candidate_pairs(_rank_members(members, sets), min_shared, min_jaccard)
    )
    union_size = "small_size + large_size - shared"
    return (
        _overlaps(candidates, members)
        .filter(
            f"shared >= greatest({min_shared}, {_ceil_share_sql(min_jaccard, union_size)})"
        )
        .selectExpr("small", "large", "shared", f"shared / ({union_size}) AS jaccard")
        .union(sets.filter("owners > 1").selectExpr("owner", "owner", "size", "1D"))
    )


def _expand_to_owner_pairs(pairs: DataFrame, owner_map: DataFrame) -> DataFrame:
    """Expand each pair of distinct sets into all pairs of their owners.

    For sets with multiple owners, ``owner_map`` maps the representative owner to each of them.
    """

    def expand_side(rows: DataFrame, side: str) -> DataFrame:
        id_col = f"{side}_twin"
        return fan_out_join(rows, owner_map.toDF(side, id_col), side).withColumn(
            id_col, F.coalesce(id_col, side)
        )

    # All owner pairs of a duplicated set come from one row, so repartition before the second fan-out to avoid skew.
    expanded = expand_side(pairs, "small").repartition(
        get_shuffle_partitions(pairs.sparkSession), "small_twin", "large"
    )
    return (
        expand_side(expanded, "large")
        .filter("small != large OR small_twin < large_twin")
        .selectExpr(
            "least(small_twin, large_twin) AS first",
            "greatest(small_twin, large_twin) AS second",
            "shared",
            "jaccard",
        )
    )


def find_similar_sets(
    rows: DataFrame, owner: str, member: str, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Find all owner pairs ``first < second`` whose sets meet both thresholds, with ``shared`` and ``jaccard``."""
    if min_shared < 1 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "min_shared must be at least 1, and min_jaccard above 0 and at most 1"
        )
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    members = materialize(
        drop_null_rows(rows, owner, member)
        .select(owner, member)
        .toDF("owner", "member")
        .distinct()
    )
    summaries = materialize(_summarize_sets(members, min_shared))
    distinct_sets = materialize(_deduplicate_sets(summaries))
    duplicated_sets = distinct_sets.filter("owners > 1").selectExpr(
        *_DIGEST, "owner AS smallest"
    )
    owner_map = materialize(
        lookup_join(summaries, duplicated_sets, _DIGEST, "inner").select(
            "smallest", "owner"
        )
    )
    pairs = materialize_step(
        lambda: _find_similar_distinct_sets(
            members, distinct_sets, min_shared, threshold
        )
    )
    release(members, summaries, distinct_sets)
    return _expand_to_owner_pairs(pairs, owner_map)


def song_audience_overlap(
    plays: DataFrame, min_shared: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Find all pairs of songs with similar sets of listeners."""
    pairs = find_similar_sets(plays, "song_id", "user_id", min_shared, min_jaccard)
    return pairs.toDF("song_a", "song_b", "shared_listeners", "jaccard")


def similar_listeners(
    plays: DataFrame, min_shared: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Find all pairs of users who play similar sets of songs."""
    pairs = find_similar_sets(plays, "user_id", "song_id", min_shared, min_jaccard)
    return pairs.toDF("user_a", "user_b", "shared_songs", "jaccard")
