"""Skew-resistant joins for data in which a hit song or a shared account holds a large share of the rows.

A table is broadcast only if its measured, decoded size is within ``spark.sql.autoBroadcastJoinThreshold``. Larger
tables use a shuffle join with salted hot keys. AQE skew join handling alone is not enough, because it does not
apply when the other side comes straight from an aggregate, as most of ours do.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from earshot.functions.names import quoted_col

SALT_COLUMN = "_salt_of_hot_key"

# Maps each key to its approximate share of all rows. Composite keys are tuples.
KeyShares = Mapping[Hashable, float]

# Hot key sampling targets a few hundred rows per shuffle partition. The minimum guards against size overestimates.
_SAMPLED_BYTES_PER_PARTITION = 2000
_MIN_SAMPLED_SHARE = 0.0001

# Sorting or aggregating this many narrow rows (a few ids and numbers) takes about 100 MB.
ROWS_PER_TASK = 500_000
_MAX_KEYS_EXAMINED = 1000

_SLOT_BYTES = 8
_SIZE_CACHE_MAX_ENTRIES = 1000
_size_cache: dict[tuple[int, int], int] = {}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks Spark uses for even a small shuffle."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def choose_partition_count(
    spark: SparkSession, row_count: float, rows_per_task: int
) -> int | None:
    """Return the partition count that gives about ``rows_per_task`` rows per task, or None if the default suffices.

    Spark starts from a fixed partition count and coalesces by compressed size, so its tasks grow with the input.
    """
    needed = math.ceil(row_count / rows_per_task)
    return needed if needed > get_min_parallelism(spark) else None


def repartition_if_needed(
    rows: DataFrame, partitions: int | None, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys`` to the count from ``choose_partition_count``, or do nothing if it is None."""
    return rows if partitions is None else rows.repartition(partitions, *keys)


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _value_bytes(value: Column, dtype: DataType) -> Column:
    slot = F.lit(_SLOT_BYTES).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return slot + F.zeroifnull(F.octet_length(value))
    if isinstance(dtype, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in dtype), slot
        )
    if isinstance(dtype, ArrayType):
        return F.coalesce(
            F.aggregate(
                value, slot, lambda acc, x: acc + _value_bytes(x, dtype.elementType)
            ),
            slot,
        )
    return (
        _value_bytes(value.cast("string"), StringType())
        if isinstance(dtype, MapType)
        else slot
    )


def _measure_decoded_bytes(table: DataFrame, estimate: int) -> int:
    """Return a table's in-memory size. The result is cached until its plan or the size of its files changes."""
    cache_key = (table.semanticHash(), estimate)
    size = _size_cache.get(cache_key)
    if size is None:
        rows = table.select(F.struct("*").alias("row"))
        ((size,),) = rows.agg(
            F.zeroifnull(F.sum(_value_bytes(F.col("row"), table.schema)))
        ).collect()
        if len(_size_cache) >= _SIZE_CACHE_MAX_ENTRIES:
            _size_cache.clear()
        _size_cache[cache_key] = size
    return size


def _apply_join_hint(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table with a join hint suited to its size, and whether it will be broadcast.

    The optimizer's estimate counts compressed bytes, so it only identifies tables that are cheap enough to measure.
    If the measured size is too large, a sort-merge hint stops Spark from broadcasting the table automatically.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (estimate := _estimate_size_bytes(table)) > threshold:
        return table, False
    if _measure_decoded_bytes(table, estimate) > threshold:
        return table.hint("merge"), False
    return F.broadcast(table), True


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's decoded size is within the session's broadcast threshold."""
    return _apply_join_hint(table)[1]


def _fingerprint(values: Iterable[Column]) -> Column:
    return F.xxhash64(*[value.cast("string") for value in values])


def _sample_key_shares(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> tuple[list[tuple[int, float]], float]:
    """Estimate the shares of the most frequent keys and the total row count from a sample."""
    keys_df = rows.select(*keys)
    target_fraction = (
        _SAMPLED_BYTES_PER_PARTITION
        * partitions
        / max(_estimate_size_bytes(keys_df), 1)
    )
    fraction = min(max(target_fraction, _MIN_SAMPLED_SHARE), 1.0)
    sample = keys_df.sample(fraction=fraction, seed=0)
    key_counts = (
        sample.select(_fingerprint(map(F.col, keys)).alias("key"))
        .rollup("key")
        .count()
        .filter("count > 1")
    )
    top_counts = dict(
        key_counts.orderBy(F.desc("count"), "key").take(
            max(2 * partitions, _MAX_KEYS_EXAMINED) + 1
        )
    )
    sample_size = top_counts.pop(None, 0)
    return [
        (key, count / sample_size) for key, count in top_counts.items()
    ], sample_size / fraction


def _fingerprint_known_shares(shares: KeyShares) -> list[tuple[Column, float]]:
    return [
        (_fingerprint(map(F.lit, key if isinstance(key, tuple) else [key])), share)
        for key, share in shares.items()
    ]


def hot_keys_from_counts(counts: DataFrame, key: str, count_column: str) -> KeyShares:
    """Derive a table's hot keys from existing per-key row counts, which avoids sampling it."""
    max_keys = 2 * get_shuffle_partitions(counts.sparkSession)
    observation = Observation()
    observed = counts.select(key, count_column).observe(
        observation, F.sum(count_column).alias("rows")
    )
    top_counts = observed.orderBy(F.desc(count_column)).take(max_keys)
    total_rows = observation.get["rows"] if top_counts else 0
    return {
        value: count / total_rows
        for value, count in top_counts
        if max_keys * count > total_rows
    }


def hot_key_salt_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: KeyShares | None = None
) -> Column | None:
    """Return an expression over ``keys`` for each key's number of salt buckets, or None if no key needs salting.

    A key is hot if it alone would fill half a shuffle partition, and then gets multiple buckets. Unless ``hot_keys``
    is given, they are found by sampling. They only affect partitioning, so a bad estimate never changes the result.
    """
    partitions = get_shuffle_partitions(rows.sparkSession)
    shares = (
        _sample_key_shares(rows, keys, partitions)[0]
        if hot_keys is None
        else _fingerprint_known_shares(hot_keys)
    )
    return _salt_count_expr(shares, keys, partitions)


def _plan_salts_and_partitions(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> tuple[Column | None, int | None]:
    """Compute consistent ``hot_key_salt_count`` and ``choose_partition_count`` results from a single sample."""
    default_partitions = get_shuffle_partitions(rows.sparkSession)
    shares, row_count = _sample_key_shares(rows, keys, default_partitions)
    partitions = choose_partition_count(rows.sparkSession, row_count, rows_per_task)
    return (
        _salt_count_expr(shares, keys, max(partitions or 0, default_partitions)),
        partitions,
    )


def _salt_count_expr(
    shares: Iterable[tuple[Column | int, float]], keys: Sequence[str], partitions: int
) -> Column | None:
    keys_by_salt_count = defaultdict(list)
    for key, share in shares:
        if not 0 <= share <= 1:
            raise ValueError(
                f"a key's share of the rows must be from 0 to 1, got {share}"
            )
        if (half_partitions := 2 * partitions * share) > 1:
            keys_by_salt_count[2 ** math.ceil(math.log2(4 * half_partitions))].append(
                key
            )
    fingerprint = _fingerprint(map(F.col, keys))
    cases = [
        F.when(fingerprint.isin(hot_keys), salt_count)
        for salt_count, hot_keys in keys_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def add_salt(rows: DataFrame, salt_count: Column) -> DataFrame:
    """Add a salt column that assigns each row to one of its key's salt buckets.

    The salt is a deterministic hash of the row's content and input partition, independent of row order, so a retried
    task assigns the same salts as the first attempt. Exact duplicates are spread according to their input partitions.
    """
    # Sums of doubles can differ in their last bit between task attempts.
    stable_columns = [
        quoted_col(name)
        for name, dtype in rows.dtypes
        if not re.search("double|array<|map<", dtype)
    ]
    return rows.withColumn(
        SALT_COLUMN, F.pmod(F.hash(F.spark_partition_id(), *stable_columns), salt_count)
    )


def replicate_per_salt(table: DataFrame, salt_count: Column) -> DataFrame:
    """Replicate each row once per salt bucket of its key."""
    return table.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    hot_keys: KeyShares | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` of any size with few rows per key.

    If ``rows`` is expensive to compute, pass a cheaper table with the same hot keys as ``skewed_like`` to sample
    instead. Passing ``hot_keys`` skips sampling. Otherwise the sample can also size tasks to about ``rows_per_task``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps no unmatched rows of the table, so {how!r} is not supported"
        )
    keys = [keys] if isinstance(keys, str) else list(keys)
    table, is_broadcast = _apply_join_hint(table)
    if is_broadcast:
        return rows.join(table, keys, how)
    sample_source = rows if skewed_like is None else skewed_like
    if rows_per_task and hot_keys is None:
        salt_count, partitions = _plan_salts_and_partitions(
            sample_source, keys, rows_per_task
        )
    else:
        salt_count = hot_key_salt_count(sample_source, keys, hot_keys)
        partitions = None
    if salt_count is not None:
        rows = add_salt(rows, salt_count)
        table = replicate_per_salt(table, salt_count)
        keys = [*keys, SALT_COLUMN]
    return (
        repartition_if_needed(rows, partitions, keys)
        .join(repartition_if_needed(table, partitions, keys), keys, how)
        .drop(SALT_COLUMN)
    )


def copartition_for_join(
    rows: DataFrame, table: DataFrame, key: str, partner: str, rows_per_task: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a shuffled ``lookup_join``, co-partitioned to about ``rows_per_task``, and the join keys.

    Hot keys are salted by the ``partner`` column, so a window over the join keys and that column needs no new shuffle.
    """
    keys = [key]
    salt_count, partitions = _plan_salts_and_partitions(rows, keys, rows_per_task)
    if salt_count is not None:
        rows = rows.withColumn(SALT_COLUMN, F.pmod(F.hash(partner), salt_count))
        table = replicate_per_salt(table, salt_count)
        keys = [key, SALT_COLUMN]
    rows = (
        rows.repartition(*keys)
        if partitions is None
        else rows.repartition(partitions, *keys)
    )
    return rows, repartition_if_needed(table, partitions, keys), keys


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in a small batch of ``rows``, so that their join shuffles only matching rows."""
    batch_keys = rows.select(key).distinct()
    if fits_broadcast(table) or not fits_broadcast(batch_keys):
        return table
    return table.join(F.broadcast(batch_keys), key, "left_semi")


def fan_out_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    one_row_per_key: bool = False,
    hot_keys: KeyShares | None = None,
) -> DataFrame:
    """Run a left ``lookup_join`` against a table that may itself have very many rows per key.

    For the table's hot keys the roles are swapped: the table is salted and ``rows`` is replicated. Set
    ``one_row_per_key`` if ``rows`` cannot be skewed and needs no sampling.
    """

    def default_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.join(right, key, "left")
            if one_row_per_key
            else lookup_join(left, right, key, hot_keys=hot_keys)
        )

    table, is_broadcast = _apply_join_hint(table.filter(F.isnotnull(key)))
    if is_broadcast:
        return rows.join(table, key, "left")
    salt_count = hot_key_salt_count(table, [key])
    if salt_count is None:
        return default_join(rows, table)
    is_hot = salt_count > 1
    hot_joined = replicate_per_salt(rows.filter(is_hot), salt_count).join(
        add_salt(table.filter(is_hot), salt_count), [key, SALT_COLUMN]
    )
    return default_join(rows.filter(~is_hot), table.filter(~is_hot)).unionByName(
        hot_joined.drop(SALT_COLUMN)
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, like: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to successive lookup tables, none larger than ``like``.

    If they are too large to broadcast, ``rows`` is salted, shuffled and sorted once and then cached, so that each
    iteration shuffles only the lookup table. Pass materialized ``rows`` so that lost cache blocks can be recomputed.
    """
    if fits_broadcast(like):
        yield lambda table: rows.join(F.broadcast(table), key)
        return
    salt_count = hot_key_salt_count(rows, [key])
    salt_count = F.lit(1) if salt_count is None else salt_count
    partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = (
        add_salt(rows, salt_count)
        .repartition(partitions, key, SALT_COLUMN)
        .sortWithinPartitions(key, SALT_COLUMN)
        .persist()
    )
    try:
        yield lambda table: partitioned.join(
            replicate_per_salt(table, salt_count), [key, SALT_COLUMN]
        ).drop(SALT_COLUMN)
    finally:
        partitioned.unpersist()


@dataclass(frozen=True)
class SaltedLayout:
    """Cached ``rows`` partitioned by ``key`` and ``SALT_COLUMN``. ``slices`` is the salt count (1 for non-hot keys)."""

    rows: DataFrame
    key: str
    slices: Column

    def join(self, table: DataFrame) -> DataFrame:
        """Inner-join to a table with few rows per key. Only that table is shuffled, and ``SALT_COLUMN`` is kept."""
        return self.rows.join(
            replicate_per_salt(table, self.slices).hint("merge"),
            [self.key, SALT_COLUMN],
        )


@contextmanager
def laid_out(
    pairs: DataFrame, key: str, partner: str, *sums: Column, skewed_like: DataFrame
) -> Iterator[SaltedLayout]:
    """Partition ``pairs`` by ``key`` and cache it, so that joins and aggregations in the block share one shuffle.

    Hot keys are salted by the ``partner`` column, so that shuffle also aggregates duplicate pairs if ``sums`` is given.
    """
    salt_count, partitions = _plan_salts_and_partitions(
        skewed_like, [key], ROWS_PER_TASK
    )
    salt_count = F.lit(1) if salt_count is None else salt_count
    rows = pairs.withColumn(SALT_COLUMN, F.pmod(F.hash(partner), salt_count))
    rows = rows.repartition(
        partitions or get_min_parallelism(pairs.sparkSession), key, SALT_COLUMN
    )
    if sums:
        rows = rows.groupBy(key, SALT_COLUMN, partner).agg(*sums)
    rows = rows.sortWithinPartitions(key, SALT_COLUMN).persist()
    try:
        # Spark uses a cached table's partitioning and sort order only after the cache is materialized.
        rows.count()
        yield SaltedLayout(rows, key, salt_count)
    finally:
        rows.unpersist()
