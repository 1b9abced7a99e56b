"""Window operations over groups that may be far too large for one task.

A standard window sends each group to a single task. Here a group is split into buckets, contiguous ranges of its sort
order such as the days of a timeline. The window runs within each bucket, and only one or two rows per bucket are
brought together to combine the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.plans.skew import hot_key_salt_count, repartition_if_needed
from earshot.plans.workspace import materialize

_PART_COLUMN = "_part"
_PARTS_PER_BLOCK = 4096


def _with_next_range_partitioned(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``next`` using range partitioning, which gives evenly sized buckets regardless of skew.

    The partitioned rows are materialized to keep the bucket boundaries stable.
    """
    next_row = F.lead(F.struct(*order_by))
    bucket_window = Window.partitionBy(*keys, _PART_COLUMN).orderBy(*order_by)
    bucketed = materialize(
        # Using the input partition id as the last range key lets even exact duplicate rows span buckets.
        rows.withColumn(_PART_COLUMN, F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, _PART_COLUMN)
        .withColumn(_PART_COLUMN, F.spark_partition_id())
        .withColumns(
            {
                "next": next_row.over(bucket_window),
                "_opens": F.row_number().over(bucket_window) == 1,
            }
        )
    )
    bucket_last_rows = (
        bucketed.filter("_opens OR next IS NULL")
        .withColumn(
            "_beyond",
            next_row.over(
                Window.partitionBy(*keys).orderBy(_PART_COLUMN, F.desc("_opens"))
            ),
        )
        .filter("next IS NULL")
        .select(*rows.columns, F.col("_beyond").alias("next"))
    )
    return (
        bucketed.filter("next IS NOT NULL")
        .select(*rows.columns, "next")
        .unionByName(bucket_last_rows)
    )


def with_next_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    skewed_like: DataFrame,
) -> DataFrame:
    """Add ``next``: a struct of the ``order_by`` columns of the next row in the group, or null for the last row.

    Groups with a hot key in ``skewed_like`` are sorted in buckets. All others use a standard window with one shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    # A struct inside ``lead`` would be built before the shuffle, so every column would be shuffled twice.
    fields = [F.lead(name).over(window).alias(name) for name in order_by]
    next_row = F.when(F.lead(F.lit(True)).over(window), F.struct(*fields))
    n_salts = hot_key_salt_count(skewed_like, keys)
    if n_salts is None:
        return rows.withColumn("next", next_row)
    hot_key_rows = _with_next_range_partitioned(
        rows.filter(n_salts > 1), keys, order_by
    )
    return (
        rows.filter(n_salts == 1).withColumn("next", next_row).unionByName(hot_key_rows)
    )


def _with_partitioned_running_sums(
    rows: DataFrame,
    keys: list[str],
    buckets: list[str],
    order_by: Sequence[str | Column],
    measures: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add a running sum and group total for each measure. ``buckets`` lists the bucket columns from coarse to fine."""
    window = Window.partitionBy(*keys, *buckets).orderBy(*order_by)
    running_sums = {
        c: F.sum(c).over(window.rowsBetween(Window.unboundedPreceding, 0))
        for c in measures
    }
    if not buckets:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {f"{c}_total": F.sum(c).over(full_window) for c in measures}
        return rows.withColumns(
            {f"{c}_so_far": running_sums[c] for c in measures} | totals
        )

    bucket_sums = rows.groupBy(*keys, *buckets).agg(
        *[F.sum(c).alias(c) for c in measures]
    )
    offsets = _with_partitioned_running_sums(
        bucket_sums, keys, buckets[:-1], buckets[-1:], measures
    ).selectExpr(
        *keys,
        *buckets,
        *[f"{c}_so_far - {c} AS {c}_before" for c in measures],
        *[f"{c}_total" for c in measures],
    )
    join_keys = [*keys, *buckets]
    joined = repartition_if_needed(rows, partitions, join_keys).join(
        repartition_if_needed(offsets, partitions, join_keys), join_keys
    )
    return joined.withColumns(
        {f"{c}_so_far": F.col(f"{c}_before") + running_sums[c] for c in measures}
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
    value: Column,
    *,
    in_blocks: bool = False,
    partitions: int | None = None,
    **extra_values: Column,
) -> DataFrame:
    """Add ``running_total``, the sum of ``value`` up to and including each row, and ``group_total``.

    ``bucket`` is each row's bucket number; it must be non-null and non-decreasing along ``order_by``. Keys may be null.
    With no keys, the whole table is one group and its buckets are in turn aggregated in blocks. Set ``in_blocks`` to
    do the same when a group can have millions of buckets. Each of the ``extra_values`` gets a running total under its
    own name. ``partitions`` sets the partition count for the sort; by default Spark chooses it.
    """
    # Non-nullable join keys let the join and the window share a shuffle, and both branches reuse the shuffle of ``rows``.
    null_safe_keys = [
        F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("null"))
        for key in keys
    ]
    key_cols = {
        f"_key{index}": key_expr for index, key_expr in enumerate(null_safe_keys)
    }
    block_cols = (
        {"_block": F.floor(bucket / _PARTS_PER_BLOCK)} if in_blocks or not keys else {}
    )
    bucket_cols = {
        name: F.coalesce(column, F.lit(0))
        for name, column in (block_cols | {_PART_COLUMN: bucket}).items()
    }
    measures = {"_value": value} | {
        f"_{name}": column for name, column in extra_values.items()
    }
    keyed = rows.withColumns(key_cols | bucket_cols | measures)
    summed = _with_partitioned_running_sums(
        keyed, list(key_cols), list(bucket_cols), order_by, list(measures), partitions
    )
    return summed.select(
        *rows.columns,
        F.col("_value_so_far").alias("running_total"),
        F.col("_value_total").alias("group_total"),
        *[F.col(f"_{name}_so_far").alias(name) for name in extra_values],
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank as ``place``.

    Spark limits every group to ``n`` rows before the shuffle, as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default), so hot keys do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)
