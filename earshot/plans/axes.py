"""Dense axes for reports that must include cells with no data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.plans.skew import get_shuffle_partitions

_BLOCK_SIZE = 65536


def build_grid(spark: SparkSession, **axes: Iterable) -> DataFrame:
    """Return the Cartesian product of a few short lists of values, one row per combination."""
    grid = spark.range(0, 1, 1, 1)
    for name, values in axes.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.select(*axes)


def generate_integer_range(upper_bound: DataFrame, col_name: str) -> DataFrame:
    """Generate the integers from 0 through the single value in ``upper_bound``, in blocks across the cluster."""
    blocks = upper_bound.toDF("last").selectExpr(
        "last", f"explode(sequence(0L, last, {_BLOCK_SIZE})) AS first"
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(upper_bound.sparkSession), "first"
    )
    return repartitioned.selectExpr(
        f"explode(sequence(first, least(first + {_BLOCK_SIZE - 1}, last))) AS {col_name}"
    )


def zero_fill_counts(counts: DataFrame, axis: DataFrame) -> DataFrame:
    """Sum the measures in ``counts`` by the ``axis`` columns, filling in missing ``axis`` rows with zeros."""
    measures = [name for name in counts.columns if name not in axis.columns]
    return (
        counts.unionByName(axis, allowMissingColumns=True)
        .groupBy(*axis.columns)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in measures])
    )
