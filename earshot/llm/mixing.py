"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is sampled from a
Poisson distribution with that mean, so no source needs to be collected, sorted or indexed. Sampling uses hashes
instead of a random number generator, so it is deterministic across task retries.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.texts import unique_column_name
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize, materialize_measured, release

TEMPERATURE = 2.0


def poisson_cdf_table(rate: float) -> tuple[int, list[float]]:
    """Return the minimum count of a truncated Poisson distribution and its CDF values from that count onward.

    The inverse CDF at ``u`` is the minimum count plus the number of CDF values at most ``u``. Probabilities around the
    mean are computed in log space to avoid underflow at large rates. The truncated tails have mass below 1e-15.
    """
    if rate <= 0:
        return 0, []
    half_width = 9 * math.sqrt(rate) + 9
    min_count = max(0, math.floor(rate - half_width))
    log_probs = np.cumsum(
        [0.0, *np.log(rate / np.arange(min_count + 1, rate + half_width))]
    )
    cumulative = np.cumsum(np.exp(log_probs - log_probs.max()))
    return min_count, (cumulative[:-1] / cumulative[-1]).tolist()


def _build_poisson_tables(rates: pa.Array) -> pa.Array:
    result_type = pa.struct({"least": pa.int64(), "steps": pa.list_(pa.float64())})
    return pa.array(
        [poisson_cdf_table(rate) for rate in rates.to_pylist()], result_type
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``source, size, target_share, rate`` per source, for an output ``epochs`` times the size of the input.

    A document's size is its UTF-8 byte length plus one for a terminator, so null and empty texts also count.
    ``weights`` are relative: unlisted sources get zero weight, and sources absent from ``docs`` are ignored. Without
    weights, shares are proportional to ``size ** (1 / temperature)``, which upsamples small sources. Null is treated
    as a separate source.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    sizes = docs.groupBy("source").agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + 1).alias("size")
    )
    sizes, totals = materialize_measured(
        sizes.withColumn("weight", weight), size=F.sum("size"), weight=F.sum("weight")
    )
    target_share = F.col("weight") / (totals["weight"] or 1.0)
    rate = target_share * (epochs * (totals["size"] or 0)) / F.col("size")
    rates = materialize(
        sizes.select(
            "source", "size", target_share.alias("target_share"), rate.alias("rate")
        )
    )
    release(sizes)
    return rates


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson count sampled at its source's ``rate``, then shuffle across the cluster.

    Input columns are preserved. ``copy_no`` (zero-based) and ``shuffle_key`` (the sort key within each partition) are
    added or replaced. The copy count depends only on the seed, ``doc_id``, ``source`` and ``text``, any of which may be
    null, so duplicate rows get the same count and are each replicated. Sources without a rate are dropped, and empty
    input returns no rows.
    """
    key_col, cdf_col, hash_col, count_col = (
        unique_column_name(docs, name)
        for name in ("_source", "_law", "_draw", "_count")
    )
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    cdf = F.arrow_udf(
        _build_poisson_tables, "struct<least: long, steps: array<double>>"
    )("rate")
    source_cdfs = materialize(
        rates.select(source_key.alias(key_col), cdf.alias(cdf_col))
    )

    uniform = F.shiftrightunsigned(hash_col, 11) / 2.0**53
    hashed_docs = docs.withColumns(
        {
            key_col: source_key,
            hash_col: F.xxhash64(F.lit(seed), "doc_id", "source", "text"),
        }
    )
    return (
        lookup_join(hashed_docs, source_cdfs, key_col, "inner")
        .withColumn(
            count_col,
            F.col(cdf_col)["least"]
            + F.size(F.filter(F.col(cdf_col)["steps"], lambda prob: prob <= uniform)),
        )
        .withColumn(
            "copy_no",
            F.explode(
                F.when(F.col(count_col) > 0, F.sequence(F.lit(0), F.col(count_col) - 1))
            ),
        )
        .withColumn("shuffle_key", F.xxhash64(hash_col, "copy_no"))
        # Salt the key with the input partition id so that duplicate rows stay spread across partitions.
        .withColumn(hash_col, F.xxhash64("shuffle_key", F.spark_partition_id()))
        .drop(key_col, cdf_col, count_col)
        .repartition(hash_col)
        .sortWithinPartitions("shuffle_key")
        .drop(hash_col)
    )
