"""Shared similarity join helpers: tiled comparison within groups and selection of component representatives."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize, materialize_measured, release


def compare_in_tiles(
    members: DataFrame,
    keys: Sequence[str],
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    wave_weight: float = math.inf,
    get_wave_members: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compare each group's ``leading`` members with all its members exactly once, using ``compare_fn(left, right)``.

    Each member has a unique ``node`` and a ``weight``. The left side (leading members) and right side (all members)
    are split into slices with a weight of about 1. Each pair of slices forms a tile, so task memory is bounded for any
    group size. Tiles are shuffled in sequential waves of about ``wave_weight``, which also bounds disk usage under
    ``frugal_scratch``. The result is materialized.

    If members are expensive to compute, pass ``get_wave_members``. It receives a DataFrame of one wave's group keys
    and only needs to return the members of those groups.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare_fn(
            tile.filter(tile["leads"]), tile.filter(pc.invert(tile["leads"]))
        )

    def compare_wave(wave_strips: DataFrame) -> DataFrame:
        right_tiles = "array(struct(pmod(xxhash64(node), down) AS j, false AS leads))"
        left_tiles = "transform(sequence(0, down - 1), j -> struct(j, true AS leads))"
        in_left_slice = "leading AND pmod(xxhash64(node), across) = i"
        wave_members = (
            get_wave_members(wave_strips.select(*keys))
            if get_wave_members and num_waves > 1
            else members
        )
        return materialize(
            lookup_join(
                wave_members,
                wave_strips.select(*keys, "i", "across", "down"),
                keys,
                "inner",
            )
            .selectExpr(
                "*",
                f"inline(concat({right_tiles}, if({in_left_slice}, {left_tiles}, array()))) AS (j, leads)",
            )
            .drop("weight", "across", "down")
            .groupBy(*keys, "i", "j")
            .applyInArrow(compare_tile, schema)
        )

    slice_counts, metrics = materialize_measured(
        members.groupBy(*keys)
        .agg(
            F.expr("sum(if(leading, weight, 0)) AS led"), F.expr("sum(weight) AS whole")
        )
        .filter("led > 0")
        .withColumns(
            {
                "across": F.ceil("led"),
                "down": F.ceil("whole"),
                "turn": F.monotonically_increasing_id(),
            }
        )
        .withColumn("turn", F.col("turn") + F.hash(F.spark_partition_id())),
        shuffled=F.expr("zeroifnull(sum(across * whole + down * led))"),
    )
    # A strip contains all tiles for one left slice. Strips are assigned to waves round-robin.
    strips = slice_counts.selectExpr("*", "explode(sequence(0, across - 1)) AS i")
    num_waves = max(math.ceil(metrics["shuffled"] / wave_weight), 1)
    wave_results = [
        compare_wave(strips.filter(f"pmod(turn + i, {num_waves}) = {wave}"))
        for wave in range(num_waves)
    ]
    result = (
        wave_results.pop()
        if num_waves == 1
        else materialize(reduce(DataFrame.union, wave_results))
    )
    release(slice_counts, *wave_results)
    return result


def with_component_representative(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each node's ``first`` with its component's minimum. Nodes missing from ``components`` are unchanged."""
    representatives = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first").alias("least"))
    )
    node_representatives = lookup_join(
        components, representatives, "component", "inner"
    ).drop("component")
    return (
        nodes.join(node_representatives, "node", "left")
        .withColumn("first", F.coalesce("least", "first"))
        .drop("least")
    )
