"""Iterative message passing over the links of a graph, without shuffling one row per link.

Nodes are hash-partitioned into blocks, and each has a slot (index) in its block. The links from one block to another
form a tile: a single row that is packed once and cached, partitioned by source block. Each iteration then shuffles one
array per block and one per tile, the latter with a partial sum for each target node. Node ids are never shuffled.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.plans.skew import SALT_COLUMN, get_min_parallelism, replicate_per_salt
from earshot.plans.workspace import materialize, release

# About 64 MB of packed links.
_LINKS_PER_BLOCK = 4_000_000

_TILE = "block int, target_block int, links long, slots binary, weights binary, starts binary, targets binary"
_SUMS = "block int, targets binary, sums binary"
_VALUES = "block int, values array<double>, total double"


def with_slots(nodes: DataFrame, key: str, link_count: int) -> DataFrame:
    """Assign each node a ``block`` and a zero-based ``slot`` in it. The block count scales with the link count."""
    block_count = max(
        math.ceil(link_count / _LINKS_PER_BLOCK),
        get_min_parallelism(nodes.sparkSession),
    )
    partitioned = nodes.withColumn(
        "block", F.pmod(F.xxhash64(key), F.lit(block_count)).cast("int")
    ).repartition(block_count, "block")
    return partitioned.withColumn(
        "slot", F.row_number().over(Window.partitionBy("block").orderBy(key)) - 1
    )


def explode_block_values(values: DataFrame, name: str) -> DataFrame:
    """Explode each block's values into rows of ``block``, ``slot`` and a value column with the given name."""
    return values.select("block", F.posexplode("values").alias("slot", name))


def _pack_tile(links: pa.Table) -> pa.Table:
    """Pack links into one tile, sorted by target. Targets are compressed because every iteration shuffles them."""
    links = links.sort_by([("target_slot", "ascending"), ("slot", "ascending")])
    targets, offsets = np.unique(links["target_slot"].to_numpy(), return_index=True)
    return pa.table(
        {
            "block": links["block"][:1],
            "target_block": links["target_block"][:1],
            "links": [len(links)],
            "slots": [links["slot"].to_numpy().tobytes()],
            "weights": [links["weight"].to_numpy().tobytes()],
            "starts": [offsets.astype(np.int32).tobytes()],
            "targets": [
                zlib.compress(np.diff(targets, prepend=0).astype(np.int32).tobytes())
            ],
        }
    )


def _compute_messages(
    tiles: pa.Table, own: pa.Table, base: float, width: int
) -> pa.Table:
    values = base + (
        own["values"][0].values.to_numpy() if len(own) else np.zeros(width)
    )
    sums = []
    for slots, weights, offsets in zip(
        tiles["slots"], tiles["weights"], tiles["starts"]
    ):
        contributions = values[
            np.frombuffer(slots.as_buffer(), np.int32)
        ] * np.frombuffer(weights.as_buffer())
        sums.append(
            np.add.reduceat(
                contributions, np.frombuffer(offsets.as_buffer(), np.int32)
            ).tobytes()
        )
    return pa.table(
        {
            "block": tiles["target_block"],
            "targets": tiles["targets"],
            "sums": pa.array(sums, pa.binary()),
        }
    )


def _aggregate_messages(messages: pa.Table, width: int) -> pa.Table:
    values = np.zeros(width)
    for targets, sums in zip(messages["targets"], messages["sums"]):
        slots = np.frombuffer(zlib.decompress(targets.as_buffer()), np.int32).cumsum()
        values[slots] += np.frombuffer(sums.as_buffer())
    return pa.table(
        {"block": messages["block"][:1], "values": [values], "total": [values.sum()]}
    )


@contextmanager
def tiled(
    links: DataFrame, width: int
) -> Iterator[Callable[[DataFrame, float], DataFrame]]:
    """Yield a function that propagates each node's value plus a common base along ``links`` and sums per target node.

    ``links`` has ``block, slot, target_block, target_slot, weight``, with slots below ``width``. The function takes and
    returns rows of ``block, values``, treating a missing block as all zeros. Its output also has a ``total`` per block.
    """
    tiles = materialize(
        links.groupBy("block", "target_block").applyInArrow(_pack_tile, _TILE)
    )
    block_sizes = tiles.groupBy("block").agg(F.sum("links")).collect()
    # A block with a high-degree node has far more links than the others, so salt its tiles across several tasks.
    hot_blocks = {
        block: size // _LINKS_PER_BLOCK
        for block, size in block_sizes
        if size >= 2 * _LINKS_PER_BLOCK
    }
    salt_count = F.coalesce(
        *[
            F.when(F.col("block") == block, count)
            for block, count in hot_blocks.items()
        ],
        F.lit(1),
    )
    partitions = max(len(block_sizes) + sum(hot_blocks.values()), 1)
    partitioned = tiles.withColumn(
        SALT_COLUMN, F.col("target_block") % salt_count
    ).repartition(partitions, "block", SALT_COLUMN)
    partitioned = partitioned.sortWithinPartitions("block", SALT_COLUMN).persist()

    def propagate(values: DataFrame, base: float) -> DataFrame:
        sources = replicate_per_salt(
            values.select("block", "values"), salt_count
        ).groupBy("block", SALT_COLUMN)
        cogrouped = partitioned.groupBy("block", SALT_COLUMN).cogroup(sources)
        messages = cogrouped.applyInArrow(
            lambda block_tiles, own: _compute_messages(block_tiles, own, base, width),
            _SUMS,
        )
        messages_by_block = messages.repartition(partitions, "block").groupBy("block")
        return messages_by_block.applyInArrow(
            lambda group: _aggregate_messages(group, width), _VALUES
        )

    try:
        # Spark uses a cached table's partitioning and sort order only after the cache is materialized.
        partitioned.count()
        yield propagate
    finally:
        partitioned.unpersist()
        release(tiles)
