"""Find anchors that occur more than once in a corpus, shuffling eight bytes per anchor.

An anchor is the hash of a short span of text. There can be one per word, too many for a row each, so each chunk of
documents sends a single packed block of anchors to each shard of the hash space. Shards return only the anchors that
match another. They compare truncated hashes, so false positives are possible but false negatives are not.

A very large corpus has more shards than a chunk has anchors, so its blocks are shuffled in multiple hops. They are
first partitioned into coarse hash ranges, where each block is treated as a document and chunks of them are sharded
again. This keeps blocks full, and duplicates of a frequent anchor are combined again at every hop.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    binary_array,
    find_equal_runs,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from earshot.llm.texts import Texts, iter_chunks
from earshot.plans.skew import get_shuffle_partitions
from earshot.plans.workspace import materialize

# Maximum number of shards that one chunk writes to in a single hop.
FAN_OUT = 1 << 14

_ANCHORS_PER_SHARD = 1 << 20
# Anchors that occur more often than this in one chunk are marked as matched locally, so hot keys do not skew a shard.
_MAX_COPIES_SENT = 16

# Flags stored in the two low bits of an anchor's packed position.
_INDEXED, _SETTLED = 1, 2
_WORD, _HASH = np.dtype("<u4"), np.dtype("<u8")
_ANCHOR_BLOCK_SCHEMA = (
    "shard long, first_row long, stride long, tags binary, low binary, high binary"
)
_MATCH_SCHEMA = "first_row long, stride long, places binary"


class Anchors(NamedTuple):
    """A chunk's anchors as parallel arrays: hash, text index, position in the text, and whether each is indexed."""

    hashes: np.ndarray
    texts: np.ndarray
    positions: np.ndarray
    indexed: np.ndarray


def _sort_by_hash(
    hashes: np.ndarray, packed_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by the high bits of the hash. Packing the index into the low bits and sorting is faster than argsort."""
    index_bits = len(hashes).bit_length()
    sort_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = sort_keys.view(np.int64) & (1 << index_bits) - 1
    return hashes[order], packed_pos[order]


def _build_anchor_blocks(
    hashes: np.ndarray,
    packed_pos: np.ndarray,
    num_shards: int,
    tag_dtype: np.dtype,
    first_row: int,
    stride: int,
) -> pa.RecordBatch:
    shard_ids = ((hashes >> 32) * num_shards >> 32).view(np.int64)
    starts, counts = find_equal_runs(shard_ids)
    high = (packed_pos >> 32).astype(_WORD)
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "first_row": np.full(len(starts), first_row),
            "stride": np.full(len(starts), stride),
            "tags": binary_array(hashes.astype(tag_dtype), counts),
            "low": binary_array(packed_pos.astype(_WORD), counts),
            "high": binary_array(high, counts * high.any()),
        }
    )


def _shard_anchors(
    anchors: Anchors, num_shards: int, tag_dtype: np.dtype, first_row: int
) -> Iterator[pa.RecordBatch]:
    stride = anchors.positions.max(initial=0) + 1
    hashes, packed_pos = _sort_by_hash(
        anchors.hashes,
        anchors.texts * stride + anchors.positions << 2 | anchors.indexed,
    )
    starts, run_lengths = find_equal_runs(hashes)
    is_excess = np.repeat(run_lengths > _MAX_COPIES_SENT, run_lengths)
    packed_pos[is_excess] |= _INDEXED | _SETTLED
    # One copy still goes to its own shard so other chunks can match it. The rest are salted and just pass through.
    is_excess[starts] = False
    salted = mix64(hashes[is_excess] + packed_pos[is_excess].view(np.uint64))
    yield _build_anchor_blocks(
        hashes[~is_excess],
        packed_pos[~is_excess],
        num_shards,
        tag_dtype,
        first_row,
        stride,
    )
    yield _build_anchor_blocks(
        *_sort_by_hash(salted, packed_pos[is_excess]),
        num_shards,
        tag_dtype,
        first_row,
        stride,
    )


def _decode_positions(
    parcels: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed positions of all anchors in the given blocks, and the anchor count per block."""
    low = Texts.of(parcels["low"])
    high = Texts.of(parcels["high"])
    counts = low.lengths // _WORD.itemsize
    packed_pos = low.data.view(_WORD).astype(np.int64)
    packed_pos[np.repeat(high.lengths > 0, counts)] |= (
        high.data.view(_WORD).astype(np.int64) << 32
    )
    return packed_pos, counts


def _match_anchors(parcels: pa.Table) -> pa.Table:
    tags, (packed_pos, counts) = Texts.of(parcels["tags"]), _decode_positions(parcels)
    sort_keys = np.sort(
        tags.data.view(_WORD).astype(np.int64) << 32 | np.arange(len(packed_pos))
    )
    equals_next = np.diff(sort_keys >> 32) == 0
    sort_keys = sort_keys[
        np.append(equals_next, False) | np.insert(equals_next, 0, False)
    ]
    shared, (starts, run_lengths) = sort_keys & 0xFFFFFFFF, find_equal_runs(
        sort_keys >> 32
    )
    packed_pos[shared] |= (
        np.repeat(
            np.maximum.reduceat(packed_pos[shared] & _INDEXED, starts), run_lengths
        )
        | _SETTLED
    )

    is_match = packed_pos & _SETTLED > 0
    counts = segment_sums(is_match, counts_to_offsets(counts))
    matches = parcels.select(["first_row", "stride"]).append_column(
        "places", binary_array(packed_pos[is_match], counts)
    )
    return matches.filter(counts > 0)


def _group_marks_by_document(answers: pa.Table) -> pa.Table:
    packed_pos = np.sort(Texts.of(answers["places"]).data.view(np.int64))
    text_ids, positions = np.divmod(packed_pos >> 2, answers["stride"][0].as_py())
    starts, counts = find_equal_runs(text_ids)
    marks = (positions << 1 | packed_pos & _INDEXED).astype(_WORD)
    return pa.table(
        {
            "row": answers["first_row"][0].as_py() + text_ids[starts],
            "marks": binary_array(marks, counts),
        }
    )


def decode_marks(marks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending positions of a document's shared anchors, and whether each one's hash is in the index."""
    values = np.frombuffer(marks, _WORD).astype(np.int64)
    return values >> 1, values & 1 > 0


def _unpack_anchors(parcels: Texts) -> Anchors:
    """Decode blocks serialized as hashes followed by the low words of their packed positions, preserving both flags."""
    words = parcels.data.view(_WORD)
    starts = parcels.offsets[:-1] // _WORD.itemsize
    counts = parcels.lengths // (_HASH.itemsize + _WORD.itemsize)
    hashes = words[concat_ranges(starts, 2 * counts)].view(_HASH)
    low = words[concat_ranges(starts + 2 * counts, counts)]
    return Anchors(
        hashes,
        counts_to_segment_ids(counts),
        concat_ranges(0, counts),
        low & (_INDEXED | _SETTLED),
    )


def _marks_to_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert the marks returned by the next hop into matches for the chunks that the blocks came from."""
    for blocks in batches:
        marks, (packed_pos, counts) = Texts.of(blocks["marks"]), _decode_positions(
            blocks
        )
        mark_counts, (positions, is_indexed) = (
            marks.lengths // _WORD.itemsize,
            decode_marks(marks.data),
        )
        matched_pos = (
            packed_pos[
                np.repeat(counts_to_offsets(counts)[:-1], mark_counts) + positions
            ]
            | is_indexed
        )
        yield blocks.select(["first_row", "stride"]).append_column(
            "places", binary_array(matched_pos, mark_counts)
        )


def _match_multi_hop(
    parcels: DataFrame, num_shards: int, next_hops: Sequence[int]
) -> DataFrame:
    """Match anchor blocks whose shards are too large for one task, by salting the shards and reading them in chunks."""
    num_salts = math.ceil(8 * get_shuffle_partitions(parcels.sparkSession) / num_shards)
    shuffled = parcels.repartition(
        "shard", F.pmod(F.hash("first_row"), F.lit(num_salts))
    ).sortWithinPartitions("shard")
    blocks = materialize(shuffled.withColumn("row", F.monotonically_increasing_id()))
    marks = _find_shared_anchor_marks(
        blocks.select("row", F.concat("tags", "low").alias("text")),
        _unpack_anchors,
        next_hops,
    )
    return (
        blocks.drop("shard", "tags")
        .join(marks.hint("merge"), "row")
        .mapInArrow(_marks_to_matches, _MATCH_SCHEMA)
    )


def _find_shared_anchor_marks(
    corpus: DataFrame, extract: Callable[[Texts], Anchors], hops: Sequence[int]
) -> DataFrame:
    num_shards, *next_hops = hops
    tag_dtype = _HASH if next_hops else _WORD

    def emit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            row_ids = chunk["row"].to_numpy()
            for start, count in zip(
                *find_equal_runs(row_ids - np.arange(len(row_ids)))
            ):
                yield from _shard_anchors(
                    extract(Texts.of(chunk["text"].slice(start, count))),
                    num_shards,
                    tag_dtype,
                    row_ids[start],
                )

    blocks = corpus.mapInArrow(emit_blocks, _ANCHOR_BLOCK_SCHEMA)
    matches = (
        _match_multi_hop(blocks, num_shards, next_hops)
        if next_hops
        else blocks.groupBy("shard").applyInArrow(_match_anchors, _MATCH_SCHEMA)
    )
    return matches.groupBy("first_row", "stride").applyInArrow(
        _group_marks_by_document, "row long, marks binary"
    )


def plan_shuffle_hops(num_shards: int, fan_out: int) -> list[int]:
    """Return the shard count per hop to reach at least ``num_shards``, splitting at most ``fan_out`` ways per hop."""
    num_hops = 1
    while fan_out**num_hops < num_shards:
        num_hops += 1
    branching_factor = min(math.ceil(num_shards ** (1 / num_hops)), fan_out)
    return [branching_factor ** (hop + 1) for hop in range(num_hops)]


def shared_anchors(
    corpus: DataFrame,
    extract: Callable[[Texts], Anchors],
    estimated_anchors: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``row, marks`` for each text with repeated anchors in a materialized ``row, text`` table.

    See ``decode_marks``. ``estimated_anchors`` is a rough total for sizing shards; like ``fan_out``, it is for tuning.
    """
    if fan_out < 2:
        raise ValueError(f"a hop must reach at least two shards, got {fan_out}")
    num_shards = max(
        estimated_anchors // _ANCHORS_PER_SHARD,
        min(get_shuffle_partitions(corpus.sparkSession), fan_out),
    )
    return _find_shared_anchor_marks(
        corpus, extract, plan_shuffle_hops(num_shards, fan_out)
    )
