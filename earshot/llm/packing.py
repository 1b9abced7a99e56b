"""Pack documents into fixed-length training sequences using first-fit decreasing bin packing.

Documents are shuffled into random groups of bounded size. Each group is representative of the corpus's length
distribution, so packing per group is about as efficient as packing globally. Text is shuffled and tokenized only once.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    binary_array,
    list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from earshot.llm.texts import iter_chunks
from earshot.llm.tokenizing import ID_TYPE, Vocabulary

SEQUENCE_LENGTH = 1024
GROUP_BYTES = 4 << 20

_PIECE_SCHEMA = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)
_SEQUENCE_SCHEMA = f"n_tokens long, ids binary, pieces array<{_PIECE_SCHEMA}>"


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items in descending size order to the first bin that fits.

    A tournament tree tracks the maximum remaining capacity in each subtree, so each lookup takes logarithmic time.
    """
    n_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    remaining = [capacity] * (2 * n_leaves)
    bins = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        node = 1
        while node < n_leaves:
            node = 2 * node + (remaining[2 * node] < size)
        bins[item] = node - n_leaves
        remaining[node] -= size
        while node > 1 and remaining[node // 2] > (
            max_remaining := max(remaining[node], remaining[node ^ 1])
        ):
            node //= 2
            remaining[node] = max_remaining
    return bins


def _pack_group(
    group: pa.RecordBatch, vocabulary: Vocabulary, length: int
) -> pa.RecordBatch:
    token_ids, token_counts = vocabulary.encode(group["text"])
    pieces_per_doc = -(-token_counts // length)
    doc_indices = counts_to_segment_ids(pieces_per_doc)
    starts = concat_ranges(0, pieces_per_doc) * length
    sizes = np.minimum(token_counts[doc_indices] - starts, length)

    bins = first_fit_decreasing(sizes, length)
    order = np.argsort(bins, kind="stable")
    doc_indices = doc_indices[order]
    starts = starts[order]
    sizes = sizes[order]
    bins = bins[order]
    piece_counts = np.bincount(bins)
    n_tokens = segment_sums(sizes, counts_to_offsets(piece_counts))
    offsets = counts_to_offsets(sizes)[:-1] - counts_to_offsets(n_tokens)[bins]

    padded_lengths = np.where(np.bitwise_count(n_tokens) == 1, n_tokens, length)
    packed = np.full(padded_lengths.sum(), vocabulary.end_id, ID_TYPE)
    sources = counts_to_offsets(token_counts)[doc_indices] + starts
    targets = counts_to_offsets(padded_lengths)[bins] + offsets
    for source, target, size in zip(sources.tolist(), targets.tolist(), sizes.tolist()):
        packed[target : target + size] = token_ids[source : source + size]
    pieces = pa.StructArray.from_arrays(
        [
            group["doc_id"].take(doc_indices),
            starts,
            sizes,
            token_counts[doc_indices],
            offsets,
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.record_batch(
        {
            "n_tokens": n_tokens,
            "ids": binary_array(packed, padded_lengths),
            "pieces": list_array(pieces, piece_counts),
        }
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence: ``sequence_id, n_tokens, ids, pieces``.

    Only documents longer than ``length`` are split, into full sequences and one remainder. ``ids`` holds ``ID_TYPE``
    values, padded to ``length`` with the end token unless ``n_tokens`` is a power of two. Each piece records its
    ``doc_id``, its ``start`` and ``length`` within that document's ``doc_tokens`` tokens, and its ``offset`` in the
    sequence. Sequence ids are unique but not consecutive.

    All rows are packed, including duplicates and rows with a null id. Null or empty text encodes to just the end token.
    Pieces of equal length are placed in shuffle order, which is deterministic for a given seed and partitioning. Other
    columns are ignored, and empty input produces no sequences.
    """
    if length < 1 or group_bytes < 1:
        raise ValueError("length and group_bytes must be positive")

    def pack_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_chunks(batches, group_bytes):
            yield _pack_group(group, vocabulary, length)

    # Salt the shuffle key with the input partition id so that duplicate rows stay spread across partitions.
    shuffle_key = F.xxhash64(F.lit(seed), F.spark_partition_id(), "doc_id", "text")
    return (
        docs.select(F.col("doc_id").cast("long"), "text", shuffle_key.alias("draw"))
        .repartition("draw")
        .sortWithinPartitions("draw", "doc_id")
        .drop("draw")
        .mapInArrow(pack_groups, _SEQUENCE_SCHEMA)
        .select(F.monotonically_increasing_id().alias("sequence_id"), "*")
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``ids`` and the CRC32 checksum of that slice."""
    bytes_per_id = ID_TYPE.itemsize
    return (
        sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
        .withColumn(
            "ids",
            F.expr(
                f"substring(ids, offset * {bytes_per_id} + 1, length * {bytes_per_id})"
            ),
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "crc32(ids) ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )
