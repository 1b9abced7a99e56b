"""Storage for a tokenised corpus, with token ids bit-packed to the minimum width for the vocabulary.

The directory contains two Parquet tables, so it can be stored anywhere Spark can write:

``blocks``  One row per block of whole documents, in ascending ``doc_id``: shard, offset within the shard, document
            ids and lengths, and packed token ids. Token ``i`` starts at bit ``i * bits``, least significant bit first.
``shards``  One row per shard: its token count and global start offset.

Any token's position can be computed directly, and Parquet statistics let reads skip irrelevant blocks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    CACHE_BLOCK_SIZE,
    binary_array,
    find_equal_runs,
    list_array,
    counts_to_offsets,
)
from earshot.llm.texts import chunk_bounds, iter_chunks
from earshot.llm.tokenizing import ID_TYPE, Vocabulary
from earshot.plans.ordered import with_running_total
from earshot.plans.skew import lookup_join

IDS_PER_BLOCK = 8192

_BLOCK_SCHEMA = "shard int, offset long, n_ids long, bits int, doc_ids array<long>, lengths array<long>, packed binary"
_SHARD_SCHEMA = "shard int, shard_start long, shard_ids long"
_SHARDS_PER_PART = 4096
_ENCODED_BYTES = 4 << 20


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack the low ``bits`` bits of each id contiguously, padding the result to a byte boundary."""
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(
            f"the ids do not fit a width of {bits} bits, which must be from 1 to 32"
        )
    parts = []
    for start in range(0, len(ids), CACHE_BLOCK_SIZE):
        bit_array = np.unpackbits(
            ids[start : start + CACHE_BLOCK_SIZE].astype(ID_TYPE).view(np.uint8),
            bitorder="little",
        )
        parts.append(
            np.packbits(
                bit_array.reshape(-1, 32)[:, :bits], bitorder="little"
            ).tobytes()
        )
    return b"".join(parts)


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)``, reading only the bytes that contain them."""
    byte_slice = packed[start * bits // 8 : -(-stop * bits // 8)]
    u64_view = np.ndarray(len(byte_slice) + 1, "<u8", byte_slice + bytes(8), strides=1)
    bit_offsets = np.arange(stop - start) * bits + start * bits % 8
    return (
        u64_view[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        & (1 << bits) - 1
    ).astype(ID_TYPE)


def _encode_blocks(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, block_ids: int, base_offset: int
) -> pa.RecordBatch:
    bits = max(vocabulary.largest_id.bit_length(), 1)
    ids, lengths = vocabulary.encode(chunk["text"])
    offsets = counts_to_offsets(lengths)
    first_docs, doc_counts = find_equal_runs(offsets[:-1] // block_ids)
    starts = offsets[first_docs]
    stops = offsets[first_docs + doc_counts]
    return pa.record_batch(
        {
            "shard": chunk["shard"].take(first_docs),
            "offset": base_offset + starts,
            "n_ids": stops - starts,
            "bits": np.full(len(starts), bits, np.int32),
            "doc_ids": list_array(chunk["doc_id"], doc_counts),
            "lengths": list_array(lengths, doc_counts),
            "packed": pa.array(
                [pack_ids(ids[start:stop], bits) for start, stop in zip(starts, stops)],
                pa.binary(),
            ),
        }
    )


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_ids: int = IDS_PER_BLOCK
) -> None:
    """Tokenise the ``text`` column and write the token ids to a new directory, in ascending ``doc_id`` order.

    Each row is a document; duplicates are kept. Null ``doc_id`` values sort first, and ties are broken by text hash.
    A null or empty text encodes to just the end token. A document with more than ``block_ids`` tokens extends its
    block. Other columns are ignored, and empty input produces a directory with no blocks.
    """

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in iter_chunks(batches, _ENCODED_BYTES):
            blocks = _encode_blocks(chunk, vocabulary, block_ids, tokens_written)
            tokens_written += int(blocks["n_ids"].to_numpy().sum())
            yield blocks

    # The input partition id is the last sort key, so that a heavily duplicated row can span multiple shards.
    sort_keys = ["doc_id", "text_hash", "origin"]
    (
        docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            "text",
            "xxhash64(text) text_hash",
            "spark_partition_id() origin",
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("spark_partition_id() AS shard", "doc_id", "text")
        .mapInArrow(encode_shard, _BLOCK_SCHEMA)
        .selectExpr(
            "*",
            "array_min(doc_ids) AS first_doc_id",
            "array_max(doc_ids) AS last_doc_id",
        )
        .write.parquet(f"{path}/blocks")
    )
    sizes = (
        _read_blocks(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("shard_ids"))
    )
    totals = with_running_total(
        sizes,
        [],
        F.expr(f"shard div {_SHARDS_PER_PART}"),
        ["shard"],
        F.col("shard_ids"),
    )
    totals.selectExpr(
        "shard", "running_total - shard_ids AS shard_start", "shard_ids"
    ).write.parquet(f"{path}/shards")


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{_BLOCK_SCHEMA}, first_doc_id long, last_doc_id long"
    ).parquet(f"{path}/blocks")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _unpack_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunk_bounds(batch["packed"]):
            blocks = batch[start:stop]
            block_rows = zip(
                *(blocks[name].to_pylist() for name in ("packed", "bits", "n_ids"))
            )
            ids = np.concatenate(
                [
                    unpack_ids(packed, bits, 0, count)
                    for packed, bits, count in block_rows
                ]
            )
            lengths = blocks["lengths"].flatten().to_numpy()
            shifts = (
                blocks["start"].to_numpy()
                - counts_to_offsets(blocks["n_ids"].to_numpy())[:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": blocks["doc_ids"].flatten(),
                    "start": counts_to_offsets(lengths)[:-1]
                    + np.repeat(shifts, blocks["lengths"].value_lengths()),
                    "n_tokens": lengths,
                    "ids": binary_array(ids, lengths),
                }
            )


def read_documents(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id, start, n_tokens, ids``, optionally filtered to an inclusive ``doc_id_range``.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as ``ID_TYPE``.
    """
    blocks = _read_blocks(spark, path)
    doc_filter = F.lit(True)
    if doc_id_range is not None:
        blocks = blocks.filter(
            (F.col("last_doc_id") >= doc_id_range[0])
            & (F.col("first_doc_id") <= doc_id_range[1])
        )
        doc_filter = F.col("doc_id").between(*doc_id_range)
    return (
        lookup_join(blocks, _read_shards(spark, path), "shard", "inner")
        .selectExpr(
            "shard_start + offset AS start",
            "n_ids",
            "bits",
            "doc_ids",
            "lengths",
            "packed",
        )
        .mapInArrow(
            _unpack_documents, "doc_id long, start long, n_tokens long, ids binary"
        )
        .filter(doc_filter)
    )


def _unpack_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_rows = zip(
            *(batch[name].to_pylist() for name in ("packed", "bits", "first", "stop"))
        )
        ids = pa.array([unpack_ids(*row).tobytes() for row in block_rows], pa.binary())
        yield pa.record_batch({"start": batch["start"], "ids": ids})


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at corpus positions ``[start, stop)``, as one ``start, ids`` row per overlapping block."""
    shards = _read_shards(spark, path).filter(
        f"shard_start < {stop:d} AND shard_start + shard_ids > {start:d}"
    )
    first_shard, last_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    blocks = _read_blocks(spark, path).filter(
        F.col("shard").between(first_shard, last_shard)
    )
    return (
        lookup_join(blocks, shards, "shard", "inner")
        .withColumn("first", F.expr(f"greatest({start:d} - shard_start - offset, 0)"))
        .withColumn("stop", F.expr(f"least({stop:d} - shard_start - offset, n_ids)"))
        .filter("first < stop")
        .selectExpr(
            "shard_start + offset + first AS start", "packed", "bits", "first", "stop"
        )
        .mapInArrow(_unpack_parts, "start long, ids binary")
    )
