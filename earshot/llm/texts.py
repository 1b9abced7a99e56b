"""Utilities for processing Arrow text columns as flat NumPy byte and word arrays, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    find_equal_runs,
    mix64,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)

CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts:
    """A batch of texts stored as a single UTF-8 byte array with start and end offsets."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return Texts(
            self.data | (self.data - ord("A") < 26).view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


class Words:
    """Whitespace-delimited words of ``Texts``, stored as start bytes, lengths and per-text word offsets."""

    def __init__(self, texts: Texts):
        in_word = ~is_space(texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        self.data = texts.data
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        hashes = mix64(
            u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        ) + self.lengths.view(np.uint64)

        long_words = np.flatnonzero(self.lengths > 8)
        extra_limbs = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_limbs)
        byte_pos = 8 * concat_ranges(1, extra_limbs)
        limbs = (
            u64_view[self.starts[word_idx] + byte_pos]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - byte_pos, 8)]
        )
        hashes[long_words] += segment_sums(
            mix64(mix64(limbs) + byte_pos.view(np.uint64)),
            counts_to_offsets(extra_limbs),
            np.uint64,
        )
        return hashes


def chunk_bounds(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of roughly equal byte size.

    Texts are never split, so a range can exceed ``chunk_bytes`` by at most its last text.
    """
    offsets = counts_to_offsets(
        pc.binary_length(column).fill_null(0).to_numpy() + _ROW_BYTES
    )
    num_chunks = -(-offsets[-1] // chunk_bytes)
    starts, _ = find_equal_runs(offsets[:-1] * num_chunks // max(offsets[-1], 1))
    return pairwise([*starts.tolist(), len(column)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, which determines task memory usage."""
    for batch in batches:
        for start, stop in chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:stop]


def map_texts(
    text: Column | str, func: Callable[[Texts], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time."""

    def apply_in_chunks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(Texts.of(column[start:stop])) for start, stop in chunk_bounds(column)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(text)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
