"""Scaled sketches (FracMinHash): fingerprint a text by its shingle hashes within a fixed fraction of the hash range.

All texts are sampled from the same part of the hash space, so sketch size grows with text length. Unlike fixed-size
sketches, these can estimate containment between texts of very different lengths, and the sketch of a collection is the
union of its members' sketches (Broder, "On the resemblance and containment of documents", 1997).
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import CACHE_BLOCK_SIZE, list_array, window_hashes
from earshot.llm.texts import Texts, map_texts

SHINGLE_BYTES = 12
SAMPLE_FRACTION = 1 / 32


def _compute_sketches(texts: Texts, width: int, fraction: float) -> list[np.ndarray]:
    positions, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, len(texts.data), CACHE_BLOCK_SIZE):
        block_hashes = (
            window_hashes(
                texts.data[start : start + CACHE_BLOCK_SIZE + width - 1], width
            )
            >> 1
        )
        sampled_idx = np.flatnonzero(block_hashes < int(fraction * 2**63))
        positions.append(start + sampled_idx)
        hashes.append(block_hashes[sampled_idx])
    positions, hashes = np.concatenate(positions), np.concatenate(hashes).view(np.int64)
    bounds = np.searchsorted(
        positions, [texts.offsets[:-1], texts.offsets[1:] - width + 1]
    ).T.tolist()
    sorted_hashes = (np.sort(hashes[lower:upper]) for lower, upper in bounds)
    return [
        text_hashes[np.diff(text_hashes, prepend=-1) > 0]
        for text_hashes in sorted_hashes
    ]


def _byte_trigrams(data: np.ndarray) -> np.ndarray:
    """Return the distinct byte trigrams as negative integers. Both ends are padded with 0xFF, which UTF-8 never uses."""
    padded = np.pad(data, (2, 1), constant_values=0xFF).astype(np.int32)
    return np.unique(padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]).astype(
        np.int64
    ) - (1 << 24)


def _compute_fingerprints(
    texts: Texts, width: int, fraction: float
) -> list[np.ndarray]:
    sketches_with_bounds = zip(
        _compute_sketches(texts, width, fraction), pairwise(texts.offsets.tolist())
    )
    return [
        hashes if len(hashes) else _byte_trigrams(texts.data[start:stop])
        for hashes, (start, stop) in sketches_with_bounds
    ]


def _build_sketch_column(
    text: Column | str,
    sketch_fn: Callable[..., list[np.ndarray]],
    fraction: float,
    width: int,
) -> Column:
    if not 0 < fraction <= 1 or width < 1:
        raise ValueError(
            "the fraction must be above 0 and at most 1, and shingles must have at least one byte"
        )

    def sketch_batch(texts: Texts) -> pa.Array:
        sketches = sketch_fn(texts, width, fraction)
        return list_array(
            np.concatenate(sketches), [len(hashes) for hashes in sketches]
        )

    return map_texts(text, sketch_batch, "array<long>")


def sketch(
    text: Column | str, fraction: float = SAMPLE_FRACTION, width: int = SHINGLE_BYTES
) -> Column:
    """Return the sorted, distinct hashes of ``width``-byte UTF-8 shingles in the lowest ``fraction`` of the hash range.

    A sketch depends only on its full text, so identical texts and duplicate rows get identical sketches. It is empty
    for null or empty text, and may be empty for short text. Only sketches with the same parameters are comparable.
    """
    return _build_sketch_column(text, _compute_sketches, fraction, width)


def fingerprint(
    text: Column | str, fraction: float = SAMPLE_FRACTION, width: int = SHINGLE_BYTES
) -> Column:
    """Return the text's ``sketch``, falling back to its byte trigrams if the sketch is empty.

    Trigrams are encoded as negative integers so they cannot collide with hashes. Only texts with few distinct shingles
    have empty sketches, so their trigram sets are small too, and two such texts are compared exactly. Null text is
    treated as empty.
    """
    return _build_sketch_column(text, _compute_fingerprints, fraction, width)


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches or fingerprints; null if either is null.

    Identical inputs return 1. This includes any two empty sketches, so use fingerprints when texts may be short.
    """
    total_size = F.array_size(left) + F.array_size(right)
    return F.when(total_size == 0, 1.0).otherwise(
        total_size / F.array_size(F.array_union(left, right)) - 1
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles also found in ``reference``; null if the query sketch is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def merge_sketches(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def merge_sketches_by_group(
    sketches: DataFrame, keys: Sequence[str], column: str = "sketch"
) -> DataFrame:
    """Merge sketches by ``keys``, returning one row per group and ``hash`` because sketches grow with group size."""
    return sketches.select(*keys, F.explode(column).alias("hash")).distinct()


def sketch_to_hex(hashes: Column | str) -> Column:
    """Format a sketch as a comma-separated string of hexadecimal hashes."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), ",")
