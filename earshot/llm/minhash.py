"""Compute shingle sets and MinHash signatures using one-permutation hashing with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing", 2012, and Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing", 2017. Each shingle is hashed once, regardless of signature length.
"""

import math
from itertools import pairwise

import numpy as np

from earshot.llm.arrays import (
    find_equal_runs,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from earshot.llm.texts import Texts, Words

ROWS_PER_BAND = 7
MAX_FALSE_NEGATIVE_RATE = 1e-5


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and the count per text.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    words = Words(texts.lowered())
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
    counts = np.maximum(words.counts + pad_counts - width + 1, 0)
    shingles = window_hashes(padded, width)[
        concat_ranges(counts_to_offsets(words.counts + pad_counts)[:-1], counts)
    ]

    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], segment_sums(is_first_occurrence, offsets)


def compute_signatures(
    shingles: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return one row per set with its minimum hash in each of ``num_bins`` equal ranges; zeros for an empty set.

    Densification fills each empty bin from the first non-empty bin in a pseudorandom probe sequence, which is specific
    to the bin and shared by all sets. Two sets then agree in any bin with probability equal to their Jaccard similarity.
    """
    flat_bins = counts_to_segment_ids(counts) * num_bins + (
        (shingles >> 32) * num_bins >> 32
    ).view(np.int64)
    run_starts, _ = find_equal_runs(flat_bins)
    signatures = np.zeros((len(counts), num_bins), np.uint64)
    is_filled = np.zeros((len(counts), num_bins), bool)
    signatures.flat[flat_bins[run_starts]], is_filled.flat[flat_bins[run_starts]] = (
        shingles[run_starts],
        True,
    )

    set_ids, empty_bins = np.nonzero(~is_filled & (counts > 0)[:, None])
    for probe in np.argsort(
        mix64(np.arange(num_bins * num_bins, dtype=np.uint64)).reshape(
            num_bins, num_bins
        )
    ).T:
        source_bins = probe[empty_bins]
        found = is_filled[set_ids, source_bins]
        signatures[set_ids[found], empty_bins[found]] = signatures[
            set_ids[found], source_bins[found]
        ]
        set_ids = set_ids[~found]
        empty_bins = empty_bins[~found]
    return signatures


def num_bands_for_threshold(threshold: float) -> int:
    """Return the number of LSH bands needed to meet ``MAX_FALSE_NEGATIVE_RATE`` for pairs exactly at the threshold."""
    return math.ceil(
        math.log(MAX_FALSE_NEGATIVE_RATE)
        / math.log(max(1 - threshold**ROWS_PER_BAND, MAX_FALSE_NEGATIVE_RATE))
    )


def band_buckets(
    shingles: np.ndarray, counts: np.ndarray, num_bands: int
) -> np.ndarray:
    """Return one row of LSH buckets per set, hashing each band's index with its ``ROWS_PER_BAND`` signature values."""
    buckets = mix64(np.arange(num_bands, dtype=np.uint64))
    for values in np.hsplit(
        compute_signatures(shingles, counts, num_bands * ROWS_PER_BAND), ROWS_PER_BAND
    ):
        buckets = mix64(buckets + values)
    return buckets.view(np.int64)
