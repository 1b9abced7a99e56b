"""Byte-level exact substring deduplication: remove long repeated substrings using suffix arrays.

There is no global suffix array. Suffixes are partitioned by the minimizer (lowest-hash q-gram) of their first
``min_length`` bytes, so suffixes sharing that prefix are colocated. Each task sorts its suffixes by bucket-pointer
refinement (Schuermann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007) and compares
adjacent entries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.anchors import Anchors
from earshot.llm.arrays import (
    CACHE_BLOCK_SIZE,
    find_equal_runs,
    mix64,
    counts_to_segment_ids,
    concat_ranges,
    iter_rows,
    window_hashes,
)
from earshot.llm.repeats import BUCKET_LIMIT, Excerpt, with_repeated_spans
from earshot.llm.texts import Texts

MIN_LENGTH = 400

_INITIAL_QGRAM_BYTES = 6


def _refine_buckets(
    slots: np.ndarray, suffixes: np.ndarray, pointers: np.ndarray, offset: int
) -> np.ndarray:
    """Sort complete buckets in place by the bucket pointer ``offset`` positions ahead. Return the slots still tied."""
    positions = suffixes[slots]
    sort_keys = pointers[positions] * len(pointers) + pointers[positions + offset]
    order = np.argsort(sort_keys)
    starts, sizes = find_equal_runs(sort_keys[order])
    suffixes[slots] = positions = positions[order]
    pointers[positions] = np.repeat(slots[starts], sizes)
    return slots[np.repeat(sizes > 1, sizes)]


def build_suffix_array(texts: Texts) -> np.ndarray:
    """Return suffix positions in lexicographic byte order. Suffixes end at text boundaries, and the sort is stable.

    Suffixes are initially bucketed by their first q-gram, and each position points to the first slot of its bucket.
    Buckets are refined in batches and their pointers updated immediately, so later batches in the same pass sort by
    the already refined buckets.
    """
    pad_positions = np.repeat(texts.offsets[1:], _INITIAL_QGRAM_BYTES)
    symbols = np.insert(texts.data.astype(np.int16) + 1, pad_positions, 0)
    positions = np.flatnonzero(symbols)
    qgrams = np.zeros(len(texts.data), np.int64)
    for i in range(_INITIAL_QGRAM_BYTES):
        qgrams = qgrams << 9 | symbols[positions + i]
    order = np.argsort(qgrams)
    suffixes, (starts, sizes) = positions[order], find_equal_runs(qgrams[order])

    # Each padding position gets its own bucket, which sorts before all data buckets.
    pointers = np.empty(len(symbols), np.int64)
    pointers[symbols == 0] = np.arange(-len(pad_positions), 0)
    pointers[suffixes] = np.repeat(starts, sizes)
    tied_slots = np.flatnonzero(np.repeat(sizes > 1, sizes))
    batches = np.split(
        tied_slots,
        find_equal_runs(pointers[suffixes[tied_slots]] // CACHE_BLOCK_SIZE)[0],
    )
    offset = _INITIAL_QGRAM_BYTES
    while batches := [
        _refine_buckets(slots, suffixes, pointers, offset)
        for slots in batches
        if len(slots)
    ]:
        offset *= 2
    return (np.cumsum(symbols > 0) - 1)[suffixes]


class SuffixArrayFinder:
    """``RepeatFinder`` for byte windows."""

    def __init__(self, window: int):
        if window < 1:
            raise ValueError(f"a repeat must be at least one byte long, got {window}")
        self.window = window
        self.gram = max(window // 4, 1)
        self.span = window - self.gram + 1
        self.bytes_per_anchor = (self.span + 1) // 2

    def _least_grams(self, data: np.ndarray) -> np.ndarray:
        """Return the first window, minimizer position and hash for each run of windows sharing a minimizer."""
        position_bits = (CACHE_BLOCK_SIZE + self.window).bit_length()
        blocks = [np.empty((3, 0), np.int64)]
        for start in range(0, len(data) - self.window + 1, CACHE_BLOCK_SIZE):
            hashes = window_hashes(
                data[start : start + CACHE_BLOCK_SIZE + self.window - 1], self.gram
            ).view(np.int64)
            minimizers = hashes >> position_bits << position_bits | np.arange(
                len(hashes)
            )
            width = 1
            while width < self.span:
                step = min(width, self.span - width)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                width = width + step
            run_starts, _ = find_equal_runs(minimizers)
            positions = minimizers[run_starts] & (1 << position_bits) - 1
            blocks.append([start + run_starts, start + positions, hashes[positions]])
        runs = np.hstack(blocks)
        return runs[:, find_equal_runs(runs[1])[0]]

    def anchors(self, texts: Texts) -> Anchors:
        run_starts, minimizer_positions, hashes = self._least_grams(texts.data)
        start_indices = np.searchsorted(run_starts, texts.offsets[:-1], "right") - 1
        stop_indices = np.searchsorted(
            run_starts, texts.offsets[1:] - self.window, "right"
        )
        run_counts = np.where(
            texts.lengths >= self.window, stop_indices - start_indices, 0
        )
        runs = concat_ranges(start_indices, run_counts)
        doc_indices = counts_to_segment_ids(run_counts)
        positions = minimizer_positions[runs] - texts.offsets[doc_indices]
        return Anchors(
            mix64(hashes[runs].view(np.uint64)),
            doc_indices,
            positions,
            np.ones(len(runs), bool),
        )

    def excerpts(
        self, text: bytes, positions: np.ndarray, hits: np.ndarray
    ) -> Iterator[Excerpt]:
        run_starts, minimizer_positions, _ = self._least_grams(
            np.frombuffer(text, np.uint8)
        )
        runs = np.column_stack(
            [
                run_starts,
                np.diff(run_starts, append=len(text) - self.window + 1),
                minimizer_positions,
            ]
        )
        for start, windows, position in iter_rows(
            runs[np.searchsorted(minimizer_positions, positions[hits])]
        ):
            content = text[start : start + windows + self.window - 1]
            key = text[position : position + self.gram]
            yield Excerpt(content, key, position - start, start, windows, True)

    def repeated(
        self,
        contents: Texts,
        buckets: np.ndarray,
        anchors: np.ndarray,
        windows: np.ndarray,
    ) -> np.ndarray:
        is_window_start, is_repeated = np.zeros((2, len(contents.data)), bool)
        is_window_start[concat_ranges(contents.offsets[:-1], windows)] = True
        suffixes = build_suffix_array(contents)
        suffixes = suffixes[is_window_start[suffixes]]
        window_view = np.ndarray(
            max(len(is_repeated) - self.window + 1, 0),
            f"S{self.window}",
            contents.data,
            strides=1,
        )
        for start in range(0, len(suffixes), CACHE_BLOCK_SIZE):
            positions = suffixes[start : start + CACHE_BLOCK_SIZE + 1]
            prefixes = window_view[positions]
            matches_next = prefixes[1:] == prefixes[:-1]
            is_repeated[positions[1:][matches_next]] = is_repeated[
                positions[:-1][matches_next]
            ] = True
        return is_repeated[is_window_start]

    def cut(self, content: Column, start: Column, length: Column) -> Column:
        return F.substring(content, start + 1, length)


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: bytes, doc_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in doc_spans for bound in (span["start"], span["stop"])),
            len(text),
        ]
        return b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            remove_spans(text, doc_spans) if doc_spans else None
            for text, doc_spans in rows
        ],
        pa.binary(),
    )


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    Adds or replaces ``spans`` (the removed byte ranges), ``n_bytes``, ``n_removed`` and ``kept`` (the remaining text,
    binary because a span boundary may split a character). Other columns pass through. All occurrences are removed, so
    no tie-breaking is needed. They may overlap or be within one document of any length, but never cross document
    boundaries. Each row is a separate document regardless of its id, so duplicate rows count as repeats. Null text is
    treated as empty, and empty input produces empty output.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    cleaned_bytes = F.arrow_udf(_remove_byte_spans, "binary")(
        F.when(F.size("spans") > 0, text_bytes), "spans"
    )
    return with_repeated_spans(
        docs, SuffixArrayFinder(min_length), bucket_limit
    ).withColumns(
        {
            "n_bytes": F.octet_length(text_bytes).cast("long"),
            "n_removed": F.aggregate(
                "spans",
                F.lit(0).cast("long"),
                lambda acc, span: acc + span["stop"] - span["start"],
            ),
            "kept": F.coalesce(cleaned_bytes, text_bytes),
        }
    )
