"""Word-level exact substring deduplication: remove long repeated passages using fixed-block anchors.

Each document is split into blocks of half a window, so every window contains a full block (Bentley and McIlroy, "Data
compression using long common strings", 1999). The blocks are indexed, and every n-gram of the same length probes the
index. Each hit is extended word by word in both directions, and matches that reach the window length are merged into
maximal exact repeats.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.anchors import Anchors
from earshot.llm.arrays import (
    find_equal_runs,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    iter_rows,
    segment_sums,
    window_hashes,
)
from earshot.llm.repeats import BUCKET_LIMIT, Excerpt, with_repeated_spans
from earshot.llm.texts import Texts, Words, chunk_bounds, unique_column_name

WINDOW_WORDS = 35


class BlockAnchorFinder:
    """``RepeatFinder`` for word windows. Excerpts contain words joined by single spaces."""

    bytes_per_anchor = 6

    def __init__(self, window: int):
        if window < 1:
            raise ValueError(f"a repeat must be at least one word long, got {window}")
        self.window = window
        self.block = self.span = (window + 1) // 2

    def anchors(self, texts: Texts) -> Anchors:
        words = Words(texts)
        probe_counts = np.maximum(words.counts - self.block + 1, 0)
        hashes = window_hashes(words.hashes(), self.block)[
            concat_ranges(words.offsets[:-1], probe_counts)
        ]
        positions = concat_ranges(0, probe_counts)
        return Anchors(
            hashes,
            counts_to_segment_ids(probe_counts),
            positions,
            positions % self.block == 0,
        )

    def excerpts(
        self, text: bytes, positions: np.ndarray, hits: np.ndarray
    ) -> Iterator[Excerpt]:
        """Yield each hit with the context it can extend into. A repeat never spans an unmatched probe."""
        run_starts, run_lengths = find_equal_runs(positions - np.arange(len(positions)))
        min_starts = np.repeat(positions[run_starts], run_lengths)
        max_starts = (
            min_starts
            + np.repeat(run_lengths, run_lengths)
            - 1
            + self.block
            - self.window
        )
        starts = np.maximum(positions - self.block + 1, min_starts)
        counts = np.minimum(positions, max_starts) - starts + 1

        words = text.split()
        normalized_text = b" ".join(words)
        offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
        for position, start, windows in iter_rows(
            np.column_stack([positions, starts, counts])[hits & (counts > 0)]
        ):
            content = normalized_text[
                offsets[start] : offsets[start + windows + self.window - 1] - 1
            ]
            key = normalized_text[
                offsets[position] : offsets[position + self.block] - 1
            ]
            yield Excerpt(
                content,
                key,
                position - start,
                start,
                windows,
                position % self.block == 0,
            )

    def repeated(
        self,
        contents: Texts,
        buckets: np.ndarray,
        anchors: np.ndarray,
        windows: np.ndarray,
    ) -> np.ndarray:
        """Flag repeated windows by extending all hits of a block together, refining equivalence classes word by word."""
        words = pc.split_pattern(contents.to_arrow(), b" ")
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        counts = words.value_lengths().to_numpy()
        aligned_ids = np.full(
            (self.block - 1 + self.window, len(contents)), len(word_ids)
        )
        aligned_ids[
            concat_ranges(self.block - 1 - anchors, counts),
            counts_to_segment_ids(counts),
        ] = word_ids

        def refine(classes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
            return np.unique(
                classes * (len(word_ids) + 1) + next_words, return_inverse=True
            )[1]

        block_classes = np.unique(buckets, return_inverse=True)[1]
        left_classes = list(
            accumulate(
                aligned_ids[: self.block - 1][::-1], refine, initial=block_classes
            )
        )
        right_classes = list(
            accumulate(aligned_ids[self.block - 1 :], refine, initial=block_classes)
        )
        window_classes = [
            refine(left_classes[left], right_classes[self.window - left])
            for left in range(self.block)
        ]
        is_repeated = np.array(
            [np.bincount(classes)[classes] > 1 for classes in window_classes]
        )
        return is_repeated[
            -concat_ranges(-anchors, windows), counts_to_segment_ids(windows)
        ]

    def cut(self, content: Column, start: Column, length: Column) -> Column:
        words = F.slice(
            F.split(content.cast("string"), " "),
            (start + 1).cast("int"),
            length.cast("int"),
        )
        return F.array_join(words, " ").cast("binary")


def _remove_spans_from_chunk(column: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    texts = Texts.of(column)
    flat_spans = spans.flatten()
    span_counts = spans.value_lengths().to_numpy()
    words = Words(texts)
    doc_indices = counts_to_segment_ids(span_counts)
    word_starts, word_stops = (
        flat_spans.field(name).to_numpy() + words.offsets[doc_indices]
        for name in ("start", "stop")
    )
    byte_starts = words.starts[word_starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(texts.data))[word_stops],
        texts.offsets[doc_indices + 1],
    )

    retained = np.concatenate(
        np.split(texts.data, np.column_stack([byte_starts, byte_stops]).ravel())[::2]
    )
    lengths = texts.lengths - segment_sums(
        byte_stops - byte_starts, counts_to_offsets(span_counts)
    )
    text = pc.if_else(
        column.is_valid(),
        Texts(retained, counts_to_offsets(lengths)).to_arrow().view(pa.large_string()),
        None,
    )
    columns = [
        text.cast(pa.string()),
        words.counts,
        segment_sums(word_stops - word_starts, counts_to_offsets(span_counts)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_chunk(texts[start:stop], spans[start:stop])
            for start, stop in chunk_bounds(texts)
        ]
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and matched exactly. Each is removed with its trailing whitespace; the remaining
    text is unchanged. Adds or replaces ``spans`` (the removed word ranges), ``n_words`` (before removal) and
    ``n_removed``. Other columns pass through. All occurrences are removed, so no tie-breaking is needed. They may
    overlap or be within one document of any length. Each row is a separate document regardless of its id, so duplicate
    rows count as repeats. Null text has zero words and stays null, and empty input produces empty output.
    """
    result_col = unique_column_name(docs, "_cut")
    remove_spans_udf = F.arrow_udf(
        _remove_word_spans, "struct<text: string, n_words: long, n_removed: long>"
    )
    return (
        with_repeated_spans(docs, BlockAnchorFinder(window), bucket_limit)
        .withColumn(result_col, remove_spans_udf("text", "spans"))
        .withColumns(
            {name: F.col(result_col)[name] for name in ("text", "n_words", "n_removed")}
        )
        .drop(result_col)
    )
