"""Shared Spark job for exact substring deduplication: find sliding windows that occur more than once in a corpus.

1. Identical windows have the same anchor at the same offset. Text with only unique anchors (most of it) is skipped.
2. The windows around each shared anchor are extracted as one excerpt. Identical excerpts are merged as full duplicates.
3. Distinct excerpts are bucketed by anchor, and the finder compares their actual text within each bucket.
4. Skewed buckets are split recursively on longer anchors, up to the full window, so that each fits in one task.

Step 3 reports unique windows rather than repeated ones. A unique window has a single position, which is stored on its
excerpt, so results never need to be joined back to a large group of duplicates.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.anchors import Anchors, decode_marks, shared_anchors
from earshot.llm.arrays import find_equal_runs, counts_to_segment_ids, concat_ranges
from earshot.llm.texts import Texts, iter_chunks, unique_column_name
from earshot.plans.skew import lookup_join, get_shuffle_partitions
from earshot.plans.workspace import (
    frugal_scratch,
    materialize,
    materialize_measured,
    materialize_step,
    release,
)

BUCKET_LIMIT = 2048

_COMPARED_BYTES = 1 << 20
_EXCERPTS = (
    "bucket long, content binary, anchor long, row long, start long, windows long"
)
_EXCERPT_TYPE = pa.struct(
    {
        name: pa.binary() if type_name == "binary" else pa.int64()
        for name, type_name in map(str.split, _EXCERPTS.split(","))
    }
)


class Excerpt(NamedTuple):
    """The ``content`` of consecutive ``windows`` beginning at ``start``, with a shared ``key`` at offset ``anchor``.

    Each candidate window belongs to exactly one excerpt with ``owns`` set. Other excerpts are only used for comparison.
    """

    content: bytes
    key: bytes
    anchor: int
    start: int
    windows: int
    owns: bool


class RepeatFinder(Protocol):
    """Strategy for finding repeated windows of ``window`` symbols, each with ``span`` possible anchor offsets."""

    window: int
    span: int
    bytes_per_anchor: int

    def anchors(self, texts: Texts) -> Anchors:
        """Compute the anchors for a chunk of documents."""

    def excerpts(
        self, text: bytes, positions: np.ndarray, hits: np.ndarray
    ) -> Iterator[Excerpt]:
        """Yield a document's excerpts, given its shared anchor positions and a mask of index hits."""

    def repeated(
        self,
        contents: Texts,
        buckets: np.ndarray,
        anchors: np.ndarray,
        windows: np.ndarray,
    ) -> np.ndarray:
        """Return a mask over all excerpts' windows, true where the window also occurs in another excerpt."""

    def cut(self, content: Column, start: Column, length: Column) -> Column:
        """Slice ``length`` symbols from an excerpt, beginning at the zero-based offset ``start``."""


def _extract_excerpts(chunk: pa.RecordBatch, finder: RepeatFinder) -> pa.RecordBatch:
    """Return distinct excerpts and candidate window ranges. An excerpt has a ``row`` only if it needs checking."""
    distinct, candidate_ranges = {}, []
    columns = chunk["row"], chunk["text"].cast(pa.large_binary()), chunk["marks"]
    for row_id, text, marks in zip(*(column.to_pylist() for column in columns)):
        for content, key, anchor, start, windows, is_owner in finder.excerpts(
            text, *decode_marks(marks)
        ):
            pending_row_id = (
                row_id if is_owner and (content, anchor) not in distinct else None
            )
            distinct[content, anchor] = (
                xxhash.xxh3_64_intdigest(key) >> 1,
                content,
                anchor,
                pending_row_id,
                start,
                windows,
            )
            if (
                is_owner
                and candidate_ranges
                and candidate_ranges[-1][0] == row_id
                and candidate_ranges[-1][2] == start
            ):
                candidate_ranges[-1][2] += windows
            elif is_owner:
                candidate_ranges.append([row_id, start, start + windows])
    range_rows = [
        (None, None, None, row_id, start, stop - start)
        for row_id, start, stop in candidate_ranges
    ]
    return pa.RecordBatch.from_struct_array(
        pa.array([*distinct.values(), *range_rows], _EXCERPT_TYPE)
    )


def _find_unique_windows(excerpts: pa.Table, finder: RepeatFinder) -> pa.Table:
    """Return ``row, start, windows`` for each range of unique windows. The input must contain complete buckets."""
    distinct = excerpts.group_by(
        ["bucket", "content", "anchor", "windows"], use_threads=False
    ).aggregate([([], "count_all"), ("row", "min"), ("start", "min")])
    buckets = distinct["bucket"].to_numpy()
    is_pending = (distinct["count_all"].to_numpy() == 1) & distinct[
        "row_min"
    ].is_valid().to_numpy()
    bucket_mask = np.isin(buckets, buckets[is_pending])
    distinct = distinct.filter(bucket_mask)
    buckets = buckets[bucket_mask]
    is_pending = is_pending[bucket_mask]

    windows = distinct["windows"].to_numpy()
    is_repeated = finder.repeated(
        Texts.of(distinct["content"]), buckets, distinct["anchor"].to_numpy(), windows
    )
    excerpt_indices = np.where(
        np.repeat(is_pending, windows) & ~is_repeated,
        counts_to_segment_ids(windows),
        -1,
    )
    run_starts, run_lengths = find_equal_runs(excerpt_indices)
    run_starts, run_lengths = (
        run_starts[excerpt_indices[run_starts] >= 0],
        run_lengths[excerpt_indices[run_starts] >= 0],
    )
    starts = concat_ranges(distinct["start_min"].to_numpy(), windows)[run_starts]
    return pa.table(
        {
            "row": distinct["row_min"].take(excerpt_indices[run_starts]),
            "start": starts,
            "windows": run_lengths,
        }
    )


def _compare_excerpts(
    excerpts: DataFrame, finder: RepeatFinder, size: int
) -> DataFrame:
    n_groups = max(
        size // _COMPARED_BYTES, get_shuffle_partitions(excerpts.sparkSession)
    )
    grouped = excerpts.withColumn("group", F.pmod("bucket", F.lit(n_groups))).groupBy(
        "group"
    )
    return grouped.applyInArrow(
        lambda table: _find_unique_windows(table, finder),
        "row long, start long, windows long",
    )


def _merged(excerpts: DataFrame) -> DataFrame:
    """Deduplicate excerpts, setting ``row`` to null for duplicates because they need no further checking."""
    pending_row_id = F.when(F.count("*") == 1, F.min("row")).alias("row")
    return excerpts.groupBy("bucket", "content", "anchor", "windows").agg(
        pending_row_id, F.min("start").alias("start")
    )


def _split_excerpts(excerpts: DataFrame, finder: RepeatFinder, span: int) -> DataFrame:
    """Split distinct excerpts into parts of ``span`` anchor offsets, each re-anchored on the text its windows share."""
    anchor = F.col("anchor") - F.col("part") * span
    first_window = F.greatest(anchor - span + 1, F.lit(0))
    windows = F.least(anchor + 1, "windows") - first_window
    key = finder.cut(F.col("content"), anchor, F.lit(finder.window - span + 1))
    part_indices = F.expr(
        f"sequence((anchor - windows + 1) div {span}, anchor div {span})"
    )
    parts = _merged(excerpts).withColumn("part", F.explode(part_indices))
    return _merged(
        parts.select(
            F.xxhash64("bucket", "part", key).alias("bucket"),
            finder.cut(
                F.col("content"), first_window, windows + finder.window - 1
            ).alias("content"),
            (anchor - first_window).alias("anchor"),
            windows.alias("windows"),
            "row",
            (F.col("start") + first_window).alias("start"),
        )
    )


def _compute_window_ranges(
    excerpts: DataFrame, finder: RepeatFinder, span: int, bucket_limit: int
) -> list[DataFrame]:
    """Materialize ``row, start, windows`` ranges. A candidate window appears in a second range only if it is unique."""
    materialized, metrics = materialize_measured(
        excerpts, size=F.zeroifnull(F.sum(F.octet_length("content")))
    )
    candidate_ranges = materialized.filter("bucket IS NULL").select(
        "row", "start", "windows"
    )
    excerpts = materialized.filter("bucket IS NOT NULL")
    skewed_ranges = []
    skewed_buckets, skew_metrics = materialize_measured(
        excerpts.groupBy("bucket")
        .count()
        .filter(F.col("count") > bucket_limit)
        .select("bucket"),
        n=F.count("*"),
    )
    if skew_metrics["n"]:
        span = math.isqrt(span) if span > 4 else 1
        parts = _split_excerpts(
            lookup_join(excerpts, skewed_buckets, "bucket", "left_semi"), finder, span
        )
        skewed_ranges = _compute_window_ranges(parts, finder, span, bucket_limit)
        excerpts = lookup_join(excerpts, skewed_buckets, "bucket", "left_anti")
    ranges = materialize(
        _compare_excerpts(excerpts, finder, metrics["size"]).unionByName(
            candidate_ranges
        )
    )
    release(materialized, skewed_buckets)
    return [ranges, *skewed_ranges]


def _ranges_to_spans(ranges: DataFrame, window: int) -> DataFrame:
    """Return ``row, spans``. A document's sorted range boundaries alternately start and end runs of repeated windows."""
    pairs_sql = f"transform(sequence(0, size(e) - 2, 2), i -> struct(e[i] AS start, e[i + 1] + {window - 1} AS stop))"
    return (
        ranges.selectExpr("row", "explode(array(start, start + windows)) AS edge")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("edge")).alias("e"))
        .selectExpr(
            "row", f"filter({pairs_sql}, c -> c.stop - c.start >= {window}) AS covers"
        )
        .selectExpr(
            "row",
            "filter(covers, (c, i) -> coalesce(get(covers, i - 1).stop < c.start, true)).start AS start",
            "filter(covers, (c, i) -> coalesce(get(covers, i + 1).start > c.stop, true)).stop AS stop",
        )
        .select("row", F.arrays_zip("start", "stop").alias("spans"))
    )


def with_repeated_spans(
    docs: DataFrame, finder: RepeatFinder, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Add or replace ``spans``: the maximal ``[start, stop)`` intervals covered by repeated windows.

    Documents are first materialized with a surrogate row id, so all three passes are consistent regardless of the input
    ids. ``bucket_limit`` only affects how the work is partitioned.
    """
    if bucket_limit < 1:
        raise ValueError(
            f"a bucket must be allowed at least one excerpt, got {bucket_limit}"
        )

    def extract_partition_excerpts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _extract_excerpts(chunk, finder)
            for chunk in iter_chunks(batches, _COMPARED_BYTES)
        )

    row_id_col = unique_column_name(docs, "_row")
    with frugal_scratch(docs.sparkSession):
        indexed_docs = docs.drop("spans").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
        indexed_docs, metrics = materialize_measured(
            indexed_docs, size=F.sum(F.octet_length("text"))
        )
        corpus = indexed_docs.select(F.col(row_id_col).alias("row"), "text")
        expected_anchors = (metrics["size"] or 0) // finder.bytes_per_anchor
        marks = materialize_step(
            lambda: shared_anchors(corpus, finder.anchors, expected_anchors)
        )
        excerpts = corpus.join(marks.hint("shuffle_hash"), "row").mapInArrow(
            extract_partition_excerpts, _EXCERPTS
        )
        range_dfs = _compute_window_ranges(excerpts, finder, finder.span, bucket_limit)
        spans = materialize(
            _ranges_to_spans(
                reduce(DataFrame.unionByName, range_dfs), finder.window
            ).toDF(row_id_col, "spans")
        )
        release(marks, *range_dfs)
    joined = indexed_docs.join(spans.hint("shuffle_hash"), row_id_col, "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array())).drop(row_id_col)
