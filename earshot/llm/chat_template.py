"""An injection-safe chat template that also produces the loss mask spans for training.

A conversation is ``<s>`` followed by its turns, each wrapped in its role's markers. Message text is escaped by doubling
every backslash and inserting a backslash after the first character of every marker. Message content therefore cannot
be mistaken for a marker, and the turns can be parsed back losslessly.
"""

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.texts import unique_column_name

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the role name is written between the first two markers.
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")

_CONTROL_STRINGS = [
    BOS_TOKEN,
    *CUSTOM_ROLE_MARKERS,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
]
_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, _CONTROL_STRINGS)) + ")")
_ROLE_BY_OPENING_MARKER = {
    open_marker: role for role, (open_marker, _) in ROLE_MARKERS.items()
}


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted conversation and the code point span of each assistant message within it."""
    parts = [BOS_TOKEN]
    offset = len(BOS_TOKEN)
    loss_spans = []
    for role, text in turns:
        open_marker, close_marker = ROLE_MARKERS.get(role) or (
            CUSTOM_ROLE_MARKERS[0] + escape(role) + CUSTOM_ROLE_MARKERS[1],
            CUSTOM_ROLE_MARKERS[2],
        )
        parts.append(open_marker + escape(text) + close_marker)
        if role == "assistant":
            loss_spans.append(
                (offset + len(open_marker), offset + len(parts[-1]) - len(close_marker))
            )
        offset += len(parts[-1])
    return "".join(parts), loss_spans


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse text produced by ``render`` back into ``(role, text)`` turns."""
    parts = _CONTROL_PATTERN.split(formatted)
    for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER[marker], unescape(after)
        elif marker == CUSTOM_ROLE_MARKERS[1]:
            yield unescape(before), unescape(after)


def _render_batch(conversations: pa.Array) -> pa.Array:
    def render_conversation(turns: list[dict | None] | None) -> tuple:
        if turns is None:
            return None, None
        return render(
            [(turn["role"] or "", turn["text"] or "") for turn in turns if turn]
        )

    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    result_type = pa.struct({"formatted": pa.string(), "loss_spans": spans_type})
    return pa.array(
        [render_conversation(turns.as_py()) for turns in conversations], result_type
    )


def with_formatted(conversations: DataFrame) -> DataFrame:
    """Add or replace ``formatted`` and ``loss_spans``, rendered from ``turns``; other columns pass through.

    A null ``turns`` array yields nulls, and an empty one yields only the BOS token. A null role or text is treated as
    an empty string.
    """
    temp_col = unique_column_name(conversations, "_rendered")
    render_udf = F.arrow_udf(
        _render_batch,
        "struct<formatted: string, loss_spans: array<struct<start: long, stop: long>>>",
    )
    output_columns = {
        name: F.col(temp_col)[name] for name in ("formatted", "loss_spans")
    }
    return (
        conversations.withColumn(temp_col, render_udf("turns"))
        .withColumns(output_columns)
        .drop(temp_col)
    )


class _AuditAccumulator:
    """Accumulate counts and digests for a conversation, one segment at a time."""

    FIGURES = {
        "n_turns": "long",
        "turns_sha256": "string",
        "loss_chars": "long",
        "loss_sha256": "string",
        "formatted_chars": "long",
    }

    def __init__(self) -> None:
        self.turns, self.loss = sha256(), sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss_spans: list[dict]) -> None:
        turns = [f"{role}\n{text}\n" for role, text in parse(formatted)]
        loss_text = "".join(
            unescape(formatted[span["start"] : span["stop"]]) for span in loss_spans
        )
        self.turns.update("".join(turns).encode())
        self.loss.update(loss_text.encode())
        self.n_turns += len(turns)
        self.loss_chars += len(loss_text)
        self.formatted_chars += len(formatted)

    def figures(self) -> tuple:
        return (
            self.n_turns,
            self.turns.hexdigest(),
            self.loss_chars,
            self.loss.hexdigest(),
            self.formatted_chars,
        )


def _audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    accumulator = _AuditAccumulator()
    for batch in batches:
        audit_rows = []
        for formatted, loss_spans, is_last in zip(
            batch["formatted"], batch["loss_spans"], batch["is_last"]
        ):
            accumulator.add(formatted.as_py() or "", loss_spans.as_py() or [])
            if is_last.as_py():
                audit_rows.append(accumulator.figures())
                accumulator = _AuditAccumulator()
        if audit_rows:
            columns = [
                batch["conv_id"].filter(batch["is_last"]),
                *map(pa.array, zip(*audit_rows)),
            ]
            yield pa.record_batch(columns, ["conv_id", *_AuditAccumulator.FIGURES])


def partition_and_sort_segments(segments: DataFrame) -> DataFrame:
    """Partition by ``conv_id``, sort by ``segment`` and add ``is_last``. Row-wise transforms preserve this order."""
    segment_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("segment"))
    return segments.withColumn(
        "is_last", F.lead(F.lit(False), default=True).over(segment_window)
    )


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Compute counts and digests of the turns and loss span text in ``formatted`` for each ``conv_id``.

    The input must be ordered by ``partition_and_sort_segments``, since digests are updated one segment at a time.
    Segments that could not be formatted do not affect the metrics.
    """
    output_types = {
        "conv_id": dict(segments.dtypes)["conv_id"]
    } | _AuditAccumulator.FIGURES
    audit_input = segments.select("conv_id", "formatted", "loss_spans", "is_last")
    return audit_input.mapInArrow(
        _audit_batches, ", ".join(map(" ".join, output_types.items()))
    )
