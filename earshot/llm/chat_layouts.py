"""Normalize JSON records in various prompt, instruction and message layouts into a common list of turns.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. The first layout whose required
paths are all present defines how turns are extracted, and this lookup is cached per fingerprint. A new dataset needs
at most a new layout definition, and ``layout_report`` shows the fingerprints that still lack one.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.texts import Texts, map_texts, unique_column_name

SEGMENT_TURNS = 1024

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_TURNS_ARROW_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


def _walk_json(value: Any, path: str = "") -> Iterator[tuple[str, Any]]:
    yield path, value
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _walk_json(child, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for child in value:
            yield from _walk_json(child, f"{path}[]")


def _group_values_by_path(value: Any) -> dict[str, list]:
    values_by_path = {}
    for path, node in _walk_json(value):
        values_by_path.setdefault(path, []).append(node)
    return values_by_path


def _extract_text(fields: dict[str, list], paths: Sequence[str]) -> str:
    values = (value for path in paths for value in fields.get(path, ()))
    return "\n\n".join(value for value in values if value and isinstance(value, str))


class TurnSpec(NamedTuple):
    """Joins the texts at ``paths`` as paragraphs of one turn. The first path is required unless ``optional`` is set."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required(self) -> set[str]:
        return set() if self.optional else {self.paths[0]}

    def read(self, fields: dict[str, list]) -> Iterator[tuple[str, str]]:
        text = _extract_text(fields, self.paths)
        if text or not self.optional:
            yield self.role, text


class MessageListSpec(NamedTuple):
    """Extracts one turn per list element, using relative role and text paths. ``aliases`` normalizes role names."""

    path: str
    role: str
    paths: tuple[str, ...]
    aliases: Mapping[str, str] = {}

    def required(self) -> set[str]:
        return {f"{self.path}.{self.role}", f"{self.path}.{self.paths[0]}"}

    def read(self, fields: dict[str, list]) -> Iterator[tuple[str, str]]:
        for message in map(_group_values_by_path, fields.get(self.path, ())):
            role = _extract_text(message, [self.role])
            yield self.aliases.get(role, role), _extract_text(message, self.paths)


Layouts = Mapping[str, Sequence[TurnSpec | MessageListSpec]]

_SYSTEM = TurnSpec("system", ("system", "system_prompt"), optional=True)

# Common layouts of public instruction and chat datasets, most specific first.
LAYOUTS: Layouts = {
    "messages": [
        _SYSTEM,
        MessageListSpec("messages[]", "role", ("content", "content[].text")),
    ],
    "speakers": [
        _SYSTEM,
        MessageListSpec(
            "conversations[]", "from", ("value",), {"human": "user", "gpt": "assistant"}
        ),
    ],
    "parts": [
        _SYSTEM,
        MessageListSpec(
            "contents[]", "role", ("parts[].text",), {"model": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM,
        TurnSpec("user", ("instruction", "input")),
        TurnSpec("assistant", ("output",)),
    ],
    "context": [
        _SYSTEM,
        TurnSpec("user", ("instruction", "context")),
        TurnSpec("assistant", ("response",)),
    ],
    "completion": [
        _SYSTEM,
        TurnSpec("user", ("prompt",)),
        TurnSpec("assistant", ("completion",)),
    ],
    "question": [
        _SYSTEM,
        TurnSpec("user", ("question",)),
        TurnSpec("assistant", ("answer", "answer.text")),
    ],
}


def _converted(records: Texts, layouts: Layouts) -> Iterator[tuple]:
    required = {
        name: set().union(*(spec.required() for spec in specs))
        for name, specs in layouts.items()
    }
    layout_cache = {}
    for record in records.to_arrow().to_pylist():
        try:
            fields = _group_values_by_path(
                json.loads(record, parse_int=str, parse_float=str)
            )
        except (ValueError, RecursionError):
            yield None, None, None
            continue
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(fields)).encode())
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = next(
                (name for name, paths in required.items() if paths <= fields.keys()),
                None,
            )
        name, turns = layout_cache[fingerprint], None
        if name is not None:
            # JSON can contain lone surrogates, which cannot be encoded as UTF-8.
            raw_turns = (turn for spec in layouts[name] for turn in spec.read(fields))
            turns = [
                (role.encode(errors="replace"), text.encode(errors="replace"))
                for role, text in raw_turns
            ]
        yield fingerprint, name, turns


def with_turns(
    records: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add or replace ``fingerprint``, ``layout`` and ``turns`` by parsing the JSON text in ``column``.

    All rows are kept, including duplicates, and other columns pass through. A record that matches no layout gets only
    a fingerprint, and null or invalid JSON gets null in all three columns. Within a record, a null role or text becomes
    an empty string, and numbers are read as their literal text. Texts are never truncated.
    """
    arrow_type = pa.struct(
        {"fingerprint": pa.string(), "layout": pa.string(), "turns": _TURNS_ARROW_TYPE}
    )
    parsed = map_texts(
        column,
        lambda texts: pa.array(list(_converted(texts, layouts)), arrow_type),
        f"struct<fingerprint: string, layout: string, turns: {_TURNS_SCHEMA}>",
    )
    tmp_col = unique_column_name(records, "_converted")
    return (
        records.withColumn(tmp_col, parsed)
        .withColumns({name: F.col(tmp_col)[name] for name in arrow_type.names})
        .drop(tmp_col)
    )


def layout_report(parsed_records: DataFrame) -> DataFrame:
    """Count the records from ``with_turns`` by fingerprint and matched layout, which is null if none matched."""
    return parsed_records.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records")
    )


def collect_turns(df: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Group per-turn rows (``conv_id, turn, role, text``) into ``conv_id, segment, turns``, ignoring other columns.

    Each conversation becomes one row, with a new segment at every multiple of ``segment_turns`` so that very long
    conversations are distributed across tasks. Turns are sorted by ``turn``, with ties broken by role and text. Those
    with a null ``turn`` form a final, null segment. Duplicate rows are kept, a null role or text becomes an empty
    string, and rows with a null ``conv_id`` form a single conversation.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    turns = F.transform(sorted_turns, lambda turn: turn.dropFields("turn"))
    return df.groupBy("conv_id", F.expr(f"turn DIV {segment_turns:d} AS segment")).agg(
        turns.alias("turns")
    )
