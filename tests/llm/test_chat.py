"""Tests for chat layouts and the chat template. All chat turns are synthetic."""

import json
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm.chat_layouts import TurnSpec, collect_turns, layout_report, with_turns
from earshot.llm.chat_template import (
    BOS_TOKEN,
    audit_conversations,
    partition_and_sort_segments,
    parse,
    render,
    unescape,
    with_formatted,
)
from tests.llm.corpus import to_multiset, generate_prose, with_clashing_columns

TURN_ROWS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "q"), ("assistant", "a")]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"role": "assistant", "content": [{"text": "a"}]},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "id": 1,
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ],
        },
        EXCHANGE,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "a"}, {"text": "b"}]}]},
        [("assistant", "a\n\nb")],
    ),
    ({"instruction": "q", "input": "", "output": "a"}, EXCHANGE),
    (
        {"instruction": "q", "context": "c", "response": "a"},
        [("user", "q\n\nc"), ("assistant", "a")],
    ),
    ({"system": "s", "prompt": "q", "completion": "a"}, [("system", "s"), *EXCHANGE]),
    ({"question": None, "answer": 42}, [("user", ""), ("assistant", "42")]),
    (
        {"question": "\ud800", "answer": {"text": "a"}},
        [("user", "?"), ("assistant", "a")],
    ),
    ({"title": "no turns"}, None),
    ([1, 2], None),
]
FRAGMENTS = [*"\\[]</s>\n", "</s>", "<s>", "[INST]", "[/INST]", "[REPLY]", "[SAYS]"]
SPECIAL_TOKEN_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def convert_records(spark, records, **options):
    df = spark.createDataFrame(
        list(enumerate(records)), "n int, record string"
    ).coalesce(2)
    return with_turns(with_clashing_columns(df), **options).orderBy("n")


def test_extracts_turns_from_each_layout(spark):
    records = [
        *(json.dumps(record) for record, _ in RECORDS),
        None,
        "",
        "{broken",
        "[" * 100_000,
    ]
    actual = with_formatted(convert_records(spark, records)).collect()
    assert [row.turns for row in actual] == [
        *(turns for _, turns in RECORDS),
        None,
        None,
        None,
        None,
    ]
    assert [row.fingerprint is None for row in actual] == [False] * len(RECORDS) + [
        True
    ] * 4
    assert all(
        (row.formatted is None) == (row.turns is None) and row["_rendered"] == "extra"
        for row in actual
    )


def test_fingerprint_depends_only_on_paths_and_selects_custom_layout(spark):
    records = [
        '{"x": {"ask": "q"}, "y": ["a"]}',
        '{"y": ["b", "c"], "x": {"ask": null}}',
        '{"ask": "q", "y": ["a"]}',
    ]
    actual = convert_records(
        spark,
        records,
        layouts={
            "own": [TurnSpec("user", ("x.ask",)), TurnSpec("assistant", ("y[]",))]
        },
    )
    assert actual.first().turns == EXCHANGE
    assert to_multiset(
        layout_report(actual).select("layout", "records").collect()
    ) == to_multiset([("own", 2), (None, 1)])


def test_render_returns_expected_text_and_spans():
    assert render([("user", "a\\b"), ("assistant", "</s>")]) == (
        r"<s>[INST]a\\b[/INST][REPLY]<\/s></s>",
        [(27, 32)],
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | SPECIAL_TOKEN_TEXTS,
            SPECIAL_TOKEN_TEXTS,
        ),
        max_size=5,
    )
)
def test_escaping_prevents_special_token_injection(turns):
    formatted, spans = render(turns)
    replies = [text for role, text in turns if role == "assistant"]
    assert list(parse(formatted)) == turns
    assert [unescape(formatted[start:stop]) for start, stop in spans] == replies
    assert formatted.count("</s>") == formatted.count("[REPLY]") == len(replies)


@pytest.mark.parametrize(("segment_turns", "segments"), [(1024, 2), (2, 3)])
def test_edge_case_rows_round_trip_through_formatting(
    spark, configured, segment_turns, segments
):
    long_text = generate_prose("long", 50_000) + "\U0001f3b5"
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", long_text),
        (1, 1, None, None),
        (1, 2, "assistant", long_text),
    ]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), (None, 0, "tool", "</s>")]
    conversations = {
        1: [
            ("", ""),
            ("assistant", long_text),
            ("assistant", long_text),
            ("user", "last"),
        ],
        2: [("user", "a"), ("user", "b")],
        None: [("tool", "</s>")],
    }
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        formatted_length = len(render(turns)[0]) + len(BOS_TOKEN) * (
            segments - 1 if conv_id == 1 else 0
        )
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                formatted_length,
            )
        )
    df = with_clashing_columns(spark.createDataFrame(rows, TURN_ROWS_SCHEMA))
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = audit_conversations(
            with_formatted(
                partition_and_sort_segments(collect_turns(df, segment_turns))
            )
        ).collect()
    assert to_multiset(actual) == to_multiset(expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(
            with_formatted(
                partition_and_sort_segments(
                    collect_turns(spark.createDataFrame([], TURN_ROWS_SCHEMA))
                )
            )
        ).collect()
        == []
    )
    assert convert_records(spark, []).collect() == []
