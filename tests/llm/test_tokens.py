import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm import tokenizing
from earshot.llm.packing import (
    first_fit_decreasing,
    pack_sequences,
    explode_sequence_pieces,
)
from earshot.llm.token_files import (
    pack_ids,
    read_documents,
    read_token_range,
    unpack_ids,
    write_token_files,
)
from earshot.llm.tokenizing import ID_TYPE, Vocabulary
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_prose

WHITESPACE = [
    *" \t\n\v\f\r\x1c\x1f\x85\xa0\u1680\u2003\u2028\u202f\u3000",
    "  ",
    "\n\n",
]
TEXT_FRAGMENTS = [
    *WHITESPACE,
    *"aZ09.,!'\0\x7f\u00e0\u00e9\u4e2d\U0001f3b5",
    "'s",
    "'ll",
    "the",
    "...",
    "<|endoftext|>",
]


def unpack_token_ids(data):
    return np.frombuffer(data, ID_TYPE).tolist()


def encode_texts(vocabulary, texts):
    ids, counts = vocabulary.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts))[:-1]]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(vocabulary, plain_ids, texts):
    assert encode_texts(vocabulary, texts) == [plain_ids(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    for text in (generate_prose(seed, 400) for seed in range(5)):
        assert encode_texts(vocabulary, [text]) == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello,  World.", " ", "", "it's"]
    expected = [
        [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_texts(Vocabulary(spark, path, end_id=7), texts) == expected


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_any_width_and_offset(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 70_001)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    for start, stop in [(0, len(ids)), (3, 3), (32_767, 32_770), (70_000, 70_001)]:
        assert np.array_equal(unpack_ids(packed, bits, start, stop), ids[start:stop])


def test_bit_packing_is_lsb_first_and_rejects_oversized_ids():
    assert pack_ids(np.array([1, 7, 5]), 3) == bytes([0b01_111_001, 0b1])
    with pytest.raises(ValueError):
        pack_ids(np.array([8]), 3)


def test_token_files_are_sorted_and_support_random_access(
    spark, configured, vocabulary, plain_ids, tmp_path
):
    rows = [
        *((i * 37 % 101, generate_prose(i, i)) for i in range(100)),
        *edge_case_rows(),
    ]
    path = str(tmp_path / "tokens")
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(documents(spark, rows), path, vocabulary, block_ids=500)
    blocks_df = spark.read.parquet(f"{path}/blocks")
    assert blocks_df.selectExpr(
        "count(DISTINCT shard) > 1", "every(length(packed) = 2 * n_ids)"
    ).first() == (True, True)

    actual = sorted(read_documents(spark, path).collect(), key=lambda row: row.start)
    stream = []
    for row in actual:
        assert (row.start, row.n_tokens) == (
            len(stream),
            len(unpack_token_ids(row.ids)),
        )
        stream += unpack_token_ids(row.ids)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert to_multiset(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in actual
    ) == to_multiset((i, *plain_ids(text)) for i, text in rows)

    assert sorted(read_documents(spark, path, (40, 42)).collect()) == [
        r for r in actual if r.doc_id in (40, 41, 42)
    ]
    for start, stop in [
        (777, 9000),
        (len(stream) - 1, len(stream) + 5),
        (len(stream), len(stream) + 5),
    ]:
        parts = sorted(read_token_range(spark, path, start, stop).collect())
        assert [
            token_id for part in parts for token_id in unpack_token_ids(part.ids)
        ] == stream[start:stop]


def test_bit_width_fits_largest_token_id(spark, plain_ids, tmp_path):
    write_token_files(
        documents(spark, [(1, "some text")]),
        str(tmp_path / "wide"),
        Vocabulary(spark, end_id=70_000),
    )
    assert spark.read.parquet(str(tmp_path / "wide" / "blocks")).first().bits == 17
    assert unpack_token_ids(
        read_documents(spark, str(tmp_path / "wide")).first().ids
    ) == [*plain_ids("some text")[:-1], 70_000]


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    remaining_capacity = [20] * len(sizes)
    expected = {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        expected[item] = next(
            bin_index
            for bin_index, capacity in enumerate(remaining_capacity)
            if capacity >= sizes[item]
        )
        remaining_capacity[expected[item]] -= sizes[item]
    assert dict(enumerate(first_fit_decreasing(np.array(sizes, int), 20))) == expected


def test_packs_each_token_once_into_nearly_full_sequences(spark, vocabulary, plain_ids):
    rows = [
        *((i, generate_prose(i, i * 7 % 400)) for i in range(600)),
        *edge_case_rows(),
    ]
    packed_df = pack_sequences(documents(spark, rows), vocabulary, group_bytes=400_000)
    expected = [
        (
            doc_id,
            start,
            len(ids),
            zlib.crc32(np.array(ids[start : start + 1024], ID_TYPE)),
        )
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 1024)
    ]
    pieces = explode_sequence_pieces(packed_df).collect()
    ids_by_sequence = defaultdict(list)
    assert to_multiset(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    ) == to_multiset(expected)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(ids_by_sequence[piece.sequence_id])
        ids_by_sequence[piece.sequence_id] += unpack_token_ids(piece.ids)

    for sequence in packed_df.collect():
        ids = ids_by_sequence[sequence.sequence_id]
        assert sequence.n_tokens == len(ids) <= 1024
        assert unpack_token_ids(sequence.ids) == ids + [0] * (
            0 if len(ids).bit_count() == 1 else 1024 - len(ids)
        )
    assert sum(piece.length for piece in pieces) > 0.98 * 1024 * len(ids_by_sequence)


@pytest.mark.parametrize(("text", "width"), [("a b c", 4), ("a b c d", 1024)])
def test_power_of_two_length_is_not_padded(spark, vocabulary, text, width):
    assert (
        len(
            unpack_token_ids(
                pack_sequences(documents(spark, [(1, text)]), vocabulary).first().ids
            )
        )
        == width
    )


def test_empty_input_returns_no_tokens(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "none"), vocabulary)
    assert read_documents(spark, str(tmp_path / "none")).collect() == []
    assert pack_sequences(documents(spark, []), vocabulary).collect() == []
