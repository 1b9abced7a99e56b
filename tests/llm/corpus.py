"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = """_row _key _cut _source _law _draw _count _converted _rendered row node first spans kept score predicted
    shard start n_removed n_words copy_no shuffle_key draw turns formatted digest good own a.b""".split()

_SYLLABLES = "ka lo mi ne su ta ré ße an or th qu".split()
_STOP_WORDS = "the of and to a in is it".split()


def generate_prose(seed, num_words):
    rng = random.Random(seed)

    def generate_word():
        stem = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5)))
        )
        return stem + rng.choices(["", ",", "."], [18, 1, 1])[0]

    return " ".join(generate_word() for _ in range(num_words))


def with_words_replaced(text, positions, prefix):
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def edge_case_rows():
    """Return ``doc_id, text`` rows with nulls, blank and very long texts, a duplicate ID and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "one"),
        (9005, generate_prose("long", 40_000)),
        (9006, "x" * 5000),
        (9007, "nul\x00 no\u00a0break \U0001f3b5 \u65e5\u672c\u8a9e <|endoftext|>"),
        (9008, generate_prose("twin", 90)),
        (9008, generate_prose("twin", 90)),
        (9009, generate_prose("namesake", 80)),
        (9009, generate_prose("other namesake", 80)),
        (None, generate_prose("nameless", 70)),
        (None, None),
        (-5, generate_prose("negative", 60)),
    ]


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from ``doc_id, text`` pairs, with null metadata and colliding extra columns."""
    full_rows = [
        (doc_id, text, None, None if text is None else f"src{len(text) % 3}", None)
        for doc_id, text in rows
    ]
    return with_clashing_columns(
        spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(num_partitions)
    )


def to_multiset(rows):
    return Counter(map(tuple, rows))
