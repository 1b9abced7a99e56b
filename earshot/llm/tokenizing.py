"""Encode text to token ids using a ``tokenizers`` vocabulary file.

Most words in a corpus are repeats. Byte-level BPE never merges across word boundaries, so texts are pre-split at those
boundaries and each worker passes only uncached pieces to the tokenizer. The ids are identical to those from encoding
each text whole, which is the fallback for all other tokenizer types.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from earshot.llm.arrays import counts_to_offsets, concat_ranges, segment_sums
from earshot.llm.texts import Texts, chunk_bounds, is_space

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0

# Operators output token ids as little-endian uint32 values in a binary column, readable with ``np.frombuffer``.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 12 << 20
_BYTES_PER_CALL = 1 << 18


def _supports_presplitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not model.dropout
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \t\n\v\f\r.,")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_split_offsets(texts: Texts) -> np.ndarray:
    """Find offsets that no token spans: the start of whitespace, or a full stop or comma after an ASCII letter."""
    data = texts.data
    is_split = np.zeros(len(texts.data) + 1, bool)
    prev_byte, next_byte = data[:-1], data[1:]
    is_split[1:-1] = is_space(next_byte) & (prev_byte > ord(" "))
    # Non-ASCII whitespace has UTF-8 lead byte C2 or E1 to E3. Never split after a character with one of those leads.
    is_split[2:-1] &= data[:-2] != 0xC2
    is_split[3:-1] &= data[:-3] - 0xE1 > 2
    is_split[1:-1] |= ((next_byte == ord(".")) | (next_byte == ord(","))) & (
        (prev_byte | 32) - ord("a") < 26
    )
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


class _CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded pieces."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.allows_cuts = _supports_presplitting(self.tokenizer)
        self.known = pa.array([], pa.large_binary())
        self.ids = np.empty(0, ID_TYPE)
        self.counts = np.empty(0, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        ids, counts = [self.ids], [self.counts]
        for start, stop in chunk_bounds(pieces, _BYTES_PER_CALL):
            words = [
                piece.decode(errors="replace")
                for piece in pieces[start:stop].to_numpy(False)
            ]
            encoded = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, ID_TYPE))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
            )
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids, self.counts = np.concatenate(ids), np.concatenate(counts)

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses. ``pieces`` must be distinct."""
        matches = pc.index_in(self.known, pieces).fill_null(-1).to_numpy()
        slots = np.full(len(pieces), -1)
        slots[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self.known) + np.arange(len(misses))
        self._learn(pieces.take(misses))
        return slots

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        # Frequent words tend to be cached early, so evict the newer half when the cache is full.
        while self.known.nbytes > _REMEMBERED_BYTES:
            half = len(self.known) // 2
            self.known, self.counts = self.known[:half], self.counts[:half]
            self.ids = self.ids[: self.counts.sum()]
        split_offsets = (
            _find_split_offsets(texts) if self.allows_cuts else np.unique(texts.offsets)
        )
        pieces = Texts(texts.data, split_offsets).to_arrow().dictionary_encode()
        slots = self._slots(pieces.dictionary)[pieces.indices.to_numpy()]
        counts = self.counts[slots]
        ids = self.ids[concat_ranges(counts_to_offsets(self.counts)[slots], counts)]
        return ids, segment_sums(counts, np.searchsorted(split_offsets, texts.offsets))


class Vocabulary:
    """A tokenizer definition, broadcast so that executors do not need a local copy of the file.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, appending ``end_id`` to each text.

        Nulls are treated as empty texts.
        """
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachingEncoder(worker_state["definition"])
        ids, counts = worker_state["encoder"].encode(Texts.of(column))
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1
