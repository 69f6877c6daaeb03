"""Encode text as token ids using a `tokenizers` vocabulary file."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillflow.llm.arrays import get_lengths, offsets, concat_ranges
from tillflow.llm.words import NON_WHITESPACE, Words, decode_utf8

# The cache is cleared once it exceeds this many token ids, about 60 MB including keys.
_MAX_REMEMBERED_IDS = 8_000_000

_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_PROBE_TEXT = "One word,\ttwo  Wörter ~\n3.5 it's\r\n\x0b\x0cend"


def read_vocabulary(path: str | None = None) -> str:
    """The JSON of a tokenizer file, by default `word_bpe_49k.json` in $TOKENIZER_DIR."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ).read_text("utf-8")


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "Encoder"]:
    """Broadcast the vocabulary and return a function that tasks call to get their encoder.

    The file is read on the driver, so executors need no copy. Python workers reuse broadcast values across
    tasks, which also preserves the encoder's word cache.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": read_vocabulary(path)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["vocabulary"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer drops whitespace, a text can be encoded word by word. Each distinct word is then
    encoded once and cached by its 64-bit hash, which is several times faster.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        per_word_ids = [
            token_id for word in _PROBE_TEXT.split() for token_id in self._ids(word)
        ]
        self._by_word = (
            len(self._separator) == 1 and self._ids(_PROBE_TEXT) == per_word_ids
        )
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and the token count of each text."""
        if not self._by_word:
            return self._encode_each(decode_utf8(texts))
        words = Words(texts, NON_WHITESPACE, lower=False)
        distinct = pa.array(words.hashes()).dictionary_encode()
        codes = distinct.indices.to_numpy()
        keys = distinct.dictionary.to_numpy()
        word_idx = np.empty(len(keys), np.int64)
        order = np.argsort(keys)
        word_idx[codes] = np.arange(len(codes))
        self._learn(keys[order], word_idx[order], words)
        slots = np.empty_like(order)
        slots[order] = np.searchsorted(self._keys, keys[order])
        starts = self._starts[slots].take(codes)
        sizes = self._sizes[slots].take(codes)
        return self._pool.take(concat_ranges(starts, sizes)), np.diff(
            offsets(sizes)[words.bounds]
        )

    def _learn(self, keys: np.ndarray, word_idx: np.ndarray, words: Words) -> None:
        """Encode and cache the representative word of each uncached key. `keys` must be sorted."""
        if len(self._pool) > _MAX_REMEMBERED_IDS:
            self._forget()
        slots = np.searchsorted(self._keys, keys)
        is_new = slots == np.searchsorted(self._keys, keys, side="right")
        if new_words := words.spelled(word_idx[is_new]):
            batches = (
                new_words[i : i + _WORDS_PER_CALL]
                for i in range(0, len(new_words), _WORDS_PER_CALL)
            )
            ids, sizes = map(np.concatenate, zip(*map(self._encode_words, batches)))
            self._keys = np.insert(self._keys, slots[is_new], keys[is_new])
            self._starts = np.insert(
                self._starts, slots[is_new], len(self._pool) + offsets(sizes)[:-1]
            )
            self._sizes = np.insert(self._sizes, slots[is_new], sizes)
            self._pool = np.concatenate([self._pool, ids])

    def _forget(self) -> None:
        self._keys, self._pool = np.empty(0, np.uint64), np.empty(0, "<u4")
        self._starts, self._sizes = np.empty(0, np.int32), np.empty(0, np.int32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words in one tokenizer call, or individually if any contains the separator token."""
        ids = np.array(self._ids(f" {_SEPARATOR} ".join(words)), "<u4")
        separator_idx = np.flatnonzero(ids == self._separator[0])
        if len(separator_idx) != len(words) - 1:
            return self._encode_each(words)
        return (
            np.delete(ids, separator_idx),
            np.diff(separator_idx, prepend=-1, append=len(ids)) - 1,
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self._ids(text), "<u4") for text in texts]
        return np.concatenate([np.empty(0, "<u4"), *encoded]), get_lengths(encoded)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
