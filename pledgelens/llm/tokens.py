"""Tokenize texts with a word-level cache to avoid re-tokenizing repeated words.

Most tokenizers never merge a word with the whitespace or punctuation that follows it. A text can then be split at
those boundaries and encoded by concatenating its words' token ids. Words repeat so often that caching avoids nearly
all tokenizer calls, and a very long text needs little more memory than its token ids.
"""

import os
import string
from array import array
from collections.abc import Buffer
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pledgelens.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from pledgelens.llm.workers import get_or_create_for_stage, decode_strings

REMEMBERED_BYTES = 64 << 20

_SLOT_BITS = 22
_PUNCTUATION = '!"#$%&()*,.:;?'
_PUNCTUATION_MASK = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_LETTER_MASK = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Used to check that a tokenizer splits at every boundary that _split_words does.
_PROBE_TEXT = (
    "It's 12 345 of  the\tbest.\n\n  Next\n(line),\n Straße \u00a0 日本 語! ?\r\nEnd"
    + "a".join(_PUNCTUATION)
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file, so executors do not need a local copy."""
    with open(path, encoding="utf-8") as tokenizer_file:
        return spark.sparkContext.broadcast(tokenizer_file.read())


def get_token_id_dtype(tokenizer_json: str, end_id: int) -> np.dtype:
    """Return uint16 if it can hold every token id, otherwise uint32."""
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


class Encoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text."""

    def __init__(self, tokenizer_json: str, end_id: int, dtype: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._dtype = dtype
        self.by_word = self._parts(
            decode_strings(_split_words(pa.array([_PROBE_TEXT]))[0])
        ) == self._parts([_PROBE_TEXT])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and text offsets. Nulls count as empty."""
        if self.by_word:
            words, word_offsets = _split_words(texts)
            dictionary_array = words.dictionary_encode()
            encoded = self._recall(dictionary_array.dictionary).take(
                dictionary_array.indices
            )
        else:
            encoded = self._tokenize(texts)
            word_offsets = np.arange(len(texts) + 1)
        content, byte_offsets = _get_buffers(encoded)
        offsets = byte_offsets[word_offsets] // self._dtype.itemsize
        return np.insert(
            content.view(self._dtype), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids in a direct-mapped cache. On a miss, tokenize the word and overwrite its hash slot."""
        slots = _hash_words(words) >> (64 - _SLOT_BITS)
        entries = self._entries[slots]
        cache_misses = np.flatnonzero(
            pc.not_equal(self._known_words.take(entries), words)
        )
        entries[cache_misses] = self._entries[slots[cache_misses]] = len(
            self._known_words
        ) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._known_words.extend(new_words)
        self._known_ids.extend(self._tokenize(new_words))
        encoded = self._known_ids.take(entries)
        if self._known_words.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        return encoded

    def _forget(self) -> None:
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
        self._known_words, self._known_ids = _ByteStringBuffer(), _ByteStringBuffer()

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decode_strings(texts), add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(list(map(len, ids))) * self._dtype.itemsize
        return _binary_array_from_buffers(
            np.fromiter(chain.from_iterable(ids), self._dtype), offsets
        )

    def _parts(self, texts: list[str]) -> list[str]:
        """Apply the tokenizer's normalizer and pre-tokenizer, and return the resulting pre-tokens."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            texts = [normalizer.normalize_str(text) for text in texts]
        return (
            texts
            if pre_tokenizer is None
            else [
                part
                for text in texts
                for part, _ in pre_tokenizer.pre_tokenize_str(text)
            ]
        )


class _ByteStringBuffer:
    """An append-only list of byte strings backed by data and offset buffers. Index 0 is an empty sentinel, never a word."""

    def __init__(self):
        self._content = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._content) + len(self._offsets) * self._offsets.itemsize

    def extend(self, values: pa.Array) -> None:
        content, offsets = _get_buffers(values)
        self._offsets.frombytes((offsets[1:] + len(self._content)).tobytes())
        self._content += content.data

    def take(self, indices: np.ndarray) -> pa.Array:
        return _binary_array_from_buffers(self._content, self._offsets).take(indices)


def get_cached_encoder(tokenizer_json: str, end_id: int, dtype: np.dtype) -> Encoder:
    """Return the worker's encoder, reusing its word cache across tasks."""
    return get_or_create_for_stage(Encoder, tokenizer_json, end_id, dtype)


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and pack each slice into a binary value of little-endian uint32."""
    return _binary_array_from_buffers(
        np.ascontiguousarray(ids, "<u4"), offsets.astype(np.int64) * 4
    ).cast(pa.binary())


def _binary_array_from_buffers(
    content: Buffer, offsets: np.ndarray | array
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their zero-based offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with the index of each text's first word.

    Splits occur before a space or line feed that starts a run of whitespace, and between a letter and punctuation.
    """
    content, offsets = _get_buffers(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ((content[1:] == ord(" ")) | (content[1:] == ord("\n"))) & (
        content[:-1] > ord(" ")
    )
    multibyte_positions = np.flatnonzero(is_boundary[2:-1] & (content[1:-1] >= 0x80))
    is_boundary[
        multibyte_positions[np.isin(content[multibyte_positions], _UNICODE_SPACE_BYTES)]
        + 2
    ] = False
    before_punctuation = np.flatnonzero(_PUNCTUATION_MASK[content[1:]])
    is_boundary[before_punctuation[_LETTER_MASK[content[before_punctuation]]] + 1] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _binary_array_from_buffers(content, boundaries), np.searchsorted(
        boundaries, offsets
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    content, offsets = _get_buffers(words)
    byte_positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
    return np.add.reduceat(
        mix64((byte_positions << 8 | content).view(np.uint64)), offsets[:-1]
    )
