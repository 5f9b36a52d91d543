"""Encode text with a ``tokenizers`` file, caching each word's token ids per worker."""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vitalsheets.llm.arrays import (
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)
from vitalsheets.llm.word_cache import WordCache

# Binary columns store token ids as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CHUNK = 200

# Synthetic text covering every kind of boundary that ``_find_split_offsets`` splits at.
_PROBE_TEXT = (
    "It's 12,345.6 km.\nNext,  line;\n\n  é ж.com (a) b... c!\r\n\td \n e's.'ll .\n"
)


def read_tokenizer(path: str) -> str:
    """Read the tokenizer JSON, which is sent to tasks so that they need no access to the file."""
    return Path(path).read_text(encoding="utf-8")


def encode(
    tokenizer_json: str, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-text offsets, with ``end_id`` appended to each text.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)``. Nulls are treated as empty.
    """
    ids, offsets = _get_encoder(tokenizer_json).encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def to_id_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack token id sequences into a binary column."""
    buffers = [
        None,
        pa.py_buffer(offsets * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids.astype(TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _Encoder:
    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._splits_wherever_we_cut()
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_buffers(texts)
        split_offsets = (
            _find_split_offsets(data, offsets) if self._by_word else np.unique(offsets)
        )
        words, word_indices = dictionary_encode(data, split_offsets)
        starts, sizes = self._cache.find(words)
        misses = np.flatnonzero(sizes < 0)
        is_alphabetic = (
            np.array(pc.match_substring_regex(words.take(misses), r"^ \pL+$"))
            & self._by_word
        )
        for indices, concatenate in (
            (misses[is_alphabetic], True),
            (misses[~is_alphabetic], False),
        ):
            ids, sizes[indices] = self._encode_new(words.take(indices), concatenate)
            starts[indices] = self._cache.add(words.take(indices), ids, sizes[indices])
        ids = self._cache.ids[concat_ranges(starts[word_indices], sizes[word_indices])]
        return (
            ids,
            lengths_to_offsets(sizes[word_indices])[
                np.searchsorted(split_offsets, offsets)
            ],
        )

    def _encode_new(
        self, words: pa.Array, concatenate: bool
    ) -> tuple[np.ndarray, list[int]]:
        """Encode uncached words, returning the flattened ids and each word's token count."""
        ids = []
        sizes = []
        texts = words.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(texts), _WORDS_PER_CHUNK):
            chunk = texts[start : start + _WORDS_PER_CHUNK]
            chunk_ids, chunk_sizes = (
                self._as_one_text(chunk) if concatenate else self._one_by_one(chunk)
            )
            ids += chunk_ids
            sizes += chunk_sizes
        return np.array(ids, TOKEN_ID_DTYPE), sizes

    def _as_one_text(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Encode the words as one string, at half the cost of encoding them individually.

        Falls back to individual encoding if the pre-tokenizer splits a word, because the ids can
        then no longer be mapped back to their words.
        """
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        sizes = Counter(encoding.word_ids)
        if list(sizes) != list(range(len(words))):
            return self._one_by_one(words)
        return encoding.ids, list(sizes.values())

    def _one_by_one(self, words: list[str]) -> tuple[list[int], list[int]]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [token for encoding in encodings for token in encoding.ids], list(
            map(len, encodings)
        )

    def _splits_wherever_we_cut(self) -> bool:
        """Check whether words can be encoded independently. If not, texts are encoded whole."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def split_words(text: str) -> list[str]:
            data, offsets = to_utf8_buffers(pa.array([text]))
            return [
                word.tobytes().decode()
                for word in np.split(data, _find_split_offsets(data, offsets)[1:-1])
            ]

        def pre_tokenize(text: str) -> list[str]:
            normalised = (
                normaliser.normalize_str(text) if normaliser is not None else text
            )
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalised)]

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            pre_tokenizer is not None
            and pre_tokenize(_PROBE_TEXT)
            == [
                part for word in split_words(_PROBE_TEXT) for part in pre_tokenize(word)
            ]
            and not any(
                t.lstrip or t.rstrip or len(split_words(t.content)) > 1
                for t in added_tokens
            )
        )


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits fall at text boundaries, before the first and last space between words, and before a
    newline, full stop or comma that follows a word.
    """
    prev_byte = data[:-2]
    current_byte = data[1:-1]
    next_byte = data[2:]

    def is_visible_ascii(byte: np.ndarray) -> np.ndarray:
        return (byte > 0x20) & (byte < 0x7F)

    # No whitespace character starts with one of these bytes.
    word_follows = is_visible_ascii(next_byte) | (
        (next_byte >= 0xC3) & (next_byte <= 0xDF)
    )
    letter_precedes = ((prev_byte | 0x20) >= ord("a")) & (
        (prev_byte | 0x20) <= ord("z")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (current_byte == ord(" ")) & (is_visible_ascii(prev_byte) | word_follows)
        | (current_byte == ord("\n")) & is_visible_ascii(prev_byte)
        | ((current_byte == ord(".")) | (current_byte == ord(","))) & letter_precedes
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
