"""A cache from words to token ids, with vectorised lookups and inserts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from vitalsheets.llm.arrays import lengths_to_offsets, splitmix64, to_utf8_buffers

# Longer words are not cached. Shorter ones are padded with 0xFF, which never occurs in UTF-8.
KEY_BYTES = 24
_PADDING = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(np.uint64)
_SLOT_DTYPE = np.dtype(
    [("key", np.uint64, KEY_BYTES // 8), ("start", np.int32), ("size", np.int32)]
)


class WordCache:
    """A direct-mapped cache. Each slot stores a word and the location of its tokens in ``ids``."""

    def __init__(self, slots: int = 1 << 21, most_ids: int = 1 << 23) -> None:
        self._slots = np.empty(slots, _SLOT_DTYPE)
        self._most_ids = most_ids
        self._clear()

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and size in ``ids``, with size -1 for a cache miss.

        Results are valid only until the next call, which may clear the cache.
        """
        if self._used > self._most_ids:
            self._clear()
        keys, slots, is_cacheable = self._locate(words)
        entries = self._slots.take(slots)
        is_hit = is_cacheable & (entries["key"] == keys).all(axis=1)
        return entries["start"].astype(np.int64), np.where(is_hit, entries["size"], -1)

    def add(self, words: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Insert words with their concatenated token ids and return each word's start offset."""
        starts = self._used + lengths_to_offsets(sizes)[:-1]
        if (extra_capacity := self._used + len(ids) - len(self.ids)) > 0:
            self.ids = np.pad(self.ids, (0, extra_capacity))
        self.ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        keys, slots, is_cacheable = self._locate(words)
        entries = np.empty(len(words), _SLOT_DTYPE)
        entries["key"], entries["start"], entries["size"] = keys, starts, sizes
        self._slots[slots[is_cacheable]] = entries[is_cacheable]
        return starts

    def _clear(self) -> None:
        self._slots["size"] = -1
        self.ids, self._used = np.empty(self._most_ids, np.uint32), 0

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = to_utf8_buffers(words)
        lengths = np.diff(offsets)
        leading_bytes = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[
            offsets[:-1]
        ]
        keys = leading_bytes.view(np.uint64) | _PADDING[np.minimum(lengths, KEY_BYTES)]
        hashes = np.zeros(len(words), np.uint64)
        for key_part in keys.T:
            hashes = splitmix64(hashes + key_part)
        return keys, (hashes % len(self._slots)).view(np.int64), lengths <= KEY_BYTES
