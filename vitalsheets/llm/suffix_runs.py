"""Front-code sorted suffix runs for the shuffle and merge them with a loser tree."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import zstandard

# Record header: the lengths of the longest common prefix (LCP), the remaining text and the left
# context, followed by the suffix's location (doc, content, position).
_HEADER = struct.Struct("<HHHqqi")


class Suffix(NamedTuple):
    """A document suffix and its left context, truncated to the bytes needed for matching."""

    text: bytes
    before: bytes
    doc: int
    content: int
    position: int


# Sorted suffixes, each paired with the length of its LCP with the previous suffix.
Run = Iterator[tuple[int, Suffix]]


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of ``a`` and ``b``, assuming the first ``known`` bytes match."""
    end = min(len(a), len(b))
    difference = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (difference.bit_length() + 7) // 8


def encode_run(suffixes: Iterable[Suffix]) -> bytes:
    """Sort, front-code and compress suffixes, omitting each one's LCP with its predecessor."""
    parts, previous = [], b""
    for text, before, *location in sorted(suffixes):
        lcp = common_prefix(previous, text)
        header = _HEADER.pack(lcp, len(text) - lcp, len(before), *location)
        parts += (header, text[lcp:], before)
        previous = text
    return zstandard.compress(b"".join(parts))


def decode_run(encoded: bytes) -> Run:
    """Decode a run serialized by ``encode_run``."""
    raw = zstandard.decompress(encoded)
    end = 0
    text = b""
    while end < len(raw):
        lcp, tail_len, context_len, *location = _HEADER.unpack_from(raw, end)
        start = end + _HEADER.size
        text = text[:lcp] + raw[start : start + tail_len]
        end = start + tail_len + context_len
        yield lcp, Suffix(text, raw[start + tail_len : end], *location)


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs with an LCP loser tree (Bingmann, Eberle and Sanders, 2017).

    Each node stores the loser of its last comparison and the length of its LCP with the winner.
    Once the overall winner is emitted, its successor and all losers on its path have LCPs relative
    to that same string. The suffix with the longer LCP sorts first, with no byte comparison needed;
    on a tie, the comparison starts after the known prefix.
    """
    sentinel = (-1, None)
    losers: list[tuple | None] = [None] * len(runs)

    def advance_run(run: int) -> tuple | None:
        """Sift up a run's next suffix. During initialization, stop at the first empty node."""
        lcp, suffix = next(runs[run], sentinel)
        node = (len(runs) + run) // 2
        while node:
            if losers[node] is None:
                losers[node] = (lcp, suffix, run)
                return None
            other_lcp, other, other_run = losers[node]
            if other_lcp > lcp:
                losers[node] = (lcp, suffix, run)
                lcp, suffix, run = other_lcp, other, other_run
            elif other_lcp == lcp and suffix is not None:
                pair_lcp = common_prefix(suffix.text, other.text, lcp)
                if (
                    other.text[pair_lcp : pair_lcp + 1]
                    < suffix.text[pair_lcp : pair_lcp + 1]
                ):
                    suffix, run, other, other_run = other, other_run, suffix, run
                losers[node] = (pair_lcp, other, other_run)
            node //= 2
        return lcp, suffix, run

    winner = None
    for run in range(len(runs)):
        winner = advance_run(run)
    while winner and winner[1] is not None:
        yield winner[:2]
        winner = advance_run(winner[2])
