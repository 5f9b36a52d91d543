"""Remove repeated passages using a distributed merge sort of suffixes.

A *window* is any ``length`` consecutive bytes of a document. Sorting one suffix per window would
shuffle ``length`` times the corpus size, so the suffix array is sparse. Each window has a
content-defined *anchor* (its minimiser). Identical windows have the same anchor offset, and adjacent
windows usually share an anchor, so sorting only the anchored suffixes finds every repeat.

1. Count anchors by a fingerprint of their leading bytes. A unique anchor cannot be in a repeat.
2. In each task, sort the suffixes at the remaining anchors into front-coded runs, one per bucket.
3. Merge each bucket's runs with a loser tree, also yielding longest common prefix (LCP) lengths.
4. Find the repeated windows from the LCP lengths and the bytes preceding each anchor.

Hashes are used only to partition the suffixes. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalsheets.llm.arrays import (
    GOLDEN_GAMMA,
    run_offsets,
    splitmix64,
    to_utf8_buffers,
)
from vitalsheets.llm.rows import skew_aware_join, text_or_empty
from vitalsheets.llm.suffix_runs import (
    Run,
    Suffix,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from vitalsheets.llm.tasks import (
    Columns,
    Batches,
    map_groups,
    map_partitions,
    map_batches,
)
from vitalsheets.workspace import materialize

# Approximate number of suffixes a task processes per batch.
LOT_SUFFIXES = 50_000
# Fewer buckets give longer runs, which compress better. Once there are enough buckets to saturate
# the cluster, increase the bucket size rather than the count, up to the per-task limit.
TARGET_BUCKETS = 256
BUCKET_SUFFIXES = range(20_000, 200_000)

_CHUNK_WINDOWS = 1 << 16
_DOCUMENT_KEY = ["doc", "content"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "begin", "end"]

# A (routing hash, suffix) pair. The hash is None if the anchor is too frequent for a single bucket.
_RoutedSuffix = tuple[int | None, Suffix]


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, hot_anchor_count: int = 2_000
) -> DataFrame:
    """Remove every byte covered by a repeated window from ``docs`` (``doc_id``, ``text``).

    Text is processed as UTF-8 bytes, and windows do not cross document boundaries. All occurrences
    are removed, including the first, overlapping ones and repeats within a document. If an anchor
    occurs more than ``hot_anchor_count`` times, its windows are sorted individually, which spreads
    them across all buckets without changing the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal
    removed ranges, as ``[begin, end)``) and ``remaining``, which is binary because a span boundary
    may split a character. Null text is treated as empty. Rows with null or duplicate ids are
    separate documents, so a duplicate row counts as repeated text. Extra columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < length < 1 << 15:
        raise ValueError("length must be from 1 to 32767 bytes")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"),
        F.xxhash64("text").alias("content"),
        text_or_empty().alias("text"),
    )
    anchors = materialize(
        map_partitions(
            texts,
            partial(_find_anchors, length=length),
            "doc long, content long, fingerprint long, windows long",
        )
    )
    repeated = materialize(anchors.groupBy("fingerprint").count().where("count > 1"))
    is_hot = F.col("count") > hot_anchor_count
    # A hot anchor emits one suffix per window, minus those deduplicated within the task.
    estimated_suffixes = F.col("count") * F.when(is_hot, 1 + length // 8).otherwise(1)
    buckets = _bucket_count(repeated.agg(F.sum(estimated_suffixes)).first()[0] or 0)

    routed_anchor = F.struct(
        "windows", F.when(~is_hot, F.col("fingerprint")).alias("route")
    )
    candidates = (
        skew_aware_join(anchors, repeated, "fingerprint")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(routed_anchor)).alias("anchors"))
    )
    runs = map_partitions(
        # Sort for determinism, so a retried task sends the same data to each bucket.
        texts.join(candidates, _DOCUMENT_KEY).sortWithinPartitions(*_DOCUMENT_KEY),
        partial(_build_sorted_runs, length=length, buckets=buckets),
        "bucket long, run binary, settled binary",
    )
    spans = map_groups(
        runs,
        ["bucket"],
        partial(_merge_bucket, length=length),
        "doc long, content long, begin int, end int",
    )
    doc_spans = spans.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct("begin", "end")).alias("spans")
    )
    return map_batches(
        texts.join(doc_spans, _DOCUMENT_KEY, "left"),
        _remove_spans,
        "doc_id long, n_bytes long, n_removed long, "
        "spans array<struct<begin: long, end: long>>, remaining binary",
    )


def _bucket_count(n_suffixes: int) -> int:
    max_buckets = n_suffixes // BUCKET_SUFFIXES.start
    min_buckets = n_suffixes // BUCKET_SUFFIXES.stop
    return max(min_buckets, min(max_buckets, TARGET_BUCKETS)) + 1


def _anchor_width(length: int) -> int:
    """Return the minimum number of bytes from an anchor to the end of its window."""
    return max(1, length // 4)


def _find_anchors(slices: Batches, length: int) -> Iterator[Columns]:
    """Emit one row per range of consecutive windows that share an anchor.

    ``windows`` packs the start of the first window (high 32 bits), the number of windows (16 bits)
    and the anchor's offset from that start (16 bits).
    """
    width = _anchor_width(length)
    choices = length - width + 1
    hash_coefficients = splitmix64(
        np.arange(1, width + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    for batch in slices:
        data, offsets = to_utf8_buffers(batch["text"])
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        last_starts = offsets[1:] - length
        doc_bounds = np.concatenate([offsets, last_starts + 1])
        for low in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
            high = min(low + _CHUNK_WINDOWS, len(data) - length + 1)
            minimisers = _minimisers(padded[low:], high - low, choices, min(width, 8))
            bounds = np.union1d(
                run_offsets(minimisers) + low,
                doc_bounds[(doc_bounds > low) & (doc_bounds < high)],
            )
            rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
            within_doc = bounds[:-1] <= last_starts[rows]
            rows = rows[within_doc]
            starts = bounds[:-1][within_doc]
            counts = np.diff(bounds)[within_doc]
            anchors = minimisers[starts - low] + low
            yield {
                "doc": batch["doc"].take(rows),
                "content": batch["content"].take(rows),
                "fingerprint": (
                    sliding_window_view(data, width)[anchors] @ hash_coefficients
                ).view(np.int64),
                "windows": (starts - offsets[rows]) << 32
                | counts << 16
                | (anchors - starts),
            }


def _minimisers(
    data: np.ndarray, windows: int, choices: int, hashed_bytes: int
) -> np.ndarray:
    """Return the leftmost minimum-hash position among each window's first ``choices`` positions."""
    n_positions = windows + choices - 1
    prefixes = np.ndarray(n_positions, "<u8", data, strides=(1,)) << (
        64 - 8 * hashed_bytes
    )
    minima = (prefixes * GOLDEN_GAMMA) >> 32 << 32 | np.arange(
        n_positions, dtype=np.uint64
    )
    width = 1
    while width < choices:
        step = min(width, choices - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _build_sorted_runs(slices: Batches, length: int, buckets: int) -> Iterator[Columns]:
    """For each suffix batch, emit a sorted run per bucket and a row of locally resolved spans."""
    anchored = (
        routed for batch in slices for routed in _anchored_suffixes(batch, length)
    )
    for distinct, resolved_spans in _deduplicate_suffixes(anchored):
        hot_suffixes = (suffix for route, suffix in distinct if route is None)
        yield _encode_bucket_runs(
            [routed for routed in distinct if routed[0] is not None],
            resolved_spans,
            buckets,
        )
        for windows, window_spans in _deduplicate_suffixes(
            _split_into_windows(hot_suffixes, length)
        ):
            yield _encode_bucket_runs(windows, window_spans, buckets)


def _anchored_suffixes(batch: pa.RecordBatch, length: int) -> Iterator[_RoutedSuffix]:
    windows, routes = (
        field.to_pylist() for field in batch["anchors"].flatten().flatten()
    )
    anchors = zip(windows, routes)
    columns = (
        *batch.select(_DOCUMENT_KEY),
        batch["text"],
        batch["anchors"].value_lengths(),
    )
    for doc, content, text, count in zip(*(column.to_pylist() for column in columns)):
        data = text.encode()
        for packed, route in islice(anchors, count):
            start = packed >> 32
            anchor = start + (packed & 0xFFFF)
            end = start + (packed >> 16 & 0xFFFF) - 1 + length
            yield route, Suffix(
                data[anchor:end], data[start:anchor], doc, content, anchor
            )


def _split_into_windows(
    suffixes: Iterable[Suffix], length: int
) -> Iterator[_RoutedSuffix]:
    for text, before, doc, content, position in suffixes:
        passage = before + text
        start = position - len(before)
        for offset in range(len(passage) - length + 1):
            window = passage[offset : offset + length]
            yield zlib.crc32(window), Suffix(window, b"", doc, content, start + offset)


def _deduplicate_suffixes(
    suffixes: Iterator[_RoutedSuffix],
) -> Iterator[tuple[list[_RoutedSuffix], list[tuple]]]:
    """For each bounded batch, yield its distinct suffixes and the spans covered by duplicates."""
    while batch := list(islice(suffixes, LOT_SUFFIXES)):
        groups = defaultdict(list)
        for routed in batch:
            groups[routed[1][:2]].append(routed)
        duplicates = (
            suffix for group in groups.values() if len(group) > 1 for _, suffix in group
        )
        spans = defaultdict(list)
        for text, before, doc, content, position in duplicates:
            spans[doc, content].append((position - len(before), position + len(text)))
        resolved_spans = [
            (*doc, *span)
            for doc, doc_spans in spans.items()
            for span in _merge_spans(doc_spans)
        ]
        yield [group[0] for group in groups.values()], resolved_spans


def _encode_bucket_runs(
    suffixes: list[_RoutedSuffix], settled: list[tuple], buckets: int
) -> Columns:
    by_bucket = defaultdict(list)
    for route, suffix in suffixes:
        by_bucket[route % buckets].append(suffix)
    spans = np.array(settled, "<i8").tobytes()
    return {
        "bucket": [*by_bucket, zlib.crc32(spans) % buckets],
        "run": [*map(encode_run, by_bucket.values()), None],
        "settled": [*[None] * len(by_bucket), spans],
    }


def _merge_bucket(bucket: pa.Table, length: int) -> Columns:
    resolved_spans = np.frombuffer(
        b"".join(bucket["settled"].drop_null().to_pylist()), "<i8"
    )
    spans = [resolved_spans.reshape(-1, len(_SPAN_COLUMNS))]
    merged = merge_runs([decode_run(run.as_py()) for run in bucket["run"].drop_null()])
    for batch in _split_independent_batches(merged, _anchor_width(length)):
        lcp, suffixes = zip(*batch)
        spans.append(_find_repeated_spans(suffixes, np.array(lcp), length))
    return dict(zip(_SPAN_COLUMNS, np.concatenate(spans).T))


def _split_independent_batches(
    merged: Run, width: int
) -> Iterator[list[tuple[int, Suffix]]]:
    """Split a run into batches, only where the LCP is too short for suffixes to share a window."""
    batch = []
    for entry in merged:
        if len(batch) >= LOT_SUFFIXES and entry[0] < width:
            yield batch
            batch = []
        batch.append(entry)
    if batch:
        yield batch


def _find_repeated_spans(
    suffixes: tuple[Suffix, ...], lcp: np.ndarray, length: int
) -> np.ndarray:
    """Return the span covered by each suffix's repeated windows. ``suffixes`` must be sorted.

    Two windows starting ``offset`` bytes before their anchors are equal if their suffixes share a
    prefix of ``length - offset`` bytes and their reversed left contexts share ``offset`` bytes.
    Each condition holds within an interval of the corresponding sort order, so equal windows have
    the same pair of intervals.
    """
    reversed_contexts = [suffix.before[::-1] for suffix in suffixes]
    order = sorted(range(len(suffixes)), key=reversed_contexts.__getitem__)
    context_lcp = np.array(
        [0, *(common_prefix(*pair) for pair in pairwise(sorted(reversed_contexts)))]
    )
    rank = np.argsort(order)
    max_offset = np.array([len(context) for context in reversed_contexts])
    # A repeated window cannot extend past the prefix that its suffix shares with a neighbour.
    min_offset = length - np.maximum(lcp, np.append(lcp[1:], 0))

    first = np.full(len(suffixes), -1)
    last = np.full(len(suffixes), length)
    for offset in range(min_offset.min(), max_offset.max() + 1):
        candidates = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        suffix_interval = np.cumsum(lcp < length - offset)[candidates]
        context_interval = np.cumsum(context_lcp < offset)[rank[candidates]]
        _, window_ids, counts = np.unique(
            suffix_interval << 32 | context_interval,
            return_inverse=True,
            return_counts=True,
        )
        repeated = candidates[counts[window_ids] > 1]
        first[repeated], last[repeated] = offset, np.minimum(last[repeated], offset)
    doc, content, position = np.array([suffix[2:] for suffix in suffixes]).T
    return np.column_stack([doc, content, position - first, position - last + length])[
        first >= 0
    ]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    flat_spans = zip(
        *(field.to_numpy().tolist() for field in batch["spans"].flatten().flatten())
    )
    counts = batch["spans"].value_lengths().fill_null(0).to_pylist()
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    all_spans, remaining = [], []
    for data, count in zip(texts, counts):
        spans = _merge_spans(islice(flat_spans, count))
        gaps = pairwise([(0, 0), *spans, (len(data), 0)])
        all_spans.append(spans)
        remaining.append(b"".join(data[left[1] : right[0]] for left, right in gaps))
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": [len(data) for data in texts],
        "n_removed": [len(data) - len(rest) for data, rest in zip(texts, remaining)],
        "spans": all_spans,
        "remaining": remaining,
    }


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged
