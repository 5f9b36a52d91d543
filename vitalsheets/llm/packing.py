"""Pack documents into training sequences with hierarchical residual best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are finalized. Underfull bins from several groups are repacked at the
next level of a merge tree, each bin as a single item, until only one group remains.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalsheets.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from vitalsheets.llm.tasks import Columns, map_groups, map_batches
from vitalsheets.llm.tokenizing import encode, to_id_column, read_tokenizer
from vitalsheets.operators.frames import union_by_name
from vitalsheets.workspace import materialize


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), splitting only those over ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (binary). Only a document's first chunk may be shorter than
    ``capacity``. Every document ends with ``end_id``, so null or empty text yields just that token.
    Rows with null or duplicate ids are chunked independently. Extra columns are ignored, and empty
    input produces empty output.
    """
    chunk_batch = partial(
        _pieces,
        tokenizer=read_tokenizer(tokenizer_path),
        end_id=end_id,
        capacity=capacity,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), chunk_batch, schema
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    group_pieces: int = 65_536,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each row, based on its ``length``, to a sequence of at most ``capacity`` tokens.

    Adds or replaces ``sequence_id`` and ``offset`` (contiguous from 0). Duplicate rows are assigned
    independently. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.

    To keep groups within ``group_pieces``, each group promotes only as many of its least-filled
    bins as its parent can hold; the rest are finalized unchanged. This barely affects packing
    efficiency: two bins can be merged only if one is at most half full, best fit leaves at most one
    such bin per group, and the least-filled bins are the most likely to have space for it.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be 2 or more")
    items = materialize(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            F.monotonically_increasing_id().alias("item"),
        )
    )
    is_short = F.col("length") < capacity
    is_valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_short, n_invalid = items.agg(F.count_if(is_short), F.count_if(~is_valid)).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}"
        )

    n_groups = max(1, math.ceil(n_short / group_pieces))
    singletons = items.selectExpr("*", "item AS sequence_id", "0L AS offset")
    group = F.pmod(F.xxhash64("item"), F.lit(n_groups))
    residual = singletons.where(is_short).drop("row").withColumn("group", group)
    finalized = []
    pack = partial(
        _pack_group,
        capacity=capacity,
        full=fill_threshold,
        quota=group_pieces // fan_in,
    )
    schema = "group long, item long, length long, sequence_id long, offset long, underfull boolean"
    while n_groups > 1:
        packed = materialize(map_groups(residual, ["group"], pack, schema))
        finalized.append(packed.where("NOT underfull"))
        residual = packed.where("underfull").withColumn(
            "group", F.expr(f"`group` DIV {fan_in}")
        )
        n_groups = math.ceil(n_groups / fan_in)
    finalized.append(map_groups(residual, ["group"], pack, schema))
    assignments = union_by_name(finalized).select("item", "sequence_id", "offset")
    # A full chunk forms its own sequence, so its token ids are never shuffled.
    assigned = union_by_name(
        [singletons.where(~is_short), items.where(is_short).join(assignments, "item")]
    )
    return assigned.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and their ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .withColumn("ids", ids)
        .selectExpr(
            "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit n is set while at least one bin has exactly n units of free space.
    free_space_mask = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pieces(
    batch: pa.RecordBatch, tokenizer: str, end_id: int, capacity: int
) -> Columns:
    ids, offsets = encode(tokenizer, batch["text"], end_id)
    sizes = np.diff(offsets)
    chunk_counts = -(-sizes // capacity)
    rows = segment_ids(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    lengths = np.where(chunk_indices == 0, (sizes[rows] - 1) % capacity + 1, capacity)
    chunk_offsets = lengths_to_offsets(lengths)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "piece": chunk_indices,
        "start": chunk_offsets[:-1] - offsets[rows],
        "length": lengths,
        "ids": to_id_column(ids, chunk_offsets),
    }


def _pack_group(group: pa.Table, capacity: int, full: float, quota: int) -> Columns:
    """Repack a group, treating each bin as one item. The result is independent of row order."""
    columns = {name: group[name].to_numpy() for name in group.column_names}
    sequence_ids, old_bin = np.unique(columns["sequence_id"], return_inverse=True)
    bins, shifts = best_fit_decreasing(
        np.bincount(old_bin, columns["length"]), capacity
    )
    new_bin = bins[old_bin]

    fill = np.bincount(new_bin, columns["length"])
    fill_order = np.argsort(fill, kind="stable")
    underfull = fill < full * capacity
    underfull[fill_order[np.cumsum(np.bincount(new_bin)[fill_order]) > quota]] = False
    return columns | {
        "sequence_id": sequence_ids[new_bin],
        "offset": columns["offset"] + shifts[old_bin],
        "underfull": underfull[new_bin],
    }
