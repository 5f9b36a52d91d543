"""Tests for document chunking and sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    table,
    tokenizer_file,
    with_dummy_columns,
)
from vitalsheets.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    pack_chunks,
)
from vitalsheets.llm.tokenizing import TOKEN_ID_DTYPE


def get_sequence_lengths(packed_rows):
    """Yield the length of each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        yield sum(lengths)


@given(st.lists(st.integers(1, 20), min_size=1))
@settings(deadline=None, database=None)
def test_bin_loads_match_naive_best_fit_decreasing(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in bin_loads if load + size <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    bins, _ = best_fit_decreasing(np.array(sizes), 20)
    assert sorted(filter(None, np.bincount(bins, sizes))) == sorted(bin_loads)


def test_merging_underfull_bins_reclaims_space_wasted_by_small_groups(spark):
    rng = random.Random(1)
    lengths = [(rng.randint(1, 12),) for _ in range(1000)] + [(1000,)] * 3
    chunks_df = with_dummy_columns(
        table(spark, lengths, "length long"), "item", "offset", "group"
    )
    packed_rows = pack_chunks(chunks_df, 1000, group_pieces=40, fan_in=2).collect()
    assert Counter(row.length for row in packed_rows) == Counter(
        length for (length,) in lengths
    )
    assert (
        max(get_sequence_lengths(packed_rows)) <= 1000
        and packed_rows[0].item == "clash"
    )

    packed_rows = pack_chunks(
        chunks_df.where("length < 100"), 100, group_pieces=125, fan_in=2
    ).collect()
    sequence_lengths = list(get_sequence_lengths(packed_rows))
    assert (
        max(sequence_lengths) <= 100
        and len(sequence_lengths) <= sum(sequence_lengths) / 100 + 2
    )


def test_sequences_preserve_all_token_ids_of_edge_case_rows(spark):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        " a" * 63,
        *(make_prose(i, i) for i in range(30)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_dummy_columns(make_documents(spark, rows), "length", "ids")
    packed_df = pack_chunks(chunk_documents(docs, tokenizer_path, 2, 32), 32)
    sequences = {
        r.sequence_id: np.frombuffer(r.ids, TOKEN_ID_DTYPE)
        for r in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    assert max(get_sequence_lengths(chunks)) <= 32

    expected = Counter()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -32))):
            start = max(end - 32, 0)
            expected[doc_id, chunk_index, start, tuple(ids[start:end])] += 1
    assert expected == Counter(
        (
            c.doc_id,
            c.piece,
            c.start,
            tuple(sequences[c.sequence_id][c.offset :][: c.length]),
        )
        for c in chunks
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(table(spark, [(None,), (0,), (9,), (8,)], "length long"), 8)


def test_empty_input_returns_no_rows(spark):
    chunks_df = chunk_documents(
        make_documents(spark, []), tokenizer_file("byte_bpe_50k.json"), 2, 8
    )
    assert pack_chunks(chunks_df, 8).collect() == []
